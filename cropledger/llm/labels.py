"""Sampling of labelled documents for training a quality model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, xxhash64

from cropledger.llm.columns import sanitize_text

# Default maximum training set size. The fitted model still scores all documents.
MAX_EXAMPLES = 20_000


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents, returning ``draw``, ``is_good`` and ``text``.

    ``labels_df`` has a ``doc_id`` and a ``quality`` of 0 or 1; nulls and other values are ignored.
    Documents are labelled by majority vote, and ties are excluded. Sampling is deterministic: it
    takes the IDs with the smallest hashes (``draw``). An ID with multiple texts uses the
    lexicographically smallest.
    """
    valid_labels_df = labels_df.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
    means_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(avg("quality").alias("mean"))
        .filter("mean != 0.5")
    )
    majority_labels_df = means_df.select(
        "doc_id", xxhash64("doc_id").alias("draw"), (col("mean") > 0.5).alias("is_good")
    )
    sample_df = broadcast(majority_labels_df.orderBy("draw").limit(max_examples))
    texts_df = docs_df.select("doc_id", "text").join(sample_df, "doc_id")
    return texts_df.groupBy("draw", "is_good").agg(
        F.min(sanitize_text("text")).alias("text")
    )
