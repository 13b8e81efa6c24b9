"""Turn raw documents into training sequences: two quality filters, two dedup passes, then packing.

Each stage takes the session, the remaining documents, and the corpus directory. Both filters are
trained on the directory's labelled documents, since the output of an earlier stage would contain
very few negative examples.

Every stage reads long texts without truncation and returns empty output for empty input. Until
packing, extra columns pass through unchanged, nulls included, whatever their names. Rows with a
null id are processed normally but rank last, and duplicate rows remain until near-dedup keeps one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from cropledger.llm import queries
from cropledger.llm.line_dedup import drop_duplicate_lines
from cropledger.llm.minhash import MinHash
from cropledger.llm.near_duplicates import drop_near_duplicates
from cropledger.llm.quality_classifier import with_quality_scores
from cropledger.llm.quality_rules import with_rule_verdicts
from cropledger.llm.tables import read_table
from cropledger.sources.scratch import materialize, passing_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base and learned rules. Null and empty texts are dropped."""
    evaluated_df = with_rule_verdicts(
        _wrap_in_struct(docs), queries.corpus_rules(spark, sf_dir), "row.text"
    )
    return evaluated_df.filter("kept").select("row.*")


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a quality score of at least 0.7.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    weights = queries.corpus_weights(spark, sf_dir)
    if not weights.any():
        return docs
    scored_df = with_quality_scores(_wrap_in_struct(docs), weights, "row.text")
    return scored_df.filter(col("score") >= queries.QUALITY_SCORE_THRESHOLD).select(
        "row.*"
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines from the documents and recompute ``n_chars``.

    Documents that lose all their lines are dropped. Documents that had no lines are kept, with
    null text replaced by an empty string.
    """
    passthrough_struct = struct("*").dropFields("text").alias("others")
    deduplicated_df = drop_duplicate_lines(
        docs.select("doc_id", "text", passthrough_struct)
    )
    retained_df = deduplicated_df.filter(
        "n_lines = 0 OR n_exact_repeats + n_near_repeats < n_lines"
    )
    updated_columns: dict[str, Column] = {
        "text": col("text"),
        "n_chars": length("text").cast("bigint"),
    }
    return retained_df.select(
        *[
            updated_columns.get(name, retained_df.others[name]).alias(name)
            for name in docs.columns
        ]
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning token id chunks and positions."""
    return queries.pack_training_sequences(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with passing_tables(spark) as materialize_temp:
        for _, stage in cleaning_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in one struct to avoid name collisions with operator output columns."""
    return docs.select(struct("*").alias("row"))
