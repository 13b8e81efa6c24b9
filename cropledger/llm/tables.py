"""Access to a text corpus: a directory of ``documents``, ``labels`` and ``pages`` in Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

# Documents are assigned to folds by id. One fold's labels are held out for model evaluation.
N_FOLDS, HELD_OUT_FOLD = 4, 2

# Use smaller batches than Spark's 64 MB default, as each is copied several times to reach Python.
BATCH_BYTES = 2**22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, lowering the session's Arrow batch size limit unless already set."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether the row's ``doc_id`` is in the held-out fold. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(HELD_OUT_FOLD)
