"""Materialization and caching for reused intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cropledger.session import parquet_codec, settings_applied
from cropledger.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A query's shuffle files are no longer needed once its result is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path inside the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    return _stored(df, new_scratch_path(df.sparkSession, "step"))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose temporary tables are deleted on exit."""
    temp_dir = new_scratch_path(spark, "steps")
    try:
        yield lambda df: _stored(df, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        fs = HadoopFileSystem(spark, temp_dir)
        fs.system.delete(fs.path(temp_dir), True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _stored(df: DataFrame, path: str) -> DataFrame:
    with settings_applied(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression=parquet_codec(df.sparkSession))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cropledger-"))
    return sc.getCheckpointDir()
