"""Spark session configuration for the jobs. None of these settings affects results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Broadcast hints are used only for data of a fixed or measured size. Spark broadcasts other
    # tables if they are under its threshold, and otherwise splits skewed partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A refresh runs many short queries. Share the codegen cache between them, and skip capturing
    # the Python call site of every column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cropledger", extra: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session from :data:`SETTINGS` and ``extra``; spark-submit sets master and sizing."""
    settings = {**SETTINGS, **(extra or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def local_settings(cores: int) -> dict[str, str]:
    """Return extra settings for local mode on local disk, with 1 GB of memory per core."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": f"{cores}g",
        "spark.driver.defaultJavaOptions": (
            "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            # Without its native library, Hadoop forks a process for every file it creates.
            " -XX:MetaspaceSize=512m -Djdk.lang.Process.launchMechanism=VFORK"
        ),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Local datasets have small files and partitions, but should still use every core.
        "spark.buffer.pageSize": "2m",
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        "spark.sql.ui.explainMode": "simple",
    }


def parquet_codec(spark: SparkSession) -> str:
    """Return the explicitly configured Parquet codec, defaulting to zstd to save disk space."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to a session without overriding explicitly set values."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
