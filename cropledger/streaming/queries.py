"""Dry runs of the streaming jobs: each processes all staged data and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from cropledger.loads.derived import DerivedTables
from cropledger.loads.trial import create_scratch_warehouse, read_outcomes
from cropledger.sources.staging import Staging
from cropledger.sources.warehouse import Warehouse
from cropledger.streaming import alerts, boards, weighings
from cropledger.streaming.feed import Feed, StreamJob


def stream_inbound_validate(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return every weighing with its validation outcome and, if invalid, the rejection reasons."""
    warehouse = _run_available_now(spark, staging_dir, weighings.validate_weighings)
    return read_outcomes(
        warehouse, weighings.VALID_WEIGHINGS, weighings.INVALID_WEIGHINGS
    )


def stream_inbound_dedup(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the weighings after streaming deduplication."""
    warehouse = _run_available_now(spark, staging_dir, weighings.deduplicate_weighings)
    return warehouse.read(weighings.UNIQUE_WEIGHINGS)


def stream_weekly_harvest(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return each greenhouse's weekly harvest, split into on-time and late totals."""
    return _run_available_now(spark, staging_dir, boards.total_weeks).read(
        boards.WEEKLY_HARVEST
    )


def stream_latest_status(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the current stage of each batch."""
    warehouse = _run_available_now(spark, staging_dir, boards.track_stages)
    return warehouse.read(boards.STATUS_BOARD).drop("listed_on")


def stream_unpacked_alerts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the daily harvests that did not reach the packing house within three days."""
    return _run_available_now(spark, staging_dir, alerts.watch_packing).read(
        alerts.UNPACKED_PICKS
    )


def _run_available_now(
    spark: SparkSession, staging_dir: str, job: StreamJob
) -> Warehouse:
    staging = Staging(spark, staging_dir)
    feed = Feed(staging, create_scratch_warehouse(spark), DerivedTables(staging))
    job(feed).awaitTermination()
    return feed.warehouse
