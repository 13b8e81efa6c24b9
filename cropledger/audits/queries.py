"""Query entry points that run each audit against a staging directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cropledger.audits import (
    bookings,
    estimates,
    harvest,
    keys,
    periods,
    profiles,
    weights,
)
from cropledger.loads.assignment import ASSIGNED_HARVEST
from cropledger.loads.derived import derived_tables
from cropledger.loads.harvest import HARVEST
from cropledger.loads.masters import BATCHES
from cropledger.loads.trial import EARLIER_CUTOFF, REPORT_DAY, create_scratch_warehouse
from cropledger.sources.staging import SYNCED_TABLES, Staging


def staging_null_profile(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count missing values in every column of every staging table."""
    return profiles.count_missing_values(Staging(spark, staging_dir), SYNCED_TABLES)


def inbound_preview(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The five weighings that arrived last."""
    return profiles.get_latest_arrivals(_read_inbound(spark, staging_dir))


def late_arrival_profile(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Profile the arrival lag of the four log tables by month."""
    return profiles.profile_arrival_lags(Staging(spark, staging_dir))


def key_whitespace_audit(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find key values with leading, trailing or repeated spaces."""
    return keys.find_key_whitespace_errors(Staging(spark, staging_dir))


def orphan_keys(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find foreign key values missing from their raw master table."""
    return keys.find_orphan_keys(Staging(spark, staging_dir))


def status_duplicate_groups(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find status keys with exact duplicates or conflicting versions."""
    return periods.find_duplicate_stages(Staging(spark, staging_dir).read("gh_status"))


def status_timeline_audit(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find gaps, overlaps and unclosed stages in each batch's timeline."""
    return periods.find_timeline_errors(Staging(spark, staging_dir).read("gh_status"))


def batch_overlaps(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find batches with the same greenhouse and variety whose periods overlap."""
    return periods.find_overlapping_batches(
        Staging(spark, staging_dir).read("batch_master")
    )


def weighing_outliers(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find weights that are outliers within their batch."""
    return weights.find_outliers(_read_inbound(spark, staging_dir))


def inbound_audit_sample(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return a reproducible random sample of twenty weighings per greenhouse."""
    return weights.audit_sample(_read_inbound(spark, staging_dir))


def inbound_distinct_estimates(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Estimate the number of active harvesters, batches and greenhouses per period."""
    return estimates.estimate_active_counts(_read_inbound(spark, staging_dir))


def weight_quantile_estimates(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th weight percentiles per SKU."""
    return estimates.estimate_weight_quantiles(_read_inbound(spark, staging_dir))


def frequent_inbound_keys(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find greenhouses, batches, SKUs and harvesters in about 1% or more of the weighings."""
    return estimates.find_frequent_keys(_read_inbound(spark, staging_dir))


def cogs_value_audit(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find bookings whose value, currency conversion or month conflicts with their other fields."""
    return bookings.find_inconsistent_bookings(
        Staging(spark, staging_dir).read("cogs_transaction")
    )


def inbound_step_counts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count the rows that each step of the nightly harvest job keeps, drops or rejects."""
    return harvest.count_rows_by_step(
        _read_inbound(spark, staging_dir), derived_tables(spark, staging_dir)
    )


def harvest_change_feed(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Publish the feed of harvest totals added, removed or changed by rows synced in 2025."""
    masters = derived_tables(spark, staging_dir)
    changes_df = harvest.get_changes_since(
        _read_inbound(spark, staging_dir), masters, EARLIER_CUTOFF
    )
    return create_scratch_warehouse(spark).publish(harvest.HARVEST_CHANGES, changes_df)


def harvest_method_diff(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find totals that differ between manually entered batches and batches assigned by date."""
    tables = derived_tables(spark, staging_dir)
    return harvest.compare_assignment_methods(
        tables.read(HARVEST), tables.read(ASSIGNED_HARVEST)
    )


def harvest_batch_mismatches(
    spark: SparkSession, staging_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Find validated totals that do not match their batch's greenhouse or date range."""
    tables = derived_tables(spark, staging_dir)
    return harvest.find_batch_mismatches(
        tables.read(HARVEST), tables.read(BATCHES), report_day
    )


def _read_inbound(spark: SparkSession, staging_dir: str) -> DataFrame:
    return Staging(spark, staging_dir).read("daily_inbound")
