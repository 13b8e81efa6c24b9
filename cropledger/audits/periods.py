"""Checks for duplicates, overlaps and gaps in stage and batch periods, which distort the mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, greatest, least, when

from cropledger.functions.dates import OPEN_END, days_spanned, parse_date
from cropledger.functions.rules import all_not_null
from cropledger.loads.masters import cast_batches
from cropledger.loads.status import STAGE_KEY, STAGE_VALUE_COLUMNS, cast_stages
from cropledger.operators.joins import lookup_join
from cropledger.operators.periods import join_periods
from cropledger.operators.sequences import with_lag_and_lead
from cropledger.sources.scratch import materialize


def find_duplicate_stages(status_df: DataFrame) -> DataFrame:
    """Return stage keys that occur more than once. Keys with one version are exact duplicates."""
    keyed_df = status_df.withColumn("start_date", parse_date("start_date")).filter(
        all_not_null(STAGE_KEY)
    )
    versions_df = keyed_df.groupBy(*STAGE_KEY, *STAGE_VALUE_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("synced_at").alias("first"),
        F.max("synced_at").alias("last"),
    )
    key_counts_df = versions_df.groupBy(*STAGE_KEY).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("versions"),
        F.min("first").alias("first_synced_at"),
        F.max("last").alias("last_synced_at"),
    )
    return key_counts_df.filter(col("row_count") > 1)


def find_timeline_errors(status_df: DataFrame) -> DataFrame:
    """Return stages whose end date differs from the start date of the batch's next stage."""
    batch_keys = ["batch_id", "gh_name"]
    sort_columns = ["start_date", "end_date", "status"]
    stages_df = (
        cast_stages(status_df)
        .select(*batch_keys, *sort_columns)
        .filter(all_not_null(batch_keys + sort_columns))
        .distinct()
    )

    end = col("end_date")
    next_start = col("next.start_date")
    is_open = end == OPEN_END
    error_type = (
        when(is_open, "left_open").when(end < next_start, "gap").otherwise("overlap")
    )
    errors_df = with_lag_and_lead(
        stages_df, batch_keys, sort_columns, col("start_date")
    ).filter(end != next_start)
    return errors_df.select(
        *batch_keys,
        "status",
        "start_date",
        "end_date",
        col("next.status").alias("next_status"),
        next_start.alias("next_start_date"),
        error_type.alias("problem"),
        when(~is_open, F.abs(datediff(next_start, end))).alias("days_off"),
    )


def find_overlapping_batches(raw_batches_df: DataFrame) -> DataFrame:
    """Return pairs of batches with the same greenhouse and variety that overlap by at least a day.

    Two periods overlap if and only if the later start falls within the other period. Periods are
    therefore range-joined to the distinct start dates, and then to the batches starting on those
    dates. Non-overlapping batches are never paired, however many a greenhouse has.
    """
    planting_keys = ["gh_name", "vegetable_variety"]
    is_valid = all_not_null(["batch_id", *planting_keys]) & expr(
        "batch_start_date <= batch_end_date"
    )
    periods_df = materialize(
        cast_batches(raw_batches_df)
        .filter(is_valid)
        .groupBy(*planting_keys, "batch_id")
        .agg(
            F.min("batch_start_date").alias("start"),
            F.max("batch_end_date").alias("end"),
        )
    )
    later_batches_df = periods_df.withColumnsRenamed(
        {"batch_id": "later_id", "start": "overlap_start", "end": "later_end"}
    )

    join_keys = [*planting_keys, "overlap_start"]
    start_dates_df = later_batches_df.select(*join_keys).distinct()
    active_batches_df = join_periods(
        start_dates_df, periods_df, planting_keys, "overlap_start", ("start", "end")
    )
    is_canonical_pair = expr("start < overlap_start OR batch_id < later_id")
    overlaps_df = lookup_join(
        active_batches_df, later_batches_df, join_keys, "inner", where=is_canonical_pair
    ).select(
        *planting_keys,
        least("batch_id", "later_id").alias("batch_a"),
        greatest("batch_id", "later_id").alias("batch_b"),
        "overlap_start",
        least("end", "later_end").alias("overlap_end"),
    )
    return overlaps_df.withColumn(
        "overlap_days", days_spanned("overlap_start", "overlap_end")
    )
