"""Harvest table audits: row counts per step, changes from late-arriving data, and reconciliation."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from cropledger.functions.dates import timestamp_ntz_literal
from cropledger.functions.rules import all_of
from cropledger.loads.harvest import EARLIEST_PLAUSIBLE_DAY
from cropledger.loads.weighings import (
    HARVEST_KEY,
    VARIANT_COLUMN,
    WEIGHING_KEY,
    complete_weighings,
    get_distinct_weighings,
    flag_foreign_keys,
    get_master_keys,
)
from cropledger.operators.joins import (
    flag_key_exists,
    lookup_join,
    pivot_totals_by_source,
)
from cropledger.sources.warehouse import TableReader, TableSpec

HARVEST_CHANGES = TableSpec(
    "harvest_changes",
    """harvest_date date, batch_id string, gh_name string, change_type string, old_kg double,
    new_kg double, old_variant string, new_variant string""",
)

# Maps each foreign key to the output column that counts the totals violating it.
_INVALID_COUNTS = {
    "gh_name": "invalid_gh",
    VARIANT_COLUMN: "invalid_variant",
    "batch_id": "invalid_batch",
}


def count_rows_by_step(inbound_df: DataFrame, masters: TableReader) -> DataFrame:
    """Return one row counting the rows that each harvest job step keeps, drops or rejects.

    Counts from earlier steps are carried through the aggregation, so the steps run only once.
    """
    daily_groups = get_distinct_weighings(inbound_df).groupBy(*HARVEST_KEY)
    totals_df = daily_groups.agg(
        F.min(VARIANT_COLUMN).alias(VARIANT_COLUMN),
        F.sum("copies").alias("rows"),
        count("*").alias("weighings"),
    )
    has_batch = isnotnull("batch_id")
    key_checks = {
        name: col(f"{column}_known") for column, name in _INVALID_COUNTS.items()
    }
    is_valid = all_of(key_checks.values())
    counts_df = flag_foreign_keys(totals_df, masters).agg(
        F.sum("rows").alias("complete_rows"),
        F.sum("weighings").alias("deduplicated_rows"),
        F.sum(when(~has_batch, col("weighings"))).alias("null_batch_rows"),
        count_if(has_batch).alias("total_rows"),
        *[
            count_if(has_batch & ~key_exists).alias(name)
            for name, key_exists in key_checks.items()
        ],
        count_if(is_valid).alias("passed_rows"),
        count_if(has_batch & ~is_valid).alias("error_rows"),
    )
    return counts_df.fillna(0).select(
        inbound_df.agg(count("*")).scalar().alias("source_rows"), "*"
    )


def get_changes_since(
    inbound_df: DataFrame, masters: TableReader, cutoff: datetime
) -> DataFrame:
    """Return valid totals added, removed or changed by rows synced at or after ``cutoff``.

    Both snapshots are computed in one aggregation, and only keys with newer rows are validated.
    """
    is_before_cutoff = col("synced_at") < timestamp_ntz_literal(cutoff)
    weighings_df = (
        complete_weighings(inbound_df)
        .filter(isnotnull("batch_id"))
        .groupBy(*WEIGHING_KEY)
        .agg(
            F.min(when(is_before_cutoff, col(VARIANT_COLUMN))).alias("old_variant"),
            F.min(VARIANT_COLUMN).alias(VARIANT_COLUMN),
            bool_or(~is_before_cutoff).alias("touched"),
        )
    )
    old_weight = when(isnotnull("old_variant"), col("bruto_kg"))
    totals_df = weighings_df.groupBy(*HARVEST_KEY).agg(
        F.sum(old_weight).alias("old_kg"),
        F.sum("bruto_kg").alias("new_kg"),
        F.min("old_variant").alias("old_variant"),
        F.min(VARIANT_COLUMN).alias(VARIANT_COLUMN),
        bool_or("touched").alias("touched"),
    )
    flagged_df = flag_foreign_keys(totals_df.filter("touched"), masters).filter(
        "gh_name_known AND batch_id_known"
    )
    flagged_df = flag_key_exists(
        flagged_df,
        "old_variant",
        get_master_keys(masters)[VARIANT_COLUMN],
        "old_variant_known",
    )

    old = _snapshot_if_valid("old_kg", "old_variant")
    new = _snapshot_if_valid("new_kg", VARIANT_COLUMN)
    snapshots_df = flagged_df.select(*HARVEST_KEY, old.alias("old"), new.alias("new"))
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return snapshots_df.filter("old IS DISTINCT FROM new").select(
        *HARVEST_KEY,
        change_type.alias("change_type"),
        col("old.kg").alias("old_kg"),
        col("new.kg").alias("new_kg"),
        col("old.variant").alias("old_variant"),
        col("new.variant").alias("new_variant"),
    )


def compare_assignment_methods(
    manual_df: DataFrame, assigned_df: DataFrame
) -> DataFrame:
    """Return keys whose harvest totals differ between manually entered and assigned batches."""
    sources = {"typed_kg": manual_df, "assigned_kg": assigned_df}
    totals_df = pivot_totals_by_source(sources, HARVEST_KEY, "bruto_kg")
    rounded_df = totals_df.withColumns({name: F.round(name, 3) for name in sources})
    mismatch_type = (
        when(isnull("assigned_kg"), "typed_only")
        .when(isnull("typed_kg"), "assigned_only")
        .otherwise("weight_differs")
    )
    return rounded_df.filter("typed_kg IS DISTINCT FROM assigned_kg").withColumn(
        "verdict", mismatch_type
    )


def find_batch_mismatches(
    totals_df: DataFrame, batches_df: DataFrame, report_day: date
) -> DataFrame:
    """Return loaded totals whose batch was not active in that greenhouse on the harvest date.

    The loads validate each key independently, so they accept an earlier batch's number or a wrong
    year. Batch end dates are capped at ``report_day``. A missing or unparseable sowing date falls
    back to the transplant date, then to the earliest plausible harvest date.
    """
    join_keys = ["batch_id", "gh_name"]
    start = coalesce("batch_start_date", "transplant_date", lit(EARLIEST_PLAUSIBLE_DAY))
    end = least("batch_end_date", lit(report_day))
    periods_df = batches_df.groupBy(*join_keys).agg(
        F.min(start).alias("start"), F.max(end).alias("end")
    )
    mismatch_type = (
        when(isnull("end"), "other_greenhouse")
        .when(col("harvest_date") < col("start"), "before_sowing")
        .when(col("harvest_date") > col("end"), "after_end")
    )
    mismatches_df = lookup_join(totals_df, periods_df, join_keys).filter(
        mismatch_type.isNotNull()
    )
    return mismatches_df.select(
        *HARVEST_KEY, VARIANT_COLUMN, "bruto_kg", mismatch_type.alias("problem")
    )


def _snapshot_if_valid(weight_column: str, variant_column: str) -> Column:
    """Return a struct of a snapshot's weight and variant, or null if the variant is unknown."""
    snapshot = struct(
        F.round(weight_column, 3).alias("kg"), col(variant_column).alias("variant")
    )
    return when(col(f"{variant_column}_known"), snapshot)
