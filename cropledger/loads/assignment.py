"""Experimental harvest table that assigns batches by date instead of the manually entered number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sum_distinct

from cropledger.functions.rules import all_not_null
from cropledger.loads.harvest import (
    HARVEST_COLUMNS,
    HARVEST_ERRORS,
    get_weighings_for_changed_days,
    quarantine_rejected_totals,
)
from cropledger.loads.masters import BATCHES, SKUS
from cropledger.loads.run import Run
from cropledger.loads.weighings import (
    HARVEST_KEY,
    REQUIRED_COLUMNS,
    VARIANT_COLUMN,
    WEIGHING_KEY,
    validate_harvest,
    cast_weighings,
)
from cropledger.operators.cleaning import require_non_empty
from cropledger.operators.duplicates import deduplicate_by_min
from cropledger.operators.joins import lookup_join
from cropledger.operators.periods import join_periods
from cropledger.operators.quarantine import filter_passed
from cropledger.sources.scratch import cached
from cropledger.sources.warehouse import TableReader, TableSpec

ASSIGNED_HARVEST = TableSpec(
    "assigned_harvest",
    f"{HARVEST_COLUMNS}, vegetable_variety string, loading_datetime timestamp_ntz",
    dated_by="harvest_date",
)
ASSIGNED_HARVEST_ERRORS = TableSpec("assigned_harvest_errors", HARVEST_ERRORS.schema)


def compute_sku_totals(inbound: DataFrame) -> DataFrame:
    """Sum the distinct weights per day, greenhouse and variant, rounded to the nearest gram."""
    weighings = cast_weighings(inbound).filter(all_not_null([VARIANT_COLUMN]))
    total = F.round(sum_distinct("bruto_kg"), 3).alias("bruto_kg")
    return weighings.groupBy("harvest_date", "gh_name", VARIANT_COLUMN).agg(total)


def join_with_batches(inbound: DataFrame, masters: TableReader) -> DataFrame:
    """Left join SKU totals to batches on greenhouse, variety and the batch's date range.

    Overlapping batches each get the full weight, and unmatched totals get a null batch id.
    The match does not depend on individual weighings, so they are aggregated before any join.
    A batch listed with multiple date ranges or varieties may match more than once.
    """
    varieties = (
        masters.read(SKUS).select(VARIANT_COLUMN, "vegetable_variety").distinct()
    )
    join_keys = ["gh_name", "vegetable_variety"]
    period_cols = ("batch_start_date", "batch_end_date")
    batches = (
        masters.read(BATCHES).select("batch_id", *join_keys, *period_cols).distinct()
    )

    totals = lookup_join(compute_sku_totals(inbound), varieties, [VARIANT_COLUMN])
    return join_periods(
        totals, batches, join_keys, "harvest_date", period_cols, "left"
    ).drop(*period_cols)


def assign_batches(inbound: DataFrame, masters: TableReader) -> DataFrame:
    """Return one row per SKU total and matching batch, keeping the variety that sorts first."""
    grouped = join_with_batches(inbound, masters).groupBy(*HARVEST_KEY, VARIANT_COLUMN)
    return grouped.agg(F.max("bruto_kg").alias("bruto_kg"), _first_variety())


def backfill_assigned_harvest(run: Run) -> None:
    """Append assigned SKU totals, dropping those with no batch or a duplicate weight."""
    joined = join_with_batches(
        run.window.select(_read_assignable_weighings(run)), run.tables
    )
    grouped = joined.filter(all_not_null(WEIGHING_KEY)).groupBy(*WEIGHING_KEY)
    has_single_sku = (F.min(VARIANT_COLUMN) == F.max(VARIANT_COLUMN)).alias("one_sku")
    totals = grouped.agg(
        F.min(VARIANT_COLUMN).alias(VARIANT_COLUMN), _first_variety(), has_single_sku
    ).filter("one_sku")
    with cached(validate_harvest(totals, run.tables)) as validated:
        run.side_by_side(
            lambda: run.append(ASSIGNED_HARVEST, filter_passed(validated)),
            lambda: quarantine_rejected_totals(run, validated, ASSIGNED_HARVEST_ERRORS),
        )


def check_assigned_totals(inbound: DataFrame, masters: TableReader) -> DataFrame:
    """Assign batches and validate totals. For duplicate weights, keep the SKU that sorts first."""
    joined = join_with_batches(inbound, masters).filter(all_not_null(REQUIRED_COLUMNS))
    return validate_harvest(
        deduplicate_by_min(joined, WEIGHING_KEY, by=[VARIANT_COLUMN]), masters
    )


def upsert_assigned_harvest(run: Run) -> None:
    """Upsert assigned SKU totals by day, batch and greenhouse, and quarantine unassigned ones."""
    inbound = get_weighings_for_changed_days(
        _read_assignable_weighings(run), run.window
    )
    with cached(check_assigned_totals(inbound, run.tables)) as validated:
        run.side_by_side(
            lambda: run.replace_keys(
                ASSIGNED_HARVEST, filter_passed(validated), HARVEST_KEY
            ),
            lambda: quarantine_rejected_totals(run, validated, ASSIGNED_HARVEST_ERRORS),
        )


def _first_variety() -> Column:
    return F.min("vegetable_variety").alias("vegetable_variety")


def _read_assignable_weighings(run: Run) -> DataFrame:
    """Read weighings that have a SKU. Raise if there are none, as the assignment would be empty."""
    with_sku = run.staging.require("daily_inbound").filter(all_not_null(["sku_name"]))
    return require_non_empty(with_sku, "The batch assignment")
