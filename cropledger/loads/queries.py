"""Trial queries for each load: run a job in scratch space and return the rows it wrote."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from cropledger.functions.dates import month_start
from cropledger.loads import (
    assignment,
    costs,
    harvest,
    masters,
    packing,
    people,
    raw_weighings,
    status,
)
from cropledger.loads.derived import DerivedTables
from cropledger.loads.run import LOAD_TIME_COLUMN
from cropledger.loads.trial import (
    union_outcomes,
    run_once,
    run_in_two_increments,
    read_outcomes,
)
from cropledger.loads.weighings import HARVEST_KEY, VARIANT_COLUMN
from cropledger.operators.quarantine import FAILED_RULE_COLUMN, OUTCOME_COLUMN
from cropledger.sources.staging import Staging
from cropledger.sources.warehouse import TableSpec, Warehouse


def vegetable_master_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the variety master and the error rows missing a name or category."""
    warehouse = run_once(spark, staging_dir, masters.load_vegetables)
    return read_outcomes(warehouse, masters.VEGETABLES, masters.VEGETABLE_ERRORS)


def harvest_master_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the deduplicated SKU master; rows with missing values also appear as errors."""
    warehouse = run_once(spark, staging_dir, masters.load_skus)
    return read_outcomes(warehouse, masters.SKUS, masters.SKU_ERRORS)


def gh_master_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the greenhouse master and the rows whose code is duplicated or has bad whitespace."""
    warehouse = run_once(spark, staging_dir, masters.load_greenhouses)
    valid_df = masters.with_code_checks(
        warehouse.read(masters.GREENHOUSES), copies=lit(1)
    )
    return union_outcomes(valid_df, warehouse.read(masters.GREENHOUSE_ERRORS))


def batch_master_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the typed batch master and the batches with an unknown greenhouse or variety."""
    warehouse = run_once(spark, staging_dir, masters.load_batches)
    return read_outcomes(warehouse, masters.BATCHES, masters.BATCH_ERRORS)


def ideal_yield_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the ideal-yield curve with its load timestamp."""
    return run_once(spark, staging_dir, masters.load_ideal_yield).read(
        masters.IDEAL_YIELD
    )


def tank_grouping_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the greenhouse staff assignment history and the assignments with missing values."""
    warehouse = run_once(spark, staging_dir, people.load_staff_spells)
    errors_df = warehouse.read(people.STAFF_ASSIGNMENT_ERRORS).withColumnsRenamed(
        people.STAFF_ASSIGNMENT_COLUMN_MAPPING
    )
    return union_outcomes(warehouse.read(people.STAFF_ASSIGNMENTS), errors_df)


def mitra_group_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the non-duplicate farmer enrolments and the error rows for incomplete ones."""
    warehouse = run_once(spark, staging_dir, people.load_enrolments)
    errors_df = people.cast_enrolments(warehouse.read(people.ENROLMENT_ERRORS))
    return union_outcomes(warehouse.read(people.ENROLMENTS), errors_df)


def inbound_daily_append(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return passed and quarantined daily totals, counting duplicate weighings once."""
    warehouse = run_once(spark, staging_dir, harvest.append_harvest)
    return _read_harvest_outcomes(warehouse).drop("error_reason")


def inbound_history_append(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return passed and quarantined daily totals, excluding any weighing that has duplicates."""
    warehouse = run_once(spark, staging_dir, harvest.backfill_harvest)
    return _read_harvest_outcomes(warehouse).drop("error_reason")


def inbound_daily_upsert(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the harvest table after two nightly upserts, with the second run's action per row."""
    return run_in_two_increments(spark, staging_dir, harvest.upsert_harvest).actions_on(
        harvest.HARVEST
    )


def inbound_daily_errors(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the daily totals that fail a key check, with human-readable error reasons."""
    return run_once(spark, staging_dir, harvest.report_harvest_errors).read(
        harvest.HARVEST_ERRORS
    )


def inbound_full_replace(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the rebuilt harvest table and the rejected totals with key and range error reasons."""
    return _read_harvest_outcomes(run_once(spark, staging_dir, harvest.rebuild_harvest))


def harvest_all_years_build(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the harvest table built from the yearly sheets, with each total's source sheet."""
    totals_df = run_once(spark, staging_dir, harvest.build_harvest_from_sheets).read(
        harvest.HARVEST
    )
    return totals_df.select(
        *HARVEST_KEY,
        VARIANT_COLUMN,
        "bruto_kg",
        harvest.source_sheet_name(),
        LOAD_TIME_COLUMN
    )


def harvest_month_reload(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return each month's row count, total weight and latest load time after two reloads."""
    run = run_in_two_increments(spark, staging_dir, harvest.reload_harvest_months)
    by_month = run.warehouse.read(harvest.HARVEST).groupBy(month_start("harvest_date"))
    return by_month.agg(
        count("*").alias("row_count"),
        F.sum("bruto_kg").alias("bruto_kg"),
        F.max(LOAD_TIME_COLUMN).alias(LOAD_TIME_COLUMN),
    )


def inbound_batch_assignment(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return daily SKU totals matched to batches by greenhouse, variety and date."""
    staging = Staging(spark, staging_dir)
    return assignment.assign_batches(
        staging.read("daily_inbound"), DerivedTables(staging)
    )


def inbound_assigned_append(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the backfilled SKU totals with batches assigned by date."""
    warehouse = run_once(spark, staging_dir, assignment.backfill_assigned_harvest)
    return warehouse.read(assignment.ASSIGNED_HARVEST)


def inbound_assigned_upsert(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return upserted and quarantined SKU totals with batches assigned by date."""
    warehouse = run_once(spark, staging_dir, assignment.upsert_assigned_harvest)
    specs = assignment.ASSIGNED_HARVEST, assignment.ASSIGNED_HARVEST_ERRORS
    return _read_harvest_outcomes(warehouse, *specs).drop("vegetable_variety")


def inbound_surrogate_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return each weighing as ``passed``, or once per failed check (``fk_error``, ``key_error``)."""
    warehouse = run_once(spark, staging_dir, raw_weighings.load_raw_weighings)
    specs = raw_weighings.KEYED_WEIGHINGS, raw_weighings.KEYED_WEIGHING_ERRORS
    outcomes_df = read_outcomes(warehouse, *specs)
    return outcomes_df.withColumn(
        OUTCOME_COLUMN, coalesce(FAILED_RULE_COLUMN, OUTCOME_COLUMN)
    ).drop(FAILED_RULE_COLUMN)


def gh_status_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the valid status rows and those rejected for a duplicate key or unknown batch."""
    warehouse = run_once(spark, staging_dir, status.load_status)
    return read_outcomes(warehouse, status.STATUS, status.STATUS_ERRORS)


def gh_status_upsert(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the status table after two upserts, with the second run's action per row."""
    return run_in_two_increments(spark, staging_dir, status.upsert_status).actions_on(
        status.STATUS
    )


def gh_status_wide_upsert(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Like :func:`gh_status_upsert`, but with the status and plant count in the merge key."""
    job = partial(status.upsert_status, key=status.EXTENDED_STAGE_KEY)
    return run_in_two_increments(spark, staging_dir, job).actions_on(status.STATUS)


def packing_house_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the packing lots whose key is unique."""
    return run_once(spark, staging_dir, packing.load_packing).read(packing.PACKING)


def packing_house_errors(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return one error row per packing lot and failed rule."""
    return run_once(spark, staging_dir, packing.report_packing_errors).read(
        packing.PACKING_ERRORS
    )


def packing_house_upsert(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the packing table after two upserts, with the second run's action per row."""
    return run_in_two_increments(spark, staging_dir, packing.upsert_packing).actions_on(
        packing.PACKING
    )


def cogs_uom_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the unit-of-measure master and the units that are missing an ID or duplicated."""
    warehouse = run_once(spark, staging_dir, costs.load_units)
    return read_outcomes(warehouse, costs.UNITS, costs.UNIT_ERRORS)


def cogs_transaction_upsert(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the cost bookings after two upserts, with the second run's action per row."""
    return run_in_two_increments(spark, staging_dir, costs.upsert_bookings).actions_on(
        costs.BOOKINGS
    )


def cogs_transaction_errors(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the bookings with a missing ID or quantity, or a duplicate (ID, quantity) pair."""
    return run_once(spark, staging_dir, costs.report_booking_errors).read(
        costs.BOOKING_ERRORS
    )


def _read_harvest_outcomes(
    warehouse: Warehouse,
    target_spec: TableSpec = harvest.HARVEST,
    error_spec: TableSpec = harvest.HARVEST_ERRORS,
) -> DataFrame:
    errors_df = warehouse.read(error_spec).withColumnRenamed("batch_number", "batch_id")
    return union_outcomes(warehouse.read(target_spec), errors_df.drop("error_date"))
