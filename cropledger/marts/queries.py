"""Queries that compute the allocation mart and its intermediate steps directly from staging."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cropledger.loads.derived import DerivedTables
from cropledger.loads.masters import BATCHES, GREENHOUSES, IDEAL_YIELD
from cropledger.loads.people import STAFF_ASSIGNMENTS
from cropledger.loads.trial import REPORT_DAY, create_trial_run
from cropledger.marts import allocation
from cropledger.marts.running_batches import (
    GREENHOUSE_BATCH_KEY,
    get_distinct_plantings,
    sum_harvest_by_batch,
    get_running_batches,
)
from cropledger.sources.scratch import materialize
from cropledger.sources.staging import Staging


def allocation_mart(
    spark: SparkSession, staging_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Build and read the running-batch mart: harvest, area, staff, ideal yields and productivity."""
    run = replace(
        create_trial_run(spark, staging_dir),
        lookups=_prepare_mart_tables(spark, staging_dir),
    )
    allocation.build_allocation_mart(run, report_day)
    return run.warehouse.read(allocation.ALLOCATION_MART)


def batch_harvest_totals(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the total harvest within each batch's growing period."""
    tables = _prepare_mart_tables(spark, staging_dir)
    return sum_harvest_by_batch(get_distinct_plantings(tables), tables)


def open_batch_rollup(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return one row per greenhouse and running batch, with its stage and harvest to date."""
    return get_running_batches(_prepare_mart_tables(spark, staging_dir))


def batch_area_share(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return each running batch's share of its greenhouse's area and gables."""
    tables = _prepare_mart_tables(spark, staging_dir)
    batches_df = materialize(
        get_running_batches(tables).select(*GREENHOUSE_BATCH_KEY, "original_population")
    )
    return allocation.with_area_share(batches_df, tables.read(GREENHOUSES))


def current_gh_staff(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the farmers, agronomists and block leaders currently assigned to each greenhouse."""
    return allocation.get_current_staff(
        _prepare_mart_tables(spark, staging_dir).read(STAFF_ASSIGNMENTS)
    )


def batch_age_targets(
    spark: SparkSession, staging_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Compare each running batch's harvest with the ideal yield for its age on ``report_day``."""
    tables = _prepare_mart_tables(spark, staging_dir)
    input_columns = ["transplant_date", "actual_population", "bruto_kg"]
    batches_df = get_running_batches(tables).select(
        *GREENHOUSE_BATCH_KEY, *input_columns
    )
    return allocation.with_age_targets(
        batches_df, tables.read(IDEAL_YIELD), report_day
    ).drop(*input_columns)


def agronomist_scorecard(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return running batch and plant counts, harvest and productivity per agronomist and crop."""
    tables = _prepare_mart_tables(spark, staging_dir)
    mart_df = allocation.build_allocation(
        materialize(get_running_batches(tables)), tables, REPORT_DAY
    )
    return allocation.build_scorecard(mart_df)


def _prepare_mart_tables(spark: SparkSession, staging_dir: str) -> DerivedTables:
    """Derive the mart's input tables from staging.

    The batch master is materialized because the stages, harvest and plantings all read it.
    """
    return DerivedTables(Staging(spark, staging_dir), stored=[BATCHES])
