"""Trial runs: run a job against an empty scratch warehouse to inspect what it would write."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cropledger.loads.derived import DerivedTables
from cropledger.loads.run import Job, Run
from cropledger.operators.cleaning import union_with_label
from cropledger.operators.quarantine import ERROR, OUTCOME_COLUMN, PASSED
from cropledger.sources.scratch import new_scratch_path
from cropledger.sources.staging import Staging, SyncWindow
from cropledger.sources.warehouse import TableSpec, Warehouse

# Trial runs use fixed timestamps so that their results are reproducible.
RUN_TIME = datetime(2025, 7, 1, 1)
REPORT_DAY = RUN_TIME.date()
EARLIER_RUN_TIME = datetime(2025, 1, 1, 1)
EARLIER_CUTOFF = datetime(2025, 1, 1)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_trial_run(spark: SparkSession, staging_dir: str) -> Run:
    """Create a run with an empty warehouse, deriving its master tables from staging."""
    staging = Staging(spark, staging_dir)
    return Run(
        "trial",
        staging,
        create_scratch_warehouse(spark),
        RUN_TIME,
        lookups=DerivedTables(staging),
    )


def run_once(spark: SparkSession, staging_dir: str, job: Job) -> Warehouse:
    """Run the job once over all staging data and return the resulting warehouse."""
    run = create_trial_run(spark, staging_dir)
    job(run)
    return run.warehouse


def run_in_two_increments(spark: SparkSession, staging_dir: str, job: Job) -> Run:
    """Run an incremental job up to the cutoff and then over the rest; return the second run."""
    run = create_trial_run(spark, staging_dir)
    job(replace(run, time=EARLIER_RUN_TIME, window=SyncWindow(until=EARLIER_CUTOFF)))
    job(replace(run, window=SyncWindow(since=EARLIER_CUTOFF)))
    return run


def union_outcomes(valid_df: DataFrame, errors_df: DataFrame) -> DataFrame:
    """Union valid and error rows with an ``outcome`` label, in the column order of ``errors_df``."""
    return union_with_label({ERROR: errors_df, PASSED: valid_df}, OUTCOME_COLUMN)


def read_outcomes(
    warehouse: Warehouse, target_spec: TableSpec, error_spec: TableSpec
) -> DataFrame:
    """Read a target table and its error table, and combine them with :func:`union_outcomes`."""
    return union_outcomes(warehouse.read(target_spec), warehouse.read(error_spec))
