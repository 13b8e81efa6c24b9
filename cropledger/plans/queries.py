"""Pre-flight check and trial runs of the nightly refresh against a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cropledger.audits.profiles import count_table_rows
from cropledger.loads.trial import RUN_TIME, create_scratch_warehouse
from cropledger.plans.drill import simulate_crash_and_resume
from cropledger.plans.nightly import STEPS, refresh
from cropledger.sources.staging import Staging


def staging_row_counts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count the rows in each staging table required by the nightly refresh."""
    return count_table_rows(
        Staging(spark, staging_dir), [step.source for step in STEPS]
    )


def nightly_refresh(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Refresh an empty warehouse and return each step's source, loaded and rejected row counts."""
    return refresh(
        Staging(spark, staging_dir), create_scratch_warehouse(spark), RUN_TIME
    ).drop("skipped")


def nightly_refresh_resume(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Resume a refresh after a simulated crash and report the skipped steps and final row counts."""
    report_df = simulate_crash_and_resume(
        Staging(spark, staging_dir), create_scratch_warehouse(spark), RUN_TIME
    )
    return report_df.drop("source_rows")
