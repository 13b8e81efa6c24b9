"""Jobs that load from CSV files instead of staging tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cropledger.loads.harvest import HARVEST_COLUMNS
from cropledger.loads.masters import BATCHES
from cropledger.loads.run import Run
from cropledger.loads.weighings import (
    VARIANT_COLUMN,
    WEIGHING_KEY,
    check_each_weighing,
    complete_weighings,
)
from cropledger.operators.cleaning import nan_to_null
from cropledger.operators.duplicates import deduplicate_by_min
from cropledger.operators.quarantine import filter_passed, filter_rejected
from cropledger.sources.csv_files import read_csv_by_header, read_csv_by_position
from cropledger.sources.scratch import cached, passing_tables
from cropledger.sources.staging import SCHEMAS
from cropledger.sources.warehouse import TableSpec

IMPORTED_BATCHES = TableSpec("imported_batch_master", BATCHES.schema)
IMPORTED_STATUS = TableSpec("imported_gh_status", SCHEMAS["gh_status"])
IMPORTED_WEIGHINGS = TableSpec(
    "imported_weighings",
    f"{HARVEST_COLUMNS}, harvester_name string, loading_datetime timestamp_ntz",
)
IMPORTED_WEIGHING_ERRORS = TableSpec(
    "imported_weighing_errors", IMPORTED_WEIGHINGS.schema
)


@dataclass(frozen=True)
class CsvTables:
    """Reader for clean tables exported as CSV with headers, one subdirectory per table."""

    spark: SparkSession
    folder: str

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an exported table with all columns as strings."""
        return read_csv_by_header(self.spark, f"{self.folder}/{spec.name}")


def import_batches(run: Run, path: str, target: TableSpec = IMPORTED_BATCHES) -> None:
    """Append a headerless export of the clean batch master to a table.

    Columns are matched to the target by name, regardless of its column order.
    """
    df = read_csv_by_position(run.warehouse.spark, path, BATCHES.schema)
    run.warehouse.table(target).append(df, run.load_id)


def import_status_log(run: Run, path: str, target: TableSpec = IMPORTED_STATUS) -> None:
    """Append a headerless export of the status log to a table, matching columns by position."""
    df = read_csv_by_position(run.warehouse.spark, path, target.schema)
    run.warehouse.table(target).append(df, run.load_id)


def import_weighings(run: Run, path: str) -> None:
    """Validate exported weighings at row level and write them to new clean and error tables.

    ``path`` contains directories of CSV files with headers: ``daily_inbound``, and the clean
    ``gh_master``, ``harvest_master`` and ``batch_master``. Nothing is written if either target
    exists.
    """
    for spec in (IMPORTED_WEIGHINGS, IMPORTED_WEIGHING_ERRORS):
        if not run.warehouse.table(spec).is_vacant():
            raise FileExistsError(f"Table {spec.name} already exists.")

    spark = run.warehouse.spark
    raw_inbound = read_csv_by_header(spark, f"{path}/daily_inbound")
    inbound = nan_to_null(
        raw_inbound.withColumn("bruto_kg", col("bruto_kg").try_cast("double"))
    )
    weighings = complete_weighings(inbound).select(
        *WEIGHING_KEY, VARIANT_COLUMN, "harvester_name"
    )
    deduplicated = deduplicate_by_min(
        weighings, WEIGHING_KEY, by=[VARIANT_COLUMN, "harvester_name"]
    )
    # Validation scans its input several times. Materialize it to parse and shuffle only once.
    with (
        passing_tables(spark) as materialize,
        cached(
            check_each_weighing(materialize(deduplicated), CsvTables(spark, path))
        ) as validated,
    ):
        run.append(IMPORTED_WEIGHINGS, filter_passed(validated))
        run.append(IMPORTED_WEIGHING_ERRORS, filter_rejected(validated))
