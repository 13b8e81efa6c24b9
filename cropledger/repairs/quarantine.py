"""Publish a work list of open errors and replay quarantined rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cropledger.functions.rules import all_not_null
from cropledger.functions.text import fold
from cropledger.loads.harvest import HARVEST_ERRORS, get_rejected_totals
from cropledger.loads.masters import BATCH_ERRORS, GREENHOUSE_ERRORS
from cropledger.loads.run import Run
from cropledger.loads.status import STATUS_ERRORS
from cropledger.loads.weighings import VARIANT_COLUMN, validate_harvest, get_master_keys
from cropledger.operators.cleaning import union_with_label
from cropledger.operators.duplicates import keep_unrepeated
from cropledger.operators.joins import flag_key_exists, lookup_join
from cropledger.repairs.open_errors import OpenErrorReader
from cropledger.sources.scratch import cached
from cropledger.sources.warehouse import TableReader, TableSpec

WORK_LIST = TableSpec(
    "work_list",
    """job string, gh_name string, batch_id string, vegetable_variety string, harvest_date date,
    bruto_kg double, flagging int, reason string""",
)

RECOVERED_HARVEST = TableSpec(
    "recovered_harvest",
    """harvest_date date, batch_number string, gh_name string, harvest_variant_name string,
    bruto_kg double, fixed_gh_name string, fixed_variant string, fixed_batch_id string,
    recovered boolean""",
)
UNRECOVERED_HARVEST = TableSpec("unrecovered_harvest", RECOVERED_HARVEST.schema)

# Each job's error table and the column renames that map it to the work list schema.
_ERROR_TABLES = {
    "inbound_daily_errors": (
        HARVEST_ERRORS,
        {"batch_number": "batch_id", "error_reason": "reason"},
    ),
    "gh_master_load": (GREENHOUSE_ERRORS, {"gh_code": "gh_name"}),
    "batch_master_load": (BATCH_ERRORS, {"error_type": "reason"}),
    "gh_status_load": (STATUS_ERRORS, {"error_flag": "reason"}),
}


def publish_work_list(run: Run) -> None:
    """Union the open errors of the harvest, greenhouse, batch and status jobs into one table."""
    error_dfs = {
        spec: _get_open_error_reader(run).read(spec)
        for spec, _ in _ERROR_TABLES.values()
    }
    # Revalidate: a total whose master rows were fixed needs no action, even though it is not loaded yet.
    totals_df = error_dfs[HARVEST_ERRORS].withColumnRenamed("batch_number", "batch_id")
    error_dfs[HARVEST_ERRORS] = get_rejected_totals(
        validate_harvest(totals_df.drop("error_reason"), run.tables)
    )
    errors_by_job = {
        job: error_dfs[spec].withColumnsRenamed(renames)
        for job, (spec, renames) in _ERROR_TABLES.items()
    }
    run.warehouse.publish(WORK_LIST, union_with_label(errors_by_job, "job"))


def repair_spelling(
    df: DataFrame, column: str, reference_df: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the reference value that matches ``column``.

    Exact matches are kept. Other values are matched ignoring case and whitespace, and the result
    is null if there is no unique match.
    """
    lookup_df = (
        reference_df.toDF("_meant").distinct().withColumn("_folded", fold("_meant"))
    )
    flagged_df = flag_key_exists(df, column, reference_df, "_known").withColumn(
        "_folded", fold(column)
    )
    joined_df = lookup_join(
        flagged_df, keep_unrepeated(lookup_df, ["_folded"]), ["_folded"]
    )
    repaired_value = when(col("_known"), col(column)).otherwise(col("_meant"))
    return joined_df.select(*df.columns, repaired_value.alias(output_column))


def repair_totals(errors_df: DataFrame, masters: TableReader) -> DataFrame:
    """Repair the three keys of each quarantined total, and flag it as ``recovered`` if all resolve."""
    master_keys = get_master_keys(masters)
    repairs = {
        "fixed_gh_name": ("gh_name", master_keys["gh_name"]),
        "fixed_variant": (VARIANT_COLUMN, master_keys[VARIANT_COLUMN]),
        "fixed_batch_id": ("batch_number", master_keys["batch_id"]),
    }
    for output_column, (column, reference_df) in repairs.items():
        errors_df = repair_spelling(errors_df, column, reference_df, output_column)
    return errors_df.withColumn("recovered", all_not_null(repairs))


def replay_quarantine(run: Run) -> None:
    """Repair the totals still in quarantine, and publish recovered and unrecovered rows separately."""
    with cached(
        repair_totals(_get_open_error_reader(run).read(HARVEST_ERRORS), run.tables)
    ) as repaired_df:
        run.warehouse.publish(RECOVERED_HARVEST, repaired_df.filter("recovered"))
        run.warehouse.publish(UNRECOVERED_HARVEST, repaired_df.filter("NOT recovered"))


def _get_open_error_reader(run: Run) -> TableReader:
    """Return a reader of open errors. Only a warehouse keeps history; errors from other sources are all open."""
    return run.lookups or OpenErrorReader(run.warehouse)
