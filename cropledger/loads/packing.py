"""Load packing house lots, which are sorted into sellable produce, stalks and rotten fruit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, isnull, when

from cropledger.functions.rules import any_null, flag, null_flag
from cropledger.loads.masters import GREENHOUSES, SKUS
from cropledger.loads.required import ERROR_COLUMNS
from cropledger.loads.run import Run
from cropledger.operators.duplicates import is_duplicate, keep_unrepeated
from cropledger.operators.foreign_keys import with_key_checks
from cropledger.operators.joins import lookup_join
from cropledger.operators.quarantine import with_error_details, explode_failures
from cropledger.sources.scratch import cached
from cropledger.sources.warehouse import TableReader, TableSpec

_LOT_COLUMNS = """
    tanggal_proses date, tanggal_panen date, gh_actual string, harvest_variant_name string,
    harvest_name_final string, bruto_kg double, netto_kg double, waste_tangkai double,
    waste_buah_busuk double"""
PACKING = TableSpec(
    "packing_house",
    f"{_LOT_COLUMNS}, loading_datetime timestamp_ntz",
    dated_by="tanggal_proses",
)
PACKING_ERRORS = TableSpec(
    "packing_house_errors",
    f"""{_LOT_COLUMNS}, {ERROR_COLUMNS}, tanggal_panen_na string, harvest_name_final_na string,
    bruto_kg_na double, netto_kg_na double, waste_tangkai_na double, waste_buah_busuk_na double,
    duplicate_flag int, harvest_name_count bigint, loading_datetime timestamp_ntz""",
)

REQUIRED_COLUMNS = ("tanggal_proses", "tanggal_panen", "gh_actual", "bruto_kg")
SORTING_RESULT_COLUMNS = ("netto_kg", "waste_tangkai", "waste_buah_busuk")

# LOT_KEY stays the same when a lot is re-sorted; SORTING_KEY identifies each sorting result.
LOT_KEY = (*REQUIRED_COLUMNS, "harvest_name_final")
SORTING_KEY = (*REQUIRED_COLUMNS, "netto_kg")

# The error_type, error_description and flagging values for every row in the error table.
LOT_FAILURE = (
    "PK_CHECK_FAILURE",
    "Duplicate primary key or missing required field(s).",
    1,
)


def get_lot_violations(lots: DataFrame, masters: TableReader) -> DataFrame:
    """Return one row per lot and violated rule, with the rule name in ``failed_rule``."""
    reference_keys = {
        "harvest_name_final": masters.read(SKUS).select("harvest_name"),
        "gh_actual": masters.read(GREENHOUSES).select("gh_code"),
    }
    flagged = with_key_checks(lots, reference_keys, SORTING_KEY)
    failures = {
        "missing": any_null(REQUIRED_COLUMNS),
        "repeated": is_duplicate(),
        "unknown_product": ~col("harvest_name_final_known"),
        "unknown_greenhouse": ~col("gh_actual_known"),
    }
    error_details = dict.fromkeys(failures, LOT_FAILURE)
    return with_error_details(explode_failures(flagged, failures), error_details)


def get_lot_errors(lots: DataFrame, masters: TableReader) -> DataFrame:
    """Add null flags, a duplicate flag and a daily lot count to :func:`get_lot_violations`.

    The count is per processing date and only includes lots that have a harvest date.
    """
    lot_count = count("tanggal_panen").alias("harvest_name_count")
    # Safe to broadcast: one row per day, regardless of the number of lots.
    daily_counts = broadcast(lots.groupBy("tanggal_proses").agg(lot_count))
    null_flags = {
        f"{name}_na": null_flag(name) for name in ("bruto_kg", *SORTING_RESULT_COLUMNS)
    }
    for name in ("tanggal_panen", "harvest_name_final"):
        null_flags[f"{name}_na"] = when(isnull(name), "True").otherwise("False")
    errors = lookup_join(
        get_lot_violations(lots, masters), daily_counts, ["tanggal_proses"]
    )
    return errors.withColumns({**null_flags, "duplicate_flag": flag(is_duplicate())})


def load_packing(run: Run) -> None:
    """Overwrite the packing table with all non-duplicate lots, even those with other errors."""
    run.replace(
        PACKING, keep_unrepeated(run.staging.require("packing_house"), SORTING_KEY)
    )


def report_packing_errors(run: Run) -> None:
    """Overwrite the packing error table with one row per lot and failed rule."""
    run.replace(
        PACKING_ERRORS, get_lot_errors(run.staging.require("packing_house"), run.tables)
    )


def upsert_packing(run: Run) -> None:
    """Upsert the run's lots, updating re-sorted lots with their latest net weight and waste."""
    with run.delivery("packing_house") as lots, cached(
        keep_unrepeated(lots, SORTING_KEY)
    ) as unique_lots:
        errors = get_lot_errors(lots, run.tables)
        order_cols = ["synced_at", "netto_kg"]
        run.side_by_side(
            lambda: run.upsert(
                PACKING, unique_lots, LOT_KEY, SORTING_RESULT_COLUMNS, prefer=order_cols
            ),
            lambda: run.replace(PACKING_ERRORS, errors),
        )
