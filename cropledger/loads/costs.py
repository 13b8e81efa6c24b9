"""Load cost of goods data: materials, units of measure and material usage bookings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from cropledger.functions.rules import all_not_null, any_null, flag, null_flag
from cropledger.loads.required import (
    ERROR_COLUMNS,
    MISSING_FIELDS_FAILURE,
    validate_required_fields,
)
from cropledger.loads.run import Run
from cropledger.operators.cleaning import blank_to_null, require_non_empty
from cropledger.operators.duplicates import is_duplicate, keep_greatest, with_key_count
from cropledger.operators.quarantine import (
    with_error_details,
    filter_passed,
    filter_rejected,
    route_rows,
)
from cropledger.sources.scratch import cached
from cropledger.sources.staging import SCHEMAS
from cropledger.sources.warehouse import TableSpec

MATERIALS = TableSpec(
    "cogs_material", f"{SCHEMAS['cogs_material']}, loading_datetime timestamp_ntz"
)
MATERIAL_ERRORS = TableSpec(
    "cogs_material_errors",
    f"""{SCHEMAS['cogs_material']}, {ERROR_COLUMNS}, material_id_na int,
    loading_datetime timestamp_ntz""",
)

UNITS = TableSpec("cogs_uom", f"{SCHEMAS['cogs_uom']}, loading_datetime timestamp_ntz")
UNIT_ERRORS = TableSpec(
    "cogs_uom_errors",
    f"{SCHEMAS['cogs_uom']}, {ERROR_COLUMNS}, unit_id_na int, loading_datetime timestamp_ntz",
)

_BOOKING_COLUMNS = """
    usage_id string, item_name string, category_1 string, category_level_2 string,
    usage_location string, usage_date date, usage_month int, quantity_used double, units string,
    site string, leafy_or_hardy string, unit_price double, usage_value double, currency string,
    kurs double, final_usage double, store_location string"""
BOOKINGS = TableSpec(
    "cogs_transaction",
    f"{_BOOKING_COLUMNS}, loading_datetime timestamp_ntz",
    dated_by="usage_date",
)
BOOKING_ERRORS = TableSpec(
    "cogs_transaction_errors",
    f"""{_BOOKING_COLUMNS}, usage_id_null_flag int, quantity_used_null_flag int,
    duplicate_flag int, loading_datetime timestamp_ntz""",
)

# The error_type, error_description and flagging values for a duplicate unit.
DUPLICATE_UNIT_ERROR = (
    "Duplicate Column",
    "Duplicate records based on the specified columns.",
    2,
)

BOOKING_REQUIRED_COLUMNS = ("usage_id", "quantity_used")


def load_materials(run: Run, sheet: DataFrame | None = None) -> None:
    """Overwrite the material master and quarantine rows with a missing id, name or unit.

    Pass ``sheet`` to load from a source other than the staged material sheet.
    """
    if sheet is None:
        sheet = run.staging.require("cogs_material")
    with cached(
        validate_required_fields(sheet, "material_id", ["material_name", "unit"])
    ) as validated:
        require_non_empty(validated, "The material sheet")
        run.side_by_side(
            lambda: run.replace(MATERIALS, filter_passed(validated)),
            lambda: run.append(MATERIAL_ERRORS, filter_rejected(validated)),
        )


def check_units(sheet: DataFrame) -> DataFrame:
    """Reject units with a null id. Exact duplicates without nulls pass but are also reported."""
    is_id_null = isnull("unit_id")
    with_counts = with_key_count(sheet, sheet.columns, nulls_equal=False)
    routed = route_rows(
        with_counts, ~is_id_null, {"missing": is_id_null, "repeated": is_duplicate()}
    )
    with_errors = with_error_details(
        routed, {"missing": MISSING_FIELDS_FAILURE, "repeated": DUPLICATE_UNIT_ERROR}
    )
    return with_errors.withColumn("unit_id_na", when(is_id_null, 1))


def load_units(run: Run) -> None:
    """Overwrite the unit-of-measure master and report null ids and duplicate rows."""
    validated = check_units(run.staging.require("cogs_uom"))
    run.side_by_side(
        lambda: run.replace(UNITS, filter_passed(validated)),
        lambda: run.append(UNIT_ERRORS, filter_rejected(validated)),
    )


def get_latest_bookings(raw_bookings: DataFrame) -> DataFrame:
    """Return the last synced version of each complete booking, with blank strings set to null."""
    complete = blank_to_null(raw_bookings).filter(
        all_not_null(BOOKING_REQUIRED_COLUMNS)
    )
    return keep_greatest(complete, ["usage_id"], by=["synced_at"]).drop("synced_at")


def find_booking_errors(raw_bookings: DataFrame) -> DataFrame:
    """Return bookings with a null id or quantity, or duplicated on both, with a flag per rule."""
    with_counts = with_key_count(
        blank_to_null(raw_bookings), BOOKING_REQUIRED_COLUMNS, nulls_equal=False
    )
    null_flags = {
        f"{name}_null_flag": null_flag(name) for name in BOOKING_REQUIRED_COLUMNS
    }
    invalid = with_counts.filter(any_null(BOOKING_REQUIRED_COLUMNS) | is_duplicate())
    return invalid.withColumns({**null_flags, "duplicate_flag": flag(is_duplicate())})


def report_booking_errors(run: Run) -> None:
    """Append the run's incomplete and duplicate bookings to the error table."""
    with run.delivery("cogs_transaction") as raw_bookings:
        run.append(BOOKING_ERRORS, find_booking_errors(raw_bookings))


def upsert_bookings(run: Run) -> None:
    """Upsert the run's bookings by usage id, and quarantine incomplete and duplicate rows."""
    with run.delivery("cogs_transaction") as raw_bookings, cached(
        get_latest_bookings(raw_bookings)
    ) as bookings:
        update_cols = bookings.drop("usage_id").columns
        run.side_by_side(
            lambda: run.upsert(BOOKINGS, bookings, ["usage_id"], update=update_cols),
            lambda: run.append(BOOKING_ERRORS, find_booking_errors(raw_bookings)),
        )
