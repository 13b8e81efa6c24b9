"""Load greenhouse staff assignments and contract farmers' tank group enrolments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nullif

from cropledger.functions.dates import parse_date
from cropledger.functions.rules import all_not_null, any_null, flag, null_flag
from cropledger.loads.run import Run
from cropledger.operators.duplicates import (
    is_duplicate,
    keep_unrepeated,
    with_key_count,
)
from cropledger.sources.staging import SCHEMAS
from cropledger.sources.warehouse import TableSpec

STAFF_ASSIGNMENTS = TableSpec(
    "tank_grouping",
    """gh_name string, farmer_name string, block_leader string, agronomist string, ho_date date,
    end_date date, loading_datetime timestamp_ntz""",
)
STAFF_ASSIGNMENT_ERRORS = TableSpec("tank_grouping_errors", SCHEMAS["pic_allocation"])

ENROLMENTS = TableSpec(
    "mitra_group",
    """id_farmer bigint, farmer_name string, assign_group string, transplant_date date,
    end_date date, loading_datetime timestamp_ntz""",
)
ENROLMENT_ERRORS = TableSpec(
    "mitra_group_errors",
    f"""{SCHEMAS['mitra_group']}, farmer_id_na int, farmer_name_na int, assign_group_na int,
    duplicate_flag int, loading_datetime timestamp_ntz""",
)

# Map allocation sheet column names to warehouse column names.
STAFF_ASSIGNMENT_COLUMN_MAPPING = {
    "pic_1": "farmer_name",
    "hand_over_date": "ho_date",
    "end_date_helper": "end_date",
}

ENROLMENT_KEY = ("id_farmer", "farmer_name", "assign_group")


def farmer_name_or_null() -> Column:
    """Return the farmer name, or null where the sheet export wrote ``nan`` for an empty cell."""
    return nullif("farmer_name", lit("nan"))


def clean_staff_assignments(sheet: DataFrame) -> DataFrame:
    """Drop assignments with a null greenhouse and rename columns to match the warehouse schema."""
    return sheet.filter(all_not_null(["gh_name"])).withColumnsRenamed(
        STAFF_ASSIGNMENT_COLUMN_MAPPING
    )


def load_staff_spells(run: Run) -> None:
    """Overwrite the staff assignment history and report rows with a null in any column."""
    run.staging.require("mitra_group")
    sheet = run.staging.require("pic_allocation")
    run.side_by_side(
        lambda: run.replace(STAFF_ASSIGNMENTS, clean_staff_assignments(sheet)),
        lambda: run.append(
            STAFF_ASSIGNMENT_ERRORS, sheet.filter(any_null(sheet.columns))
        ),
    )


def cast_enrolments(enrolments: DataFrame) -> DataFrame:
    """Parse the enrolment date columns."""
    return enrolments.withColumns(
        {name: parse_date(name) for name in ("transplant_date", "end_date")}
    )


def get_incomplete_enrolments(sheet: DataFrame) -> DataFrame:
    """Return enrolments with a null in any key column, with a null flag for each key column.

    ``duplicate_flag`` marks rows that share a farmer name and group with another incomplete row.
    """
    incomplete = sheet.filter(any_null(ENROLMENT_KEY))
    return with_key_count(incomplete, ["farmer_name", "assign_group"]).withColumns(
        {
            "farmer_id_na": null_flag("id_farmer"),
            "farmer_name_na": null_flag("farmer_name"),
            "assign_group_na": null_flag("assign_group"),
            "duplicate_flag": flag(is_duplicate()),
        }
    )


def load_enrolments(run: Run) -> None:
    """Append enrolments with a unique key, and overwrite the error table with incomplete ones."""
    sheet = run.staging.require("mitra_group")
    run.append(ENROLMENTS, cast_enrolments(keep_unrepeated(sheet, ENROLMENT_KEY)))
    run.replace(ENROLMENT_ERRORS, get_incomplete_enrolments(sheet))
