"""Load master data: varieties, SKUs, greenhouses, batches and ideal yield."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from cropledger.functions.dates import parse_date, parse_end_date
from cropledger.functions.numbers import parse_whole_number, whole_count
from cropledger.functions.rules import all_not_null, any_null, flag, null_flag
from cropledger.functions.text import is_badly_spaced
from cropledger.loads.required import ERROR_COLUMNS, validate_required_fields
from cropledger.loads.run import Run
from cropledger.operators.cleaning import ConformResult, conform_to_schema
from cropledger.operators.duplicates import (
    KEY_COUNT_COLUMN,
    is_duplicate,
    deduplicate_by_min,
    keep_unrepeated,
    with_key_count,
)
from cropledger.operators.foreign_keys import with_key_checks
from cropledger.operators.quarantine import (
    FAILED_RULE_COLUMN,
    with_error_details,
    explode_failures,
    filter_passed,
    filter_rejected,
    route_rows,
    split,
)
from cropledger.sources.scratch import cached
from cropledger.sources.staging import SCHEMAS
from cropledger.sources.warehouse import TableReader, TableSpec

log = logging.getLogger(__name__)

VEGETABLES = TableSpec(
    "vegetable_master", f"{SCHEMAS['vegetable_master']}, loading_datetime timestamp_ntz"
)
VEGETABLE_ERRORS = TableSpec(
    "vegetable_master_errors",
    f"""{SCHEMAS['vegetable_master']}, {ERROR_COLUMNS}, vegetable_variant_na int,
    loading_datetime timestamp_ntz""",
)

SKUS = TableSpec(
    "harvest_master",
    """harvest_code string, harvest_variant_name string, harvest_name string,
    harvest_other_name string, vegetable_variety string, vegetable_category string,
    vegetable_in_house string, new_code string, loading_datetime timestamp_ntz""",
)
SKU_ERRORS = TableSpec("harvest_master_errors", SKUS.schema)

_GREENHOUSE_COLUMNS = """
    gh_code string, gh_code_lama string, gh_long_name string, phase string, phase_breakdown string,
    phase_complete string, construction_type string, area_sqm double, no_of_gables double,
    no_of_tables double, no_of_polybags bigint, tandon_name string, tandon_netsuite string,
    tank_assign string"""
GREENHOUSES = TableSpec(
    "gh_master", f"{_GREENHOUSE_COLUMNS}, loading_datetime timestamp_ntz"
)
GREENHOUSE_ERRORS = TableSpec(
    "gh_master_errors",
    f"""{_GREENHOUSE_COLUMNS}, gh_name_count bigint, gh_name_na int, flagging int,
    loading_datetime timestamp_ntz""",
)

_BATCH_COLUMNS = """
    batch_id string, gh_name string, vegetable_variety string, batch_start_date date,
    transplant_date date, batch_end_date date, original_population bigint"""
BATCHES = TableSpec("batch_master", f"{_BATCH_COLUMNS}, loading_datetime timestamp_ntz")
BATCH_ERRORS = TableSpec(
    "batch_master_errors",
    f"{_BATCH_COLUMNS}, {ERROR_COLUMNS}, loading_datetime timestamp_ntz",
)

IDEAL_YIELD = TableSpec(
    "ideal_yield", f"{SCHEMAS['ideal_yield']}, loading_datetime timestamp_ntz"
)

# Map source sheet column names to warehouse column names.
SKU_COLUMN_MAPPING = {
    "sku_code": "harvest_code",
    "sku_variant_name": "harvest_variant_name",
    "sku_name": "harvest_name",
    "sku_other_name": "harvest_other_name",
    "vegetable_variant": "vegetable_variety",
    "sku_category": "vegetable_category",
    "sku_source": "vegetable_in_house",
}
GREENHOUSE_COLUMN_MAPPING = {
    "nama_gh": "gh_long_name",
    "gh_type": "construction_type",
    "gable": "no_of_gables",
    "table_count": "no_of_tables",
    "holes_or_polybag": "no_of_polybags",
    "tandon": "tandon_name",
}


def validate_vegetables(sheet: DataFrame) -> DataFrame:
    """Validate that each variety has a name and a category. Duplicates are allowed."""
    return validate_required_fields(sheet, "vegetable_variant", ["vegetable_category"])


def load_vegetables(run: Run) -> None:
    """Overwrite the variety master and quarantine rows with missing required fields."""
    validated = validate_vegetables(run.staging.require("vegetable_master"))
    run.side_by_side(
        lambda: run.replace(VEGETABLES, filter_passed(validated)),
        lambda: run.append(VEGETABLE_ERRORS, filter_rejected(validated)),
    )


def validate_skus(sheet: DataFrame) -> DataFrame:
    """Drop SKUs with missing required fields and deduplicate by code and variant name.

    Rows with nulls in other columns pass but are also reported.
    """
    key_cols = ["harvest_code", "harvest_variant_name"]
    has_required_fields = all_not_null(
        [*key_cols, "harvest_name", "harvest_other_name", "vegetable_category"]
    )
    skus = deduplicate_by_min(
        sheet.withColumnsRenamed(SKU_COLUMN_MAPPING).filter(has_required_fields),
        key_cols,
    )
    return route_rows(skus, lit(True), {"incomplete": any_null(skus.columns)})


def load_skus(run: Run) -> None:
    """Overwrite the SKU master and report its incomplete rows."""
    validated = validate_skus(run.staging.require("harvest_master"))
    run.side_by_side(
        lambda: run.replace(SKUS, filter_passed(validated)),
        lambda: run.append(SKU_ERRORS, filter_rejected(validated)),
    )


def conform_greenhouses(sheet: DataFrame) -> ConformResult:
    """Conform any layout of the construction sheet to the master schema and fill in defaults."""
    renamed = sheet.withColumnsRenamed(GREENHOUSE_COLUMN_MAPPING)
    if "no_of_tables" in renamed.columns:
        renamed = renamed.withColumn("no_of_tables", parse_whole_number("no_of_tables"))
    conformed, missing_cols = conform_to_schema(renamed, _GREENHOUSE_COLUMNS)
    if missing_cols:
        log.warning(
            "The construction sheet lacks %s; defaults are used.",
            ", ".join(missing_cols),
        )
    return ConformResult(
        conformed.fillna({"gh_long_name": "", "area_sqm": 0, "no_of_gables": 0}),
        missing_cols,
    )


def clean_greenhouses(sheet: DataFrame) -> DataFrame:
    """Return greenhouses with a unique or null code, including codes with invalid whitespace."""
    greenhouses = conform_greenhouses(sheet).rows
    unique = keep_unrepeated(greenhouses.filter("gh_code IS NOT NULL"), ["gh_code"])
    return unique.unionByName(greenhouses.filter("gh_code IS NULL"))


def with_code_checks(greenhouses: DataFrame, copies: Column) -> DataFrame:
    """Add each greenhouse code's occurrence count (``copies``), null flag and duplicate flag."""
    return greenhouses.withColumns(
        {
            "gh_name_count": when(isnotnull("gh_code"), copies),
            "gh_name_na": null_flag("gh_code"),
            "flagging": flag(copies > 1),
        }
    )


def get_greenhouse_errors(sheet: DataFrame) -> DataFrame:
    """Return one row per greenhouse and failed code check: duplicate or invalid whitespace."""
    with_counts = with_key_count(
        conform_greenhouses(sheet).rows, ["gh_code"], nulls_equal=False
    )
    failures = {"repeated": is_duplicate(), "spacing": is_badly_spaced("gh_code")}
    return explode_failures(
        with_code_checks(with_counts, col(KEY_COUNT_COLUMN)), failures
    )


def load_greenhouses(run: Run) -> None:
    """Overwrite the greenhouse master and report duplicate codes and invalid whitespace."""
    missing_cols = run.staging.lacking_columns("gh_construction")
    sheet = run.staging.read("gh_construction").drop(*missing_cols)
    run.side_by_side(
        lambda: run.replace(GREENHOUSES, clean_greenhouses(sheet)),
        lambda: run.append(GREENHOUSE_ERRORS, get_greenhouse_errors(sheet)),
    )


def cast_batches(sheet: DataFrame) -> DataFrame:
    """The batch sheet with real dates and a whole ``original_population``."""
    return sheet.withColumns(
        {
            "batch_start_date": parse_date("batch_start_date"),
            "transplant_date": parse_date("transplant_date"),
            "batch_end_date": parse_end_date("batch_end_date"),
            "original_population": whole_count("number_population"),
        }
    )


def clean_batches(sheet: DataFrame) -> DataFrame:
    """Return typed batches that have a unique, non-null id and a valid transplant date."""
    unique = keep_unrepeated(sheet.filter(isnotnull("batch_id")), ["batch_id"])
    return cast_batches(unique).filter(isnotnull("transplant_date"))


def validate_batches(sheet: DataFrame, masters: TableReader) -> DataFrame:
    """Validate the greenhouse and variety foreign keys, reporting only each row's first failure."""
    reference_keys = {
        "gh_name": masters.read(GREENHOUSES).select("gh_code"),
        "vegetable_variety": masters.read(VEGETABLES).select("vegetable_variant"),
    }
    batches = with_key_checks(cast_batches(sheet), reference_keys)
    first_failure = coalesce(
        *[when(~col(f"{column}_known"), column) for column in reference_keys]
    )
    error_details = {
        column: (
            f"Foreign Key Check Failed: {column}",
            f"Its master lacks this {column}.",
            1,
        )
        for column in reference_keys
    }
    with_errors = with_error_details(
        batches.withColumn(FAILED_RULE_COLUMN, first_failure), error_details
    )
    return split(with_errors, isnull(FAILED_RULE_COLUMN))


def load_batches(run: Run) -> None:
    """Overwrite the batch master and its error table of foreign key violations."""
    with cached(
        validate_batches(run.staging.require("batch_master"), run.tables)
    ) as validated:
        run.side_by_side(
            lambda: run.replace(BATCHES, filter_passed(validated)),
            lambda: run.replace(BATCH_ERRORS, filter_rejected(validated)),
        )


def load_ideal_yield(run: Run) -> None:
    """Overwrite the ideal-yield curve from staging, without validation."""
    run.replace(IDEAL_YIELD, run.staging.require("ideal_yield"))
