"""Transformations shared by all harvest jobs: casting, aggregating and validating weighings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from cropledger.functions.dates import parse_date
from cropledger.functions.numbers import is_positive
from cropledger.functions.rules import all_not_null, concat_failure_reasons
from cropledger.loads.masters import BATCHES, GREENHOUSES, SKUS
from cropledger.operators.duplicates import distinct_within_group
from cropledger.operators.foreign_keys import with_key_checks
from cropledger.operators.joins import flag_key_exists
from cropledger.operators.quarantine import split
from cropledger.sources.warehouse import TableReader

VARIANT_COLUMN = "harvest_variant_name"
HARVEST_KEY = ("harvest_date", "batch_id", "gh_name")

# The sheet has no row ID, so rows with the same harvest key and weight are treated as duplicates.
WEIGHING_KEY = (*HARVEST_KEY, "bruto_kg")

REQUIRED_COLUMNS = ("harvest_date", "gh_name", VARIANT_COLUMN, "bruto_kg")

# Maps inbound sheet column names to warehouse column names.
INBOUND_COLUMN_MAPPING = {"batch_number": "batch_id", "sku_name": VARIANT_COLUMN}

# Error messages keyed by column, in the order they appear in error_reason.
UNKNOWN_KEY_REASONS = {
    "gh_name": "Invalid GH code",
    VARIANT_COLUMN: "Invalid harvest variant name",
    "batch_id": "Invalid batch ID",
}
MISSING_FIELD_REASONS = {
    "bruto_kg": "Missing bruto_kg",
    "harvest_date": "Missing date",
    "batch_id": "Missing batch_id",
    "gh_name": "Missing gh_name",
    VARIANT_COLUMN: "Missing harvest_variant_name",
}


def cast_weighings(inbound_df: DataFrame) -> DataFrame:
    """Rename the inbound columns to their warehouse names and parse ``harvest_date``."""
    renamed_df = inbound_df.withColumnsRenamed(INBOUND_COLUMN_MAPPING)
    return renamed_df.withColumn("harvest_date", parse_date("harvest_date"))


def complete_weighings(inbound_df: DataFrame) -> DataFrame:
    """Return typed weighings with a non-null date, greenhouse, variant and weight."""
    return cast_weighings(inbound_df).filter(all_not_null(REQUIRED_COLUMNS))


def collapse_copies(weighings_df: DataFrame) -> DataFrame:
    """Deduplicate weighings, keeping the minimum variant and the row count as ``copies``."""
    by_key = weighings_df.groupBy(*WEIGHING_KEY)
    return by_key.agg(
        F.min(VARIANT_COLUMN).alias(VARIANT_COLUMN), count("*").alias("copies")
    )


def get_distinct_weighings(inbound_df: DataFrame) -> DataFrame:
    """Return the inbound sheet's complete weighings, deduplicated."""
    return collapse_copies(complete_weighings(inbound_df))


def usable_weighings(inbound_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return distinct weighings with a date, a greenhouse and a finite positive weight.

    Batch and variant are not validated. ``extra_keys`` must be non-null and extend the
    deduplication key.
    """
    is_reportable = all_not_null(
        ["harvest_date", "gh_name", *extra_keys]
    ) & is_positive("bruto_kg")
    weighings_df = (
        cast_weighings(inbound_df)
        .filter(is_reportable)
        .select(*WEIGHING_KEY, *extra_keys)
    )
    return distinct_within_group(weighings_df, ["gh_name", "harvest_date"])


def aggregate_by_day(weighings_df: DataFrame) -> DataFrame:
    """Sum distinct weighings per day, batch and greenhouse, excluding rows with a null batch."""
    by_day = weighings_df.filter(all_not_null(["batch_id"])).groupBy(*HARVEST_KEY)
    return by_day.agg(
        F.min(VARIANT_COLUMN).alias(VARIANT_COLUMN), F.sum("bruto_kg").alias("bruto_kg")
    )


def compute_daily_totals(inbound_df: DataFrame) -> DataFrame:
    """Compute daily totals, counting duplicate weighings once."""
    return aggregate_by_day(get_distinct_weighings(inbound_df))


def compute_strict_daily_totals(inbound_df: DataFrame) -> DataFrame:
    """Compute daily totals, excluding any weighing that has duplicates."""
    return aggregate_by_day(
        get_distinct_weighings(inbound_df).filter(col("copies") == 1)
    )


def get_master_keys(masters: TableReader) -> dict[str, DataFrame]:
    """Map each foreign key column of a weighing to its valid values in the master tables."""
    return {
        "gh_name": masters.read(GREENHOUSES).select("gh_code"),
        VARIANT_COLUMN: masters.read(SKUS).select(VARIANT_COLUMN),
        "batch_id": masters.read(BATCHES).select("batch_id"),
    }


def flag_foreign_keys(df: DataFrame, masters: TableReader) -> DataFrame:
    """Add a ``<column>_known`` flag for the greenhouse, variant and batch foreign keys."""
    for column, reference_df in get_master_keys(masters).items():
        df = flag_key_exists(df, column, reference_df, f"{column}_known")
    return df


def validate_harvest(df: DataFrame, masters: TableReader) -> DataFrame:
    """Check distinct weighings or totals for nulls and unknown keys, adding ``error_reason``."""
    return _split_with_error_reasons(flag_foreign_keys(df, masters), df.columns)


def check_each_weighing(weighings_df: DataFrame, masters: TableReader) -> DataFrame:
    """Like :func:`validate_harvest`, but for weighings that have not been deduplicated."""
    return _split_with_error_reasons(
        with_key_checks(weighings_df, get_master_keys(masters)), weighings_df.columns
    )


def _split_with_error_reasons(flagged_df: DataFrame, columns: list[str]) -> DataFrame:
    failures = {
        reason: ~col(f"{column}_known")
        for column, reason in UNKNOWN_KEY_REASONS.items()
    }
    failures |= {
        reason: isnull(column) for column, reason in MISSING_FIELD_REASONS.items()
    }
    annotated_df = flagged_df.select(
        *columns, concat_failure_reasons(failures).alias("error_reason")
    )
    return split(annotated_df, isnull("error_reason"))
