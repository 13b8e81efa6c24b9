"""Whitespace and referential integrity checks for manually entered join keys."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cropledger.functions.text import is_badly_spaced, whitespace_checks
from cropledger.operators.cleaning import union_with_label
from cropledger.operators.merge import anti_join
from cropledger.sources.staging import Staging

# Manually entered key columns in each staging table.
KEY_COLUMNS = {
    "daily_inbound": ("batch_number", "gh_name", "sku_name"),
    "packing_house": ("gh_actual", "harvest_name_final"),
    "gh_status": ("batch_id", "gh_name"),
    "batch_master": ("batch_id", "gh_name"),
    "gh_construction": ("gh_code",),
}

# Foreign keys of each staging table, mapped to the (table, column) they reference.
FOREIGN_KEYS = {
    "daily_inbound": {
        "batch_number": ("batch_master", "batch_id"),
        "gh_name": ("gh_construction", "gh_code"),
        "sku_name": ("harvest_master", "sku_variant_name"),
    },
    "packing_house": {
        "gh_actual": ("gh_construction", "gh_code"),
        "harvest_name_final": ("harvest_master", "sku_name"),
    },
    "gh_status": {"batch_id": ("batch_master", "batch_id")},
    "batch_master": {
        "gh_name": ("gh_construction", "gh_code"),
        "vegetable_variety": ("vegetable_master", "vegetable_variant"),
    },
}

_KEY_VALUE_COLUMNS = ("table_name", "column_name", "key_value")


def find_key_whitespace_errors(staging: Staging) -> DataFrame:
    """Return key values with leading, trailing or repeated spaces, with their row counts."""
    invalid_df = _unpivot_key_columns(staging, KEY_COLUMNS).filter(
        is_badly_spaced("key_value")
    )
    error_flags = [
        condition.alias(name)
        for name, condition in whitespace_checks("key_value").items()
    ]
    return _count_key_values(invalid_df).select(
        *_KEY_VALUE_COLUMNS, *error_flags, "row_count"
    )


def find_orphan_keys(staging: Staging) -> DataFrame:
    """Return foreign key values (including null) missing from their raw master, with row counts.

    Rows are aggregated first, so only distinct values are joined to the master tables.
    """

    def read_referenced_keys(references: Mapping[str, tuple[str, str]]) -> DataFrame:
        keys_by_column = {
            column: staging.read(master).select(col(key).alias("key_value"))
            for column, (master, key) in references.items()
        }
        return union_with_label(keys_by_column, "column_name")

    valid_keys_by_table = {
        table: read_referenced_keys(references)
        for table, references in FOREIGN_KEYS.items()
    }
    key_counts_df = _count_key_values(_unpivot_key_columns(staging, FOREIGN_KEYS))
    return anti_join(
        key_counts_df,
        union_with_label(valid_keys_by_table, "table_name"),
        _KEY_VALUE_COLUMNS,
    )


def _unpivot_key_columns(
    staging: Staging, columns_by_table: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Unpivot the given columns to one row per cell, scanning each table once."""
    unpivoted_by_table = {
        table: staging.read(table).unpivot(
            [], list(columns), "column_name", "key_value"
        )
        for table, columns in columns_by_table.items()
    }
    return union_with_label(unpivoted_by_table, "table_name")


def _count_key_values(keys_df: DataFrame) -> DataFrame:
    return keys_df.groupBy(*_KEY_VALUE_COLUMNS).agg(count("*").alias("row_count"))
