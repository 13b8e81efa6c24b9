"""The staging layer: raw exports of the farm's spreadsheets, read with declared schemas."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cropledger.functions.dates import timestamp_ntz_literal
from cropledger.operators.cleaning import (
    conform_to_schema,
    nan_to_null,
    require_non_empty,
)
from cropledger.sources.csv_files import read_csv_by_header, stream_csv_by_header

SCHEMAS = {
    "daily_inbound": """
        harvest_date string, batch_number string, gh_name string, sku_name string,
        harvester_name string, bruto_kg double, synced_at timestamp_ntz""",
    "packing_house": """
        tanggal_proses date, tanggal_panen date, gh_actual string, harvest_variant_name string,
        harvest_name_final string, bruto_kg double, netto_kg double, waste_tangkai double,
        waste_buah_busuk double, synced_at timestamp_ntz""",
    "cogs_transaction": """
        usage_id string, item_name string, category_1 string, category_level_2 string,
        usage_location string, usage_date date, usage_month int, quantity_used double,
        units string, site string, leafy_or_hardy string, unit_price double, usage_value double,
        currency string, kurs double, final_usage double, store_location string,
        synced_at timestamp_ntz""",
    "gh_status": """
        batch_id string, gh_name string, status string, start_date string, end_date string,
        vegetable_variety string, leader string, pic string, pic_2 string, actual_harvest double,
        reason_to_exterminate string, remarks string, actual_population double,
        synced_at timestamp_ntz""",
    "batch_master": """
        batch_id string, gh_name string, vegetable_variety string, batch_start_date string,
        transplant_date string, batch_end_date string, number_population double""",
    "gh_construction": """
        phase string, phase_breakdown string, site string, nama_gh string, gh_type string,
        area_sqm double, gable double, table_count string, holes_or_polybag bigint,
        tandon string, tandon_netsuite string, gh_code string, gh_code_lama string,
        phase_complete string, tank_assign string""",
    "pic_allocation": """
        gh_name string, pic_1 string, block_leader string, agronomist string,
        hand_over_date date, end_date_helper date""",
    "mitra_group": """
        id_farmer bigint, farmer_name string, assign_group string, transplant_date string,
        end_date string""",
    "harvest_master": """
        sku_code string, sku_variant_name string, sku_name string, sku_other_name string,
        vegetable_variant string, sku_category string, sku_source string, new_code string""",
    "vegetable_master": """
        vegetable_variant string, vegetable_subcategory string, vegetable_category string,
        days_to_panen int""",
    "cogs_uom": """
        unit_id string, unit_name_yes string, unit_name_plural_yes string, unit_name_conv string,
        unit_name_plural_conv string, based_conv string, rate_conv double""",
    "ideal_yield": "days_from_transplant int, gh_yield double, cumulative_yield double",
    "cogs_material": """
        material_id string, category_1 string, category_2 string, material_name string,
        unit string, cek string""",
}

# Tables that are synced daily. The material table is staged on demand, only before it is loaded.
SYNCED_TABLES = tuple(table for table in SCHEMAS if table != "cogs_material")


class MissingColumnsError(ValueError):
    """Raised when a staging table is missing columns from its declared schema."""


class Source(NamedTuple):
    """A staging table's location: a file, a directory, or a glob such as ``/staging/inbound_20*``.

    Any format that Spark can read is supported. CSV files must have a header.
    """

    path: str
    file_format: str = "parquet"


@dataclass(frozen=True)
class Staging:
    """Reads each table from a ``<table>.parquet`` file or directory, unless set in ``sources``.

    The spreadsheets use NaN for missing numbers, so every reader converts NaN to null.
    """

    spark: SparkSession
    folder: str
    sources: Mapping[str, Source] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_tables := sorted(self.sources.keys() - SCHEMAS.keys()):
            raise ValueError(
                f"There is no staging table called {', '.join(unknown_tables)}."
            )

    def source(self, table: str) -> Source:
        """Return the table's path and file format."""
        return self.sources.get(table) or Source(f"{self.folder}/{table}.parquet")

    def path(self, table: str) -> str:
        """Return the table's path."""
        return self.source(table).path

    def read(self, table: str) -> DataFrame:
        """Read a table. CSV values that cannot be cast to their column type become null."""
        path, file_format = self.source(table)
        if file_format == "csv":
            return _cast_to_staging_schema(read_csv_by_header(self.spark, path), table)
        return nan_to_null(self.spark.read.load(path, file_format, SCHEMAS[table]))

    def require(self, table: str) -> DataFrame:
        """Read a table, raising if it is empty or missing columns, which means a failed export."""
        if missing_cols := self.lacking_columns(table):
            raise MissingColumnsError(
                f"Staging table {table} lacks {', '.join(missing_cols)}."
            )
        return require_non_empty(self.read(table), f"Staging table {table}")

    def lacking_columns(self, table: str) -> list[str]:
        """Return the declared columns that are missing from the source and so are read as null."""
        actual_cols = self._as_stored(table).columns
        return [
            name
            for name in StructType.fromDDL(SCHEMAS[table]).names
            if name not in actual_cols
        ]

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        path, file_format = self.source(table)
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        pattern = re.sub(r"([^/]+)/*$", r"{\1}", path, count=1)
        reader = self.spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if file_format == "csv":
            csv_schema = self._as_stored(table).schema
            return _cast_to_staging_schema(
                stream_csv_by_header(reader, pattern, csv_schema), table
            )
        return nan_to_null(reader.load(pattern, file_format, SCHEMAS[table]))

    def _as_stored(self, table: str) -> DataFrame:
        path, file_format = self.source(table)
        if file_format == "csv":
            return read_csv_by_header(self.spark, path)
        return self.spark.read.load(path, file_format)


@dataclass(frozen=True)
class SyncWindow:
    """A ``synced_at`` range from ``since`` (inclusive) to ``until`` (exclusive)."""

    since: datetime | None = None
    until: datetime | None = None

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows synced within the window.

        Spark does not prune row groups on ``timestamp_ntz``, so this filter alone is a full scan.
        """
        if self.since is not None:
            df = df.filter(col("synced_at") >= timestamp_ntz_literal(self.since))
        if self.until is not None:
            df = df.filter(col("synced_at") < timestamp_ntz_literal(self.until))
        return df


def _cast_to_staging_schema(raw_df: DataFrame, table: str) -> DataFrame:
    declared_cols = StructType.fromDDL(SCHEMAS[table]).names
    missing_cols = {
        name: lit(None) for name in declared_cols if name not in raw_df.columns
    }
    return nan_to_null(
        conform_to_schema(raw_df.withColumns(missing_cols), SCHEMAS[table]).rows
    )
