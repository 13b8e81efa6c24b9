"""Helpers for building small DataFrames from inline test data."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cropledger.operators.cleaning import nan_to_null
from cropledger.sources.staging import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string such as ``"day date, kg double"`` to an Arrow schema."""
    fields = [field.split() for field in schema.split(",")]
    return pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema), schema)


def make_staging_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with a staging table's schema; omitted columns and NaNs become null."""
    arrow_table = pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[table_name]))
    return nan_to_null(spark.createDataFrame(arrow_table, SCHEMAS[table_name]))
