"""DataFrame cleaning and validation helpers that need no shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.types import DataType, NumericType, StringType, StructType


class EmptyInputError(ValueError):
    """Raised when a required input has no rows."""


class ConformResult(NamedTuple):
    """Rows conformed to a target schema, and the missing columns that were filled with defaults."""

    rows: DataFrame
    lacking: list[str]


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise :class:`EmptyInputError` if empty. Reading stops at the first row."""
    if df.isEmpty():
        raise EmptyInputError(f"{description} has no rows.")
    return df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is based on its source files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nanvl(name, lit(None)) for name in double_cols})


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace-only strings are kept."""
    return df.replace("", None)


def conform_to_schema(df: DataFrame, schema: str) -> ConformResult:
    """Select, order and cast columns by name; values that cannot be cast become null.

    Missing columns are filled with an empty string, 0 or null, depending on their type.
    """
    fields = StructType.fromDDL(schema)
    missing_cols = [name for name in fields.names if name not in df.columns]
    filled = df.withColumns(
        {name: lit(_default_value(fields[name].dataType)) for name in missing_cols}
    )
    columns = [
        col(field.name).try_cast(field.dataType).alias(field.name) for field in fields
    ]
    return ConformResult(filled.select(*columns), missing_cols)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like :func:`union_by_name`, but prepend a ``label_col`` column with each DataFrame's name."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def _default_value(dtype: DataType) -> str | int | None:
    if isinstance(dtype, StringType):
        return ""
    return 0 if isinstance(dtype, NumericType) else None
