"""Lenient checks and conversions for numbers entered manually in spreadsheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

_INFINITY = float("inf")
_INT64_LIMIT = 2.0**63
_PLAIN_DECIMAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def is_finite(column: str) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(column) < _INFINITY


def is_positive(column: str) -> Column:
    """Check that a value is finite and greater than zero."""
    return (col(column) > 0) & (col(column) < _INFINITY)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``. Nulls become ``lower``."""
    return least(greatest(value, lit(lower)), lit(upper))


def whole_count(column: str) -> Column:
    """Cast to bigint, truncating toward zero. Missing or out-of-range values become 0."""
    value = col(column)
    in_range = (value >= -_INT64_LIMIT) & (value < _INT64_LIMIT)
    return when(in_range, value.try_cast("bigint")).otherwise(0)


def parse_whole_number(column: str) -> Column:
    """Parse a plain decimal string, truncating toward zero. Any other input becomes 0.0."""
    text = col(column).cast("string")
    value = when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))
    return when(F.abs(value) < _INFINITY, value - value % 1).otherwise(0.0)
