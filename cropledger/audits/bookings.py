"""Cross-field consistency checks for material bookings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month

from cropledger.functions.rules import any_of

# Allowed rounding error: an absolute tolerance plus a fraction of the expected amount.
ABSOLUTE_TOLERANCE = 0.01
RELATIVE_TOLERANCE = 0.001

_EVIDENCE_COLUMNS = (
    "usage_id",
    "synced_at",
    "usage_date",
    "usage_month",
    "quantity_used",
    "unit_price",
    "usage_value",
    "kurs",
    "final_usage",
)


def find_inconsistent_bookings(bookings_df: DataFrame) -> DataFrame:
    """Return rows whose value, currency conversion or month conflicts with their other fields.

    A check is skipped if any of its inputs is null.
    """
    checks = {
        "bad_value": _exceeds_tolerance(
            "usage_value", col("quantity_used") * col("unit_price")
        ),
        "bad_conversion": _exceeds_tolerance(
            "final_usage", col("usage_value") * col("kurs")
        ),
        "bad_month": col("usage_month") != month("usage_date"),
    }
    error_flags = [
        coalesce(condition, lit(False)).alias(name)
        for name, condition in checks.items()
    ]
    return bookings_df.filter(any_of(checks.values())).select(
        *_EVIDENCE_COLUMNS, *error_flags
    )


def _exceeds_tolerance(actual_column: str, expected: Column) -> Column:
    tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)
    return F.abs(col(actual_column) - expected) > tolerance
