"""The required-fields rule that several small masters share."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cropledger.functions.rules import any_null, null_flag
from cropledger.operators.quarantine import with_error_details, route_rows

ERROR_COLUMNS = "error_type string, error_description string, flagging int"

# The error_type, error_description and flagging values for a row missing a required field.
MISSING_FIELDS_FAILURE = (
    "Missing Required Fields",
    "One or more required fields are missing.",
    1,
)


def validate_required_fields(
    df: DataFrame, key: str, required_columns: Sequence[str]
) -> DataFrame:
    """Reject rows with a null key or required column; ``<key>_na`` flags a null key."""
    is_incomplete = any_null([key, *required_columns])
    routed_df = route_rows(df, ~is_incomplete, {"missing": is_incomplete})
    annotated_df = with_error_details(routed_df, {"missing": MISSING_FIELDS_FAILURE})
    return annotated_df.withColumn(f"{key}_na", null_flag(key))
