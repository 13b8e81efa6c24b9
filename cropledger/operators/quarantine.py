"""Route validated rows to the clean table, the error table, or both.

Validation returns one DataFrame with an ``outcome`` column, so both outputs share one computation.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, when

OUTCOME_COLUMN = "outcome"
FAILED_RULE_COLUMN = "failed_rule"
PASSED = "passed"
ERROR = "error"


def split(df: DataFrame, pass_condition: Column) -> DataFrame:
    """Label each row as passed or error. A null condition counts as an error."""
    return df.withColumn(OUTCOME_COLUMN, when(pass_condition, PASSED).otherwise(ERROR))


def route_rows(
    df: DataFrame, pass_condition: Column, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once if it passes, plus once per violated rule, named in ``failed_rule``.

    A row can therefore be both loaded and reported, reported several times, or dropped.
    """
    rule = col(FAILED_RULE_COLUMN)
    exploded_df = explode_failures(df, {PASSED: pass_condition, **failure_conditions})
    return split(exploded_df, rule == PASSED).withColumn(
        FAILED_RULE_COLUMN, when(rule != PASSED, rule)
    )


def explode_failures(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per violated rule, named in ``failed_rule``, in a single scan."""
    failed_rules = array(
        *[when(condition, name) for name, condition in failure_conditions.items()]
    )
    return df.withColumn(FAILED_RULE_COLUMN, explode(failed_rules)).filter(
        isnotnull(FAILED_RULE_COLUMN)
    )


def with_error_details(
    df: DataFrame, details_by_rule: Mapping[str, tuple[str, str, int]]
) -> DataFrame:
    """Add the ``error_type``, ``error_description`` and ``flagging`` of each ``failed_rule``."""
    columns = {}
    for index, column in enumerate(["error_type", "error_description", "flagging"]):
        cases = [
            when(col(FAILED_RULE_COLUMN) == rule, details[index])
            for rule, details in details_by_rule.items()
        ]
        columns[column] = coalesce(*cases)
    return df.withColumns(columns)


def filter_passed(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, for the clean table."""
    return validated_df.filter(col(OUTCOME_COLUMN) == PASSED).drop(OUTCOME_COLUMN)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, for the error table."""
    return validated_df.filter(col(OUTCOME_COLUMN) == ERROR).drop(OUTCOME_COLUMN)
