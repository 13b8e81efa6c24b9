"""Helpers for building validation rules: null checks, 0/1 flags and failure reasons."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, isnotnull, isnull, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(isnull(column) for column in columns)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return all_of(isnotnull(column) for column in columns)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def null_flag(column: str) -> Column:
    """Return 1 where the column is null and 0 otherwise."""
    return flag(isnull(column))


def concat_failure_reasons(failures: Mapping[str, Column]) -> Column:
    """Concatenate failure reasons in order, each followed by ``"; "``; null if none apply."""
    reasons = [when(condition, f"{reason}; ") for reason, condition in failures.items()]
    return when(any_of(failures.values()), concat_ws("", *reasons))
