"""Range joins between days and the periods that contain them, with inclusive bounds.

Dates are split into blocks, which are assigned round-robin to a fixed number of bins, and the bin
is added to the join key. This spreads a hot key over several tasks and compares each day only with
periods that overlap its bin. Even a period that runs until 2099 is replicated just once per bin.

Pre-aggregate the days to a few rows per key and day, so a period's length bounds its join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    floor,
    least,
    pmod,
    sequence,
    unix_date,
    when,
)

from cropledger.operators.joins import lookup_join

BLOCK_DAYS = 64
NUM_BINS = 16


def join_periods(
    days: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    day: str,
    bounds: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join each day to the same-key periods that contain it. A ``left`` join keeps all days."""
    # Force a sort-merge join: Spark estimates the periods' size from their files, ignoring the
    # replication per bin, and would broadcast far too many rows.
    days = _bin_days(days, day)
    periods = _bin_periods(periods, bounds).hint("merge")
    return lookup_join(
        days, periods, [*keys, "_bin"], how, where=_within(day, bounds)
    ).drop("_bin")


def sum_by_period(
    days: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    day: str,
    bounds: tuple[str, str],
    value_col: str,
) -> DataFrame:
    """Sum ``value_col`` over the days of each distinct period; null if no days match."""
    binned_periods = _bin_periods(periods, bounds)
    days = _bin_days(days, day)
    joined = lookup_join(
        binned_periods, days, [*keys, "_bin"], where=_within(day, bounds)
    )
    return joined.groupBy(*periods.columns).agg(F.sum(value_col).alias(value_col))


def _bin_days(days: DataFrame, day: str) -> DataFrame:
    return days.withColumn("_bin", pmod(_block_index(day), NUM_BINS))


def _bin_periods(periods: DataFrame, bounds: tuple[str, str]) -> DataFrame:
    first, last = map(_block_index, bounds)
    blocks = when(first <= last, sequence(first, least(last, first + NUM_BINS - 1)))
    exploded = periods.withColumn("_bin", explode_outer(blocks))
    return exploded.withColumn("_bin", pmod("_bin", NUM_BINS))


def _block_index(day: str) -> Column:
    return floor(unix_date(day) / BLOCK_DAYS)


def _within(day: str, bounds: tuple[str, str]) -> Column:
    return col(day).between(*map(col, bounds))
