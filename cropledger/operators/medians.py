"""Exact medians for groups that may be too large for a single task.

Spark's ``median`` holds all distinct values of a group in memory, so groups are counted first and
only the small ones use a window. Clamping values to a bracket around the median does not change
it, so each large group is clamped to a narrow bracket found with a quantile sketch. The number of
values held in memory then drops to about the square root of the group size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, median, percentile_approx

from cropledger.operators.joins import lookup_join
from cropledger.sources.scratch import materialize

MAX_SMALL_GROUP_SIZE = 100_000


def with_median_and_deviation(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    size_threshold: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Add the group's ``size``, ``median`` and median absolute ``deviation`` (MAD).

    The keys and the value must not be null. ``df`` is scanned several times, so materialize it first.
    """
    measures = {
        "median": col(value_col),
        "deviation": F.abs(col(value_col) - col("median")),
    }
    group_sizes = df.groupBy(*keys).agg(count("*").alias("size"))
    large_groups = materialize(group_sizes.filter(col("size") > size_threshold))

    window = Window.partitionBy(*keys)
    small_group_rows = lookup_join(df, large_groups, keys, "anti").withColumn(
        "size", count("*").over(window)
    )
    for name, measure in measures.items():
        small_group_rows = small_group_rows.withColumn(
            name, median(measure).over(window)
        )

    max_size = large_groups.agg(F.max("size")).first()[0]
    if max_size is None:
        return small_group_rows
    for name, measure in measures.items():
        large_groups = _with_bracketed_median(
            large_groups, df, keys, name, measure, max_size
        )
    return small_group_rows.unionByName(lookup_join(df, large_groups, keys, "inner"))


def _with_bracketed_median(
    groups: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    value: Column,
    max_size: int,
) -> DataFrame:
    def aggregate(group_stats: DataFrame, agg_expr: Column) -> DataFrame:
        group_rows = lookup_join(df, group_stats, keys, "inner")
        return materialize(group_rows.groupBy(*groups.columns).agg(agg_expr))

    accuracy = max(math.isqrt(max_size), 10)
    # The sketch's relative rank error is at most 1 / accuracy, so this margin is safe.
    margin = 3 / accuracy
    bounds = percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
    brackets = aggregate(groups, bounds.alias("_ends"))
    clamped = least(greatest(value, col("_ends")[0]), col("_ends")[1])
    return aggregate(brackets, median(clamped).alias(output_col))
