"""Duplicate key detection and deduplication.

These operators use aggregations rather than windows: duplicates are combined map-side, so even a
key with a third of all rows shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, isnull, struct

from cropledger.functions.rules import all_not_null
from cropledger.operators.cleaning import estimate_size_bytes
from cropledger.operators.joins import join_group_summary, split_by_hot_keys

KEY_COUNT_COLUMN = "key_count"

# Target input size per task. It is small as rows take many times their stored size in a hash table.
TASK_BYTES = 2**21


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], nulls_equal: bool = True
) -> DataFrame:
    """Return the keys that occur more than once, with their ``key_count``.

    If ``nulls_equal`` is false, keys containing a null never count as duplicates.
    """
    if not nulls_equal:
        rows = rows.filter(all_not_null(keys))
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias(KEY_COUNT_COLUMN))
        .filter(is_duplicate())
    )


def with_key_count(
    rows: DataFrame, keys: Sequence[str], nulls_equal: bool = True
) -> DataFrame:
    """Add ``key_count``, the number of rows with the same key. Only duplicates are joined back."""
    duplicate_keys = find_duplicate_keys(rows, keys, nulls_equal)
    return join_group_summary(rows, duplicate_keys, keys, KEY_COUNT_COLUMN).fillna(
        {KEY_COUNT_COLUMN: 1}
    )


def is_duplicate() -> Column:
    """Return a condition matching the rows of :func:`with_key_count` that have a duplicate key."""
    return col(KEY_COUNT_COLUMN) > 1


def distinct_within_group(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Apply ``distinct`` to mostly unique rows that will then be aggregated by ``group_cols``.

    Only hot groups are deduplicated map-side; otherwise a task would hold its whole input in memory.
    The rest are repartitioned by group, with an explicit partition count that AQE does not coalesce.
    """
    spark = rows.sparkSession
    target_partitions = max(
        estimate_size_bytes(rows) // TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    n_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    hot_rows, other_rows = split_by_hot_keys(rows, group_cols)
    return hot_rows.distinct().unionByName(
        other_rows.repartition(n_partitions, *group_cols).distinct()
    )


def keep_unrepeated(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs exactly once (null-safe), dropping all rows of a duplicate key."""
    first_values = [first(name).alias(name) for name in _columns_except(rows, keys)]
    counted = rows.groupBy(*keys).agg(count("*").alias(KEY_COUNT_COLUMN), *first_values)
    return counted.filter(~is_duplicate()).select(*rows.columns)


def deduplicate_by_min(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep the smallest row per key (null-safe), ordered by ``by`` and then the other columns.

    Nulls sort last, so non-null values are preferred.
    """
    sort_fields = []
    for name in _sort_columns(rows, keys, by):
        sort_fields += [isnull(name).alias(f"_{name}_is_null"), name]
    return _select_row_per_key(rows, keys, F.min(struct(*sort_fields)))


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key (null-safe), ordered by ``by`` and then the other columns.

    Nulls sort first, so non-null values are preferred.
    """
    return _select_row_per_key(
        rows, keys, F.max(struct(*_sort_columns(rows, keys, by)))
    )


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    aggregated = rows.groupBy(*keys).agg(agg_expr.alias("_best"))
    return aggregated.select(*keys, "_best.*").select(*rows.columns)


def _sort_columns(rows: DataFrame, keys: Sequence[str], by: Sequence[str]) -> list[str]:
    return [*by, *_columns_except(rows, [*keys, *by])]


def _columns_except(rows: DataFrame, excluded: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in excluded]
