"""Skew-tolerant window operations: top N per group, lag and lead."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lead, struct, when


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``n``
    rows of a hot key. This optimisation applies to limits of up to 1,000.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= n)


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``position`` in its ordered group, and the ``previous`` and ``next`` row.

    Adjacent rows are structs of ``order_by`` and ``value_columns``, or null at group boundaries.
    The ``keys`` and ``order_by`` columns must be non-null and together uniquely identify a row.

    A plain window would sort a whole group in one task. Instead, ``bucket``, a coarser sort key
    such as a timestamp truncated to the hour, splits each group into separately sorted buckets.
    Only the first and last row of each bucket enter the group-wide window. The input is scanned once.
    """
    row_struct = struct(*order_by, *value_columns)
    row_number = col("_number")
    bucket_window = Window.partitionBy(*keys, "_span")
    ordered_bucket_window = bucket_window.orderBy(*order_by)
    numbered_df = df.withColumn("_span", bucket).withColumns(
        {
            "_number": F.row_number().over(ordered_bucket_window),
            "previous": lag(row_struct).over(ordered_bucket_window),
            "next": lead(row_struct).over(ordered_bucket_window),
        }
    )

    is_first = isnull("previous")
    is_last = isnull("next")
    interior_row_bucket = when(~is_first & ~is_last, col("_span"))
    boundary_window = Window.partitionBy(*keys, interior_row_bucket).orderBy(*order_by)
    bucket_size = when(is_last, row_number).otherwise(0)
    linked_df = numbered_df.withColumns(
        {
            "_offset": F.sum(bucket_size).over(boundary_window) - bucket_size,
            "previous": coalesce("previous", lag(row_struct).over(boundary_window)),
            "next": coalesce("next", lead(row_struct).over(boundary_window)),
        }
    )
    position = (F.max("_offset").over(bucket_window) + row_number).alias("position")
    return linked_df.select(*df.columns, position, "previous", "next")
