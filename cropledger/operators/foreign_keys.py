"""Foreign key and uniqueness checks for large, wide and possibly heavily skewed log tables."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    spark_partition_id,
    when,
)

from cropledger.functions.rules import all_of, all_not_null
from cropledger.operators.cleaning import estimate_size_bytes, union_by_name
from cropledger.operators.duplicates import (
    KEY_COUNT_COLUMN,
    find_duplicate_keys,
    with_key_count,
)
from cropledger.operators.joins import (
    HOT_ROWS,
    flag_key_exists,
    get_hot_keys,
    join_group_summary,
    lookup_join,
    split_by_hot_keys,
)
from cropledger.sources.scratch import materialize

# Master tables are broadcast if their keys total at most this many bytes.
BROADCAST_BYTES = 2**26

# Per-key overhead in a broadcast table, on top of the key's own bytes.
_ENTRY_BYTES = 48


def with_key_checks(
    df: DataFrame,
    masters: Mapping[str, DataFrame],
    unique_key: Sequence[str] = (),
    nulls_equal: bool = True,
) -> DataFrame:
    """Add ``<column>_known`` for each foreign key, and ``key_count`` if ``unique_key`` is given.

    ``masters`` maps each column to its allowed values. Small masters are broadcast. Large ones are
    joined only to the distinct foreign key combinations, and only invalid or hot combinations are
    joined back. Rows with valid keys are thus rarely shuffled, except once to count ``unique_key``.
    """
    if _can_broadcast(masters.values()):
        counted = with_key_count(df, unique_key, nulls_equal) if unique_key else df
        return _with_foreign_key_flags(
            counted, {column: broadcast(master) for column, master in masters.items()}
        )

    foreign_keys = list(masters)
    flag_cols = [f"{key}_known" for key in masters]
    combinations = df.groupBy(*foreign_keys).agg(count("*").alias("_rows"))
    is_invalid_or_hot = ~all_of(map(col, flag_cols)) | (col("_rows") > HOT_ROWS)
    key_flags = materialize(
        _with_foreign_key_flags(combinations, masters).filter(is_invalid_or_hot)
    )
    flagged = join_group_summary(df, key_flags, foreign_keys, "_rows", is_sparse=True)
    flagged = flagged.drop("_rows").fillna(True, flag_cols)
    return (
        _with_skew_aware_key_count(flagged, df, unique_key, nulls_equal)
        if unique_key
        else flagged
    )


def _can_broadcast(masters: Iterable[DataFrame]) -> bool:
    """Check whether the master keys fit in a broadcast, skipping the scan if their files are tiny."""
    keys = union_by_name(master.toDF("key") for master in masters)
    if estimate_size_bytes(keys) * _ENTRY_BYTES <= BROADCAST_BYTES:
        return True
    (n_bytes,) = keys.agg(F.sum(octet_length("key") + _ENTRY_BYTES)).first()
    return (n_bytes or 0) <= BROADCAST_BYTES


def _with_foreign_key_flags(
    df: DataFrame, masters: Mapping[str, DataFrame]
) -> DataFrame:
    for column, master in masters.items():
        df = flag_key_exists(df, column, master, f"{column}_known")
    return df


def _with_skew_aware_key_count(
    flagged: DataFrame, source: DataFrame, key: Sequence[str], nulls_equal: bool
) -> DataFrame:
    """Add ``key_count`` using a window. Hot keys are pre-counted and salted to avoid skew."""
    is_comparable = lit(nulls_equal) | all_not_null(key)
    hot_candidates, _ = split_by_hot_keys(
        source.filter(is_comparable).select(*key), key
    )
    hot_counts = materialize(
        get_hot_keys(find_duplicate_keys(hot_candidates, key), key, KEY_COUNT_COLUMN)
    )
    joined = lookup_join(flagged, broadcast(hot_counts), key, nulls_match=True)

    known_count = when(is_comparable, col(KEY_COUNT_COLUMN)).otherwise(1)
    salted = joined.withColumn(
        "_salt", when(known_count.isNotNull(), spark_partition_id())
    )
    window_count = count("*").over(Window.partitionBy(*key, "_salt"))
    return salted.withColumn(
        KEY_COUNT_COLUMN, coalesce(known_count, window_count)
    ).drop("_salt")
