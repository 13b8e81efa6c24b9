"""Joins that handle skewed keys even when the smaller side is too large to broadcast."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cropledger.functions.rules import all_of, all_not_null
from cropledger.operators.cleaning import union_by_name

# A key with more than HOT_ROWS rows is hot. At most HOT_KEYS hot keys are broadcast.
HOT_ROWS = 10_000
HOT_KEYS = 1_000

# Rows are counted per hash bucket, to detect hot keys without counting every key.
NUM_HASH_BUCKETS = 2**16

# Maximum number of 64-bit words, one per row, in a broadcast key bitmap.
BITMAP_WORDS = 2**19


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``table`` to ``df`` on same-named join keys and an optional extra condition.

    Spark broadcasts ``table`` if it is under the size threshold. Otherwise AQE splits skewed
    partitions, but only if both sides come directly from a shuffle. A table that was just grouped
    by the same keys does not, because Spark reuses that partitioning. Null-safe equality hashes
    different expressions than the grouping, so the join always stays eligible for skew handling.
    Unless ``nulls_match`` is set, null keys are filtered out of ``table`` first.
    """
    if not nulls_match:
        table = table.filter(all_not_null(keys))
    key_aliases = {key: f"_{key}_twin" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    if where is not None:
        condition &= where
    return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def flag_possible_matches(
    df: DataFrame, table: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is false only if the row's key is not in ``table`` (null-safe).

    A bounded-size bitmap acts as a Bloom filter, so rows can skip a join without being shuffled.
    False positives increase with the number of keys in ``table``. Key types must be the same.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), BITMAP_WORDS).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bitmap = table.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.select(*df.columns, is_set.alias(flag_col))


def filter_possible_matches(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``table``, plus false positives; see :func:`flag_possible_matches`."""
    return (
        flag_possible_matches(df, table, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    count_col: str,
    is_sparse: bool = False,
) -> DataFrame:
    """Join each row to its key's ``summary`` (null-safe), like a window partitioned by the key.

    The summary's ``count_col`` holds each key's row count, which identifies the hot keys. Their
    summaries are broadcast and their rows are never shuffled; other keys use :func:`lookup_join`.
    AQE alone would miss a large group of identical rows, because it compresses so well.
    If ``is_sparse`` is set, most rows whose key is not in the summary also skip the shuffle.
    """
    joined = lookup_join(
        df, broadcast(get_hot_keys(summary, keys, count_col)), keys, nulls_match=True
    )
    needs_lookup = isnull(count_col)
    if is_sparse:
        joined = flag_possible_matches(joined, summary, keys, "_possible")
        needs_lookup &= col("_possible")
    other_rows = lookup_join(
        joined.filter(needs_lookup).select(*df.columns), summary, keys, nulls_match=True
    )
    return joined.filter(~needs_lookup).drop("_possible").unionByName(other_rows)


def join_group_summary_salted(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Like :func:`join_group_summary`, but scan ``df`` once and shuffle all of its rows.

    Rows that matched a broadcast summary are salted with their input partition ID, so they stay as
    widely distributed as before.
    """
    stats = struct(*[name for name in summary.columns if name not in keys])
    hot_summary = get_hot_keys(summary, keys, count_col).select(
        *keys, stats.alias("_hot")
    )
    with_hot_stats = lookup_join(df, broadcast(hot_summary), keys, nulls_match=True)

    # All other rows get a salt of 0 or 1, as Spark would optimize a constant out of the join key.
    default_salt = F.hash(*keys).bitwiseAND(1)
    salt = when(isnull("_hot"), default_salt).otherwise(spark_partition_id() + 2)
    table = summary.select(*keys, default_salt.alias("_salt"), stats.alias("_other"))
    joined = lookup_join(
        with_hot_stats.withColumn("_salt", salt),
        table,
        [*keys, "_salt"],
        nulls_match=True,
    )
    joined = joined.withColumn("_facts", coalesce("_hot", "_other"))
    return joined.select(*df.columns, "_facts.*")


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of the hottest keys, plus any hash collisions, and the rest.

    No key appears on both sides. Rows are counted per hash bucket, so task memory does not grow
    with key cardinality.
    """
    bucketed = df.withColumn("_range", pmod(xxhash64(*keys), NUM_HASH_BUCKETS))
    hot_buckets = broadcast(
        get_hot_keys(bucketed.groupBy("_range").count(), ["_range"], "count")
    )
    hot_rows, other_rows = (
        bucketed.join(hot_buckets, "_range", how).drop("_range")
        for how in ("semi", "anti")
    )
    return hot_rows, other_rows


def flag_key_exists(
    df: DataFrame, key_col: str, valid_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Check a foreign key: add a boolean ``flag_col`` for whether ``key_col`` is in ``valid_keys``.

    ``valid_keys`` has one column. Nulls never match, and duplicates in ``valid_keys`` add no rows.
    """
    flagged_keys = valid_keys.toDF(key_col).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, flagged_keys, [key_col]).withColumn(
        flag_col, isnotnull(flag_col)
    )


def pivot_totals_by_source(
    sources: Mapping[str, DataFrame], keys: Sequence[str], value_col: str
) -> DataFrame:
    """Sum ``value_col`` per key into one column per source, with null where a source has no value.

    Equivalent to a full outer join of the per-source totals, but needs only a single aggregation.
    """
    combined = union_by_name(
        df.select(*keys, col(value_col).alias(name)) for name, df in sources.items()
    )
    return combined.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sources])


def get_hot_keys(summary: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the summary rows of the hot keys to broadcast, ranked by ``count_col``."""
    return (
        summary.filter(col(count_col) > HOT_ROWS)
        .orderBy(desc(count_col), *keys)
        .limit(HOT_KEYS)
    )
