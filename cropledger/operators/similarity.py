"""Fuzzy matching by edit distance, using blocking to avoid comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

from cropledger.operators.joins import lookup_join

MAX_EDIT_DISTANCE = 2

# Entries with the same group and length form a block.
_BLOCKING_KEY = ("group", "length")


def find_fuzzy_matches(texts_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return all ``text`` and ``entry`` pairs in the same ``group`` that are at most two edits apart.

    ``texts_df`` has the columns ``group`` and ``text``; ``entries_df`` has ``group`` and ``entry``.
    Both must be distinct and free of nulls. The result adds the Levenshtein ``distance`` in code points.

    Matching strings become equal after deleting up to two characters from each, so these deletion
    variants serve as join keys (symmetric delete). A string has about length^2 / 2 variants. For
    blocks with fewer entries than that, direct comparison is cheaper. Neither strategy misses a match,
    and the cost per text depends on its length and its matches, not on the size of its group.
    """
    entries_with_length_df = entries_df.withColumn("length", length("entry"))
    is_large_block = count("*") > F.pow("length", 2) / 2
    blocks_df = entries_with_length_df.groupBy(*_BLOCKING_KEY).agg(
        is_large_block.alias("crowded")
    )

    candidate_lengths = sequence(
        length("text") - MAX_EDIT_DISTANCE, length("text") + MAX_EDIT_DISTANCE
    )
    probes_df = _with_join_keys(
        texts_df.withColumn("length", explode(candidate_lengths)), "text", blocks_df
    )
    # Spark's size estimates ignore the fan-out from deletion variants, so neither side may be broadcast.
    index_df = _with_join_keys(entries_with_length_df, "entry", blocks_df).hint("merge")
    pairs_df = lookup_join(probes_df, index_df, ["group", "key"], "inner")
    distance = levenshtein("text", "entry", MAX_EDIT_DISTANCE).alias("distance")
    return (
        pairs_df.select("group", "text", "entry", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _with_join_keys(df: DataFrame, column: str, blocks_df: DataFrame) -> DataFrame:
    """Emit one join key per deletion variant for rows in large blocks, and one shared block key otherwise."""
    # The join concentrates a large block in a few tasks, so repartition before exploding its rows.
    repartitioned_df = lookup_join(df, blocks_df, _BLOCKING_KEY, "inner").repartition(
        "group", column
    )
    variants_df = repartitioned_df.withColumns(
        {"remnant": when(col("crowded"), col(column)).otherwise(""), "start": lit(1)}
    )
    for _ in range(MAX_EDIT_DISTANCE):
        variants_df = _expand_deletion_variants(variants_df)
    return variants_df.select(
        "group", column, xxhash64("length", "remnant").alias("key")
    )


def _expand_deletion_variants(df: DataFrame) -> DataFrame:
    """Emit each string and its single-character deletions from ``start`` on, skipping consecutive repeats."""
    positions_df = df.withColumn(
        "place", expr("explode(sequence(start, length(remnant) + 1))")
    )
    return positions_df.filter(
        "place = start OR substr(remnant, place, 1) != substr(remnant, place - 1, 1)"
    ).withColumns(
        {"remnant": overlay("remnant", lit(""), "place", 1), "start": col("place")}
    )
