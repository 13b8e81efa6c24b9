"""Tiled pairwise comparison in buckets of any size, without a row per pair or a task per bucket.

A bucket's members are hash-partitioned into blocks. A pair of blocks forms a *tile*, which one task
processes in memory. Only pairs with at least one *open* (unresolved) member are compared, so the
work is linear for a very large bucket whose members are nearly all resolved.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    sqrt,
    when,
    xxhash64,
)

from cropledger.llm import ragged
from cropledger.operators.joins import lookup_join

# Approximate maximum block size in bytes, and minimum target block size in members.
BLOCK_BYTES = 2**22
MIN_BLOCK_SIZE = 64

PAIRS_AT_ONCE = 2**16

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def assign_tiles(
    members_df: DataFrame, is_open: Column, weight: Column, scale: int = 1
) -> DataFrame:
    """Replicate each member once per ``tile`` it belongs to, along with its ``side`` in that tile.

    ``members_df`` needs a ``bucket`` column and a ``member`` hash; ``weight`` is a member's size in
    bytes. The side is 0 when a block is paired with itself, otherwise -1 or 1. Block size grows
    with the square root of the open member count, balancing replication against the work per tile.
    For cheap comparisons, ``scale`` multiplies the members per block; the byte limit still applies.
    """
    flagged_df = members_df.withColumns({"_open": is_open, "_weight": weight})
    open_flag = col("_open")
    block_size = scale * greatest(lit(MIN_BLOCK_SIZE), 4 * sqrt(count_if(open_flag)))

    def count_blocks(condition: Column) -> Column:
        blocks_by_bytes = F.sum(when(condition, col("_weight"))) / BLOCK_BYTES
        return ceil(greatest(count_if(condition) / block_size, blocks_by_bytes))

    layouts_df = flagged_df.groupBy("bucket").agg(
        count("*").alias("_members"),
        count_blocks(open_flag).alias("_open_blocks"),
        count_blocks(~open_flag).alias("_settled_blocks"),
    )
    joined_df = lookup_join(
        flagged_df,
        layouts_df.filter("_members > 1 AND _open_blocks > 0"),
        ["bucket"],
        "inner",
    )

    n_open = col("_open_blocks")
    n_settled = col("_settled_blocks")
    block = when(open_flag, pmod("member", n_open)).otherwise(
        n_open + pmod("member", n_settled)
    )
    n_partners = when(open_flag, n_open + n_settled).otherwise(n_open)
    partner = col("_partner")
    return joined_df.withColumn(
        "_partner", explode(sequence(lit(0), n_partners - 1))
    ).select(
        xxhash64("bucket", least(block, partner), greatest(block, partner)).alias(
            "tile"
        ),
        signum(block - partner).cast("tinyint").alias("side"),
        *members_df.drop("bucket").columns,
    )


def map_tiles(
    tiled_df: DataFrame,
    compare: Callable[[pa.RecordBatch, Pairs], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on batches of complete tiles, passing the row indices of their pairs."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compare(batch, _iter_tile_pairs(batch))
            for batch in _rebatch_by_tile(batches)
        )

    partitioned_df = tiled_df.repartition("tile").sortWithinPartitions("tile", "side")
    return partitioned_df.mapInArrow(compare_batches, schema)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _iter_tile_pairs(batch: pa.RecordBatch) -> Pairs:
    """Pair each row on side 0 or 1 with the preceding rows on side -1 or 0 of the same tile."""
    tiles = batch["tile"].to_numpy()
    sides = batch["side"].to_numpy()
    tile_starts = np.searchsorted(tiles, tiles)
    prefix_counts = ragged.lengths_to_offsets(sides <= 0)
    n_partners = np.where(
        sides >= 0, prefix_counts[:-1] - prefix_counts[tile_starts], 0
    )
    for chunk in ragged.slice_by_size(n_partners, PAIRS_AT_ONCE):
        left_indices = np.repeat(np.arange(chunk.start, chunk.stop), n_partners[chunk])
        yield left_indices, ragged.concat_ranges(tile_starts[chunk], n_partners[chunk])
