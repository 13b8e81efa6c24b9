"""Self-join the blocking keys of lines to find the few that may match two different lines.

A line has one key per four characters, so one row per key would be many times larger than the text.
Instead, each shuffle row packs all keys from a slice of lines that fall in one *cell*, a hash
partition of a length band. Lines are processed in *parts*, with only one part on disk at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cropledger.llm import ragged
from cropledger.llm.line_keys import (
    COVER,
    WINDOW,
    LineKeys,
    EditTolerance,
    length_band,
    mask_contexts,
    is_within_range,
)
from cropledger.llm.tiles import PAIRS_AT_ONCE

# Target number of text characters per cell. One task joins a cell's keys in memory.
CELL_CHARS = 2**21

# Target number of text characters per task, to amortise the startup cost of Python tasks.
TASK_CHARS = 2**24

# A bucket with more keys than this in a slice is assumed shared and is not co-located in one cell.
HOT_BUCKET_THRESHOLD = 32

# Up to this many lines, any can be the bucket's leader, as few pairs remain for tiled comparison.
SMALL_BUCKET_LINES = 4

# Bit flag set in a key's role when the key belongs to a hot bucket.
_HOT_BUCKET_FLAG = 2 * WINDOW

_KEY_DTYPE = np.dtype(
    [
        ("bucket", "i8"),
        ("member", "i8"),
        ("length", "i4"),
        ("before", "i4"),
        ("context", "i4"),
        ("role", "i4"),
    ]
)

# Frame-of-reference encoded for the shuffle: value minus the slice minimum, in the narrowest dtype.
_NARROWED_FIELDS = ["member", "length", "before"]
_PACK_SCHEMA = ", ".join(
    [
        "band bigint, cell bigint",
        *[f"least_{name} bigint" for name in _NARROWED_FIELDS],
        *[f"{name} binary" for name in _KEY_DTYPE.names],
    ]
)
_SHARED_SCHEMA = "bucket bigint, member bigint, is_led boolean, is_segment boolean"


def count_chars_per_band(lines: DataFrame) -> dict[int, int]:
    """Return the total line ``length`` for each length band."""
    per_length = lines.groupBy("length").agg(F.sum("length").alias("n_chars"))
    return dict(
        per_length.groupBy(length_band("length")).agg(F.sum("n_chars")).collect()
    )


def estimate_task_count(lines: DataFrame, n_chars: int) -> int:
    """Return a task count for ``n_chars`` characters that keeps tasks small and uses all cores."""
    return max(
        n_chars // TASK_CHARS, lines.sparkSession.sparkContext.defaultParallelism
    )


def find_shared_keys(
    lines: DataFrame,
    band_chars: dict[int, int],
    tolerance: EditTolerance,
    part_chars: int,
) -> Iterator[DataFrame]:
    """Yield, per part, the ``bucket``, ``member`` and ``is_segment`` of keys that may match two lines.

    ``lines`` must have ``member``, ``line`` and ``length`` columns. Any two lines within the
    tolerance share a bucket in which at least one is a segment. Buckets are never split across
    parts. An ``is_led`` bucket uses its leader's id; the leader need not be its earliest line.
    """
    for keys, _ in split_into_parts(band_chars, tolerance, part_chars):
        yield _find_shared_keys_in_part(lines, keys, band_chars)


def split_into_parts(
    band_chars: dict[int, int], tolerance: EditTolerance, part_chars: int
) -> Iterator[tuple[LineKeys, int]]:
    """Yield ranges of bands with their character counts, splitting oversized bands by hash."""
    band_ranges = [(0, 0, 0)]
    for band, n_chars in sorted(band_chars.items()):
        first_band, _, range_chars = band_ranges[-1]
        if range_chars and range_chars + n_chars > part_chars:
            band_ranges.append((band, band, n_chars))
        else:
            band_ranges[-1] = first_band, band, range_chars + n_chars
    for first_band, last_band, n_chars in band_ranges:
        n_shards = math.ceil(n_chars / part_chars) or 1
        for shard in range(n_shards):
            yield LineKeys(
                tolerance, first_band, last_band, shard, n_shards
            ), n_chars // n_shards


def _find_shared_keys_in_part(
    lines: DataFrame, keys: LineKeys, band_chars: dict[int, int]
) -> DataFrame:
    # Lower bands contribute only segments, which make up less than a quarter of the keys.
    band_loads = {
        band: n_chars
        + sum(band_chars.get(lower, 0) for lower in keys.lower_bands(band)) // 4
        for band, n_chars in band_chars.items()
        if keys.first_band <= band <= keys.last_band
    }

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows]
            for batch in batches
            for rows in ragged.iter_text_slices(batch["line"])
        )
        for rows in slices:
            for band, band_keys in keys.by_band(rows):
                if band in band_loads:
                    cells = pack_cells(
                        band_keys, band_loads[band] // keys.n_shares // CELL_CHARS + 1
                    )
                    yield cells.add_column(0, "band", pa.repeat(band, len(cells)))

    def join_cell(cell: pa.Table) -> pa.Table:
        return join_cell_keys(cell, keys.tolerance)

    n_tasks = estimate_task_count(lines, sum(band_loads.values()))
    candidate_lines = lines.filter(col("length").between(*keys.lengths())).select(
        "member", "line"
    )
    packed = candidate_lines.coalesce(n_tasks).mapInArrow(pack_keys, _PACK_SCHEMA)
    packed = packed.repartition(n_tasks, "band", "cell")
    return packed.groupBy("band", "cell").applyInArrow(join_cell, _SHARED_SCHEMA)


def pack_cells(band_keys: pa.RecordBatch, n_cells: int) -> pa.RecordBatch:
    """Pack keys into one row per ``cell``, with one binary column per key field.

    The upper 32 bits of a bucket hash select the cell; only the lower 32 bits are shuffled.
    """
    keys = {name: band_keys[name].to_numpy() for name in _KEY_DTYPE.names}
    upper_bits = (keys["bucket"] >> 32).astype(np.uint32)
    cells = ragged.fast_mod(upper_bits, n_cells).astype(np.min_scalar_type(n_cells))

    if len(hot_indices := _find_hot_keys(keys["bucket"])):
        keys["role"] = keys["role"].copy()
        keys["role"][hot_indices] |= _HOT_BUCKET_FLAG
        # Leave one key per hot bucket in its cell, so keys from other slices are treated as hot too.
        salted_indices = np.delete(
            hot_indices, np.unique(keys["bucket"][hot_indices], return_index=True)[1]
        )
        cells[salted_indices] = keys["member"][salted_indices] % n_cells

    order = np.argsort(cells, kind="stable")
    starts = _find_run_starts(cells.take(order))
    packed = {"cell": cells[order[starts]].astype(np.int64)}
    keys["bucket"] = keys["bucket"].astype(np.uint32)
    for name in _NARROWED_FIELDS:
        min_value = keys[name].min()
        max_value = keys[name].max()
        packed[f"least_{name}"] = np.full(len(starts), min_value, np.int64)
        keys[name] = (keys[name] - min_value).astype(
            np.min_scalar_type(max_value - min_value)
        )
    offsets = np.append(starts, len(order))
    packed |= {
        name: ragged.to_binary_array(values.take(order), offsets)
        for name, values in keys.items()
    }
    return pa.record_batch(packed)


def join_cell_keys(cell: pa.Table, tolerance: EditTolerance) -> pa.Table:
    """Return a cell's distinct keys that are in a hot bucket or may match another line's key."""
    keys = _drop_singleton_keys(pa.concat_batches(cell.to_batches()))
    is_hot = np.isin(
        keys["bucket"], keys["bucket"][keys["role"] & _HOT_BUCKET_FLAG > 0]
    )
    matched_keys = _find_matching_keys(
        *_rebucket_by_context(keys.compress(~is_hot)), tolerance
    )
    matched_keys, has_leader = _merge_equivalent_buckets(matched_keys)

    def to_table(subset: np.ndarray, has_leader: np.ndarray) -> pa.Table:
        columns = [
            subset["bucket"],
            subset["member"],
            has_leader,
            subset["role"] & COVER > 0,
        ]
        return pa.table(columns, ["bucket", "member", "is_led", "is"])

    hot_rows = to_table(keys.compress(is_hot), np.zeros(is_hot.sum(), bool))
    shared = pa.concat_tables([hot_rows, to_table(matched_keys, has_leader)])
    grouped = shared.group_by(["bucket", "member", "is_led"], use_threads=False)
    return grouped.aggregate([("is", "any")]).rename_columns({"is_any": "is_segment"})


def _find_hot_keys(buckets: np.ndarray) -> np.ndarray:
    """Return the indices of keys in hot buckets, sorting only those in hash slots over the threshold."""
    slots = buckets & 2 ** (len(buckets) // 8).bit_length() - 1
    is_hot_slot = np.bincount(slots) > HOT_BUCKET_THRESHOLD
    candidates = (
        np.flatnonzero(is_hot_slot.take(slots)) if is_hot_slot.any() else slots[:0]
    )
    _, inverse, counts = np.unique(
        buckets[candidates], return_inverse=True, return_counts=True
    )
    return candidates[counts[inverse] > HOT_BUCKET_THRESHOLD]


def _drop_singleton_keys(packed: pa.RecordBatch) -> np.ndarray:
    """Unpack and sort the buckets that are hot or have multiple keys including a segment.

    Hash slot collisions may let a few other buckets through.
    """
    roles, offsets = ragged.flatten_bytes(packed["role"])
    buckets = ragged.flatten_bytes(packed["bucket"])[0].view(np.uint32)
    is_candidate_slot = np.zeros(2 ** (2 * len(buckets)).bit_length(), bool)
    slots = buckets & np.int64(len(is_candidate_slot) - 1)
    is_candidate_slot[slots.compress(roles != WINDOW)] = True
    indices = np.flatnonzero(is_candidate_slot.take(slots))

    # Pack each key's index into the low bits, since sort is faster than argsort.
    sort_keys = np.sort(buckets.take(indices).astype(np.int64) << 31 | indices)
    buckets = sort_keys >> 31
    indices = sort_keys & 2**31 - 1
    is_shared = roles.take(indices) & _HOT_BUCKET_FLAG > 0
    is_same_bucket = buckets[1:] == buckets[:-1]
    is_shared[1:] |= is_same_bucket
    is_shared[:-1] |= is_same_bucket
    indices = indices.compress(is_shared)

    keys = np.zeros(len(indices), _KEY_DTYPE)
    rows = ragged.offsets_to_row_indices(offsets).take(indices)
    for name in _KEY_DTYPE.names:
        keys[name] = _unpack_field(packed[name], offsets, rows, indices)
    for name in _NARROWED_FIELDS:
        keys[name] += packed[f"least_{name}"].to_numpy().take(rows)
    return keys


def _unpack_field(
    field: pa.Array, offsets: np.ndarray, rows: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Decode the values at ``indices`` from a packed field whose byte width varies by row."""
    flat, byte_offsets = ragged.flatten_bytes(field)
    widths = np.diff(byte_offsets) // np.diff(offsets)
    byte_positions = (byte_offsets[:-1] - offsets[:-1] * widths).take(
        rows
    ) + indices * widths.take(rows)
    int64_view = np.ndarray(
        len(flat), "<i8", np.append(flat, np.zeros(7, np.uint8)), strides=1
    )
    masks = ~np.uint64(0) >> (64 - 8 * widths).view(np.uint64)
    return int64_view[byte_positions] & masks.view(np.int64).take(rows)


def _rebucket_by_context(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted keys into segments and windows, adding the masked context to each bucket id.

    Each window key is replicated once per distinct cover mask among the segments in its bucket.
    """
    segments, windows = (
        keys.compress(keys["role"] & role > 0) for role in (COVER, WINDOW)
    )
    segments["role"] &= COVER
    bucket_cover_pairs = ragged.sorted_unique(
        segments["bucket"] * (COVER + 1) + segments["role"]
    )
    buckets, covers = np.divmod(bucket_cover_pairs, COVER + 1)
    starts, ends = (
        np.searchsorted(buckets, windows["bucket"], side) for side in ("left", "right")
    )
    windows = np.repeat(windows, ends - starts)
    windows["role"] = covers[ragged.concat_ranges(starts, ends - starts)]
    for subset in (segments, windows):
        subset["bucket"] = subset["bucket"] << 31 | mask_contexts(
            subset["context"], subset["role"]
        )
    windows["role"] = WINDOW
    return segments, windows


def _find_matching_keys(
    segments: np.ndarray, windows: np.ndarray, tolerance: EditTolerance
) -> np.ndarray:
    """Return keys with an in-range match in their bucket, plus all keys of buckets too large to compare."""
    segments = segments.take(np.argsort(segments["bucket"], kind="stable"))
    buckets = segments["bucket"].copy()
    starts, ends = (
        np.searchsorted(buckets, windows["bucket"], side) for side in ("left", "right")
    )
    sizes = np.diff(_find_run_starts(buckets), append=len(buckets))
    segment_mask = np.repeat(sizes > HOT_BUCKET_THRESHOLD, sizes)
    window_mask = ends - starts > HOT_BUCKET_THRESHOLD
    n_candidates = np.where(window_mask, 0, ends - starts)
    for batch in ragged.slice_by_size(n_candidates, PAIRS_AT_ONCE):
        segment_indices = ragged.concat_ranges(starts[batch], n_candidates[batch])
        window_indices = np.repeat(
            np.arange(batch.start, batch.stop), n_candidates[batch]
        )
        is_match = is_within_range(
            segments.take(segment_indices), windows.take(window_indices), tolerance
        )
        segment_mask[segment_indices[is_match]] = window_mask[
            window_indices[is_match]
        ] = True
    return np.concatenate(
        [segments.compress(segment_mask), windows.compress(window_mask)]
    )


def _merge_equivalent_buckets(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reassign the ids of complete buckets so that buckets with the same lines are merged.

    A small bucket uses its minimum member (the leader) as its id; the returned mask flags its keys.
    """
    keys = keys.take(np.lexsort([keys["member"], keys["bucket"]]))
    starts = _find_run_starts(keys["bucket"])
    is_new_member = np.zeros(len(keys), bool)
    is_new_member[starts] = is_new_member[_find_run_starts(keys["member"])] = True
    hashes = (
        ragged.mix_hashes(keys["member"].view(np.uint64) + ragged.GOLDEN)
        * is_new_member
    )
    has_leader = np.add.reduceat(is_new_member, starts) <= SMALL_BUCKET_LINES
    bucket_ids = np.where(
        has_leader,
        keys["member"][starts],
        np.add.reduceat(hashes, starts).view(np.int64),
    )
    sizes = np.diff(starts, append=len(keys))
    keys["bucket"] = np.repeat(bucket_ids, sizes)
    return keys, np.repeat(has_leader, sizes)


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)
