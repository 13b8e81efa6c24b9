"""Ragged array helpers for use inside a task: one flat numpy array plus row *offsets*.

Row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``, matching Arrow's layout for strings and lists.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this many bytes. A longer text is never split.
SLICE_BYTES = 2**20

# Per-row overhead added to the text size, to bound the row count in slices of very short texts.
_ROW_BYTES = 256

# The odd multipliers of the SplitMix64 generator.
GOLDEN, _MIX_A, _MIX_B = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose size, excluding the last row, is under ``limit``."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices that each cover about :data:`SLICE_BYTES` of a batch of texts."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, SLICE_BYTES
    )


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the texts of all batches, one slice at a time."""
    return (
        texts[row_slice] for texts in batches for row_slice in iter_text_slices(texts)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and its row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def last_bytes(texts: pa.Array) -> np.ndarray:
    """Return the last byte of each UTF-8 character, which holds the code point's lowest six bits."""
    flat, _ = flatten_bytes(texts)
    is_last = np.ones(len(flat), bool)
    is_last[:-1] = flat[1:] & 0xC0 != 0x80
    return flat[is_last]


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of each row."""
    offsets_buffer = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(flat)]
    )


def to_list_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order; faster than ``np.unique`` for a few thousand."""
    ordered = np.sort(values)
    is_first = np.ones(len(ordered), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_first]


def lists_overlap(
    lists: pa.Array, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return whether the lists at each pair of row indices have a value in common."""
    sizes = pc.list_value_length(lists).to_numpy()
    offsets = lengths_to_offsets(sizes)
    values, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    sorted_keys = np.sort(offsets_to_row_indices(offsets) * len(values) + codes)
    overlap = np.zeros(len(left_rows), bool)
    pending = np.flatnonzero((sizes[left_rows] > 0) & (sizes[right_rows] > 0))
    position = 0
    while len(pending):
        probes = (
            right_rows[pending] * len(values)
            + codes[offsets[left_rows[pending]] + position]
        )
        overlap[pending] = (
            sorted_keys.take(np.searchsorted(sorted_keys, probes), mode="clip")
            == probes
        )
        position += 1
        pending = pending[~overlap[pending] & (position < sizes[left_rows[pending]])]
    return overlap


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so every bit depends on all others."""
    hashes = (hashes ^ (hashes >> 30)) * _MIX_A
    hashes = (hashes ^ (hashes >> 27)) * _MIX_B
    return hashes ^ (hashes >> 31)


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` via floor division, which is several times faster in numpy."""
    return values - values // divisor * divisor


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one combined hash per sliding window of ``size`` consecutive hashes."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(size):
        combined = mix_hashes(combined + hashes[offset : offset + n_windows] + GOLDEN)
    return combined
