"""Blocking keys for edit-distance joins on lines.

Any two lines within the tolerance share a key, and the number of keys is linear in line length.

If ``k`` edits turn a line into one at least as long, one of its ``k + 1`` segments is unchanged and
matches a window of the other line. Each window is represented by an *anchor*, a substring chosen
from the window's content alone and usually shared by adjacent windows (Groot Koerkamp and Pibiri,
"The mod-minimizer", 2024). A key hashes the anchor, the length *band* of the longer line, and the
*zone* of that line containing the anchor. The anchor's *context*, a few bits per neighbouring
character, distinguishes most windows that share only the anchor.

Some unchanged segment, at zero-based index ``i``, always has ``i`` edits before it and at most
``k - i`` after it. This bounds the range of positions searched for each segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr

from cropledger.llm import ragged

# Bit masks for a key's role: its segment's cover (0 if not a segment) and the window flag.
COVER, WINDOW = 31, 32

# Minimum line length of each band.
_LENGTH_BANDS = np.unique((1.125 ** np.arange(190)).astype(np.int64))
_ANCHOR_CHARS = 14

# A window offset and a hash must fit together in 16 bits.
_MAX_WINDOW_WIDTH = 63

# Sized so that a batch's arrays fit in the CPU cache.
_CHARS_PER_BATCH = 2**17

# Context size: characters on each side of the anchor, and bits per character.
_SIDE_CHARS, _CHAR_BITS = 4, 2

_BYTE_FACTOR = np.uint8(157)
_FACTOR = np.uint16(ragged.GOLDEN >> 48)


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold of one edit per ``chars_per_edit`` characters of the shorter line.

    An edit inserts, deletes or substitutes a code point. Lines shorter than ``chars_per_edit`` must
    match exactly. The threshold is uncapped unless ``max_edits`` is set.
    """

    max_edits: int | None = None
    chars_per_edit: int = 20

    def __post_init__(self) -> None:
        if (self.max_edits or 0) < 0 or self.chars_per_edit < 2:
            raise ValueError(
                "Allow 0 or more edits, and at most one per two characters."
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each line length."""
        return np.clip(lengths // self.chars_per_edit, 0, self.max_edits)


@dataclass(frozen=True)
class LineKeys:
    """Key generator for a range of length bands, or for one shard (``share``) of their buckets.

    Each key has a ``bucket``, its line's ``member`` and ``length``, its offset in the line
    (``before``), a ``context`` and a ``role``. A segment's *cover* encodes which part of the
    context it spans.
    """

    tolerance: EditTolerance
    first_band: int = 0
    last_band: int = len(_LENGTH_BANDS) - 2
    share: int = 0
    n_shares: int = 1

    def lengths(self) -> tuple[int, int]:
        """Return the minimum and maximum length of lines that can have keys in these bands."""
        return (
            int(self._shortest(self.first_band)),
            int(_LENGTH_BANDS[self.last_band + 1]) - 1,
        )

    def lower_bands(self, band: int) -> range:
        """Return the lower bands whose lines can have segment keys in ``band``."""
        return range(_get_band_indices(self._shortest(band)), band)

    def of_segments(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield segment keys (each line as the shorter of a pair) for all bands and zones in range."""
        return (
            keys.filter(keys["role"].to_numpy() & COVER > 0)
            for keys in self.of_lines(batch)
        )

    def of_windows(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield window keys (each line as the longer of a pair)."""
        return (
            keys.filter(keys["role"].to_numpy() & WINDOW > 0)
            for keys in self.of_lines(batch)
        )

    def of_lines(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield segment and window keys. A key shared by a segment and a window has both roles."""
        return (keys for _, keys in self.by_band(batch))

    def by_band(self, batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Yield ``(band, keys)`` for each band in which the lines have keys."""
        lengths = pc.utf8_length(batch["line"]).to_numpy().astype(np.int64)
        max_edits = self.tolerance.edits(lengths)
        line_indices, bands = _expand_ranges(
            _get_band_indices(lengths), _get_band_indices(lengths + max_edits)
        )
        is_selected = (
            (max_edits[line_indices] > 0)
            & (self.first_band <= bands)
            & (bands <= self.last_band)
        )
        for band in np.unique(bands[is_selected]).tolist():
            band_line_indices = line_indices[is_selected & (bands == band)]
            key_batches = []
            for chunk_slice in ragged.slice_by_size(
                lengths[band_line_indices], _CHARS_PER_BATCH
            ):
                chunk_indices = band_line_indices[chunk_slice]
                anchors = _Anchors(
                    batch.take(chunk_indices), lengths[chunk_indices], self._width(band)
                )
                key_batches += self._keys(anchors, band)
            keys = pa.concat_batches(key_batches)
            if self.n_shares > 1:
                keys = keys.filter(
                    keys["bucket"].to_numpy() % self.n_shares == self.share
                )
            if len(keys):
                yield band, keys

    def _keys(self, anchors: "_Anchors", band: int) -> list[pa.RecordBatch]:
        """Build one batch of segment keys and one of the remaining window keys."""
        zone_size = 4 * (int(self.tolerance.edits(_LENGTH_BANDS[band])) + 1)
        n_zones = 2 * anchors.lengths.max() // zone_size + 1
        zone_hashes = ragged.mix_hashes(
            np.arange(n_zones, dtype=np.uint64) * len(_LENGTH_BANDS) + band
        )
        max_edits = self.tolerance.edits(anchors.lengths)
        is_in_band = anchors.lengths >= _LENGTH_BANDS[band]

        line_indices, segment_indices = _expand_ranges(
            np.zeros_like(max_edits), max_edits
        )
        max_edits = max_edits[line_indices]
        segment_starts = (
            segment_indices * anchors.lengths[line_indices] // (max_edits + 1)
        )
        anchor_offsets = anchors.offsets[anchors.edges[line_indices] + segment_starts]
        pos_in_line = segment_starts + anchor_offsets
        # Any left shift caused by deletions must be offset by later insertions.
        min_pos = pos_in_line - np.minimum(segment_indices, max_edits - segment_indices)
        segment_rows, zones = _expand_ranges(
            min_pos // zone_size, (pos_in_line + segment_indices) // zone_size
        )
        line_indices = line_indices[segment_rows]
        pos_in_line = pos_in_line[segment_rows]
        pos_in_buffer = anchors.edges[line_indices] + pos_in_line
        is_window = is_in_band[line_indices] & (zones == pos_in_line // zone_size)
        roles = anchors.covers(anchor_offsets)[segment_rows] | is_window * np.uint8(
            WINDOW
        )
        segment_keys = anchors.keys(
            line_indices, pos_in_buffer, pos_in_line, zone_hashes.take(zones), roles
        )

        is_anchor = anchors.of_lines(is_in_band)
        is_anchor[pos_in_buffer[is_window]] = False
        pos_in_buffer = np.flatnonzero(is_anchor)
        line_indices = ragged.offsets_to_row_indices(
            np.searchsorted(pos_in_buffer, anchors.edges)
        )
        pos_in_line = (pos_in_buffer - anchors.edges.take(line_indices)).astype(
            np.int32
        )
        roles = np.full(len(pos_in_buffer), WINDOW, np.uint8)
        return [
            segment_keys,
            anchors.keys(
                line_indices,
                pos_in_buffer,
                pos_in_line,
                zone_hashes.take(pos_in_line // zone_size),
                roles,
            ),
        ]

    def _width(self, band: int) -> int:
        """Return the window width, at most the shortest segment of any line with keys in ``band``."""
        min_length = self._shortest(band)
        chars_per_edit = self.tolerance.chars_per_edit
        n_segments = min_length // chars_per_edit + 1
        return min(
            min_length // n_segments,
            n_segments * chars_per_edit // (n_segments + 1),
            _MAX_WINDOW_WIDTH,
        )

    def _shortest(self, band: int) -> int:
        chars_per_edit = self.tolerance.chars_per_edit
        return max(
            int(_LENGTH_BANDS[band]) * chars_per_edit // (chars_per_edit + 1),
            chars_per_edit,
        )


class _Anchors:
    """A buffer of concatenated lines, with the anchor ``offsets`` of all its sliding windows."""

    def __init__(self, batch: pa.RecordBatch, lengths: np.ndarray, width: int):
        self.lengths = lengths
        self.edges = ragged.lengths_to_offsets(lengths)
        self._members = batch["member"].to_numpy()
        self._width = width
        self._size = min(width, _ANCHOR_CHARS)
        self._n_choices, n_chars = width - self._size + 1, self.edges[-1]
        padded = np.zeros(_SIDE_CHARS + n_chars + width + 8, np.uint8)
        chars = padded[_SIDE_CHARS:]
        chars[:n_chars] = ragged.last_bytes(batch["line"]) * _BYTE_FACTOR
        self._words = np.ndarray(n_chars, "<u8", chars, strides=1).copy()

        char_codes = padded >> 8 - _CHAR_BITS
        n_contexts = len(padded) - _SIDE_CHARS + 1
        side_contexts = sum(
            char_codes[i:][:n_contexts] << _CHAR_BITS * i for i in range(_SIDE_CHARS)
        )
        right_contexts = side_contexts[_SIDE_CHARS + self._size :][:n_chars].astype(
            np.uint16
        )
        self._contexts = (
            side_contexts[:n_chars] | right_contexts << _CHAR_BITS * _SIDE_CHARS
        )

        # The n-gram with the smallest hash determines the anchor. The low bits store its offset.
        ngram_size = min(4 + (self._size - 4) % self._n_choices, self._size)
        n_covered, n_ngrams = 1, width - ngram_size + 1
        offset_mask = np.uint16(2 ** n_ngrams.bit_length() - 1)
        ranks = _rolling_hashes(chars.astype(np.uint16), ngram_size) * _FACTOR
        ranks &= ~offset_mask
        while step := min(n_covered, n_ngrams - n_covered):
            shifted = ranks[step:] + step
            ranks = np.minimum(ranks[:-step], shifted, out=shifted)
            n_covered = n_covered + step
        minimizer_offsets = (ranks[:n_chars] & offset_mask).astype(np.uint8)
        self.offsets = ragged.fast_mod(minimizer_offsets, self._n_choices)

    def of_lines(self, is_selected: np.ndarray) -> np.ndarray:
        """Return a mask of the buffer positions where a selected line's window anchors start."""
        n_windows = np.where(is_selected, self.lengths - self._width + 1, 0)
        run_lengths = np.column_stack([n_windows, self.lengths - n_windows]).ravel()
        offsets = self.offsets | np.repeat(
            np.tile(np.uint8([0, 255]), len(n_windows)), run_lengths
        )
        is_anchor = offsets == 0
        for offset in range(1, self._n_choices):
            is_anchor[offset:] |= offsets[:-offset] == offset
        return is_anchor

    def covers(self, offsets: np.ndarray) -> np.ndarray:
        """Encode how much context each window spans, given the offset of its anchor."""
        left, right = np.minimum([offsets, self._n_choices - 1 - offsets], _SIDE_CHARS)
        return 1 + left * (_SIDE_CHARS + 1) + right

    def keys(
        self,
        line_indices: np.ndarray,
        pos_in_buffer: np.ndarray,
        pos_in_line: np.ndarray,
        zone_hashes: np.ndarray,
        roles: np.ndarray,
    ) -> pa.RecordBatch:
        # Two 64-bit words span an anchor. Bytes past the end of a short anchor are shifted out.
        hashes = self._words.take(pos_in_buffer) * ragged.GOLDEN
        hashes += self._words[max(self._size - 8, 0) :].take(pos_in_buffer)
        if self._size < 8:
            hashes <<= 8 * (8 - self._size)
        hashes ^= hashes >> 32
        hashes *= ragged.GOLDEN
        hashes ^= zone_hashes
        columns = {
            "bucket": hashes.view(np.int64),
            "member": self._members.take(line_indices),
            "length": self.lengths.astype(np.int32).take(line_indices),
            "before": pos_in_line.astype(np.int32, copy=False),
            "context": self._contexts.take(pos_in_buffer),
            "role": roles,
        }
        return pa.record_batch(columns)


def is_within_range(
    segments: np.ndarray, windows: np.ndarray, tolerance: EditTolerance
) -> np.ndarray:
    """Return a mask of the key pairs from different lines that meet the length and shift bounds."""
    max_edits = tolerance.edits(segments["length"])
    segment_indices = (
        (segments["before"] + np.int64(1)) * (max_edits + 1) - 1
    ) // segments["length"]
    length_diff, shift = (
        windows[name] - segments[name] for name in ("length", "before")
    )
    is_in_range = (np.abs(shift) <= segment_indices) & (
        np.abs(length_diff - shift) <= max_edits - segment_indices
    )
    return is_in_range & (length_diff >= 0) & (windows["member"] != segments["member"])


def mask_contexts(contexts: np.ndarray, covers: np.ndarray) -> np.ndarray:
    """Mask each context to the span of its cover and pack both into a 24-bit integer."""
    left, right = np.divmod(np.arange((_SIDE_CHARS + 1) ** 2), _SIDE_CHARS + 1)
    masks = (1 << _CHAR_BITS * (left + right)) - 1 << _CHAR_BITS * (_SIDE_CHARS - left)
    return (contexts & masks.take(covers - 1)) << 8 | covers


def length_band(length_col: str) -> Column:
    """Return the band index for the line length in ``length_col``."""
    upper_bounds = expr(f"array{tuple(_LENGTH_BANDS[1:].tolist())}")
    return array_size(F.filter(upper_bounds, lambda bound: bound <= col(length_col)))


def _get_band_indices(lengths: np.ndarray | int) -> np.ndarray:
    return np.searchsorted(_LENGTH_BANDS, lengths, "right") - 1


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive ranges into flat arrays of source row indices and values."""
    counts = ends - starts + 1
    return np.repeat(np.arange(len(counts)), counts), ragged.concat_ranges(
        starts, counts
    )


def _rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of every ``size`` consecutive values by recursive doubling."""
    if size == 1:
        return values
    if size % 2:
        hashes = _rolling_hashes(values, size - 1)[:-1] * _FACTOR
        suffix_hashes = values[size - 1 :]
    else:
        half = size // 2
        half_hashes = _rolling_hashes(values, half)
        hashes = half_hashes[:-half] * np.uint16(pow(int(_FACTOR), half, 2**16))
        suffix_hashes = half_hashes[half:]
    return np.add(hashes, suffix_hashes, out=hashes)
