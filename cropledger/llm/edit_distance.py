"""Vectorised checks of whether pairs of texts are within an edit distance threshold.

Implements the banded form of Myers' bit-vector algorithm from Hyyrö, "A Bit-Vector Algorithm for
Computing Levenshtein and Damerau Edit Distances" (2003).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cropledger.llm.splitting import Characters

# Bits available in an 8-byte read, starting from any bit offset in the first byte.
_WORD_BITS = 56
_WORD_MASK = np.uint64(2**_WORD_BITS - 1)

# Fall back to per-pair checks if the band needs too many words or too few pairs share its width.
_MAX_WORDS = 16
_MIN_PAIRS_PER_WORD = 10
_WORDS_PER_BATCH = 2**13

# Character IDs are split into digits of this many bits, so a large alphabet needs few bitmaps.
_DIGIT_BITS = 7

# Fill bitmaps in batches of this many positions so that they stay in the CPU cache.
_POSITIONS_PER_BATCH = 2**14

_STRIDE = 32
_MARGIN = (_MAX_WORDS + 2) * _WORD_BITS + _STRIDE


class EditDistanceVerifier:
    """Indexes the code points of a batch of texts for edit distance checks between any pair."""

    def __init__(self, texts: pa.Array):
        characters = Characters(texts)
        self._points = np.pad(characters.points, _MARGIN)
        self._starts = characters.edges[:-1] + _MARGIN
        self._bitmaps = list(_build_digit_bitmaps(self._points))
        self.lengths = np.diff(characters.edges)

    def are_within(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """For each pair of row indices, return whether the edit distance is at most its limit."""
        swap = self.lengths[left] > self.lengths[right]
        short = np.where(swap, right, left)
        long = np.where(swap, left, right)
        short_len = self.lengths[short]
        len_diff = self.lengths[long] - self.lengths[short]
        short_pos = self._starts[short]
        long_pos = self._starts[long]

        # Strip common prefixes and suffixes, which do not affect the edit distance.
        prefix_len = _common_prefix_length(self._points, short_pos, long_pos, short_len)
        short_rev_pos = len(self._points) - short_pos - short_len
        long_rev_pos = len(self._points) - long_pos - short_len - len_diff
        suffix_len = _common_prefix_length(
            self._points[::-1], short_rev_pos, long_rev_pos, short_len - prefix_len
        )
        n_columns = short_len + len_diff - prefix_len - suffix_len
        short_pos = short_pos + prefix_len
        long_pos = long_pos + prefix_len
        is_match = n_columns <= limits

        n_words = np.where(
            ~is_match & (len_diff <= limits), limits // _WORD_BITS + 1, 0
        )
        for width in np.unique(n_words[n_words > 0]).tolist():
            pairs = np.flatnonzero(n_words == width)
            if width <= _MAX_WORDS and len(pairs) >= width * _MIN_PAIRS_PER_WORD:
                for batch in np.array_split(
                    pairs, len(pairs) * width // _WORDS_PER_BATCH + 1
                ):
                    is_match[batch] = self._banded(
                        short_pos[batch],
                        long_pos[batch],
                        n_columns[batch],
                        len_diff[batch],
                        limits[batch],
                    )
                continue
            for pair in pairs:
                shorter = self._points[short_pos[pair] :][
                    : n_columns[pair] - len_diff[pair]
                ]
                longer = self._points[long_pos[pair] :][: n_columns[pair]]
                if _count_unmatched_chars(longer, shorter) <= limits[pair]:
                    is_match[pair] = _is_within(
                        shorter.tolist(), longer.tolist(), int(limits[pair])
                    )
        return is_match

    def _banded(
        self,
        short_pos: np.ndarray,
        long_pos: np.ndarray,
        n_columns: np.ndarray,
        len_diff: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Run the banded algorithm over the longer texts, with one bit per diagonal in the band.

        ``vp`` and ``vn`` hold the positive and negative vertical deltas, ``hp`` and ``hn`` the
        horizontal deltas, and ``d0`` the zero diagonal deltas. The distance never decreases along
        the diagonal that ends in the final cell, so a pair is pruned once it exceeds its limit.
        """
        offsets = np.arange(0, limits.max() + 1, _WORD_BITS)[:, None]

        def make_low_mask(n_bits: np.ndarray) -> np.ndarray:
            return ((1 << np.clip(n_bits - offsets, 0, _WORD_BITS)) - 1).astype(
                np.uint64
            )

        # A path further from the main diagonal cannot reach the final cell within the limit.
        max_diagonal = (limits + len_diff) // 2
        vp, vn = make_low_mask(max_diagonal) ^ _WORD_MASK, make_low_mask(max_diagonal)
        target_mask = make_low_mask(max_diagonal - len_diff + 1) ^ make_low_mask(
            max_diagonal - len_diff
        )
        pairs, distances = np.arange(len(limits)), len_diff.copy()
        columns = np.arange(_STRIDE)[:, None]
        while len(pairs):
            band_pos = short_pos[pairs] - max_diagonal[pairs] + columns
            d0_masks = self._equal_bits(long_pos[pairs] + columns, band_pos, offsets)
            for d0 in d0_masks:
                total = (d0 & vp) + vp
                for word in range(1, len(offsets)):
                    total[word] += total[word - 1] >> _WORD_BITS
                d0 |= (total ^ vp) | vn
                d0 &= _WORD_MASK
                d0_shifted = d0 >> 1
                if len(offsets) > 1:
                    d0_shifted[:-1] |= (d0[1:] & 1) << _WORD_BITS - 1
                hp, hn = vn | ~(d0 | vp), d0 & vp
                vp, vn = hn | ~(d0_shifted | hp), d0_shifted & hp

            is_zero_cost = (d0_masks & target_mask[:, pairs]).any(axis=1)
            distances[pairs] += (~is_zero_cost & (columns < n_columns[pairs])).sum(
                axis=0
            )
            columns += _STRIDE
            is_active = (distances[pairs] <= limits[pairs]) & (
                columns[0] < n_columns[pairs]
            )
            pairs, vp, vn = (array.compress(is_active, -1) for array in (pairs, vp, vn))
        return distances <= limits

    def _equal_bits(
        self, char_pos: np.ndarray, band_pos: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each character's match bitmask within its band, indexed by column, word, pair."""
        match_mask = ~np.uint64(0)
        for digits, n_bytes, words in self._bitmaps:
            starts = digits.take(char_pos) * np.int64(n_bytes) + (band_pos >> 3)
            match_mask = match_mask & words[starts[:, None] + offsets // 8]
        return match_mask >> (band_pos & 7).view(np.uint64)[:, None]


def _build_digit_bitmaps(
    code_points: np.ndarray,
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Split character IDs into digits and build a position bitmap for each digit value.

    For each digit, yield its values, the size of one bitmap in bytes, and a view of the
    concatenated bitmaps with a 64-bit word starting at every byte offset.
    """
    char_ids = np.cumsum(np.bincount(code_points) > 0) - 1
    n_bytes = len(code_points) // 8 + 1
    positions = np.arange(_POSITIONS_PER_BATCH)
    byte_offsets = positions >> 3
    bits = (1 << (positions & 7)).astype(np.uint8)
    for shift in range(0, int(char_ids[-1]).bit_length() or 1, _DIGIT_BITS):
        digits = (
            ((char_ids >> shift) % 2**_DIGIT_BITS).astype(np.uint8).take(code_points)
        )
        bitmaps = np.zeros((int(digits.max()) + 1) * n_bytes, np.uint8)
        for start in range(0, len(code_points), _POSITIONS_PER_BATCH):
            batch = digits[start : start + _POSITIONS_PER_BATCH]
            indices = batch * np.int64(n_bytes) + byte_offsets[: len(batch)]
            np.add.at(bitmaps[start // 8 :], indices, bits[: len(batch)])
        yield digits, n_bytes, np.ndarray(len(bitmaps) - 7, "<u8", bitmaps, strides=1)


def _count_unmatched_chars(long: np.ndarray, short: np.ndarray) -> int:
    """Return a lower bound on the edit distance by counting surplus characters in ``long``."""
    long_counts, short_counts = (
        np.bincount(x.astype(np.uint8), minlength=256) for x in (long, short)
    )
    return int(np.maximum(long_counts - short_counts, 0).sum())


def _is_within(short: list[int], long: list[int], limit: int) -> bool:
    """Run the banded algorithm on one pair, using Python integers to support any band width."""
    distance = len(long) - len(short)
    max_diagonal = (limit + distance) // 2
    band_mask = (2 << limit) - 1
    vn = (1 << max_diagonal) - 1
    target_mask = 1 << (max_diagonal - distance)
    vp, stride = band_mask ^ vn, limit + _STRIDE
    char_masks, n_rows = dict.fromkeys({*short, *long}, 0), 0
    for start in range(0, len(long), stride):
        # Update each character's position bitmask for the rows the band covers in this stride.
        char_masks = {char: bits >> stride for char, bits in char_masks.items()}
        end = start + stride + limit - max_diagonal
        for bit, char in enumerate(short[n_rows:end], n_rows + max_diagonal - start):
            char_masks[char] |= 1 << bit
        n_rows = end
        for shift, char in enumerate(long[start : start + stride]):
            match_mask = char_masks[char] >> shift & band_mask
            d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
            hp = vn | (d0 | vp) ^ band_mask
            d0_shifted = d0 >> 1
            vp = d0 & vp | (d0_shifted | hp) ^ band_mask
            vn = d0_shifted & hp
            if not d0 & target_mask and (distance := distance + 1) > limit:
                return False
    return True


def _common_prefix_length(
    code_points: np.ndarray,
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    max_len: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, capped at ``max_len``."""
    windows = sliding_window_view(code_points, _STRIDE)
    prefix_len = np.zeros_like(max_len)
    pairs = np.flatnonzero(max_len > 0)
    while len(pairs):
        offsets = prefix_len[pairs]
        mismatches = (
            windows[left_pos[pairs] + offsets] != windows[right_pos[pairs] + offsets]
        )
        has_mismatch = mismatches.any(axis=1)
        prefix_len[pairs] += np.where(has_mismatch, mismatches.argmax(axis=1), _STRIDE)
        pairs = pairs[~has_mismatch & (prefix_len[pairs] < max_len[pairs])]
    return np.minimum(prefix_len, max_len)
