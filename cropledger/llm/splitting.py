"""Vectorized splitting of text batches into words or pre-tokens.

The resulting pieces are dictionary-encoded, so expensive work runs once per distinct piece.
"""

import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Regex, pre_tokenizers

from cropledger.llm.ragged import to_binary_array, flatten_bytes

# Words are separated by ASCII whitespace only.
WHITESPACE_PATTERN = r"[ \t-\r]"

# Suffixes that the byte-level split pattern matches together with a leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Pieces(NamedTuple):
    """Dictionary-encoded pieces of a batch of texts.

    Text ``i`` consists of ``distinct[k]`` for each ``k`` in ``codes[edges[i]:edges[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    edges: np.ndarray

    def distinct_bytes(self) -> np.ndarray:
        """Return the distinct pieces as Python objects."""
        return self.distinct.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each piece that is deterministic across tasks."""
        hashes = map(xxhash.xxh3_64_intdigest, self.distinct_bytes())
        return np.fromiter(hashes, np.uint64, len(self.distinct))[self.codes]


class Characters:
    """A batch of texts as a flat array of code ``points``, with text offsets in ``edges``."""

    def __init__(self, texts: pa.Array):
        self._bytes, byte_offsets = flatten_bytes(texts)
        self._byte_at = np.flatnonzero(np.append(self._bytes & 0xC0 != 0x80, True))
        self.joined = str(self._bytes, "utf-8")
        self.points = np.frombuffer(self.joined.encode("utf-32-le"), "<i4")
        self.edges = np.searchsorted(self._byte_at, byte_offsets)

    def classes(self, patterns: Sequence[str]) -> np.ndarray:
        """Return the 1-based index of the pattern each character matches, or 0 for no match.

        The ``tokenizers`` library evaluates the patterns, so its Unicode version applies.
        """
        distinct_points = np.flatnonzero(np.bincount(self.points))
        alphabet = "".join(map(chr, distinct_points))
        class_lookup = np.zeros(distinct_points.max(initial=0) + 1, np.uint8)
        for class_id, pattern in enumerate(patterns, 1):
            matcher = pre_tokenizers.Split(Regex(f"{pattern}+"), "removed", invert=True)
            for _, (start, end) in matcher.pre_tokenize_str(alphabet):
                class_lookup[distinct_points[start:end]] = class_id
        return class_lookup[self.points]

    def text_starts(self) -> np.ndarray:
        """Return a mask of text boundaries, with one entry per character plus one for the end."""
        is_start = np.zeros(len(self.points) + 1, bool)
        is_start[self.edges] = True
        return is_start

    def runs(self, classes: np.ndarray, gap: int) -> Pieces:
        """Split into maximal runs of one character class, dropping runs of class ``gap``."""
        is_start = self.text_starts()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        return self.cut(is_start, classes != gap)

    def cut(self, is_start: np.ndarray, keep_mask: np.ndarray | None = None) -> Pieces:
        """Split at ``is_start``, optionally keeping only pieces that start within ``keep_mask``."""
        boundaries = np.flatnonzero(is_start)
        pieces = to_binary_array(self._bytes, self._byte_at[boundaries])
        starts = boundaries[:-1]
        if keep_mask is not None:
            pieces = pieces.filter(keep_mask[starts])
            starts = starts[keep_mask[starts]]
        encoded = pieces.dictionary_encode()
        offsets = np.searchsorted(starts, self.edges)
        return Pieces(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> Pieces:
    """Split texts into words on ASCII whitespace."""
    characters = Characters(texts)
    return characters.runs(characters.classes([WHITESPACE_PATTERN]), gap=1)


def pre_tokenize(texts: pa.Array, special_tokens: Sequence[str] = ()) -> Pieces:
    r"""Split texts into ``special_tokens`` and, between them, matches of the byte-level pattern:

    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
    """
    characters = Characters(texts)
    code_points = characters.points
    classes = characters.classes([r"\s", r"\p{L}", r"\p{N}"])
    special_spans = _find_special_token_spans(special_tokens, characters)
    is_boundary = characters.text_starts()
    is_boundary[special_spans.ravel()] = True

    # A match starts at each class change, except that a space attaches to what follows it. The last
    # whitespace character before non-whitespace therefore always starts a match too.
    is_start = is_boundary.copy()
    is_space = classes == 1
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return characters.cut(is_start)


def _find_special_token_spans(
    special_tokens: Sequence[str], characters: Characters
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in special_tokens if token in characters.joined), key=len
    )
    spans = []
    if present_tokens:
        pattern = re.compile("|".join(map(re.escape, reversed(present_tokens))))
        for start, end in pairwise(characters.edges.tolist()):
            spans += [
                match.span()
                for match in pattern.finditer(characters.joined, start, end)
            ]
    return np.array(spans, np.int64).reshape(-1, 2)
