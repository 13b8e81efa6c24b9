"""Shingle sets and their b-bit MinHash sketches (Li and König, "b-Bit Minwise Hashing", 2010)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cropledger.llm import ragged
from cropledger.llm.splitting import split_words

# Probability that two sets exactly at the threshold share no LSH band. Drops sharply above it.
FALSE_NEGATIVE_RATE = 1e-5

# Reject a pair only if its estimated similarity is this many standard errors below the threshold.
SAFETY_MARGIN = 5

_SHINGLES_PER_BATCH = 128


@dataclass(frozen=True)
class MinHash:
    """b-bit MinHash over shingles of ``shingle_words`` words.

    Texts match if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    A signature keeps the lowest ``bits`` bits of each of ``n_minima`` MinHash values. ``n_minima``
    must be a multiple of 64.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_minima: int = 512
    bits: int = 2

    @property
    def band_size(self) -> int:
        """The largest LSH band size that meets the recall target, minimizing false positives."""
        threshold = self.min_percent / 100
        sizes = range(1, self.n_minima + 1)
        valid_sizes = [
            r
            for r in sizes
            if (1 - threshold**r) ** (self.n_minima // r) <= FALSE_NEGATIVE_RATE
        ]
        return max(valid_sizes, default=1)

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``n_shingles``, shingle set ``digest``, ``bands`` and ``signature``."""

        @arrow_udf(
            "n_shingles bigint, digest binary, bands array<bigint>, signature binary"
        )
        def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.sketch_slice, ragged.iter_text_chunks(batches))

        return sketch_texts(text)

    def sketch_slice(self, texts: pa.Array) -> pa.Array:
        """Compute the :meth:`sketch` structs for an Arrow array of non-null texts."""
        shingle_sets = self.shingle_sets(texts)
        min_hashes = self._minima(shingle_sets)
        n_bands = self.n_minima // self.band_size
        row_offsets = np.arange(len(shingle_sets) + 1)

        band_hashes = np.arange(n_bands, dtype=np.uint64)
        for start in range(0, n_bands * self.band_size, n_bands):
            band_hashes = ragged.mix_hashes(
                band_hashes + min_hashes[:, start : start + n_bands]
            )
        planes = [
            np.packbits(min_hashes >> bit & 1 == 1, axis=1) for bit in range(self.bits)
        ]
        signatures = np.hstack(planes)
        return ragged.to_struct_array(
            n_shingles=np.fromiter(map(len, shingle_sets), np.int64),
            digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            bands=ragged.to_list_array(
                band_hashes.view(np.int64).ravel(), row_offsets * n_bands
            ),
            signature=ragged.to_binary_array(
                signatures.ravel(), row_offsets * signatures.shape[1]
            ),
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words has one shingle, or none if it has no words.
        """
        shingle_sets = []
        for chunk in ragged.iter_text_chunks([texts]):
            words = split_words(pc.ascii_lower(chunk))
            word_hashes = words.hashes()
            shingle_hashes = ragged.window_hashes(word_hashes, self.shingle_words)
            for start, end in pairwise(words.edges.tolist()):
                if end - start >= self.shingle_words:
                    shingle_sets.append(
                        ragged.sorted_unique(
                            shingle_hashes[start : end - self.shingle_words + 1]
                        )
                    )
                else:
                    shingle_sets.append(
                        ragged.window_hashes(
                            word_hashes[start:end], max(end - start, 1)
                        )
                    )
        return shingle_sets

    def bit_planes(self, signatures: pa.Array) -> np.ndarray:
        """Unpack signatures into 64-bit words, indexed by row, bit and word."""
        words_per_plane = self.n_minima // 64
        data, _ = ragged.flatten_bytes(signatures)
        return data.copy().view(np.uint64).reshape(-1, self.bits, words_per_plane)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from paired :meth:`bit_planes`, correcting for collisions."""
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1
        )
        return 1 - n_mismatches / self.n_minima / (1 - 0.5**self.bits)

    @property
    def lowest_plausible_estimate(self) -> float:
        """The :meth:`estimate` below which a pair is rejected without an exact comparison."""
        threshold = self.min_percent / 100
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = no_collision_prob * (1 - threshold)
        std_error = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.n_minima)
            / no_collision_prob
        )
        return threshold - SAFETY_MARGIN * std_error

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two :meth:`shingle_sets` meet the threshold by exact Jaccard similarity."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.min_percent * (
            len(merged) - intersection_size
        )

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash values, using odd multipliers to permute the odd 32-bit integers."""
        seeds = np.arange(1, self.n_minima + 1, dtype=np.uint64) * ragged.GOLDEN
        multipliers = ragged.mix_hashes(seeds).astype(np.uint32) | 1
        min_hashes = np.full((len(shingle_sets), self.n_minima), 2**32 - 1, np.uint32)
        for row_min_hashes, shingles in zip(min_hashes, shingle_sets):
            odd_hashes = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                permuted = odd_hashes[start : start + _SHINGLES_PER_BATCH] * multipliers
                np.minimum(row_min_hashes, permuted.min(axis=0), out=row_min_hashes)
        # The low bits of a product are poorly distributed, so mix before truncating to b bits.
        return ragged.mix_hashes(min_hashes.astype(np.uint64))
