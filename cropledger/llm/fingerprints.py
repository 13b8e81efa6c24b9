"""Lempel-Ziv fingerprints, which measure text similarity by compression dictionary overlap.

Implements the measure from Raff and Nicholas, "An Alternative to NCD for Large Sequences,
Lempel-Ziv Jaccard Distance" (2017). The column expressions evaluate each row independently:
duplicates get equal values, empty input produces empty output, and other columns are unchanged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    arrow_udf,
    sort_array,
    when,
)

from cropledger.llm.columns import sanitize_text
from cropledger.llm.ragged import sorted_unique, iter_text_chunks

# With this many hashes, the similarity estimate has a standard error of at most 0.045.
SIGNATURE_SIZE = 128


def compute_fingerprint(column: str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest 32-bit hashes of the full text's phrases, in ascending order.

    Short texts produce fewer hashes. Null and empty texts produce an empty array.
    """

    @arrow_udf("array<int>")
    def phrase_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            signatures = [
                _bottom_k_hashes(extract_lz78_phrases(text), size)
                for text in texts.to_pylist()
            ]
            yield pa.array(signatures, pa.list_(pa.int32()))

    return phrase_signatures(sanitize_text(column))


def estimate_jaccard_similarity(
    left: Column, right: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    The bottom-k hashes of the union are a uniform sample of the combined phrases. Returns 1 if
    both texts are empty and null if either fingerprint is null.
    """
    sample = F.slice(sort_array(array_union(left, right)), 1, size)
    n_shared = array_size(array_intersect(sample, array_intersect(left, right)))
    both_empty = array_size(left) + array_size(right) == 0
    return when(both_empty, 1.0).otherwise(n_shared / array_size(sample))


def serialize_fingerprint(signature: Column) -> Column:
    """Convert a fingerprint to a comma-separated string for stores without array support."""
    return array_join(signature.cast("array<string>"), ",")


def extract_lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary: each phrase is the remaining text's shortest unseen prefix."""
    seen, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    return seen


def _bottom_k_hashes(phrases: set[str], k: int) -> np.ndarray:
    hashes = map(xxhash.xxh32_intdigest, map(str.encode, phrases))
    return sorted_unique(np.fromiter(hashes, np.uint32, len(phrases)).view(np.int32))[
        :k
    ]
