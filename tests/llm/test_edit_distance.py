"""Test that vectorized edit distance verification is exact for long lines."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cropledger.llm.edit_distance import EditDistanceVerifier
from tests.brute_force import edit_distance


@pytest.mark.parametrize("n_letters", [2, 300])
def test_multiword_bands_are_exact_without_per_pair_fallback(monkeypatch, n_letters):
    monkeypatch.delattr("cropledger.llm.edit_distance._is_within")
    # Synthetic pairs: a shared middle section with a random prefix and suffix.
    rng = random.Random(n_letters)
    alphabet = [chr(0x4E00 + n) for n in range(n_letters)]

    def random_text() -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, 130)))

    middles = [random_text() for _ in range(25)]
    left_texts, right_texts = (
        [random_text() + middle + random_text() for middle in middles] for _ in range(2)
    )
    distances = np.repeat(list(map(edit_distance, left_texts, right_texts)), 60)
    verifier = EditDistanceVerifier(pa.array(left_texts + right_texts))
    pairs = np.arange(50).repeat(60).reshape(2, -1)
    assert distances.max() > 112
    assert verifier.are_within(*pairs, distances).all()
    assert not verifier.are_within(*pairs, distances - 1).any()
