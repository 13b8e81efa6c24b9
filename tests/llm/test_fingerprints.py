"""Test that fingerprints approximate the Jaccard similarity of Lempel-Ziv dictionaries."""

import random

import pytest
from pyspark.sql.functions import lit

from cropledger.llm.fingerprints import (
    SIGNATURE_SIZE,
    serialize_fingerprint,
    compute_fingerprint,
    estimate_jaccard_similarity,
    extract_lz78_phrases,
)
from tests.frames import make_df
from tests.llm.texts import get_values_ordered_by_id, make_random_text


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = make_df(
        spark,
        "id int, one string, other string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    similarity = estimate_jaccard_similarity(
        compute_fingerprint("one"), compute_fingerprint("other")
    )
    return get_values_ordered_by_id(pairs_df.withColumn("near", similarity), "near")


def jaccard_similarity(left: str, right: str) -> float:
    return len(extract_lz78_phrases(left) & extract_lz78_phrases(right)) / len(
        extract_lz78_phrases(left) | extract_lz78_phrases(right)
    )


def test_lz78_extracts_shortest_unseen_phrases():
    assert extract_lz78_phrases("aababcé🙂aba") == {"a", "ab", "abc", "é", "🙂", "aba"}
    assert extract_lz78_phrases("aaaa") == {"a", "aa"}


def test_similarity_is_exact_for_short_null_and_empty_texts(spark):
    pairs = [("aab", "aac"), ("same", "same"), ("a", "b"), (None, ""), (None, "a")]
    assert compute_similarities(spark, pairs) == [1 / 3, 1, 0, 1, 0]


def test_similarity_approximates_jaccard_for_long_texts(spark):
    rng = random.Random(1)
    texts = [make_random_text(rng, 2_000) for _ in range(30)]
    pairs = [
        (text, text[: 400 * n] + make_random_text(rng, 2_000 - 60 * n))
        for n, text in enumerate(texts)
    ]
    errors = [
        estimate - jaccard_similarity(*pair)
        for estimate, pair in zip(compute_similarities(spark, pairs), pairs)
    ]
    assert max(map(abs, errors)) < 0.15 and sum(errors) / 30 == pytest.approx(
        0, abs=0.05
    )


def test_fingerprint_is_deterministic_and_does_not_truncate_long_text(spark):
    rng = random.Random(2)
    prefix = make_random_text(rng, 170_000)
    texts = [prefix, prefix, prefix + make_random_text(rng, 30_000).upper()]
    df = make_df(spark, "id int, text string", enumerate(texts))
    original, duplicate, extended = get_values_ordered_by_id(
        df.select(
            "id", serialize_fingerprint(compute_fingerprint("text")).alias("text")
        ),
        "text",
    )
    assert (
        original == duplicate != extended and len(original.split(",")) == SIGNATURE_SIZE
    )


def test_handles_empty_input_and_null_fingerprints(spark):
    assert (
        make_df(spark, "text string", []).select(compute_fingerprint("text")).collect()
        == []
    )
    similarity = estimate_jaccard_similarity(lit(None).cast("array<int>"), lit([1]))
    assert spark.range(1).select(similarity).first()[0] is None
