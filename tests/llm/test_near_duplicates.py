"""Test that near-duplicate groups match an all-pairs comparison of full shingle sets."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cropledger.llm import tiles
from cropledger.llm.definitions import NEAR_DUPLICATES_SQL
from cropledger.llm.minhash import MinHash
from cropledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cropledger.llm.queries import near_duplicates
from cropledger.operators import joins
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.frames import make_df
from tests.llm.texts import (
    get_values_ordered_by_id,
    create_documents_df,
    make_random_text,
)


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(("size", "shift"), [(9, 1), (90, 10), (90, 30), (90, 90)])
def test_minhash_estimates_are_unbiased_and_within_error_bound(bits, size, shift):
    minhash = MinHash(shingle_words=1, bits=bits)
    starts = range(0, 60_000, 200)
    left_sketches, right_sketches = (
        minhash.sketch_slice(
            pa.array(
                [
                    numbered_words(start + offset, start + offset + size)
                    for start in starts
                ]
            )
        )
        for offset in (0, shift)
    )
    planes = [
        minhash.bit_planes(sketches.field("signature"))
        for sketches in (left_sketches, right_sketches)
    ]
    estimates = minhash.estimate(*planes)
    similarity = (size - shift) / (size + shift)
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)

    shared_bands = np.equal(
        *(
            sketches.field("bands").values
            for sketches in (left_sketches, right_sketches)
        )
    )
    assert shared_bands.mean() == pytest.approx(similarity**minhash.band_size, abs=0.01)
    if similarity == 0.8:
        assert 0.8 - 4.4 * estimates.std() > minhash.lowest_plausible_estimate


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    spans = [(0, 100), (0, 80), (0, 64), (0, 51), (1000, 1100), (1000, 1079)]
    docs_df = create_documents_df(spark, [numbered_words(*span) for span in spans])
    groups_df = find_near_duplicate_groups(docs_df, MinHash(shingle_words=1))
    assert get_values_ordered_by_id(groups_df, "component_id") == [0, 0, 0, 3, 4, 5]


def test_clusters_and_chains_near_threshold_match_reference_sql(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(joins, "HOT_ROWS", 3)
    rng, texts = random.Random(1), []
    for n_words, n_edits, is_cumulative in [
        (40, 2, False),
        (60, 3, False),
        (30, 1, True),
        (80, 4, True),
    ]:
        original = make_random_text(rng, n_words).split()
        for _ in range(70):
            words = original if is_cumulative else list(original)
            for _ in range(n_edits):
                words[rng.randrange(n_words)] = make_random_text(rng, 1)
            texts.append(" ".join(words))
    texts += [texts[0].upper(), texts[1].replace(" ", "\n\t")] * 4
    doc_ids = rng.sample(range(-500, 500), len(texts))
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), tmp_path / "documents.parquet"
    )

    groups_df = near_duplicates(spark, str(tmp_path))
    assert_matches_sql(groups_df, NEAR_DUPLICATES_SQL, str(tmp_path))
    assert 4 < sum(get_values_ordered_by_id(groups_df, "kept")) < 150


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    assert assert_matches_sql(
        near_duplicates(spark, corpus_dir), NEAR_DUPLICATES_SQL, corpus_dir
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    long_text = make_random_text(random.Random(2), 200_000)
    expected = [
        (3, "a b c d e f", "x"),
        (5, "twice", "x"),
        (6, None, None),
        (7, " ", "x"),
    ]
    expected += [
        (8, long_text, "x"),
        (10, "one", "x"),
        (10, "other", "x"),
        (None, "alone", "x"),
    ]
    duplicates = [
        (None, "A b c d e f", "x"),
        (4, "a b c d e f", "x"),
        (9, f"{long_text} more", "x"),
    ]
    duplicates += [(5, "twice", "x"), (5, "twice", "y")]
    docs_df = make_df(
        spark, "doc_id bigint, text string, kept string", duplicates + expected
    )
    assert_same_rows(drop_near_duplicates(docs_df), expected)
