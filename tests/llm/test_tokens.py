"""Tests that pre-tokenization, token counts, encoding and decoding match the tokenizer libraries."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cropledger.llm import byte_pairs, queries
from cropledger.llm.byte_pairs import (
    RankTable,
    encode_pieces,
    with_decoded_bytes,
    with_token_ids,
)
from cropledger.llm.splitting import pre_tokenize
from cropledger.llm.tables import read_table
from cropledger.llm.token_counts import count_merges, with_token_counts
from cropledger.llm.vocabularies import read_merge_list, read_ranks, get_vocabulary_path
from tests.frames import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    get_values_ordered_by_id,
    create_documents_df,
    make_random_text,
)

# Pre-tokenization regex used by byte-level BPE vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_RNG = random.Random(1)
_CODE_POINTS = [*range(0xD800), *range(0xE000, 0x40000)]
STRESS_TEXTS = [
    *EDGE_CASE_TEXTS,
    make_random_text(_RNG, 250_000),
    "a" * 20_001,
    "".join(_RNG.choices("etaoinsh", k=12_000)),
    "=-" * 3_000 + " " * 5_000,
    "".join(f"{chr(code_point)}'s " for code_point in _RNG.sample(_CODE_POINTS, 5_000)),
]


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text("'strevmld S1!é\n\t\u00a0 ", max_size=14), min_size=1, max_size=4)
)
def test_pre_tokenize_matches_reference_regex(texts):
    pieces = pre_tokenize(pa.array(texts))
    pieces_per_text = np.split(
        pieces.distinct_bytes()[pieces.codes], pieces.edges[1:-1]
    )
    for text, text_pieces in zip(texts, pieces_per_text, strict=True):
        assert [piece.decode() for piece in text_pieces] == regex.findall(PATTERN, text)


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2


def test_token_counts_match_reference_tokenizer(spark, tokenizer_path, library_ids):
    counts_df = with_token_counts(
        create_documents_df(spark, STRESS_TEXTS).coalesce(1), tokenizer_path
    )
    assert [
        (row.n_bytes, row.n_tokens) for row in counts_df.drop("text").collect()
    ] == [(len((text or "").encode()), len(library_ids(text))) for text in STRESS_TEXTS]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_merge_list(get_vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("file", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, file):
    path = get_vocabulary_path(file)
    reference_encoding = make_tiktoken_encoding(read_ranks(path))
    rows = with_decoded_bytes(
        with_token_ids(create_documents_df(spark, STRESS_TEXTS), path), path
    ).collect()
    assert len(rows) == len(STRESS_TEXTS)
    for row in rows:
        assert row.token_ids == reference_encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


@pytest.mark.parametrize("widest_matrix", [1, 4096], ids=["long rows", "matrices"])
def test_merges_match_tiktoken_when_token_outranks_its_parts(
    monkeypatch, widest_matrix
):
    monkeypatch.setattr(byte_pairs, "WIDEST_MATRIX", widest_matrix)
    rng = random.Random(2)
    for _ in range(20):
        tokens = [bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)]
        tokens = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *tokens])
        ranks = {token: rank for rank, token in enumerate(tokens)}
        pieces = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(30)]
        encoded = encode_pieces(pa.array(pieces, pa.binary()), RankTable(ranks))
        assert encoded.to_pylist() == make_tiktoken_encoding(
            ranks
        ).encode_ordinary_batch(pieces)


def test_invalid_token_ids_decode_to_null(spark, tmp_path):
    path = tmp_path / "two.tiktoken"
    path.write_bytes(
        b"%b 0\n%b 7\n" % (base64.b64encode(b"a"), base64.b64encode(b"\xff!"))
    )
    token_id_lists = [[0, 7], None, [], [0, None], [3], [-1], [7]]
    df = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id int, token_ids array<int>"
    ).coalesce(1)
    decoded = get_values_ordered_by_id(with_decoded_bytes(df, str(path)), "decoded")
    assert decoded == [b"a\xff!", None, b"", None, None, None, b"\xff!"]


def test_preserves_duplicate_rows_and_overwrites_conflicting_columns(
    spark, tokenizer_path, ranks_path
):
    schema = "doc_id bigint, text string, n_tokens string, token_ids int, decoded int, note string"
    df = make_df(spark, schema, [(None, "a b", "old", 0, 0, "mine")] * 2)
    df = with_token_ids(with_token_counts(df, tokenizer_path), ranks_path)
    expected = (None, "a b", 2, [64, 275], b"a b", "mine", 3)
    assert (
        list(map(tuple, with_decoded_bytes(df, ranks_path).collect())) == [expected] * 2
    )


def test_invalid_utf8_is_read_as_replacement_characters(
    spark, tokenizer_path, library_ids
):
    # Synthetic text with a deliberately invalid byte.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    counts_df = with_token_counts(invalid_df, tokenizer_path).select(
        "n_bytes", "n_tokens"
    )
    assert tuple(counts_df.first()) == (5, len(library_ids("a\ufffdb")))


def test_corpus_queries_match_reference_tokenizers(
    spark, corpus_dir, ranks_path, library_ids
):
    texts = [
        text or ""
        for text in get_values_ordered_by_id(
            read_table(spark, corpus_dir, "documents"), "text"
        )
    ]
    over_limit = get_values_ordered_by_id(
        queries.token_counts(spark, corpus_dir), "over_limit"
    )
    assert over_limit == [len(library_ids(text)) > 1024 for text in texts] and any(
        over_limit
    )

    reference_encoding = make_tiktoken_encoding(read_ranks(ranks_path))
    rows = sorted(queries.encoded_documents(spark, corpus_dir).collect())
    for row, text in zip(rows, texts, strict=True):
        expected_ids = reference_encoding.encode_ordinary(text)
        assert row.n_tokens == len(expected_ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, expected_ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
