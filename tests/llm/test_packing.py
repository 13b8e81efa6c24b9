"""Test that sequence packing preserves all tokens, leaves no gaps and picks the best-fit window."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cropledger.llm.packing import (
    WindowCapacityTree,
    pack_documents,
    build_padded_sequences,
)
from cropledger.llm.queries import packed_pieces
from cropledger.llm.tables import read_table
from tests.frames import make_df
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents_df, make_random_text


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.token_ids, "<u4").tolist()


def sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("window", [1, 2, 7, 64, 100])
def test_capacity_tree_matches_linear_best_fit_search(window):
    rng = random.Random(window)
    tree = WindowCapacityTree(window)
    remaining_capacity = {}
    for length in rng.choices(range(1, window + 1), k=400):
        best_fit = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window,
        )
        window_id, offset = tree.place(length)
        assert remaining_capacity.get(window_id, window) == best_fit == window - offset
        remaining_capacity[window_id] = best_fit - length


def test_packs_each_token_once_and_splits_only_long_documents(
    spark, tokenizer_path, library_ids, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    boundary_texts = [" a" * 62, " a" * 63, " a" * 64, " a" * 127]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(make_random_text(rng, rng.randint(1, 60)) for _ in range(80)),
    ]
    pieces = pack_documents(
        create_documents_df(spark, texts), tokenizer_path, 1, 64, group_docs=20
    ).collect()

    assert max(sequence_lengths(pieces)) == 64
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.length == min(64, piece.doc_tokens - piece.start)
        tokens_by_doc[piece.doc_id] += decode_token_ids(piece)
    assert list(tokens_by_doc.values()) == [[*library_ids(text), 1] for text in texts]


def test_tie_breaking_is_independent_of_partitioning(spark, tokenizer_path):
    docs_df = create_documents_df(spark, ["a b c", "d e f", "g"] * 20)
    single_partition, multi_partition = (
        sorted(pack_documents(df, tokenizer_path, 1, 10, group_docs=16).collect())
        for df in (docs_df.coalesce(1), docs_df.repartition(3))
    )
    assert single_partition == multi_partition


def test_packs_and_pads_null_ids_and_duplicate_rows(spark, tokenizer_path):
    schema = "doc_id bigint, text string, length string, group int"
    rows = [
        (None, "a a a", "x", 1),
        (1, "a a", "x", 1),
        (1, "a a", "x", 1),
        (2, None, None, None),
    ]
    pieces_df = pack_documents(
        make_df(spark, schema, rows), tokenizer_path, 70_000, window=7
    )
    sequences = sorted(build_padded_sequences(pieces_df, pad_id=9, window=7).collect())
    assert [(row.starts, decode_token_ids(row)) for row in sequences] == [
        ([0, 4], [64, 257, 257, 70_000, 64, 257, 70_000]),
        ([0, 3], [64, 257, 70_000, 70_000]),
    ]
    padded_df = build_padded_sequences(
        pieces_df.filter("doc_id = 1 AND offset = 0"), pad_id=9, window=7
    )
    assert decode_token_ids(padded_df.first()) == [64, 257, 70_000, 9, 9, 9, 9]


def test_packs_sample_corpus_with_under_one_percent_padding(
    spark, data_dir, library_ids
):
    sample_dir = str(data_dir / "sf0.01")
    documents = read_table(spark, sample_dir, "documents").collect()
    tokens_by_doc = {
        row.doc_id: np.array([*library_ids(row.text), 1], "<u4") for row in documents
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        expected_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(expected_tokens.tobytes())
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 2048 * len(lengths)
    )
