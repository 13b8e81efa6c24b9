"""Tests that each pipeline stage applies its transformation and every job handles an empty corpus."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cropledger.llm import queries
from cropledger.llm.tables import read_table
from tests.comparison import assert_same_rows
from tests.frames import make_df
from tests.llm.texts import make_random_text

STAGES = dict(corpus_pipeline.STAGES)
QUERIES = [
    queries.packed_pieces,
    queries.archived_pages,
    queries.main_texts,
    queries.token_counts,
    queries.deduplicated_lines,
    queries.rule_verdicts,
    queries.encoded_documents,
    queries.near_duplicates,
    queries.quality_scores,
]

# The standard document columns, plus columns whose names collide with those the operators use.
CONFLICTING_SCHEMA = "doc_id bigint, text string, n_chars bigint, kept int, score int, n_lines int, row int"


def make_row(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, len(text or ""), 1, None, 3, 4


@pytest.fixture(scope="module")
def clean(spark, corpus_dir) -> list[str]:
    docs_df, labels_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    clean_df = (
        docs_df.join(labels_df, "doc_id")
        .filter("quality = 1 AND n_chars > 2000")
        .orderBy("doc_id")
    )
    return [row.text for row in clean_df.take(2)]


@pytest.mark.parametrize("stage", ["quality_rules", "quality_classifier"])
def test_filters_keep_clean_rows_unchanged(spark, data_dir, clean, stage):
    clean_rows = [
        make_row(1, clean[0]),
        make_row(1, clean[0]),
        make_row(None, clean[1]),
    ]
    # Synthetic low-quality documents.
    junk_rows = [
        make_row(2, clean[0].replace(" ", "### ")),
        make_row(3, "buy " * 100_000),
    ]
    docs_df = make_df(
        spark,
        CONFLICTING_SCHEMA,
        [*clean_rows, *junk_rows, make_row(4, None), make_row(5, "")],
    )
    assert_same_rows(
        STAGES[stage](spark, docs_df, str(data_dir / "sf0.01")), clean_rows
    )


def test_line_dedup_recomputes_lengths_and_drops_emptied_documents(spark, corpus_dir):
    rows = [
        make_row(1, "a\nb"),
        make_row(2, "b\n\na"),
        make_row(None, "a\nc"),
        make_row(3, None),
        make_row(1, "a\nb"),
    ]
    deduped_df = STAGES["line_dedup"](
        spark, make_df(spark, CONFLICTING_SCHEMA, rows), corpus_dir
    )
    assert_same_rows(
        deduped_df,
        [
            make_row(1, "a\nb"),
            make_row(None, "c"),
            make_row(3, ""),
            make_row(1, "a\nb"),
        ],
    )


def test_near_dedup_uses_five_word_shingles(spark, corpus_dir):
    words = make_random_text(random.Random(1), 100).split()
    one_edit, three_edits = ([*words[:20], "x", *words[21:]] for _ in range(2))
    three_edits[20], three_edits[50], three_edits[80] = "y", "y", "y"
    expected = [
        make_row(1, " ".join(words)),
        make_row(3, " ".join(three_edits)),
        make_row(None, None),
    ]
    docs_df = make_df(
        spark,
        CONFLICTING_SCHEMA,
        [*expected, expected[0], make_row(2, " ".join(one_edit))],
    )
    assert_same_rows(STAGES["minhash_near_dedup"](spark, docs_df, corpus_dir), expected)


def test_pipeline_packs_clean_documents_and_leaves_no_text_in_checkpoints(
    spark, corpus_dir, tmp_path, configure
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        packed_ids = {
            row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
        }
    finally:
        spark.conf.unset("spark.checkpoint.dir")
    labels = read_table(spark, corpus_dir, "labels").collect()
    good_ids, bad_ids = (
        {row.doc_id for row in labels if row.quality == quality} for quality in (1, 0)
    )
    assert not packed_ids & bad_ids and len(packed_ids & good_ids) > 0.85 * len(
        good_ids
    )
    assert all(
        "text" not in spark.read.parquet(str(checkpoint)).columns
        for checkpoint in tmp_path.iterdir()
    )


@pytest.fixture(scope="module")
def unkeyed_dir(tmp_path_factory, clean) -> str:
    """Write six-row tables with null IDs, duplicate IDs and conflicting column names."""
    output_dir = tmp_path_factory.mktemp("unkeyed")
    ids = [1, 1, None, None, 2, 3]
    texts = [
        clean[0][:900],
        clean[0][:900] + " more",
        clean[1][:900],
        None,
        "",
        clean[1][:900],
    ]
    conflicting_columns = dict.fromkeys(
        ["score", "kept", "draw", "digest", "url"], pa.nulls(6, pa.string())
    )
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {"page_id": ids, "html": texts},
        "labels": {"doc_id": ids, "quality": [1, 1, 0, None, 0, 1], "text": texts},
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns | conflicting_columns), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_row_count_is_preserved_with_null_and_duplicate_keys(spark, unkeyed_dir, query):
    assert len(query(spark, unkeyed_dir).collect()) == 6


@pytest.mark.parametrize(
    "job", [*QUERIES, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(
    "query", ["token_counts", "rule_verdicts", "encoded_documents", "quality_scores"]
)
def test_per_document_udfs_run_once_without_shuffle(spark, corpus_dir, capsys, query):
    getattr(queries, query)(spark, corpus_dir).explain()
    plan = capsys.readouterr().out
    udf_calls = re.findall(
        r"(count_tokens|count_parts|encode|decode|score_texts)\(", plan
    )
    assert (
        udf_calls and len(udf_calls) == len(set(udf_calls)) and "Exchange" not in plan
    )
