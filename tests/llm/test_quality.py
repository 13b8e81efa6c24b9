"""Tests for the quality rules and quality classifier, evaluated on held-out documents."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from cropledger.llm import quality_classifier, queries
from cropledger.llm.definitions import BASE_STATISTICS_SQL
from cropledger.llm.labels import sample_labelled_documents
from cropledger.llm.quality_classifier import (
    FtrlParams,
    train_quality_classifier,
    with_quality_scores,
)
from cropledger.llm.quality_rules import (
    Condition,
    DecisionList,
    fit_decision_list,
    learn_quality_rules,
    with_rule_verdicts,
)
from cropledger.llm.tables import is_held_out, read_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.frames import make_df
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    get_values_ordered_by_id,
    create_documents_df,
    make_random_text,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return [
        read_table(spark, str(data_dir / "sf0.01"), name)
        for name in ("documents", "labels")
    ]


def test_invalid_labels_and_duplicate_ids_yield_at_most_one_example_per_id(spark):
    docs_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")],
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 7),
        (None, 1),
        (9, 1),
    ]
    sample_df = sample_labelled_documents(
        docs_df, make_df(spark, LABEL_SCHEMA, label_rows), 10
    )
    assert_same_rows(sample_df.select("text", "is_good"), [("a", True), ("", False)])


def test_sample_is_capped_at_max_examples(corpus):
    assert sample_labelled_documents(*corpus, max_examples=25).count() == 25


def test_base_statistics_match_reference_sql(spark, corpus_dir):
    verdicts_df = queries.rule_verdicts(spark, corpus_dir)
    assert_matches_sql(
        verdicts_df.drop("kept", "rejecting_rule"), BASE_STATISTICS_SQL, corpus_dir
    )
    assert verdicts_df.where("base_failed AND kept").isEmpty()


def test_sequential_covering_recovers_known_rules_despite_label_noise():
    rng = np.random.default_rng(1)
    examples = pd.DataFrame(rng.random((6_000, 4)), columns=list("abcd"))
    is_bad = (examples.a > 0.85) | ((examples.b <= 0.3) & (examples.c > 0.7))
    examples["is_good"] = is_bad == (rng.random(6_000) < 0.04)
    rules = fit_decision_list(examples, min_precision=0.7).rules
    assert [
        sorted((*comparison, round(threshold, 2)) for *comparison, threshold in rule)
        for rule in rules
    ] == [
        [("a", True, 0.85)],
        [("b", False, 0.3), ("c", True, 0.7)],
    ]


@pytest.mark.parametrize("share_good", [0, 0.8, 1])
def test_uninformative_labels_produce_no_rules(share_good):
    rng = np.random.default_rng(2)
    examples = pd.DataFrame({"a": rng.random(900), "b": 1.0})
    examples["is_good"] = rng.random(900) < share_good
    assert fit_decision_list(examples, min_precision=0.7).rules == ()


def test_first_matching_rule_is_reported(spark):
    rng = random.Random(3)
    mostly_uppercase = Condition("capital_share", True, 0.5)
    too_long = Condition("n_words", True, 1e5)
    rules = DecisionList(
        (
            (mostly_uppercase, Condition("digit_share", False, 0)),
            (mostly_uppercase,),
            (too_long,),
        )
    )
    upper_text = make_random_text(rng, 10).upper()
    lower_text = make_random_text(rng, 10)
    texts = [
        upper_text,
        f"{upper_text} 1",
        make_random_text(rng, 200_000),
        lower_text,
        lower_text,
        None,
        "",
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"kept": lit("old"), "n_digits": lit("mine")}
    )
    verdicts_df = with_rule_verdicts(docs_df, rules).drop("text")
    assert get_values_ordered_by_id(verdicts_df, "kept") == [
        False,
        False,
        False,
        True,
        True,
        False,
        False,
    ]
    assert get_values_ordered_by_id(verdicts_df, "n_digits") == ["mine"] * 7
    assert get_values_ordered_by_id(verdicts_df, "rejecting_rule")[:4] == [
        "capital_share > 0.5 AND digit_share <= 0",
        "capital_share > 0.5",
        "n_words > 1e+05",
        None,
    ]


def test_learned_rules_are_accurate_on_held_out_documents(corpus):
    docs_df, labels_df = corpus
    rules = learn_quality_rules(docs_df, labels_df.where(~is_held_out()))
    verdicts_df = with_rule_verdicts(
        docs_df.join(labels_df.where(is_held_out()), "doc_id"), rules
    )
    rows = [row for row in verdicts_df.drop("text").collect() if not row.base_failed]
    assert np.mean([row.kept == row.quality for row in rows]) > 0.98
    assert not all(row.kept for row in rows)


def test_single_ftrl_update_matches_manual_calculation():
    learner = FtrlParams(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1)
    weights = learner.fit([(np.array([3, 5]), np.array([1.0, 0.1]), True)])
    # The gradients are -0.5 and -0.05. The second is within the L1 threshold, so its weight stays 0.
    assert weights[3] == pytest.approx((0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25))
    assert np.count_nonzero(weights) == 1


def test_classifier_is_accurate_on_held_out_documents(spark, data_dir, corpus):
    scores_df = queries.quality_scores(spark, str(data_dir / "sf0.01"))
    rows = scores_df.join(corpus[1], "doc_id", "left").collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for quality in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == quality
        ]
        assert np.mean(np.equal(predictions, quality)) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    labels_df = read_table(spark, corpus_dir, "labels")
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    weights = [
        queries.corpus_weights(spark, input_dir)
        for input_dir in (corpus_dir, str(tmp_path))
    ]
    assert weights[0].any() and np.array_equal(*weights)


def test_shard_averaged_model_is_accurate_and_scores_edge_cases(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "SHARD_BYTES", 300_000)
    docs_df, labels_df = corpus
    weights = train_quality_classifier(docs_df, labels_df.where(~is_held_out()))
    held_out_df = with_quality_scores(
        docs_df.join(labels_df.where(is_held_out()), "doc_id"), weights
    )
    assert (
        np.mean([(row.score >= 0.7) == row.quality for row in held_out_df.collect()])
        > 0.95
    )

    texts = [*EDGE_CASE_TEXTS, make_random_text(random.Random(4), 200_000)]
    edge_cases_df = create_documents_df(spark, texts + texts[::-1]).withColumn(
        "score", lit("old")
    )
    scores = get_values_ordered_by_id(
        with_quality_scores(edge_cases_df, weights).drop("text"), "score"
    )
    assert scores == scores[::-1] and scores[0] == scores[1]
    assert 0 <= min(scores) <= max(scores) <= 1


def test_empty_labels_produce_no_rules_and_neutral_scores(spark, corpus):
    docs_df = corpus[0]
    empty_labels_df = make_df(spark, LABEL_SCHEMA, [])
    assert learn_quality_rules(docs_df, empty_labels_df) == DecisionList()
    scores_df = with_quality_scores(
        docs_df.limit(3), train_quality_classifier(docs_df, empty_labels_df)
    )
    assert get_values_ordered_by_id(scores_df, "score") == [0.5] * 3
