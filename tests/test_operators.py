"""Test how the relational operators handle nulls, ties and duplicates."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from cropledger.operators.cleaning import blank_to_null, conform_to_schema
from cropledger.operators.duplicates import (
    keep_greatest,
    deduplicate_by_min,
    keep_unrepeated,
    with_key_count,
)
from cropledger.operators.joins import flag_key_exists, pivot_totals_by_source
from cropledger.operators.merge import replace_keys, upsert
from cropledger.operators.quarantine import route_rows, split
from tests.comparison import assert_same_rows
from tests.frames import make_df

PAIR_SCHEMA = "key string, value int"
TRIPLE_SCHEMA = "key string, a int, b int"


def test_null_keys_count_as_duplicates_only_if_nulls_equal(spark):
    df = make_df(
        spark, PAIR_SCHEMA, [("a", 1), ("a", 2), ("", 3), (None, 4), (None, 5)]
    )
    for nulls_equal, null_key_count in [(True, 2), (False, 1)]:
        counts_df = with_key_count(df, ["key"], nulls_equal).select(
            "value", "key_count"
        )
        assert dict(counts_df.collect()) == {
            1: 2,
            2: 2,
            3: 1,
            4: null_key_count,
            5: null_key_count,
        }
    assert_same_rows(keep_unrepeated(df, ["key"]), [("", 3)])


def test_deduplication_keeps_whole_rows_and_prefers_non_null_values(spark):
    df = make_df(
        spark, TRIPLE_SCHEMA, [("k", None, 0), ("k", 1, 9), ("k", 1, None), ("k", 2, 3)]
    )
    assert_same_rows(deduplicate_by_min(df, ["key"]), [("k", 1, 9)])
    assert_same_rows(keep_greatest(df, ["key"]), [("k", 2, 3)])
    assert_same_rows(deduplicate_by_min(df, ["key"], by=["b"]), [("k", None, 0)])


def test_flag_key_exists_never_matches_null_or_fans_out_on_duplicate_master_keys(spark):
    df = make_df(spark, PAIR_SCHEMA, [("a", 1), ("A", 2), (None, 3), ("", 4)])
    master_df = make_df(spark, "code string", [("a",), ("a",), (None,)])
    flagged_df = flag_key_exists(df, "key", master_df, "known").select("value", "known")
    assert_same_rows(flagged_df, [(1, True), (2, False), (3, False), (4, False)])


def test_pivot_total_is_null_when_key_is_missing_from_source(spark):
    left_df = make_df(spark, PAIR_SCHEMA, [("a", 1), ("a", 2), (None, 5)])
    right_df = make_df(spark, PAIR_SCHEMA, [("b", 4), (None, 6)])
    totals_df = pivot_totals_by_source(
        {"left": left_df, "right": right_df}, ["key"], "value"
    )
    assert_same_rows(totals_df, [("a", 3, None), ("b", None, 4), (None, 5, 6)])


def test_upsert_updates_only_listed_columns_and_inserts_null_keys(spark):
    target_df = make_df(
        spark,
        TRIPLE_SCHEMA,
        [("kept", 1, 1), ("met", 1, 1), ("met", 2, 2), (None, 1, 1)],
    )
    source_df = make_df(
        spark, TRIPLE_SCHEMA, [("met", None, 9), ("new", 9, 9), (None, 9, 9)]
    )
    assert_same_rows(
        upsert(target_df, source_df, ["key"], update=["a"]),
        [("kept", 1, 1), ("met", None, 1), ("met", None, 2), ("new", 9, 9)]
        + [(None, 1, 1), (None, 9, 9)],
    )


def test_upsert_change_detection_ignores_null_comparisons(spark):
    target_df = make_df(spark, TRIPLE_SCHEMA, [("same", 1, None), ("changed", 1, 1)])
    source_df = make_df(spark, TRIPLE_SCHEMA, [("same", 1, 5), ("changed", 2, None)])
    merged_df = upsert(
        target_df, source_df, ["key"], update=["a", "b"], if_changed=["a", "b"]
    )
    assert_same_rows(merged_df, [("same", 1, None), ("changed", 2, None)])


def test_upsert_requires_tiebreaker_for_multiple_source_matches(spark):
    target_df = make_df(spark, TRIPLE_SCHEMA, [("k", 0, 0)])
    source_df = make_df(spark, TRIPLE_SCHEMA, [("k", 1, 8), ("k", 2, 7)])
    assert_same_rows(
        upsert(target_df, source_df, ["key"], ["a"], prefer=["b"]), [("k", 1, 0)]
    )
    with pytest.raises(SparkRuntimeException, match="Several incoming rows"):
        upsert(target_df, source_df, ["key"], ["a"]).collect()


def test_replace_keys_removes_all_matching_target_rows(spark):
    target_df = make_df(spark, PAIR_SCHEMA, [("a", 1), ("a", 2), ("b", 3)])
    source_df = make_df(spark, PAIR_SCHEMA, [("a", 9)])
    assert_same_rows(replace_keys(target_df, source_df, ["key"]), [("a", 9), ("b", 3)])


def test_routed_row_can_pass_and_emit_multiple_errors(spark):
    df = make_df(spark, "value int", [(2,), (7,), (None,)])
    value = col("value")
    assert_same_rows(
        split(df, value > 5), [(2, "error"), (7, "passed"), (None, "error")]
    )
    assert_same_rows(
        route_rows(df, value > 0, {"odd": value % 2 == 1, "large": value > 5}),
        [
            (2, None, "passed"),
            (7, None, "passed"),
            (7, "odd", "error"),
            (7, "large", "error"),
        ],
    )


def test_blank_to_null_converts_only_empty_strings(spark):
    df = make_df(spark, PAIR_SCHEMA, [("", 0), (" ", 1)])
    assert_same_rows(blank_to_null(df), [(None, 0), (" ", 1)])


def test_conform_to_schema_fills_and_reports_missing_columns(spark):
    df = make_df(spark, "extra int, area string", [(1, "2.5"), (2, "n/a")])
    conformed = conform_to_schema(
        df, "name string, area double, tables int, built date"
    )
    assert conformed.lacking == ["name", "tables", "built"]
    assert_same_rows(conformed.rows, [("", 2.5, 0, None), ("", None, 0, None)])
