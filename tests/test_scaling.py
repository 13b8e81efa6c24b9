"""Test the physical plan properties needed to scale to large and skewed input."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cropledger.audits import estimates
from cropledger.audits.weights import audit_sample
from cropledger.catalog import QUERIES
from cropledger.definitions import get_definition
from cropledger.loads.derived import DerivedTables
from cropledger.loads.harvest import get_weighings_for_changed_days
from cropledger.loads.masters import GREENHOUSES
from cropledger.loads.packing import get_lot_errors
from cropledger.loads.people import STAFF_ASSIGNMENTS
from cropledger.loads.raw_weighings import validate_raw_weighings
from cropledger.loads.status import validate_stages
from cropledger.loads.weighings import compute_daily_totals, usable_weighings
from cropledger.marts.allocation import with_area_share, with_staff
from cropledger.operators import foreign_keys, joins
from cropledger.operators.duplicates import (
    keep_greatest,
    keep_unrepeated,
    with_key_count,
)
from cropledger.operators.joins import flag_key_exists, join_group_summary_salted
from cropledger.operators.merge import upsert, semi_join
from cropledger.reports.harvest import best_harvesters, summarise_by_farmer
from cropledger.sources.scratch import cached, materialize
from cropledger.sources.staging import SyncWindow
from tests.comparison import assert_matches_sql

# Lower the thresholds so Spark plans a few thousand rows as it would terabytes of data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    # Use Spark's defaults because skew handling must also work in untuned sessions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "false",
}


def get_executed_plan(df: DataFrame, capsys) -> str:
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: flag_key_exists(df, "key", df.select("key"), "known"),
        lambda df: semi_join(df, df.filter("value > 0"), ["key"]),
        lambda df: upsert(
            df, df.filter("value > 0"), ["key"], ["value"], prefer=["value"]
        ),
    ],
    ids=["foreign key", "semi join", "upsert"],
)
def test_operators_use_skew_join_when_broadcast_is_disabled(
    skewed, configure, capsys, operator
):
    configure(LARGE_SCALE_CONF)
    plan = get_executed_plan(operator(skewed), capsys)
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_cached_plan_uses_skew_join(skewed, configure, capsys):
    configure(LARGE_SCALE_CONF)
    with cached(
        flag_key_exists(skewed, "key", skewed.select("key"), "known")
    ) as flagged_df:
        assert "skew=true" in get_executed_plan(flagged_df.filter("value > 0"), capsys)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_key_count_avoids_partition_skew(spark, configure, hot_key):
    configure({**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"})
    df = spark.range(60_000, numPartitions=10).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    rows = (
        with_key_count(df, ["key"]).select("key_count", spark_partition_id()).collect()
    )
    assert Counter(count for count, _ in rows) == {1: 40_000, 20_000: 20_000}
    assert max(Counter(partition_id for _, partition_id in rows).values()) <= 2_000


@pytest.mark.parametrize(
    "limit", [0, 10_000_000], ids=["large masters", "small masters"]
)
def test_key_checks_avoid_partition_skew(spark, configure, monkeypatch, limit):
    monkeypatch.setattr(foreign_keys, "BROADCAST_BYTES", limit)
    configure({**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"})
    # A third of the rows share the same valid keys, and another third have null keys.
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"
    log_df = spark.range(60_000, numPartitions=20).selectExpr(
        f"{key_expr} AS a", f"{key_expr} AS b"
    )
    masters = {
        "a": spark.range(0, 60_000, 2),
        "b": spark.range(500).union(spark.range(9)),
    }
    flagged_df = foreign_keys.with_key_checks(log_df, masters)

    rows = flagged_df.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == 60_000
    for row in rows:
        assert row.a_known is (row.a is not None and row.a % 2 == 0)
        assert row.b_known is (row.b is not None and row.b < 500)
    assert max(Counter(row.task for row in rows).values()) <= 3_000


@pytest.fixture
def large_masters_and_hot_keys(monkeypatch):
    monkeypatch.setattr(foreign_keys, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(foreign_keys, "HOT_ROWS", 1)
    monkeypatch.setattr(joins, "HOT_ROWS", 1)
    monkeypatch.setattr(joins, "HOT_KEYS", 5)


@pytest.mark.usefixtures("large_masters_and_hot_keys")
@pytest.mark.parametrize(
    ("log", "other_column", "check"),
    [
        (
            "daily_inbound",
            "harvester_name",
            lambda staging, _: validate_raw_weighings(staging),
        ),
        (
            "packing_house",
            "waste_tangkai",
            lambda staging, df: get_lot_errors(df, DerivedTables(staging)),
        ),
        (
            "gh_status",
            "remarks",
            lambda staging, df: validate_stages(df, DerivedTables(staging)),
        ),
    ],
)
def test_validation_scans_full_log_rows_only_twice(
    odd, configure, capsys, log, other_column, check
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(check(odd, odd.read(log)), capsys)
    scans = re.findall(rf"FileScan parquet \[(.*?)\].*/{log}.parquet", plan)
    assert sum(other_column in columns for columns in scans) == 2 and len(scans) <= 3


@pytest.mark.usefixtures("large_masters_and_hot_keys")
@pytest.mark.parametrize(
    "name",
    [
        "gh_status_load",
        "inbound_surrogate_load",
        "packing_house_errors",
        "stream_inbound_validate",
    ],
)
def test_large_master_and_hot_key_paths_match_sql_definition(odd, name):
    assert_matches_sql(
        QUERIES[name](odd.spark, odd.folder), get_definition(name), odd.folder
    )


def test_key_count_uses_skew_join_for_hot_keys_beyond_broadcast_limit(
    skewed, configure, capsys, monkeypatch
):
    configure(LARGE_SCALE_CONF)
    monkeypatch.setattr(joins, "HOT_ROWS", 1)
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    counts_df = with_key_count(
        skewed.union(skewed.selectExpr("-1 - key", "value")), ["key"]
    )
    assert "skew=true" in get_executed_plan(counts_df, capsys)
    assert Counter(row.key_count for row in counts_df.collect()) == {
        1: 40_000,
        10_000: 20_000,
    }


def test_allocation_mart_handles_greenhouse_skew_in_both_joins(
    odd, skewed, configure, capsys
):
    configure(LARGE_SCALE_CONF)
    tables = DerivedTables(odd)
    batches_df = skewed.selectExpr(
        "'G' || (key + 1) AS gh_name", "value AS original_population"
    )
    area_share_df = with_area_share(batches_df, tables.read(GREENHOUSES))
    plan = get_executed_plan(
        with_staff(area_share_df, tables.read(STAFF_ASSIGNMENTS)), capsys
    )
    assert plan.count("skew=true") == 2


@pytest.mark.parametrize("keep", [keep_greatest, keep_unrepeated])
def test_deduplication_uses_partial_aggregation_and_single_shuffle(
    skewed, capsys, keep
):
    plan = get_executed_plan(keep(skewed, ["key"]), capsys)
    assert plan.count("Exchange") == 1 and "partial_" in plan and "Window" not in plan


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_scans_input_once_and_avoids_partition_skew(
    spark, configure, capsys, hot_key
):
    configure({**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"})
    df = spark.range(60_000, numPartitions=40).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    counts_df = materialize(df.groupBy("key").count())
    joined_df = join_group_summary_salted(df, counts_df, ["key"], "count")
    joined_df = joined_df.select("count", spark_partition_id())
    assert Counter(count for count, _ in joined_df.collect()) == {
        1: 40_000,
        20_000: 20_000,
    }
    assert (
        max(Counter(partition_id for _, partition_id in joined_df.collect()).values())
        <= 4_000
    )
    assert get_executed_plan(joined_df, capsys).count("Range (") == 1


def test_final_aggregation_merges_fixed_number_of_sketches(odd, capsys, monkeypatch):
    monkeypatch.setattr(estimates, "SKETCH_GROUPS", 3)
    plan = get_executed_plan(
        estimates.find_frequent_keys(odd.read("daily_inbound")), capsys
    )
    final_stage, _, first_stage = plan.partition("Exchange hashpartitioning(group")
    assert (
        "SinglePartition" not in plan and "partial_approx_top_k_combine" in final_stage
    )
    assert (
        "SPARK_PARTITION_ID() % 3" in first_stage
        and "partial_approx_top_k_acc" in first_stage
    )


@pytest.mark.parametrize("ranking", [best_harvesters, audit_sample])
def test_rankings_apply_window_group_limit_before_shuffle(odd, capsys, ranking):
    plan = get_executed_plan(ranking(odd.read("daily_inbound")), capsys)
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_harvest_scan_prunes_columns_and_pushes_down_filters(odd, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    recent_df = SyncWindow(since=datetime(2025, 1, 1)).select(odd.read("daily_inbound"))
    plan = get_executed_plan(compute_daily_totals(recent_df), capsys)
    assert "GreaterThanOrEqual(synced_at" in plan and "IsNotNull(gh_name)" in plan
    assert "harvester_name" not in plan and plan.count("FileScan") == 1


def test_incremental_load_pushes_changed_days_filter_to_history_scan(
    odd, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    inbound_df = get_weighings_for_changed_days(
        odd.read("daily_inbound"), SyncWindow(since=datetime(2025, 1, 1))
    )
    pushed_filters = re.findall(
        r"PushedFilters: (.*)",
        get_executed_plan(compute_daily_totals(inbound_df), capsys),
    )
    (history_filters,) = [
        filters for filters in pushed_filters if "LessThan(synced_at" in filters
    ]
    assert "In(harvest_date, [" in history_filters


@pytest.mark.parametrize(("words", "most"), [(joins.BITMAP_WORDS, 110), (1, 20_000)])
def test_bitmap_filter_prunes_join_input_without_false_negatives(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    lookup_df = df.filter("key IS NULL OR key % 200 = 0")
    candidate_keys = [
        key
        for (key,) in joins.filter_possible_matches(df, lookup_df, ["key"]).collect()
    ]
    assert {None, *range(200, 20_000, 200)} <= set(candidate_keys) and len(
        candidate_keys
    ) <= most


def test_intermediate_tables_use_zstd_compression(skewed):
    assert all(
        file.endswith(".zstd.parquet") for file in materialize(skewed).inputFiles()
    )


def test_binned_intervals_are_not_broadcast_even_when_files_are_small(odd, capsys):
    report_df = summarise_by_farmer(
        odd.read("daily_inbound"), DerivedTables(odd).read(STAFF_ASSIGNMENTS)
    )
    plan = get_executed_plan(report_df, capsys)
    assert set(re.findall(r"(\w+Join)\S* .*_bin", plan)) == {"SortMergeJoin"}


def test_non_skewed_weighings_are_repartitioned_before_aggregation(odd, capsys):
    plan = get_executed_plan(usable_weighings(odd.read("daily_inbound")), capsys)
    _, repartition_marker, map_side = plan.partition("REPARTITION_BY_NUM")
    assert repartition_marker and not re.search(r"HashAggregate.*bruto_kg", map_side)


@pytest.mark.usefixtures("large_masters_and_hot_keys")
def test_weighings_are_counted_once_on_skewed_and_non_skewed_days(odd):
    name = "harvest_by_farmer"
    assert_matches_sql(
        QUERIES[name](odd.spark, odd.folder), get_definition(name), odd.folder
    )


def test_large_masters_add_no_shuffle_of_primary_keys(
    spark, configure, monkeypatch, shuffled_rows
):
    monkeypatch.setattr(foreign_keys, "BROADCAST_BYTES", 0)
    configure(LARGE_SCALE_CONF)
    log_df = spark.range(40_000, numPartitions=2).selectExpr(
        "id AS own", "id % 100 AS a"
    )

    def run_key_checks() -> None:
        rows = foreign_keys.with_key_checks(
            log_df, {"a": spark.range(99)}, ["own"]
        ).collect()
        result_counts = Counter((row.a_known, row.key_count) for row in rows)
        assert result_counts == {(True, 1): 39_600, (False, 1): 400}

    assert shuffled_rows(run_key_checks) < 2 * 40_000


@pytest.mark.parametrize(("hot_key", "count"), [("0", 20_000), ("NULL", 1)])
def test_duplicate_primary_keys_do_not_skew_partitions(
    spark, configure, monkeypatch, hot_key, count
):
    monkeypatch.setattr(foreign_keys, "BROADCAST_BYTES", 0)
    configure({**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"})
    key_expr = f"if(id % 3 = 0, {hot_key}, id) AS own"
    log_df = spark.range(60_000, numPartitions=20).selectExpr(key_expr, "id % 5 AS a")
    flagged_df = foreign_keys.with_key_checks(
        log_df, {"a": spark.range(5)}, ["own"], nulls_equal=False
    )
    rows = flagged_df.withColumn("task", spark_partition_id()).collect()
    assert (
        all(row.key_count == (1 if row.own else count) for row in rows)
        and len(rows) == 60_000
    )
    assert max(Counter(row.task for row in rows).values()) <= 6_000
