"""Test that sketches meet their error bounds and the audit sample is uniform and reproducible."""

import bisect
import statistics
from collections import Counter, defaultdict

import pytest

from cropledger.audits import estimates, queries
from cropledger.audits.weights import audit_sample
from cropledger.definitions import get_definition
from cropledger.sources.staging import Staging
from tests.comparison import assert_same_rows, create_staging_database
from tests.frames import make_staging_df


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dir, data_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_dir / "sf0.01")


def read_inbound_rows(spark, staging_dir: str) -> list[dict]:
    return Staging(spark, staging_dir).read("daily_inbound").toArrow().to_pylist()


def test_distinct_estimates_are_within_five_percent(spark, folder):
    exact_counts = create_staging_database(folder).sql(f"""
        SELECT
            ['month', 'year', '', 'all'][grouping(y, m) + 1], coalesce(m, y)::DATE, count(*),
            count(DISTINCT harvester_name), count(DISTINCT batch_id), count(DISTINCT gh_name)
        FROM (
            SELECT *, date_trunc('year', harvest_date) AS y, date_trunc('month', harvest_date) AS m
            FROM ({get_definition("typed_weighings")}) WHERE harvest_date IS NOT NULL)
        GROUP BY ROLLUP (y, m)""")
    expected = {row[:3]: row[3:] for row in exact_counts.fetchall()}
    result = queries.inbound_distinct_estimates(spark, folder).collect()
    assert_same_rows([row[:3] for row in result], expected)
    for row in result:
        assert row[3:] == pytest.approx(expected[row[:3]], rel=0.05, abs=2)


def test_quantiles_are_observed_weights_within_rank_tolerance(spark, folder):
    weights = defaultdict(list)
    for row in read_inbound_rows(spark, folder):
        if row["sku_name"] is not None and 0 < (row["bruto_kg"] or 0) < float("inf"):
            weights[row["sku_name"]].append(row["bruto_kg"])

    result = queries.weight_quantile_estimates(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in result], [(sku, len(kg)) for sku, kg in weights.items()]
    )
    for row in result:
        sorted_weights = sorted(weights[row.sku_name])
        size = row.row_count
        assert row.p01_kg <= row.p50_kg <= row.p99_kg
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in sorted_weights
            assert (
                bisect.bisect_left(sorted_weights, row[name])
                <= (quantile + 0.005) * size + 1
            )
            assert (
                bisect.bisect_right(sorted_weights, row[name])
                >= (quantile - 0.005) * size - 1
            )


def assert_frequent_keys(result: list, rows: list[dict]) -> None:
    total = len(rows)
    counts = Counter(
        (name, row.get(name)) for row in rows for name in estimates.KEY_COLUMNS
    )
    expected = {
        key
        for key, count in counts.items()
        if key[1] is not None and count >= total / 100
    }
    actual = {(row.column_name, row.key_value): row for row in result}
    assert expected and expected <= actual.keys() and len(actual) == len(result)
    for key, row in actual.items():
        assert row.key_value is not None and row.total_rows == total
        assert counts[key] >= 0.005 * total
        assert abs(row.estimated_rows - counts[key]) <= 0.005 * total


def test_frequent_keys_are_all_found(spark, folder):
    result = queries.frequent_inbound_keys(spark, folder).collect()
    assert_frequent_keys(result, read_inbound_rows(spark, folder))


def test_frequent_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    names = (
        ["just enough"] * 600
        + ["too rare"] * 299
        + [f"once {n}" for n in range(59_101)]
    )
    rows = [{"harvester_name": name} for name in names]
    result_df = estimates.find_frequent_keys(
        make_staging_df(spark, "daily_inbound", rows).repartition(3)
    )
    assert_frequent_keys(result_df.collect(), rows)


def test_sample_has_up_to_twenty_distinct_records_per_greenhouse(spark, folder):
    record_columns = ["harvest_date", "batch_number", "sku_name", "bruto_kg"]
    populations = defaultdict(set)
    samples = defaultdict(list)
    for row in read_inbound_rows(spark, folder):
        populations[row["gh_name"]].add(tuple(row[name] for name in record_columns))
    for row in queries.inbound_audit_sample(spark, folder).collect():
        samples[row.gh_name].append(row)

    assert samples.keys() == populations.keys() - {None}
    for greenhouse, rows in samples.items():
        population = populations[greenhouse]
        sample = {row[3:] for row in rows}
        assert sample <= population and len(sample) == min(20, len(population))
        assert sorted(row.draw_no for row in rows) == list(range(1, len(sample) + 1))
        assert {row.population for row in rows} == {len(population)}


def test_sample_is_uniform_and_deterministic_for_given_seed(spark):
    rows = [
        {"gh_name": f"G{greenhouse}", "harvest_date": f"{day:03d}"}
        for greenhouse in range(100)
        for day in range(101)
    ]
    inbound_df = make_staging_df(spark, "daily_inbound", rows)
    sample = audit_sample(inbound_df).collect()
    assert statistics.mean(int(row.harvest_date) for row in sample) == pytest.approx(
        50, abs=3
    )

    reordered_df = make_staging_df(spark, "daily_inbound", rows[::-1] * 2).repartition(
        5
    )
    assert_same_rows(audit_sample(reordered_df), sample)
    assert set(audit_sample(inbound_df, seed=1).collect()) != set(sample)
