"""Tests that the skew-resistant operators match naive reference implementations."""

import itertools
import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, desc, floor

from cropledger.operators.graphs import connected_components, resolve_chains
from cropledger.operators.medians import with_median_and_deviation
from cropledger.operators.periods import join_periods, sum_by_period
from cropledger.operators.sequences import top_n_per_group, with_lag_and_lead
from cropledger.operators.similarity import find_fuzzy_matches
from tests.brute_force import edit_distance
from tests.comparison import assert_same_rows
from tests.frames import make_df


@pytest.mark.parametrize("small", [0, 50, 100_000])
def test_medians_are_exact_for_any_group_size_threshold(spark, small):
    rng = random.Random(5)
    groups = {
        f"spread {size}": [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in (1, 2, 3, 50, 51, 4000, 4001)
    }
    groups["tied"] = [float(rng.randrange(3)) for _ in range(1000)]
    groups["halves"] = [1.0] * 300 + [9.0] * 300
    rows = [(name, value) for name, values in groups.items() for value in values]

    expected = []
    for name, values in groups.items():
        median = statistics.median(values)
        deviation = statistics.median(abs(value - median) for value in values)
        expected += [(name, value, len(values), median, deviation) for value in values]
    repartitioned_df = make_df(spark, "name string, kg double", rows).repartition(7)
    assert_same_rows(
        with_median_and_deviation(repartitioned_df, ["name"], "kg", small), expected
    )


def test_period_joins_match_brute_force(spark):
    rng = random.Random(3)
    dates = [date(2023, 1, 1) + timedelta(rng.randrange(2500)) for _ in range(40)]
    dates += [None, date(1969, 12, 31), date(1901, 5, 5), date(2099, 12, 31)]
    keys = ["a", "a", "b", None]
    days = [(n, rng.choice(keys), rng.choice(dates)) for n in range(150)]
    periods = [(n, rng.choice(keys), *rng.choices(dates, k=2)) for n in range(120)]
    join_args = (
        make_df(spark, "day_no int, key string, day date", days),
        make_df(spark, "period_no int, key string, start date, end date", periods),
        ["key"],
        "day",
        ("start", "end"),
    )

    matched_pairs = [
        (day_no, period_no)
        for day_no, key, day in days
        for period_no, period_key, start, end in periods
        if None not in (key, day, start, end)
        and key == period_key
        and start <= day <= end
    ]
    unmatched_days = [
        (n, None)
        for n in set(range(len(days))) - {day_no for day_no, _ in matched_pairs}
    ]
    for how, expected in [
        ("inner", matched_pairs),
        ("left", matched_pairs + unmatched_days),
    ]:
        assert_same_rows(
            join_periods(*join_args, how).select("day_no", "period_no"), expected
        )

    expected_totals = dict.fromkeys(range(len(periods)))
    for day_no, period_no in matched_pairs:
        expected_totals[period_no] = (expected_totals[period_no] or 0) + day_no
    totals_df = sum_by_period(*join_args, "day_no").select("period_no", "day_no")
    assert_same_rows(totals_df, expected_totals.items())


def test_lag_and_lead_cross_bucket_boundaries(spark):
    rng = random.Random(6)
    groups = {
        "alone": [4],
        "sparse": [1, 500, 501],
        "dense": sorted(rng.sample(range(99), 60)),
    }
    df = make_df(
        spark, "key string, at int", [(key, at) for key in groups for at in groups[key]]
    )
    result_df = with_lag_and_lead(df, ["key"], ["at"], floor(col("at") / 10))
    expected = [
        (key, *entry)
        for key, times in groups.items()
        for entry in zip(times, itertools.count(1), [None, *times], [*times[1:], None])
    ]
    assert_same_rows(
        result_df.select("key", "at", "position", "previous.at", "next.at"), expected
    )


def test_top_n_keeps_all_rows_of_groups_smaller_than_n(spark):
    df = make_df(spark, "key string, kg int", [("a", 1), ("a", 3), ("a", 2), (None, 7)])
    top_n_df = top_n_per_group(df, ["key"], [desc("kg")], 2, "place")
    assert_same_rows(top_n_df, [("a", 3, 1), ("a", 2, 2), (None, 7, 1)])


def test_chains_of_any_length_resolve_and_cycles_return_null(spark):
    chain = [(n, n - 1, 2.0) for n in range(1, 38)]
    cycle = [(100 + n, 100 + (n + 1) % 4, 0.5) for n in range(4)]
    edges_into_cycles = [(200, 201, 1.0), (201, 100, 1.0), (300, 300, 1.0)]
    edges_df = make_df(
        spark,
        "source int, target int, factor double",
        chain + cycle + edges_into_cycles,
    )
    expected = [(n, 0, n, 2.0**n) for n, _, _ in chain]
    expected += [
        (source, None, None, None) for source, _, _ in cycle + edges_into_cycles
    ]
    assert_same_rows(resolve_chains(edges_df), expected)


def test_connected_components_match_naive_set_union(spark):
    rng = random.Random(7)
    edges = list(itertools.pairwise(rng.sample(range(-40, 40), 80)))
    edges += [(999, leaf) for leaf in range(500, 600)]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(170)]
    edges += [(2000, 2000), *edges[:5]]

    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_fuzzy_matching_matches_brute_force(spark):
    # Synthetic strings use a small alphabet so both dense and sparse length buckets have matches.
    rng = random.Random(8)

    def generate_texts(group: str, count: int) -> set[tuple[str, str]]:
        lengths = rng.choices([0, 1, 2, 4, 5, 5, 6, 6, 6, 9], k=count)
        return {
            (group, "".join(rng.choices("ab\xa0🌶", k=length))) for length in lengths
        }

    long_text = "x" * 3000
    entries = (
        generate_texts("large", 400)
        | generate_texts("small", 6)
        | {("large", f"a{long_text}b")}
    )
    probes = (
        generate_texts("large", 80)
        | generate_texts("small", 40)
        | generate_texts("none", 3)
        | {("large", long_text)}
    )
    expected = [
        (group, text, entry, distance)
        for group, text in probes
        for entry_group, entry in entries
        if group == entry_group and len(text) < 99 and len(entry) < 99
        if (distance := edit_distance(text, entry)) <= 2
    ]
    matches_df = find_fuzzy_matches(
        make_df(spark, "group string, text string", probes),
        make_df(spark, "group string, entry string", entries),
    )
    assert_same_rows(matches_df, [*expected, ("large", long_text, f"a{long_text}b", 2)])
