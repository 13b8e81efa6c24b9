"""Test that audits and reports handle empty staging tables without producing spurious rows."""

import pytest

from cropledger.catalog import QUERIES

JOBS_WITH_TOTALS_OR_ITERATIONS = [
    "cogs_base_quantities",
    "farmer_identity_clusters",
    "frequent_inbound_keys",
    "gh_code_lineage",
    "gh_status_history",
    "harvest_change_feed",
    "harvest_forecast",
    "harvest_site_rollup",
    "inbound_distinct_estimates",
    "inbound_preview",
    "packing_net_model",
    "stream_unpacked_alerts",
    "weighing_outliers",
]


@pytest.mark.parametrize("name", JOBS_WITH_TOTALS_OR_ITERATIONS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_counts_are_zero_and_not_null(spark, empty_dir):
    assert [
        tuple(row) for row in QUERIES["inbound_step_counts"](spark, empty_dir).collect()
    ] == [(0,) * 10]
    table_counts = QUERIES["staging_row_counts"](spark, empty_dir).collect()
    assert [row.record_count for row in table_counts] == [0] * 8
    null_profile = QUERIES["staging_null_profile"](spark, empty_dir).collect()
    assert {row[2:] for row in null_profile} == {(0, 0, 0, None)}
