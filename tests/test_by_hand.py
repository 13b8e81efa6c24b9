"""Test the mart, reports and audits against hand-calculated results for the small farm dataset."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from cropledger.catalog import QUERIES
from cropledger.functions.dates import CURRENT_PERIOD_END, OPEN_END
from tests.comparison import assert_same_rows
from tests.small_farm import make_timestamp, make_date, rows, write_small_farm

TRIAL_CHILI = "Trial Red Big Chili Ovrand"
JUNE = make_date(6)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on the small farm data, with optional table overrides."""
    return lambda name, **overrides: QUERIES[name](
        spark, write_small_farm(tmp_path, **overrides)
    )


def assert_columns_match(result_df: DataFrame, columns: str, *expected: tuple) -> None:
    assert_same_rows(result_df.select(columns.split()), expected)


def test_batch_totals_count_once_per_duplicate_master_row(query):
    assert_columns_match(
        query("batch_harvest_totals"),
        "batch_id vegetable_variety vegetable_subcategory original_population bruto_kg",
        ("B0", "Chili", TRIAL_CHILI, 10, None),
        # B1's own 3 kg, plus the 4 kg booked to B0, counted twice as its SKU name has two codes.
        ("B1", "Chili", TRIAL_CHILI, 30, 11.0),
        ("B2", "Cherry", "Tomato Cherry", 10, 4.0),
        ("B3", None, None, 0, None),
    )


def test_two_open_stages_double_count_harvest(query):
    assert_columns_match(
        query("open_batch_rollup"),
        "batch_id status actual_population vegetable_variety transplant_date bruto_kg",
        ("B1", "harvesting", 20, "Chili", make_date(6, 1), 22.0),
        ("B2", "growing", 0, "Cherry", make_date(6, 11), 4.0),
        ("B3", "growing", 5, "Kale", None, 0.0),
    )


def test_area_is_allocated_by_plant_count(query):
    assert_columns_match(
        query("batch_area_share"),
        "batch_id gh_population variety_sqm actual_area_sqm actual_gable",
        ("B1", 200, 75.0, 15.0, 0.6),
        ("B2", 200, 25.0, 5.0, 0.2),
        ("B3", 0, None, None, None),
    )


def test_actual_area_is_null_for_zero_capacity_greenhouse(query):
    greenhouses = rows("gh_code area_sqm holes_or_polybag", ("G1", 100.0, 0))
    shares_df = query("batch_area_share", gh_construction=greenhouses)
    assert_columns_match(
        shares_df, "variety_sqm actual_area_sqm", (75.0, None), (25.0, None)
    )


def test_only_open_ended_staff_assignments_are_current(query):
    assert_columns_match(
        query("current_gh_staff"),
        "*",
        ("G1", "nan", "Eli", None, CURRENT_PERIOD_END),
        ("G1", "Fay", "Eli", None, CURRENT_PERIOD_END),
    )


def test_age_target_productivity_is_null_for_batch_without_plants(query):
    assert_columns_match(
        query("batch_age_targets"),
        "*",
        ("G1", "B1", 30, 330, 30, 2.0, 40.0, 0.55),
        ("G1", "B2", 20, 340, 20, 0.5, 0.0, None),
        ("G2", "B3", None, None, 0, None, None, None),
    )


def test_mart_has_one_row_per_batch_and_team(query):
    assert_columns_match(
        query("allocation_mart"),
        """batch_id pic vegetable_subcategory ideal_yield_kg yield_per_plant
        productivity_per_ideal_yield seeding_date""",
        ("B1", "N/A", "Trial Big Chili", 525.0, 1.1, 22 / 525, make_date(5, 1)),
        ("B1", "Fay", "Trial Big Chili", 525.0, 1.1, 22 / 525, make_date(5, 1)),
        ("B2", "N/A", "Tomato Cherry", 150.0, None, 4 / 150, None),
        ("B2", "Fay", "Tomato Cherry", 150.0, None, 4 / 150, None),
        ("B3", "N/A", None, 0.0, 0.0, 0.0, None),
    )


def test_scorecard_counts_batch_once_per_agronomist(query):
    assert_columns_match(
        query("agronomist_scorecard"),
        "*",
        ("Eli", "Trial Big Chili", 1, 1, 20, 22.0, 1, 22 / 525),
        ("Eli", "Tomato Cherry", 1, 1, 0, 4.0, 1, 4 / 150),
        (None, None, 1, 1, 5, 0.0, 0, None),
    )


def test_unknown_and_duplicate_greenhouses_have_null_site(query):
    assert_columns_match(
        query("harvest_site_rollup"),
        "*",
        ("phase", JUNE, "North", "I", 4, 1, 9.0),
        ("phase", JUNE, None, None, 2, 2, 24.0),
        ("site", JUNE, "North", None, 4, 1, 9.0),
        ("site", JUNE, None, None, 2, 2, 24.0),
        ("month", JUNE, None, None, 6, 3, 33.0),
        ("all", None, None, None, 6, 3, 33.0),
    )


def test_harvest_is_attributed_to_most_recently_assigned_named_farmer(query):
    assert_columns_match(
        query("harvest_by_farmer"),
        "*",
        ("Gus", JUNE, 2, 1, 3.0),
        ("Fay", JUNE, 2, 1, 6.0),
        (None, JUNE, 2, 2, 24.0),
    )


def test_harvester_ranking_breaks_ties_by_name(query):
    ranked_df = query("top_harvesters")
    assert_columns_match(
        ranked_df,
        "place harvester_name bruto_kg",
        (1, "Dee", 4.0),
        (2, "Bo", 2.0),
        (3, "Cy", 2.0),
    )


def test_yield_progress_uses_entered_batch_regardless_of_greenhouse(query):
    assert_columns_match(
        query("batch_yield_progress"),
        "*",
        ("B0", make_date(6, 20), 161, 4.0, 4.0, None, None),
        ("B1", make_date(6, 10), 9, 3.0, 3.0, 3.09, 3 / 3.09),
        ("B1", make_date(6, 21), 20, 16.0, 19.0, 15.45, 19 / 15.45),
        ("B2", make_date(6, 20), 9, 2.0, 2.0, 1.0, 2.0),
    )


def test_reconciliation_tolerates_five_percent_higher_packing_weight(query):
    assert_columns_match(
        query("harvest_packing_reconciliation"),
        "*",
        ("G1", make_date(6, 10), 3.0, 3.15, 1.05, "matched"),
        ("G1", make_date(6, 20), 6.0, 1.85, 1.85 / 6, "differs"),
        ("G2", make_date(6, 25), None, 5.0, None, "packing_only"),
        ("G3", make_date(6, 20), 8.0, None, None, "field_only"),
        (" G1", make_date(6, 21), 16.0, None, None, "field_only"),
    )


def test_waste_uses_latest_packing_record(query):
    assert_columns_match(
        query("packing_waste_monthly"), "*", ("Chili", JUNE, 2, 5.0, 3.5, 0.1, 0.2, 1.5)
    )


def test_duplicate_lot_of_unknown_product_violates_two_rules(query):
    counts_df = query("packing_rule_counts")
    assert_columns_match(
        counts_df, "*", (JUNE, "repeated", 2, 0), (JUNE, "unknown_product", 2, 0)
    )


def test_costs_are_compared_only_with_previous_calendar_month(query):
    assert_columns_match(
        query("cogs_monthly_cost"),
        "*",
        (make_date(3), "North", None, 1, 20.0, None, None),
        (make_date(4), "North", None, 1, 90.0, 20.0, 4.5),
        (make_date(6), "North", None, 1, -5.0, None, None),
    )


def test_cost_per_kg_is_null_for_quarter_without_harvest(query):
    quarterly_df = query("gh_cost_per_kg")
    assert_columns_match(
        quarterly_df,
        "*",
        ("G1", make_date(1), 0.0, 20.0, None),
        ("G1", make_date(4), 9.0, 90.0, 10.0),
    )


def test_quantity_conversion_uses_first_rule_per_unit(query):
    assert_columns_match(
        query("cogs_base_quantities"),
        "*",
        ("Lime", "g", 2, 29_500.0),
        ("Lime", None, 1, None),
    )


def test_greenhouse_is_idle_until_next_transplant(query):
    assert_columns_match(
        query("gh_idle_periods"), "*", ("G1", make_date(5, 11), make_date(5, 31), 21)
    )


def test_latest_status_ignores_late_update_to_earlier_stage(query):
    assert_columns_match(
        query("latest_batch_status"),
        "batch_id status is_open",
        ("B0", "finished", False),
        ("B1", "harvesting", True),
        ("B2", "growing", True),
        ("B3", "growing", True),
    )


def test_unchanged_resynced_row_creates_no_new_version(query):
    assert_columns_match(
        query("gh_status_history").filter("batch_id = 'B0'"),
        "status version_no actual_population valid_from valid_to",
        ("growing", 1, 10.0, make_timestamp(1, 10), make_timestamp(6, 30)),
        ("growing", 2, 9.0, make_timestamp(6, 30), None),
        ("finished", 1, 9.0, make_timestamp(5, 10), None),
    )


def test_empty_string_counts_as_missing_but_nan_string_does_not(query):
    column_names = "'harvest_date', 'harvester_name', 'pic_1', 'id_farmer'"
    assert_columns_match(
        query("staging_null_profile").filter(f"column_name IN ({column_names})"),
        "*",
        ("daily_inbound", "harvest_date", 9, 0, 1, 1 / 9),
        ("daily_inbound", "harvester_name", 9, 4, 0, 4 / 9),
        ("pic_allocation", "pic_1", 5, 0, 0, 0.0),
        ("mitra_group", "id_farmer", 0, 0, 0, None),
    )


def test_preview_breaks_ties_by_date_string(query):
    weights = [32.0, 16.0, 8.0, 2.0, 4.0]
    assert_columns_match(
        query("inbound_preview"), "preview_no bruto_kg", *enumerate(weights, 1)
    )


def test_late_arrival_profile_buckets_rows_by_lag(query):
    assert_columns_match(
        query("late_arrival_profile").filter(
            "table_name = 'daily_inbound' OR lag_band = 'later'"
        ),
        "lag_band row_count max_lag_days row_share",
        ("early", 1, -21, 1 / 9),
        ("same_day", 2, 0, 2 / 9),
        ("week", 4, 2, 4 / 9),
        ("month", 1, 8, 1 / 9),
        ("undated", 1, None, 1 / 9),
        ("later", 1, 171, 1 / 5),
    )


def test_whitespace_audit_flags_leading_space(query):
    flagged_df = query("key_whitespace_audit")
    assert_columns_match(
        flagged_df, "*", ("daily_inbound", "gh_name", " G1", True, False, False, 1)
    )


def test_orphan_keys_include_null_but_not_duplicate_master_codes(query):
    assert_columns_match(
        query("orphan_keys"),
        "*",
        ("daily_inbound", "gh_name", " G1", 1),
        ("daily_inbound", "batch_number", "B9", 1),
        ("daily_inbound", "batch_number", None, 1),
        ("packing_house", "harvest_name_final", "Kale", 2),
    )


def test_status_duplicate_groups_count_rows_and_distinct_versions(query):
    groups_df = query("status_duplicate_groups")
    assert_columns_match(
        groups_df,
        "*",
        (
            "B0",
            "G1",
            "Chili",
            make_date(1, 10),
            3,
            2,
            make_timestamp(1, 10),
            make_timestamp(6, 30),
        ),
    )


def test_timeline_audit_flags_gap_and_unclosed_stage(query):
    assert_columns_match(
        query("status_timeline_audit"),
        "batch_id end_date next_status next_start_date problem days_off",
        ("B0", make_date(5, 8), "finished", make_date(5, 10), "gap", 2),
        ("B1", OPEN_END, "harvesting", make_date(6, 10), "left_open", None),
    )


def test_batch_overlap_starts_at_later_sowing_date(query):
    assert_columns_match(
        query("batch_overlaps"),
        "*",
        ("G1", "Chili", "B0", "B1", make_date(5, 1), make_date(5, 10), 10),
    )


def test_weight_entered_in_grams_is_flagged_as_outlier(query):
    weights = [(float(kg),) for kg in [1, 2, 3, 4, 5, 6, 7, 8, 27, 5000, 5000]]
    weighings = rows(
        "bruto_kg", *weights, harvest_date="2025-06-10", batch_number="B1", gh_name="G1"
    )
    assert_columns_match(
        query("weighing_outliers", daily_inbound=weighings),
        "bruto_kg median_kg mad_kg robust_score",
        (5000.0, 5.5, 2.5, 4994.5 / (1.4826 * 2.5)),
    )


def test_value_audit_accepts_amounts_within_tolerance(query):
    violations_df = query("cogs_value_audit")
    assert_columns_match(
        violations_df,
        "usage_id bad_value bad_conversion bad_month",
        ("U3", True, True, True),
    )


def test_step_counts_account_for_every_weighing(query):
    assert_columns_match(
        query("inbound_step_counts"), "*", (9, 8, 7, 1, 5, 2, 0, 1, 3, 2)
    )


def test_late_arriving_rows_add_change_and_remove_totals(query):
    early = datetime(2024, 12, 31)
    late = make_timestamp(1, 1, hour=0)
    weighings = rows(
        "harvest_date sku_name bruto_kg synced_at",
        *[(f"2024-12-0{day}", "Chili A", 1.0, early) for day in (1, 2, 3)],
        ("2024-12-01", "Chili A", 1.0, late),
        ("2024-12-02", "Chili A", 2.0, late),
        ("2024-12-03", "A slip", 2.0, late),
        ("2024-12-04", "Chili A", 4.0, late),
        batch_number="B0",
        gh_name="G1",
    )
    assert_columns_match(
        query("harvest_change_feed", daily_inbound=weighings),
        "harvest_date change_type old_kg new_kg",
        (date(2024, 12, 2), "changed", 1.0, 3.0),
        (date(2024, 12, 3), "removed", 1.0, None),
        (date(2024, 12, 4), "added", None, 4.0),
    )


def test_harvest_methods_differ_when_previous_batch_was_entered(query):
    assert_columns_match(
        query("harvest_method_diff"),
        "*",
        (make_date(6, 20), "B0", "G1", 4.0, None, "typed_only"),
        (make_date(6, 20), "B1", "G1", None, 4.0, "assigned_only"),
        # B2 has no sowing date, so no harvest date can be assigned to it.
        (make_date(6, 20), "B2", "G1", 2.0, None, "typed_only"),
        # Assignment needs no entered batch ID, and neither method rejects a negative weight.
        (make_date(6, 22), "B1", "G1", None, -1.0, "assigned_only"),
    )


def test_mistyped_years_are_mismatches_even_for_open_batches_without_sowing_date(query):
    weighings = rows(
        "harvest_date batch_number",
        ("2025-06-20", "B0"),
        ("2025-07-01", "B1"),
        ("2042-06-20", "B1"),
        ("2025-06-11", "B2"),
        ("2004-06-20", "B2"),
        ("2025-06-25", "B3"),
        gh_name="G1",
        sku_name="Chili A",
        bruto_kg=1.0,
    )
    assert_columns_match(
        query("harvest_batch_mismatches", daily_inbound=weighings),
        "harvest_date batch_id problem",
        (make_date(6, 20), "B0", "after_end"),
        (date(2042, 6, 20), "B1", "after_end"),
        (date(2004, 6, 20), "B2", "before_sowing"),
        (make_date(6, 25), "B3", "other_greenhouse"),
    )


def test_root_causes_distinguish_rejected_master_rows_from_unknown_keys(query):
    assert_columns_match(
        query("quarantine_root_causes"),
        "*",
        ("gh_name", "G3", 1, 0, 8.0, "rejected_master_row"),
        ("gh_name", " G1", 1, 1, 16.0, "not_in_sheet"),
        ("batch_id", "B9", 1, 0, 8.0, "not_in_sheet"),
    )


def test_wide_key_upsert_inserts_on_population_change_and_updates_on_leader_change(
    query,
):
    early = datetime(2024, 12, 31)
    status_rows = rows(
        "batch_id actual_population leader synced_at",
        ("B0", 10.0, "Ana", early),
        ("B0", 9.0, "Ana", make_timestamp(2)),
        ("B1", 30.0, "Ana", early),
        ("B1", 30.5, "Cy", make_timestamp(2)),
        gh_name="G1",
        vegetable_variety="Chili",
        status="growing",
        start_date="2024-12-01",
    )
    assert_columns_match(
        query("gh_status_wide_upsert", gh_status=status_rows),
        "batch_id actual_population leader last_action",
        ("B0", 10, "Ana", "kept"),
        ("B0", 9, "Ana", "inserted"),
        ("B1", 30, "Cy", "updated"),
    )
