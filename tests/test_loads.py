"""Test how load jobs modify already populated tables, using small handwritten staging tables."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cropledger.catalog import JOBS
from cropledger.loads import (
    assignment,
    costs,
    harvest,
    masters,
    packing,
    people,
    status,
)
from cropledger.loads.derived import DerivedTables
from cropledger.loads.run import Run
from cropledger.operators.cleaning import EmptyInputError
from cropledger.repairs.quarantine import RECOVERED_HARVEST, WORK_LIST
from cropledger.sources.staging import MissingColumnsError, Staging, SyncWindow
from cropledger.sources.warehouse import MissingTableError
from tests.comparison import assert_same_rows, get_data_file_mtimes
from tests.odd_tables import write_table

EARLY = datetime(2024, 6, 1)
CUTOFF = datetime(2024, 7, 1)
LATE = datetime(2024, 7, 20)
FIRST_TIME = datetime(2024, 7, 1, 1)
SECOND_TIME = datetime(2024, 8, 1, 1)

SKU = {
    "sku_name": "Kale",
    "sku_other_name": "K",
    "sku_category": "Leafy",
    "vegetable_variant": "V",
}
BATCH = {"batch_id": "B", "gh_name": "G", "vegetable_variety": "V"}
MASTER_TABLES = {
    "vegetable_master": [{"vegetable_variant": "V", "vegetable_category": "Leafy"}],
    "harvest_master": [
        {**SKU, "sku_code": sku, "sku_variant_name": sku} for sku in ("S1", "S2")
    ],
    "gh_construction": [{"gh_code": "G"}],
    "batch_master": [{**BATCH, "batch_start_date": "2024-01-01"}],
}


@pytest.fixture
def two_runs(spark, tmp_path, warehouse):
    """Return a function that writes staging tables and builds runs before and after the cutoff."""

    def make_runs(**tables: list[dict]) -> tuple[Run, Run]:
        for table, rows in {**MASTER_TABLES, **tables}.items():
            write_table(tmp_path, table, rows)
        staging = Staging(spark, str(tmp_path))
        window = SyncWindow(until=CUTOFF)
        lookups = DerivedTables(staging)
        first = Run("test", staging, warehouse, FIRST_TIME, window, lookups)
        return first, replace(first, time=SECOND_TIME, window=SyncWindow(since=CUTOFF))

    return make_runs


def make_weighing(
    harvest_date: str, kg: float, synced_at: datetime, sku: str = "S1"
) -> dict:
    keys = {
        "harvest_date": harvest_date,
        "batch_number": "B",
        "gh_name": "G",
        "sku_name": sku,
    }
    return {**keys, "bruto_kg": kg, "synced_at": synced_at}


# Late arrivals: a duplicate and a new row in March, an unknown SKU that sorts first in April, none in May.
WEIGHINGS = [
    make_weighing("2024-03-01", 1.0, EARLY),
    make_weighing("2024-03-01", 1.0, LATE),
    make_weighing("2024-03-01", 2.0, LATE),
    make_weighing("2024-04-01", 4.0, EARLY),
    make_weighing("2024-04-01", 8.0, LATE, sku="Mistyped"),
    make_weighing("2024-05-01", 16.0, EARLY),
    make_weighing("2024-07-10", 32.0, LATE),
]


def test_harvest_upsert_applies_late_weighings_and_is_idempotent(two_runs, warehouse):
    first, second = two_runs(daily_inbound=WEIGHINGS)
    for run in (first, second, second):
        harvest.upsert_harvest(run)
    assert_same_rows(
        second.actions_on(harvest.HARVEST).select("bruto_kg", "last_action"),
        [(3.0, "updated"), (4.0, "kept"), (16.0, "kept"), (32.0, "inserted")],
    )
    assert_same_rows(
        warehouse.read(harvest.HARVEST_ERRORS).select(
            "bruto_kg", "error_reason", "error_date"
        ),
        [(12.0, "Invalid harvest variant name; ", "2024-08-01")],
    )


def test_month_reload_clears_rejected_month_and_skips_unaffected_partitions(
    two_runs, warehouse
):
    first, second = two_runs(daily_inbound=WEIGHINGS)
    harvest.reload_harvest_months(first)
    may_partition = f"{warehouse.table(harvest.HARVEST).path}/month=202405"
    mtimes_before = get_data_file_mtimes(may_partition)
    for _ in range(2):
        harvest.reload_harvest_months(second)
    assert mtimes_before and get_data_file_mtimes(may_partition) == mtimes_before
    assert_same_rows(
        warehouse.read(harvest.HARVEST).select("bruto_kg", "loading_datetime"),
        [(3.0, SECOND_TIME), (16.0, FIRST_TIME), (32.0, SECOND_TIME)],
    )


def test_each_yearly_sheet_has_its_own_rule_and_error_table(two_runs, warehouse):
    days = ["2022-12-31", "2024-03-01", "2026-01-01"]
    duplicates = [make_weighing(day, 1.0, EARLY) for day in days] * 2
    run, _ = two_runs(
        daily_inbound=[
            *duplicates,
            make_weighing("2024-03-02", 5.0, EARLY, sku="Mistyped"),
        ]
    )
    harvest.build_harvest_from_sheets(run)
    totals_df = warehouse.read(harvest.HARVEST).select(
        harvest.source_sheet_name(), "bruto_kg"
    )
    assert_same_rows(totals_df, [("2024", 1.0), ("2025", 1.0)])
    assert (
        warehouse.read(
            replace(harvest.HARVEST_ERRORS, name="harvest_errors_2024")
        ).count()
        == 1
    )


def test_assigned_totals_replace_all_stored_skus_for_same_day(two_runs, warehouse):
    # The late weighing gives S1 the same total as S2, so S2 is dropped as a duplicate.
    weighings = [(1.0, EARLY, "S1"), (3.0, EARLY, "S2"), (2.0, LATE, "S1")]
    first, second = two_runs(
        daily_inbound=[make_weighing("2024-03-01", *args) for args in weighings]
    )
    for run in (first, second, second):
        assignment.upsert_assigned_harvest(run)
    stored_df = warehouse.read(assignment.ASSIGNED_HARVEST)
    assert_same_rows(
        stored_df.select("harvest_variant_name", "bruto_kg"), [("S1", 3.0)]
    )


def test_status_upsert_rerun_does_not_duplicate_null_key_rows(two_runs):
    def make_status(start: str | None, leader: str | None, synced_at: datetime) -> dict:
        return {**BATCH, "start_date": start, "leader": leader, "synced_at": synced_at}

    status_rows = [
        make_status("2024-01-01", "Ana", EARLY),
        make_status("2024-01-01", None, LATE),
    ]
    status_rows += [
        make_status("2024-02-01", "Ana", EARLY),
        make_status("2024-02-01", "Cy", LATE),
    ]
    first, second = two_runs(gh_status=[*status_rows, make_status(None, "Dee", LATE)])
    for run in (first, second, second):
        status.upsert_status(run)
    assert_same_rows(
        second.actions_on(status.STATUS).select("leader", "last_action"),
        [("Ana", "kept"), ("Cy", "updated"), ("Dee", "inserted")],
    )


def test_packing_upsert_preserves_original_variant_on_update(two_runs):
    day = date(2024, 3, 1)
    lot = {
        "tanggal_proses": day,
        "tanggal_panen": day,
        "gh_actual": "G",
        "bruto_kg": 9.0,
    }

    def make_record(variant: str, net_kg: float, synced_at: datetime) -> dict:
        names = {"harvest_name_final": "Kale", "harvest_variant_name": variant}
        return {**lot, **names, "netto_kg": net_kg, "synced_at": synced_at}

    records = [
        make_record("S1", 8.0, EARLY),
        make_record("S2", 7.0, CUTOFF),
        make_record("S2", 6.0, LATE),
    ]
    first, second = two_runs(packing_house=records)
    for run in (first, second):
        packing.upsert_packing(run)
    stored_df = second.actions_on(packing.PACKING)
    assert_same_rows(
        stored_df.select("harvest_variant_name", "netto_kg", "last_action"),
        [("S1", 6.0, "updated")],
    )


def test_booking_moves_to_new_month_when_date_changes(two_runs, warehouse):
    booking = {"usage_id": "U", "quantity_used": 1.0}
    transactions = [
        {**booking, "usage_date": date(2024, 3, 1), "synced_at": EARLY},
        {**booking, "usage_date": date(2024, 4, 1), "synced_at": LATE},
        {**booking, "usage_id": "", "synced_at": EARLY},
        {**booking, "quantity_used": None, "synced_at": LATE},
    ]
    first, second = two_runs(cogs_transaction=transactions)
    for run in (first, second, second):
        costs.upsert_bookings(run)
    stored_df = second.actions_on(costs.BOOKINGS).select("usage_date", "last_action")
    assert_same_rows(stored_df, [(date(2024, 4, 1), "updated")])
    errors_df = warehouse.read(costs.BOOKING_ERRORS).select("loading_datetime")
    assert_same_rows(errors_df, [(FIRST_TIME,), (SECOND_TIME,)])


@pytest.mark.parametrize(
    ("job", "replaced", "appended"),
    [
        (masters.load_vegetables, [masters.VEGETABLES], [masters.VEGETABLE_ERRORS]),
        (masters.load_skus, [masters.SKUS], [masters.SKU_ERRORS]),
        (masters.load_greenhouses, [masters.GREENHOUSES], [masters.GREENHOUSE_ERRORS]),
        (masters.load_batches, [masters.BATCHES, masters.BATCH_ERRORS], []),
        (masters.load_ideal_yield, [masters.IDEAL_YIELD], []),
        (people.load_enrolments, [people.ENROLMENT_ERRORS], [people.ENROLMENTS]),
        (costs.load_units, [costs.UNITS], [costs.UNIT_ERRORS]),
        (status.load_status, [status.STATUS], [status.STATUS_ERRORS]),
        (harvest.rebuild_harvest, [harvest.HARVEST], [harvest.HARVEST_ERRORS]),
        (harvest.append_harvest, [], [harvest.HARVEST, harvest.HARVEST_ERRORS]),
    ],
)
def test_rerun_overwrites_or_appends(odd, warehouse, job, replaced, appended):
    for run_time in (FIRST_TIME, SECOND_TIME):
        job(Run("test", odd, warehouse, run_time, lookups=DerivedTables(odd)))
    for spec in replaced + appended:
        times = (
            warehouse.read(spec)
            .selectExpr("cast(loading_datetime AS timestamp_ntz)")
            .collect()
        )
        expected = {SECOND_TIME} if spec in replaced else {FIRST_TIME, SECOND_TIME}
        assert {row[0] for row in times} == expected


# Jobs that accept empty input or do not read any daily-synced staging table.
JOBS_ALLOWING_EMPTY_INPUT = {
    "load_greenhouses",
    "load_materials",
    "load_raw_weighings",
    "publish_status_history",
    "publish_work_list",
    "replay_quarantine",
}


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_ALLOWING_EMPTY_INPUT))
def test_empty_input_fails_job_before_writing(spark, empty_dir, warehouse, name):
    with pytest.raises(EmptyInputError):
        JOBS[name](Run(name, Staging(spark, empty_dir), warehouse, FIRST_TIME))
    assert not get_data_file_mtimes(warehouse.folder)


@pytest.mark.parametrize(
    "name",
    [
        "upsert_harvest",
        "load_batches",
        "load_status",
        "upsert_packing",
        "publish_work_list",
    ],
)
def test_missing_master_tables_fail_job_before_writing(odd, warehouse, name):
    with pytest.raises(MissingTableError):
        JOBS[name](Run(name, odd, warehouse, FIRST_TIME))
    assert not Path(warehouse.folder).exists()


def test_master_with_all_rows_rejected_is_empty_not_missing(two_runs, warehouse):
    run = replace(two_runs(gh_construction=[{"gh_code": "G"}] * 2)[0], lookups=None)
    for job in (
        masters.load_vegetables,
        masters.load_greenhouses,
        masters.load_batches,
    ):
        job(run)
    assert_same_rows(warehouse.read(masters.BATCH_ERRORS).select("batch_id"), [("B",)])


@pytest.mark.parametrize(
    "whole_log", [True, False], ids=["full runs", "nightly windows"]
)
def test_work_list_has_each_open_error_once_and_drops_resolved(
    two_runs, warehouse, whole_log
):
    def run_nightly_jobs(run_index: int, gh_codes: list[str]) -> list[tuple]:
        status_rows = [
            {**BATCH, "batch_id": name, "synced_at": EARLY} for name in ("B", "Unknown")
        ]
        weighings = [
            make_weighing("2024-03-01", 1.0, EARLY),
            make_weighing("2024-03-02", 2.0, EARLY, sku="s1"),
        ]
        greenhouses = [{"gh_code": code} for code in gh_codes]
        run = two_runs(
            gh_construction=greenhouses, gh_status=status_rows, daily_inbound=weighings
        )[run_index]
        run = replace(
            run, lookups=None, window=SyncWindow() if whole_log else run.window
        )
        for name in (
            "load_vegetables",
            "load_skus",
            "load_greenhouses",
            "load_batches",
        ):
            JOBS[name](run)
        (status.load_status if whole_log else status.upsert_status)(run)
        for name in ("upsert_harvest", "publish_work_list", "replay_quarantine"):
            JOBS[name](run)
        return (
            warehouse.read(WORK_LIST)
            .select("job", "gh_name", "batch_id", "bruto_kg")
            .collect()
        )

    unresolved_errors = [
        ("gh_master_load", " H", None, None),
        ("gh_status_load", "G", "Unknown", None),
        ("inbound_daily_errors", "G", "B", 2.0),
    ]
    duplicate_key_errors = [
        *[("gh_master_load", "G", None, None)] * 2,
        ("batch_master_load", "G", "B", None),
        ("gh_status_load", "G", "B", None),
        ("inbound_daily_errors", "G", "B", 1.0),
    ]
    assert_same_rows(
        run_nightly_jobs(0, ["G", "G", " H"]), unresolved_errors + duplicate_key_errors
    )
    assert_same_rows(run_nightly_jobs(1, ["G", " H"]), unresolved_errors)
    # A total stays in the recovered table until a run loads it.
    recovered_df = warehouse.read(RECOVERED_HARVEST).select("bruto_kg")
    assert_same_rows(recovered_df, [(2.0,)] if whole_log else [(1.0,), (2.0,)])


def test_material_load_rejects_rows_missing_required_fields(two_runs, warehouse):
    material = {"material_id": "M", "material_name": "Twine", "unit": "roll"}
    incomplete_rows = [{**material, "material_id": None}, {**material, "unit": None}]
    run, _ = two_runs(cogs_material=[material, material, *incomplete_rows])
    costs.load_materials(run)
    assert warehouse.read(costs.MATERIALS).count() == 2
    assert_same_rows(
        warehouse.read(costs.MATERIAL_ERRORS).select("material_id_na"), [(1,), (0,)]
    )
    with pytest.raises(EmptyInputError):
        costs.load_materials(two_runs(cogs_material=[])[0])


def drop_columns(path: str, *columns: str) -> None:
    pq.write_table(pq.read_table(path).drop_columns(columns), path)


def test_missing_source_column_fails_job(two_runs):
    run, _ = two_runs(daily_inbound=WEIGHINGS)
    drop_columns(run.staging.path("daily_inbound"), "bruto_kg")
    with pytest.raises(MissingColumnsError, match="bruto_kg"):
        harvest.upsert_harvest(run)


def test_missing_construction_columns_are_defaulted_and_logged(two_runs, caplog):
    run, _ = two_runs()
    drop_columns(run.staging.path("gh_construction"), "phase_breakdown", "table_count")
    masters.load_greenhouses(run)
    greenhouses_df = run.warehouse.read(masters.GREENHOUSES)
    assert_same_rows(
        greenhouses_df.select("phase", "phase_breakdown", "no_of_tables"),
        [(None, "", 0.0)],
    )
    assert "lacks phase_breakdown, no_of_tables" in caplog.text
