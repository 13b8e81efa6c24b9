"""Test that each CLI command dispatches to its job with the given options."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest

from cropledger.catalog import QUERIES
from cropledger.cli import main
from cropledger.definitions import get_definition
from cropledger.loads.costs import BOOKING_ERRORS
from cropledger.loads.csv_imports import IMPORTED_BATCHES
from cropledger.loads.masters import IDEAL_YIELD
from cropledger.models.scores import MODEL_SCORES
from cropledger.plans import nightly
from cropledger.sources.warehouse import TableSpec
from cropledger.streaming.boards import STATUS_BOARD, WEEKLY_HARVEST
from tests.comparison import assert_matches_sql, assert_same_rows, get_data_file_mtimes


@pytest.fixture
def cropledger(odd_dir, warehouse):
    return lambda *args: main(
        [*args, "--staging", odd_dir, "--warehouse", warehouse.folder]
    )


def test_job_records_run_time_in_farm_timezone(cropledger, warehouse):
    cropledger("job", "load_ideal_yield", "--run-time", "2025-06-30T18:00Z")
    assert warehouse.read(IDEAL_YIELD).first().loading_datetime == datetime(
        2025, 7, 1, 1
    )


def test_job_reads_only_rows_in_sync_window(cropledger, warehouse):
    cropledger("job", "report_booking_errors", "--since", "2030-01-01")
    assert warehouse.read(BOOKING_ERRORS).isEmpty()
    cropledger("job", "report_booking_errors", "--until", "2030-01-01")
    assert not warehouse.read(BOOKING_ERRORS).isEmpty()


def test_query_result_is_stored_and_printed(cropledger, warehouse, odd_dir, capsys):
    cropledger("query", "inbound_preview")
    assert "preview_no" in capsys.readouterr().out
    stored_df = warehouse.read(TableSpec("results/inbound_preview"))
    assert_matches_sql(stored_df, get_definition("inbound_preview"), odd_dir)


def test_import_model_and_stream_commands_populate_tables(
    cropledger, warehouse, tmp_path
):
    (tmp_path / "batches.csv").write_text("B1,G1,V1,,,,40,")
    cropledger("import", "import_batches", str(tmp_path / "batches.csv"))
    cropledger("model", "publish_net_weights", "2025-01-01")
    cropledger("stream", "track_stages")
    for spec in (IMPORTED_BATCHES, MODEL_SCORES, STATUS_BOARD):
        assert not warehouse.read(spec).isEmpty()


def test_export_fails_if_target_exists(spark, cropledger, warehouse, tmp_path):
    cropledger("job", "load_ideal_yield")
    export_args = [
        "export",
        IDEAL_YIELD.name,
        "orc",
        "--option",
        "path",
        str(tmp_path / "copy"),
    ]
    cropledger(*export_args)
    assert_same_rows(
        spark.read.orc(str(tmp_path / "copy")), warehouse.read(IDEAL_YIELD)
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cropledger(*export_args)


def test_export_sorts_by_given_column(cropledger, tmp_path):
    cropledger("job", "load_greenhouses")
    target_args = ["json", "--option", "path", str(tmp_path / "copy")]
    cropledger("export", "gh_master_errors", *target_args, "--sort-by", "gh_code")
    lines = "".join(
        file.read_text("utf-8") for file in sorted(tmp_path.glob("copy/part-*"))
    )
    codes = [json.loads(line)["gh_code"] for line in lines.split("\n") if line]
    assert len(set(codes)) > 2 and codes == sorted(codes)


def test_obsolete_lists_only_files_from_previous_versions(
    cropledger, warehouse, capsys
):
    cropledger("job", "load_packing")
    manifests = Path(warehouse.folder).rglob("*.json")
    old_files = {
        f"file:{file}" for file in [*get_data_file_mtimes(warehouse.folder), *manifests]
    }
    cropledger("job", "load_packing")
    cropledger("obsolete", "packing_house")
    assert set(capsys.readouterr().out.split()) == old_files


def test_source_override_accepts_glob_of_yearly_csv_files(
    cropledger, warehouse, tmp_path
):
    header = (
        "gh_name,harvest_date,bruto_kg,synced_at,batch_number,sku_name,harvester_name\n"
    )
    for year, kg in [(2023, "1.5"), (2024, "2"), (2025, "heavy")]:
        record = f"G,{year}-03-01,{kg},{year}-03-01 08:00:00,,,\n"
        (tmp_path / f"inbound_{year}.csv").write_text(header + record)
    cropledger(
        "stream",
        "total_weeks",
        "--source",
        "daily_inbound",
        "csv",
        f"{tmp_path}/inbound_*",
    )
    assert_same_rows(
        warehouse.read(WEEKLY_HARVEST).select("on_time_kg"), [(1.5,), (2.0,)]
    )


@pytest.mark.parametrize(
    ("kind", "content"),
    [
        ("json", '{"days_from_transplant": 3, "gh_yield": 0.5, "cumulative_yield": 2}'),
        ("csv", "cumulative_yield,gh_yield,days_from_transplant\n2,0.5,3"),
    ],
)
def test_job_reads_from_source_override(cropledger, warehouse, tmp_path, kind, content):
    (tmp_path / "curve").write_text(content)
    cropledger(
        "job",
        "load_ideal_yield",
        "--source",
        "ideal_yield",
        kind,
        str(tmp_path / "curve"),
    )
    assert_same_rows(
        warehouse.read(IDEAL_YIELD).drop("loading_datetime"), [(3, 0.5, 2.0)]
    )
    with pytest.raises(ValueError, match="ideal_yeld"):
        cropledger(
            "job", "load_ideal_yield", "--source", "ideal_yeld", kind, str(tmp_path)
        )


def test_refresh_retries_after_delay_and_reports_failed_job(
    empty_dir, warehouse, monkeypatch
):
    delays = []
    monkeypatch.setattr(nightly, "sleep", delays.append)
    path_args = ["--staging", empty_dir, "--warehouse", warehouse.folder]
    with pytest.raises(nightly.RefreshError, match="vegetable_master_load"):
        main(["refresh", *path_args, "--retry-delay", "90"])
    assert delays == [90]


def test_help_shows_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "The five weighings that arrived last." in capsys.readouterr().out


def test_documented_queries_match_catalog():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert set(re.findall(r"^\| `(\w+)`", page, re.MULTILINE)) == QUERIES.keys()
