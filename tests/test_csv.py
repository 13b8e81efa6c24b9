"""Test CSV round trips and imports. The malformed records are synthetic."""

import random
from datetime import date, datetime

import pytest

from cropledger.loads import csv_imports
from cropledger.loads.run import Run
from cropledger.sources.csv_files import (
    read_csv_by_header,
    read_csv_by_position,
    write_csv,
)
from cropledger.sources.warehouse import TableSpec
from tests.comparison import assert_same_rows
from tests.frames import make_df

BATCH_RECORD = "B1,G1,V1,2024-01-02,,2099-12-31,40,2025-07-01 01:00:00"


@pytest.fixture
def run(odd, warehouse) -> Run:
    return Run("import", odd, warehouse, datetime(2025, 7, 1, 1))


@pytest.mark.parametrize("header", [True, False])
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path, header):
    rng = random.Random(9)

    def random_text() -> str | None:
        characters = rng.choices(
            " \",\\\n\r\t#'\xa0\u2028\ufeffé🌶a", k=rng.randrange(6)
        )
        return None if rng.random() < 0.2 else "".join(characters)

    schema = "a string, b string, c string"
    path = str(tmp_path / "export")
    rows = [(random_text(), random_text(), random_text()) for _ in range(4000)] + [
        (None, None, None)
    ]
    write_csv(make_df(spark, schema, rows).repartition(3), path, header)
    df = (
        read_csv_by_header(spark, path)
        if header
        else read_csv_by_position(spark, path, schema)
    )
    assert_same_rows(df, rows)


def test_round_trip_preserves_leading_bom_character(spark, tmp_path):
    schema = "a string, b string, c string, d int"
    rows = [("\ufeffB1", None, "", 4)]
    write_csv(
        make_df(spark, schema, rows).coalesce(1), str(tmp_path / "export"), header=False
    )
    assert (
        next(tmp_path.glob("export/part-*")).read_text("utf-8") == '"\ufeffB1",,"",4\n'
    )
    assert_same_rows(
        read_csv_by_position(spark, str(tmp_path / "export"), schema), rows
    )


def test_status_log_is_imported_unchanged(run, tmp_path):
    status_df = run.staging.read("gh_status")
    path = str(tmp_path / "export")
    write_csv(status_df, path, header=False)
    csv_imports.import_status_log(run, path)
    assert_same_rows(run.warehouse.read(csv_imports.IMPORTED_STATUS), status_df)


def test_batch_import_maps_columns_to_target_by_name(run, tmp_path):
    (tmp_path / "batches.csv").write_text(BATCH_RECORD)
    target = TableSpec(
        "narrow", "original_population int, batch_start_date date, batch_id string"
    )
    csv_imports.import_batches(run, str(tmp_path / "batches.csv"), target)
    assert_same_rows(run.warehouse.read(target), [(40, date(2024, 1, 2), "B1")])


@pytest.mark.parametrize(
    "record",
    ["B1,G1", f"{BATCH_RECORD},extra", BATCH_RECORD.replace(",40,", ",many,")],
    ids=["too short", "too long", "wrong type"],
)
def test_malformed_record_fails_entire_import(run, tmp_path, record):
    (tmp_path / "batches.csv").write_text(f"{BATCH_RECORD}\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        csv_imports.import_batches(run, str(tmp_path / "batches.csv"))
    assert run.warehouse.read(csv_imports.IMPORTED_BATCHES).isEmpty()


def test_weighings_are_imported_only_into_new_tables(run, tmp_path):
    exports = {
        "daily_inbound": [
            "bruto_kg,harvest_date,batch_number,gh_name,sku_name,harvester_name",
            "1.5,2024-03-01,B,G,S,Cy",
            "1.5,2024-03-01,B,G,S,Ana",
            "2.5,2024-03-01,,G,S,Dee",
            "heavy,2024-03-01,B,G,S,Dee",
        ],
        "gh_master": ["gh_code,phase", "G,1", "G,2"],
        "harvest_master": ["harvest_variant_name", "S"],
        "batch_master": ["batch_id", "B"],
    }
    for table, lines in exports.items():
        (tmp_path / table).write_text("\n".join(lines))
    csv_imports.import_weighings(run, str(tmp_path))
    for spec, harvester in [
        (csv_imports.IMPORTED_WEIGHINGS, "Ana"),
        (csv_imports.IMPORTED_WEIGHING_ERRORS, "Dee"),
    ]:
        assert_same_rows(
            run.warehouse.read(spec).select("harvester_name"), [(harvester,)]
        )
    with pytest.raises(FileExistsError):
        csv_imports.import_weighings(run, str(tmp_path))


def test_round_trip_with_gzip_compression(odd, tmp_path):
    source_df = odd.read("gh_status").select("batch_id", "remarks")
    write_csv(source_df, str(tmp_path / "export"), header=True, compression="gzip")
    assert {file.suffix for file in tmp_path.glob("export/part-*")} == {".gz"}
    assert_same_rows(read_csv_by_header(odd.spark, str(tmp_path / "export")), source_df)


def test_key_validation_does_not_rescan_source_csv(run, tmp_path, monkeypatch):
    input_files = []

    def fake_check(weighings_df, _):
        input_files.extend(weighings_df.inputFiles())
        return weighings_df.selectExpr("*", "'passed' AS outcome")

    monkeypatch.setattr(csv_imports, "check_each_weighing", fake_check)
    write_csv(
        run.staging.read("daily_inbound"), str(tmp_path / "daily_inbound"), header=True
    )
    csv_imports.import_weighings(run, str(tmp_path))
    assert input_files and not any(file.endswith(".csv") for file in input_files)
