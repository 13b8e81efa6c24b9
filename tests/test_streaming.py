"""Test that streams match batch results despite out-of-order data, crashes and restarts."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cropledger.definitions import get_definition
from cropledger.loads.derived import DerivedTables
from cropledger.loads.trial import read_outcomes
from cropledger.sources.staging import SCHEMAS, Staging
from cropledger.sources.warehouse import Warehouse
from cropledger.streaming import alerts, boards, weighings
from cropledger.streaming.feed import ROCKSDB_STATE_SETTINGS, Feed, StreamJob
from cropledger.streaming.queries import stream_inbound_dedup
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    create_staging_database,
)
from tests.frames import arrow_schema

LOG_TABLES = ("daily_inbound", "packing_house", "gh_status")


class CrashingFeed(Feed):
    """A feed whose jobs fail after writing a micro-batch but before Spark commits it."""

    def start(self, name, stream, write_batch):
        def write_and_crash(batch_df, load_id):
            write_batch(batch_df, load_id)
            raise OSError("made-up crash")

        return super().start(name, stream, write_and_crash)


@pytest.fixture
def feed(spark, tmp_path, odd, warehouse) -> Feed:
    return Feed(Staging(spark, str(tmp_path / "inbox")), warehouse, DerivedTables(odd))


def write_feed_file(feed: Feed, table: str, rows: list[dict]) -> None:
    folder = Path(feed.staging.path(table))
    folder.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[table]))
    pq.write_table(arrow_table, folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.fixture
def stream_roughly(feed, odd):
    """Return a function that streams the edge-case logs through a job in two shuffled halves.

    A simulated crash forces the second half to be replayed.
    """

    def run_with_replay(job: StreamJob) -> None:
        logs = {
            table: pq.read_table(odd.path(table)).to_pylist() for table in LOG_TABLES
        }
        for table, rows in logs.items():
            random.Random(4).shuffle(rows)
            write_feed_file(feed, table, rows[::2])
        job(feed).awaitTermination()
        for table, rows in logs.items():
            write_feed_file(feed, table, rows[1::2])
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job(
                CrashingFeed(feed.staging, feed.warehouse, feed.lookups)
            ).awaitTermination()
        job(feed).awaitTermination()

    return run_with_replay


def test_validation_matches_batch_result(stream_roughly, warehouse, odd_dir):
    stream_roughly(weighings.validate_weighings)
    result_df = read_outcomes(
        warehouse, weighings.VALID_WEIGHINGS, weighings.INVALID_WEIGHINGS
    )
    assert_matches_sql(result_df, get_definition("stream_inbound_validate"), odd_dir)


@pytest.mark.parametrize(
    ("job", "spec", "result"),
    [
        (weighings.keep_harvest_current, weighings.LIVE_HARVEST, "live_harvest"),
        (boards.total_weeks, boards.WEEKLY_HARVEST, "stream_weekly_harvest"),
        (boards.track_stages, boards.STATUS_BOARD, "stream_latest_status"),
    ],
)
def test_merged_tables_match_batch_result(
    stream_roughly, warehouse, odd_dir, job, spec, result
):
    stream_roughly(job)
    assert_matches_sql(
        warehouse.read(spec).drop("listed_on"), get_definition(result), odd_dir
    )
    date_files_df = (
        warehouse.read(spec).select(spec.dated_by, "_metadata.file_path").distinct()
    )
    assert set(Counter(day for day, _ in date_files_df.collect()).values()) == {1}


def test_alerts_match_batch_result(stream_roughly, warehouse, odd_dir):
    stream_roughly(alerts.watch_packing)
    result_df = warehouse.read(alerts.UNPACKED_PICKS)
    assert_matches_sql(result_df, get_definition("stream_unpacked_alerts"), odd_dir)


def test_deduplication_emits_one_source_row_per_weighing(
    spark, stream_roughly, warehouse, odd_dir
):
    stream_roughly(weighings.deduplicate_weighings)
    columns = "harvest_date, batch_id, gh_name, bruto_kg, harvest_variant_name, harvester_name"
    source_sql = (
        f"SELECT {columns}, synced_at FROM ({get_definition('complete_weighings')})"
    )
    source_rows = set(create_staging_database(odd_dir).sql(source_sql).fetchall())
    single_batch_df = stream_inbound_dedup(spark, odd_dir)
    for result_df in (warehouse.read(weighings.UNIQUE_WEIGHINGS), single_batch_df):
        rows = [tuple(row) for row in result_df.collect()]
        assert set(rows) <= source_rows
        assert_same_rows(
            [row[:4] for row in rows], {source_row[:4] for source_row in source_rows}
        )


def test_alert_fires_after_deadline_and_clears_when_lot_arrives(feed, warehouse):
    weighed_at = datetime(2024, 3, 1, 8)
    deadline = datetime(2024, 3, 4, 8)

    def ingest_and_get_alerts(table: str, row: dict) -> list[str]:
        write_feed_file(feed, table, [row])
        alerts.watch_packing(feed).awaitTermination()
        pending = ["pending"] * warehouse.read(alerts.PENDING_PICKS).count()
        return pending + [
            pick.alert for pick in warehouse.read(alerts.UNPACKED_PICKS).collect()
        ]

    write_feed_file(feed, "packing_house", [{"synced_at": deadline}])
    pick = {"gh_name": "G", "harvest_date": "2024-03-01", "synced_at": weighed_at}
    assert ingest_and_get_alerts("daily_inbound", pick) == ["pending"]
    unrelated_lot = {"synced_at": deadline + timedelta(microseconds=1)}
    assert ingest_and_get_alerts("packing_house", unrelated_lot) == ["missing"]
    matching_lot = {
        "gh_actual": "G",
        "tanggal_panen": date(2024, 3, 1),
        "synced_at": deadline,
    }
    assert ingest_and_get_alerts("packing_house", matching_lot) == []


def test_running_stream_processes_one_file_per_trigger(feed, warehouse):
    stage = {"batch_id": "B", "gh_name": "G", "synced_at": datetime(2024, 3, 1)}
    for start_date, status in [("2024-02-01", "harvesting"), ("2024-01-01", "growing")]:
        write_feed_file(
            feed, "gh_status", [{**stage, "start_date": start_date, "status": status}]
        )
    running_feed = Feed(
        feed.staging, warehouse, files_per_delivery=1, interval="0 seconds"
    )
    query = boards.track_stages(running_feed)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [1, 1]
    status_df = warehouse.read(boards.STATUS_BOARD)
    assert_same_rows(status_df.select("status", "rows_seen"), [("harvesting", 2)])


@pytest.mark.parametrize(
    "job", [boards.total_weeks, boards.track_stages, alerts.watch_packing]
)
def test_uses_rocksdb_state_store_in_unconfigured_session(
    spark, odd_dir, tmp_path, job
):
    session = spark.newSession()
    query = job(Feed(Staging(session, odd_dir), Warehouse(session, str(tmp_path))))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal > 0 and "rocksdbPutCount" in state.customMetrics
    assert not any(session.conf.get(name, None) for name in ROCKSDB_STATE_SETTINGS)


def test_weighings_are_shuffled_once_to_aggregate_and_once_to_write(
    feed, shuffled_rows
):
    base_row = {"harvest_date": "2024-03-01", "gh_name": "G", "sku_name": "S"}
    rows = [
        {**base_row, "batch_number": f"B{n % 500}", "bruto_kg": n / 4}
        for n in range(30_000)
    ]
    write_feed_file(feed, "daily_inbound", rows)
    shuffled_row_count = shuffled_rows(
        lambda: weighings.keep_harvest_current(feed).awaitTermination()
    )
    # Hot key detection shuffles less than one extra narrow row per input row.
    assert shuffled_row_count < 3.2 * len(rows)
    assert feed.warehouse.read(weighings.LIVE_HARVEST).count() == 500
