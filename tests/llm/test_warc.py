"""Tests that pages round-trip through WARC files and corruption is reported, not propagated."""

import gzip
import io
import random
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from cropledger.llm.definitions import ARCHIVED_PAGES_SQL
from cropledger.llm.queries import archived_pages
from cropledger.llm.warc_format import (
    format_record,
    extract_http_payload,
    parse_records,
)
from cropledger.llm.warc_reading import build_capture_index, read_archives, read_records
from cropledger.llm.warc_writing import FramingLimits, write_archives
from cropledger.operators import joins
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.frames import make_df
from tests.llm.texts import EDGE_CASE_TEXTS, get_values_ordered_by_id, make_random_text

# All records and pages in this file, including the corrupt ones, are synthetic test data.
PAGE_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2025, 1, 2, 12, tzinfo=UTC)
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING:\r\n  Chunked\r\n\r\n"


def make_segment_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    headers = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    if segment_number > 1:
        headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": origin_id}
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return format_record(headers | segment_headers, block)


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc", b"3\r\nabc"),
        (CHUNKED_RESPONSE_HEADERS + b"0\r\n\r\n", b""),
        (
            CHUNKED_RESPONSE_HEADERS
            + b"A;x=1\r\n0\r\n\r\n56789\r\n1\nz\n0\r\nTrailer: 1\r\n\r\n",
            b"0\r\n\r\n56789z",
        ),
        (CHUNKED_RESPONSE_HEADERS + b"3\r\nabc\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"2\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"-1\r\n\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"FFFFFFFFFFFFFFF\r\nabc", None),
    ],
)
def test_chunked_transfer_decoding(message, payload):
    assert extract_http_payload(message) == payload


def test_pages_round_trip_when_segments_span_files(spark, tmp_path):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n"
    texts = [
        *EDGE_CASE_TEXTS[1:],
        warc_like_text,
        make_random_text(random.Random(1), 900),
    ]
    url = "http://example.org/é\r\nWARC-Type: forged"
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(page_id, url, text) for page_id, text in enumerate(texts)]
    )
    archive_dir = tmp_path / "archives"
    write_archives(
        pages_df, str(archive_dir), NOON, framing=FramingLimits(50, 101, 2_000)
    )

    records_df = read_archives(spark, str(archive_dir))
    assert get_values_ordered_by_id(
        records_df.select("page_id", "payload"), "payload"
    ) == [t.encode() for t in texts]
    escaped_url = "http://example.org/%C3%A9%0D%0AWARC-Type:%20forged"
    headers = records_df.select(
        "record_type", "url", "captured_at", "problem"
    ).collect()
    assert set(headers) == {("response", escaped_url, "2025-01-02T12:00:00Z", None)}
    segment_files_df = (
        read_records(spark, str(archive_dir))
        .select("origin_id", "file")
        .dropna()
        .distinct()
    )
    assert (
        max(Counter(row.origin_id for row in segment_files_df.collect()).values()) > 1
    )

    for file in archive_dir.glob("part-*"):
        assert file.name.endswith(".warc.gz")
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            assert (
                len(list(parse_records(io.BytesIO(decompressor.decompress(remaining)))))
                == 1
                and decompressor.eof
            )
            remaining = decompressor.unused_data


def test_reassembly_orders_segments_and_reports_errors(spark, tmp_path):
    records = [
        *(
            make_segment_record("many", n, b"\xff%d" % n, 24 if n == 11 else None)
            for n in range(11, 1, -1)
        ),
        make_segment_record("gap", 1, b"a") + make_segment_record("gap", 3, b"c", 2),
        make_segment_record("headless", 2, b"b", 1),
        make_segment_record("endless", 1, b"a")
        + make_segment_record("endless", 2, b"b"),
        make_segment_record("short", 1, b"a")
        + make_segment_record("short", 2, b"b", 3),
        make_segment_record("torn", 1, b"a")
        + make_segment_record("torn", 2, b"b", 2)
        + make_segment_record("torn", 2, b"c", 2),
        format_record({"WARC-Type": "continuation", "WARC-Record-ID": "lost"}, b"x"),
        format_record(
            {"WARC-Record-ID": "false", "WARC-Payload-Digest": "sha1:" + "A" * 32}, b"x"
        ),
        format_record(
            {"WARC-Record-ID": "framed", "Content-Type": "application/http"},
            CHUNKED_RESPONSE_HEADERS,
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    duplicate_segments = 2 * make_segment_record("many", 1, b"\xff1")
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            duplicate_segments + make_segment_record("cut", 1, b"abcdefgh")[:-8]
        )
    )

    rows_by_id = {
        row.record_id: row for row in read_archives(spark, str(tmp_path)).collect()
    }
    assert rows_by_id["many"].payload == b"".join(
        b"\xff%d" % number for number in range(1, 12)
    )
    assert rows_by_id["gap"].payload is None
    assert {record_id: row.problem for record_id, row in rows_by_id.items()} == {
        "many": None,
        "gap": "missing segment",
        "headless": "missing segment",
        "endless": "missing segment",
        "short": "wrong total length",
        "torn": "conflicting segments",
        "lost": "continuation without origin",
        "false": "wrong payload digest",
        "framed": "broken chunked framing",
        None: "unreadable file: a record is cut off or has no length",
    }


def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_ROWS", 2)
    rows = [(1, "same"), (5, "same"), (None, "same"), (2, "ab"), (3, "ab"), (4, None)]
    rows += [(6, "twice"), (6, "twice"), (7, "pair"), (8, "pair")]
    pages_df = make_df(
        spark,
        f"{PAGE_SCHEMA}, sha1 int",
        [(page_id, None, html, 0) for page_id, html in rows],
    )
    write_archives(pages_df, str(tmp_path / "archives"), NOON, min_revisit_bytes=3)

    records_df = read_archives(spark, str(tmp_path / "archives"))
    assert_same_rows(
        build_capture_index(records_df).select(
            "page_id", "payload_bytes", "record_type", "refers_to"
        ),
        [
            *[(1, 4, "revisit", 5), (None, 4, "revisit", 5), (5, 4, "response", None)],
            *[
                (2, 2, "response", None),
                (3, 2, "response", None),
                (4, 0, "response", None),
            ],
            *[(6, 5, "response", None), (7, 4, "revisit", 8), (8, 4, "response", None)],
        ],
    )
    orphan_revisit = build_capture_index(records_df.filter("page_id = 7")).first()
    assert orphan_revisit.problem == "revisited record not found"


def test_archived_pages_match_reference_sql(spark, corpus_dir):
    assert assert_matches_sql(
        archived_pages(spark, corpus_dir), ARCHIVED_PAGES_SQL, corpus_dir
    )
