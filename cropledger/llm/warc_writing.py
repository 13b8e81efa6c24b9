"""Write web pages as WARC files, deduplicating payloads and segmenting large records."""

import base64
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    md5,
    octet_length,
    sha1,
    struct,
    to_json,
    unhex,
)

from cropledger.llm.columns import sanitize_text
from cropledger.llm.ragged import iter_text_slices
from cropledger.llm.warc_format import REVISIT_PROFILE, encode_chunked, format_record
from cropledger.operators.joins import join_group_summary_salted
from cropledger.sources.files import HadoopFileSystem
from cropledger.sources.scratch import passing_tables

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class FramingLimits:
    """Maximum sizes in bytes of an HTTP chunk, a record block, and all blocks in one file."""

    chunk_bytes: int = 2**12
    segment_bytes: int = 2**14
    file_bytes: int = 2**28

    def __post_init__(self) -> None:
        if self.chunk_bytes < 1 or not 1 <= self.segment_bytes <= min(
            self.file_bytes, 2**23
        ):
            raise ValueError(
                "Sizes must be positive, and a segment at most a file and 8 MiB."
            )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    framing: FramingLimits = FramingLimits(),
) -> None:
    """Write a WARC record for each row's ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response record and the others become revisit records. Null ids sort first, and
    ties are broken by record id. Output files are ``.warc.gz`` with one gzip member per record, and
    the page id is stored in the ``Page-ID`` header.

    Null html becomes an empty payload, a null or empty url becomes ``about:blank``, and large pages
    are split into segments. Duplicate rows are each written with the same record id. Other columns
    are ignored, and empty input produces no records.
    """
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["payload"]):
                members = [
                    _strip_trailing_zero(zlib.compress(record, 1, wbits=31))
                    for page in batch[row_slice].to_pylist()
                    for record in _format_page_records(page, warc_date, framing)
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    captures = _with_record_ids(pages)
    by_digest = captures.filter(octet_length("payload") >= min_revisit_bytes).groupBy(
        "sha1"
    )
    response_id = F.max(struct("page_id", "record_id"))["record_id"].alias(
        "response_id"
    )
    duplicates = by_digest.agg(response_id, count("*").alias("copies")).filter(
        "copies > 1"
    )

    with passing_tables(pages.sparkSession) as materialize:
        joined = join_group_summary_salted(
            captures, materialize(duplicates), ["sha1"], "copies"
        ).drop("copies")
        members = joined.mapInArrow(serialize_batches, "member binary").select(
            col("member").cast("string")
        )
        # Spark's text writer copies bytes unchanged and commits each task's files exactly once.
        # It requires a line separator, so use that to restore each gzip member's trailing zero.
        max_records_per_file = framing.file_bytes // framing.segment_bytes
        writer = members.write.option("maxRecordsPerFile", max_records_per_file)
        writer.text(output_dir, compression="none", lineSep="\0")

    fs = HadoopFileSystem(pages.sparkSession, output_dir)
    for path in fs.matching(f"{output_dir}/part-*.txt"):
        fs.rename(path, path.removesuffix(".txt") + ".warc.gz")


def _with_record_ids(pages: DataFrame) -> DataFrame:
    """Derive record ids from the content, so that retried tasks write identical output."""
    payload = sanitize_text("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("sha1"),
    )
    return captures.withColumn(
        "record_id", md5(to_json(struct("page_id", "url", "sha1")))
    )


def _format_page_records(
    page: dict, warc_date: str, framing: FramingLimits
) -> Iterator[bytes]:
    record_id = uuid.UUID(page["record_id"], version=3)
    common_headers = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], _URI_SAFE_CHARS) or "about:blank",
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_headers,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(page["sha1"]).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["response_id"] not in (None, page["record_id"]):
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{uuid.UUID(page['response_id'], version=3).urn}>",
        }
        yield format_record(headers | revisit_headers, _HTTP_HEAD)
        return

    block = _HTTP_HEAD + encode_chunked(page["payload"], framing.chunk_bytes)
    offsets = range(0, len(block), framing.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{uuid.uuid3(record_id, str(segment_number)).urn}>",
                **common_headers,
                "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        headers["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield format_record(headers, block[offset : offset + framing.segment_bytes])


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip the last byte of a gzip member's four-byte size trailer, which is 0 below 16 MiB."""
    if member[-1]:
        raise ValueError("A record's header is longer than 8 MiB.")
    return member[:-1]
