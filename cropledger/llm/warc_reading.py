"""Reading WARC files: parsing, reassembling segmented records, and decoding their payloads.

A record's segments may be spread across files, so grouping them requires a shuffle. Unsegmented
records skip the shuffle at the cost of a second scan of the files. A reassembled record is a single
row and must fit in memory. Corrupt data never fails the job; it is reported in the affected row's
``problem`` column.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrow_udf,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    upper,
    when,
)

from cropledger.llm import ragged
from cropledger.llm.columns import concat_binary
from cropledger.llm.warc_format import (
    extract_http_payload,
    parse_records,
    compute_payload_digest,
)
from cropledger.operators.joins import join_group_summary_salted
from cropledger.sources.scratch import materialize

# Maps each record column to its source WARC header field.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "page_id": "page-id",
    "stated_digest": "warc-payload-digest",
    "revisited_id": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_NUMERIC_COLUMNS = ("page_id", "segment_number", "total_length")
_SEGMENT_COLUMNS = ("origin_id", "segment_number", "total_length")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files at ``path`` into header columns, ``block`` and ``file``.

    A task loads one raw file at a time, which Spark limits to 2 GB, and decompresses it as a
    stream. A corrupt file yields the records before the error, then one row with only its ``file``
    and ``problem`` set.
    """
    string_cols = [*_HEADER_FIELDS, "file", "problem"]
    schema = pa.schema(
        [*((name, pa.string()) for name in string_cols), ("block", pa.binary())]
    )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for rows in _iter_row_batches(
                    file_path, pa.BufferReader(content.as_buffer())
                ):
                    yield pa.record_batch(list(zip(*rows)), schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    records_df = files_df.mapInArrow(
        parse_files, " string, ".join([*string_cols, "block binary"])
    )
    return records_df.withColumns(
        {name: col(name).try_cast("bigint") for name in _NUMERIC_COLUMNS}
    )


def reassemble_segments(records_df: DataFrame) -> DataFrame:
    """Merge the segments from :func:`read_records` into one row per logical record.

    Headers come from the first segment, and identical segments are deduplicated. If segments are
    missing, conflict or do not add up to the declared length, or if a continuation lacks its origin
    or number, ``block`` is null and ``problem`` gives the reason. Unsegmented records pass through,
    including duplicates. Extra columns are dropped.
    """
    header_cols = [
        name for name in [*_HEADER_FIELDS, "file"] if name not in _SEGMENT_COLUMNS
    ]
    is_continuation = col("record_type").eqNullSafe("continuation")
    origin_id = when(is_continuation, col("origin_id")).otherwise(col("record_id"))
    is_segment = isnotnull("segment_number") & isnotnull(origin_id)

    unsegmented_problem = when(
        is_continuation, "continuation without origin"
    ).otherwise(col("problem"))
    unsegmented_df = records_df.filter(~is_segment).select(
        *header_cols, unsegmented_problem.alias("problem"), "block"
    )

    segment = struct("segment_number", col("block").cast("string").alias("block"))
    grouped_df = (
        records_df.filter(is_segment)
        .groupBy(origin_id.alias("origin"))
        .agg(
            F.min(struct("segment_number", *header_cols)).alias("first"),
            sort_array(collect_set(segment)).alias("parts"),
            F.max("total_length").alias("total_length"),
        )
    )
    segment_numbers = col("parts.segment_number")
    block = concat_binary(col("parts.block"))
    problem = (
        when(segment_numbers != array_distinct(segment_numbers), "conflicting segments")
        .when(
            segment_numbers != sequence(lit(1), array_size(segment_numbers)),
            "missing segment",
        )
        .when(isnull("total_length"), "missing segment")
        .when(octet_length("block") != col("total_length"), "wrong total length")
    )
    reassembled_df = grouped_df.select(
        "*", "first.*", block.alias("block")
    ).withColumns({"record_id": col("origin"), "problem": problem})
    combined_df = unsegmented_df.unionByName(
        reassembled_df.select(*unsegmented_df.columns)
    )
    return combined_df.withColumn("block", when(isnull("problem"), col("block")))


def with_payloads(records_df: DataFrame) -> DataFrame:
    """Replace the ``block`` of reassembled records with ``payload`` and ``payload_digest``.

    HTTP blocks are stripped of their headers and de-chunked; other blocks are used as is. Revisit
    records have no payload. Malformed chunking and SHA-1 mismatches are reported in ``problem``.
    """

    @arrow_udf("payload binary, digest string")
    def decode_payloads(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for blocks, http_flags in batches:
            for rows in ragged.iter_text_slices(blocks):
                payloads = [
                    extract_http_payload(block) if block and is_http else block
                    for block, is_http in zip(
                        blocks[rows].to_pylist(), http_flags[rows].to_pylist()
                    )
                ]
                digests = [
                    None if payload is None else compute_payload_digest(payload)
                    for payload in payloads
                ]
                yield ragged.to_struct_array(
                    payload=pa.array(payloads, pa.binary()),
                    digest=pa.array(digests, pa.string()),
                )

    block = when(~col("record_type").eqNullSafe("revisit"), col("block"))
    decoded = decode_payloads(
        block, lower("content_type").startswith("application/http")
    )
    expected_digest = regexp_extract(upper("stated_digest"), "^SHA1:([A-Z2-7]{32})$", 1)
    problem = (
        when(isnotnull(block) & isnull(decoded["payload"]), "broken chunked framing")
        .when(
            (expected_digest != "") & (expected_digest != decoded["digest"]),
            "wrong payload digest",
        )
        .otherwise(col("problem"))
    )
    payload_cols = {
        "payload": decoded["payload"],
        "payload_digest": decoded["digest"],
        "problem": problem,
    }
    return records_df.withColumns(payload_cols).drop("block")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` as logical records with decoded payloads."""
    return with_payloads(reassemble_segments(read_records(spark, path)))


def build_capture_index(records_df: DataFrame) -> DataFrame:
    """Return one row per distinct record from :func:`read_archives`, with payload size and digest.

    A revisit record inherits the size and digest of the response it references, and gets that
    response's page id as ``refers_to``.
    """
    metadata_cols = ["page_id", "payload_bytes", "payload_digest"]
    entries_df = records_df.withColumn(
        "payload_bytes", octet_length("payload").cast("bigint")
    )
    entries_df = entries_df.select(
        *metadata_cols, "record_type", "url", "record_id", "revisited_id", "problem"
    )
    entries_df = materialize(entries_df.distinct())

    is_revisit = col("record_type").eqNullSafe("revisit")
    source_id = when(is_revisit, col("revisited_id")).otherwise(col("record_id"))
    sources_df = entries_df.groupBy(source_id.alias("revisited_id")).agg(
        F.max(when(isnotnull("payload_digest"), struct(*metadata_cols))).alias(
            "source"
        ),
        count_if(is_revisit).alias("n_revisits"),
    )
    sources_df = sources_df.filter("n_revisits > 0 AND revisited_id IS NOT NULL")
    revisits_df = join_group_summary_salted(
        entries_df.filter(is_revisit), sources_df, ["revisited_id"], "n_revisits"
    )
    resolved_df = revisits_df.withColumns(
        {
            "payload_bytes": col("source.payload_bytes"),
            "payload_digest": col("source.payload_digest"),
            "refers_to": col("source.page_id"),
            "problem": when(isnull("source"), "revisited record not found"),
        }
    )
    combined_df = entries_df.filter(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )
    return combined_df.select(
        *metadata_cols, "record_type", "refers_to", "url", "problem"
    )


def _iter_row_batches(file_path: str, reader: pa.BufferReader) -> Iterator[list[tuple]]:
    rows, batch_bytes = [], 0
    try:
        for headers, block in parse_records(reader):
            rows.append(
                (*map(headers.get, _HEADER_FIELDS.values()), file_path, None, block)
            )
            batch_bytes += len(block) + sum(map(len, headers.values()))
            if batch_bytes >= ragged.SLICE_BYTES:
                yield rows
                rows, batch_bytes = [], 0
    except (ValueError, OSError, EOFError, zlib.error) as error:
        rows.append(
            (
                *[None] * len(_HEADER_FIELDS),
                file_path,
                f"unreadable file: {error}",
                None,
            )
        )
    if rows:
        yield rows
