"""Corpus-wide deduplication of exact and near-duplicate lines by edit distance.

Near-duplicate detection follows Li et al., "Pass-Join: A Partition-based Method for Similarity
Joins" (2011). If ``k`` edits turn a line into another, one of its ``k + 1`` segments is unchanged
and only slightly shifted. Segments are therefore indexed and probed with each line's substrings.

Lines that share a join key are first compared with one representative, their *leader*. Except in
small buckets, this is the earliest line, which resolves most near duplicates in linear time. All
lines with the same leader then form one *group*, however many keys they share, and unresolved
lines (``is_open``) are compared with the rest of their groups in tiles. These pairs are never
materialized as rows, and text is joined only for lines that pass a character-count prefilter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cropledger.llm import ragged
from cropledger.llm.columns import document_sort_keys, sanitize_text
from cropledger.llm.edit_distance import EditDistanceVerifier
from cropledger.llm.line_keys import EditTolerance
from cropledger.llm.shared_keys import (
    count_chars_per_band,
    find_shared_keys,
    estimate_task_count,
)
from cropledger.llm.tiles import BLOCK_BYTES, Pairs, assign_tiles, map_tiles
from cropledger.operators.cleaning import union_by_name
from cropledger.operators.joins import lookup_join, filter_possible_matches
from cropledger.session import settings_applied
from cropledger.sources.scratch import materialize, passing_tables

# Keys are several times larger than their text, so they are joined in chunks. Each chunk covers
# up to PART_CHARS characters or PART_SHARE of the total, whichever is larger.
PART_CHARS, PART_SHARE = 2**25, 2 / 7

# Leaders are also assigned in multiple passes if the shared buckets exceed one chunk. Each
# shared-bucket row takes as much space as the keys for this many characters.
SHARED_ROW_CHARS = 16

# Use larger blocks because rejecting a pair is usually much cheaper than shuffling a line.
BLOCK_SCALE = 8

# Distinct lines and ids gain nothing from dictionary encoding and little from heavier compression.
_FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_LINE_POSITION_KEY = [*_DOCUMENT_KEY, "number"]
_N_CHAR_CLASSES = 32
_DUPLICATE_SCHEMA = "member bigint, doc_id bigint, text_hash bigint, number int"


def drop_duplicate_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Remove lines from ``text`` that are exact or near duplicates of an earlier corpus line.

    Lines are split on ``\\n`` and ordered by ``doc_id`` and position. Blank lines are always kept.
    Adds ``n_lines`` (non-blank input lines), plus ``n_exact_repeats`` and ``n_near_repeats``
    (removed lines). Existing columns with these names are overwritten; others pass through.

    Every row is returned, null text becomes an empty string, and long lines are compared in full.
    Null ids sort last. Different texts with the same id are separate documents, ordered by hash.
    Duplicate rows get identical results, and empty input produces empty output.
    """
    keyed_docs = docs.withColumn("text", sanitize_text("text")).select(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )
    texts = keyed_docs.select(*_DOCUMENT_KEY, "row.text")
    spark = docs.sparkSession
    with settings_applied(spark, _FAST_WRITE_OPTIONS), passing_tables(
        spark
    ) as materialize_temp:
        distinct_lines = materialize_temp(_get_first_occurrences(texts))
        chars_per_band = count_chars_per_band(distinct_lines)
        n_chars = sum(chars_per_band.values())
        chunk_chars = max(PART_CHARS, int(n_chars * PART_SHARE))
        chunks = [
            materialize_temp(chunk)
            for chunk in find_shared_keys(
                distinct_lines, chars_per_band, tolerance, chunk_chars
            )
        ]
        candidate_lines = filter_possible_matches(
            distinct_lines, union_by_name(chunks), ["member"]
        )
        candidate_lines = candidate_lines.coalesce(
            estimate_task_count(distinct_lines, n_chars)
        )
        lines = materialize_temp(
            candidate_lines.withColumn("counts", _character_counts(col("line")))
        )

        n_passes = min(
            union_by_name(chunks).count() * SHARED_ROW_CHARS // chunk_chars + 1,
            len(chunks),
        )
        pass_inputs = [
            union_by_name(chunks[i::n_passes]).filter("NOT is_led")
            for i in range(n_passes)
        ]
        assignments = [
            materialize_temp(_find_bucket_leaders(entries, lines))
            for entries in pass_inputs
        ]
        preassigned = union_by_name(chunks).filter("is_led AND member != bucket")
        assignments = union_by_name(
            [*assignments, preassigned.select(col("bucket").alias("leader"), "member")]
        ).distinct()
        members = materialize_temp(
            lookup_join(assignments, lines.drop("line"), ["member"], "inner")
        )

        leader_candidates = materialize_temp(
            _find_leader_candidates(members, lines, tolerance)
        )
        leader_duplicates = materialize_temp(
            _verify_near_duplicates(leader_candidates, lines, tolerance)
        )
        resolved = leader_duplicates.select("member", lit(False).alias("is_open"))
        flagged_members = lookup_join(members, resolved, ["member"]).fillna(
            {"is_open": True}
        )
        group_candidates = materialize_temp(
            _find_group_candidates(flagged_members, tolerance)
        )
        candidates_with_text = materialize_temp(
            _join_lines(group_candidates, lines, "member")
        )
        group_duplicates = materialize_temp(
            _find_duplicates_in_groups(candidates_with_text, tolerance)
        )

        near_duplicates = leader_duplicates.union(group_duplicates).drop("member")
        doc_summaries = materialize(
            _aggregate_by_document(distinct_lines, near_duplicates)
        )
    return _rewrite_documents(
        lookup_join(keyed_docs, doc_summaries, _DOCUMENT_KEY, nulls_match=True)
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\n\v\f\r")) == ""


def _line_sort_key() -> Column:
    return struct(*document_sort_keys(), "number")


def _get_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with its first position, ``length`` and a ``member`` id."""
    lines = texts.select(
        *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("number", "line")
    )
    # The aggregation sorts on this numeric key, which is much faster than sorting on text. It also
    # orders the output by length, so readers that filter on length can skip Parquet pages.
    sort_prefix = shiftleft(length("line").cast("bigint"), 32) + pmod(
        xxhash64("line"), 2**32
    )
    grouped = lines.filter(~_is_blank(col("line"))).groupBy(
        sort_prefix.alias("slot"), "line"
    )
    return grouped.agg(F.min(_line_sort_key()).alias("first")).select(
        monotonically_increasing_id().alias("member"),
        *[f"first.{name}" for name in _LINE_POSITION_KEY],
        "line",
        shiftright("slot", 32).cast("int").alias("length"),
    )


def _character_counts(line: Column) -> Column:
    """Count code points per class, one byte each. Overflow only makes lines look more similar."""

    @arrow_udf("binary")
    def count_characters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines in ragged.iter_text_chunks(batches):
            bins = np.repeat(
                np.arange(len(lines)) * _N_CHAR_CLASSES, pc.utf8_length(lines)
            )
            bins += ragged.fast_mod(ragged.last_bytes(lines), _N_CHAR_CLASSES)
            counts = np.bincount(bins, minlength=len(lines) * _N_CHAR_CLASSES).astype(
                np.uint8
            )
            yield ragged.to_binary_array(
                counts, np.arange(len(lines) + 1) * _N_CHAR_CLASSES
            )

    return count_characters(line)


def _unpack_character_counts(column: pa.Array) -> np.ndarray:
    return ragged.flatten_bytes(column)[0].view(np.int8).reshape(-1, _N_CHAR_CLASSES)


def _prefilter_pairs(
    pair_indices: np.ndarray,
    lengths: np.ndarray,
    counts: np.ndarray,
    tolerance: EditTolerance,
) -> np.ndarray:
    """Return the row index pairs that pass the length and character-count filters."""
    left_lengths, right_lengths = lengths[pair_indices]
    max_edits = tolerance.edits(np.minimum(left_lengths, right_lengths))
    length_diff = np.abs(left_lengths - right_lengths)
    length_mask = length_diff <= max_edits
    pair_indices = pair_indices[:, length_mask]
    # An edit changes two counts by one, or one count and the length.
    count_diff = (
        np.abs(np.subtract(*counts.take(pair_indices, axis=0)))
        .view(np.uint8)
        .sum(1, np.int64)
    )
    return pair_indices[
        :, count_diff + length_diff[length_mask] <= 2 * max_edits[length_mask]
    ]


def _join_lines(df: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Inner join ``lines`` on ``key``, prefiltering it so that few unmatched rows are shuffled."""
    return lookup_join(df, filter_possible_matches(lines, df, [key]), [key], "inner")


def _find_bucket_leaders(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return distinct (``leader``, ``member``) pairs, using each bucket's earliest line as leader."""
    distinct_entries = entries.groupBy("bucket", "member").agg(
        bool_or("is_segment").alias("is_segment")
    )
    positions = lines.select("member", *_LINE_POSITION_KEY)
    earliest = F.min(struct(*document_sort_keys(), "number", "member"))
    buckets = lookup_join(distinct_entries, positions, ["member"], "inner").groupBy(
        "bucket"
    )
    leaders = buckets.agg(
        earliest.member.alias("leader"), bool_or("is_segment").alias("links")
    )
    assignments = lookup_join(entries, leaders.filter("links"), ["bucket"], "inner")
    return assignments.filter("member != leader").select("leader", "member").distinct()


def _find_leader_candidates(
    members: DataFrame, lines: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return candidate line-leader pairs, with the later as ``member`` and the other as ``earlier``."""

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.concatenate([batch["length"], batch["leader_length"]])
            counts = np.concatenate(
                [
                    _unpack_character_counts(batch["counts"]),
                    _unpack_character_counts(batch["leader_counts"]),
                ]
            )
            pair_indices = np.arange(2 * len(batch)).reshape(2, -1)
            candidate_indices, _ = _prefilter_pairs(
                pair_indices, lengths, counts, tolerance
            )
            yield batch.select(["member", "earlier"]).take(candidate_indices)

    leaders = lines.select("member", "length", "counts", _line_sort_key())
    leaders = leaders.toDF("leader", "leader_length", "leader_counts", "leader_rank")
    is_later = _line_sort_key() > col("leader_rank")
    pairs = lookup_join(members, leaders, ["leader"], "inner").select(
        when(is_later, col("member")).otherwise(col("leader")).alias("member"),
        when(is_later, col("leader")).otherwise(col("member")).alias("earlier"),
        *["length", "counts", "leader_length", "leader_counts"],
    )
    return pairs.mapInArrow(prefilter_batches, "member bigint, earlier bigint")


def _verify_near_duplicates(
    candidates: DataFrame, lines: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return the ``member`` and position of each line within tolerance of an earlier candidate."""

    def verify_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        verifier = EditDistanceVerifier(
            pa.concat_arrays([batch["line"], batch["earlier_line"]])
        )
        pair_indices = np.arange(2 * len(batch)).reshape(2, -1)
        max_edits = tolerance.edits(verifier.lengths[pair_indices].min(axis=0))
        return batch.select(["member", *_LINE_POSITION_KEY]).filter(
            verifier.are_within(*pair_indices, max_edits)
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["line"]).to_numpy()
            for chunk_slice in ragged.slice_by_size(sizes, BLOCK_BYTES):
                # One match is enough, so check a line's other candidates only if the first fails.
                chunk = batch[chunk_slice]
                is_first = np.diff(chunk["member"].to_numpy(), prepend=-1) != 0
                yield (matched := verify_pairs(chunk.filter(is_first)))
                if len(
                    remaining := chunk.filter(
                        ~is_first & ~np.isin(chunk["member"], matched["member"])
                    )
                ):
                    yield verify_pairs(remaining)

    earlier_lines = lines.select(
        col("member").alias("earlier"), col("line").alias("earlier_line")
    )
    later_lines = lines.select("member", *_LINE_POSITION_KEY, "line")
    pairs = candidates
    for key, texts in {"earlier": earlier_lines, "member": later_lines}.items():
        pairs = lookup_join(
            pairs, filter_possible_matches(texts, candidates, [key]), [key], "inner"
        )
    # Pairs of similar length need the same verification steps, so sort them into the same batches.
    pairs = pairs.sortWithinPartitions(octet_length("line"), "member")
    return pairs.mapInArrow(verify_batches, _DUPLICATE_SCHEMA).distinct()


def _iter_unresolved_pairs(
    batch: pa.RecordBatch, pairs: Pairs, tolerance: EditTolerance
) -> Iterator[np.ndarray]:
    """Yield prefiltered (later, earlier) index pairs whose later line is still unresolved."""
    lengths = batch["length"].to_numpy()
    counts = _unpack_character_counts(batch["counts"])
    is_unresolved = batch["is_open"].to_numpy(zero_copy_only=False)
    ranks = np.argsort(
        pc.sort_indices(batch, [(name, "ascending") for name in _LINE_POSITION_KEY])
    )
    for left, right in pairs:
        pair_indices = np.where(
            ranks[left] > ranks[right], [left, right], [right, left]
        )
        yield _prefilter_pairs(
            pair_indices[:, is_unresolved[pair_indices[0]]], lengths, counts, tolerance
        )


def _tile_members(members: DataFrame, payload: str) -> DataFrame:
    bucketed = members.withColumn("bucket", col("leader"))
    return assign_tiles(bucketed, col("is_open"), octet_length(payload), BLOCK_SCALE)


def _find_group_candidates(members: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return each ``member`` that needs a text comparison, with those groups' sorted ``leaders``."""

    def filter_paired_lines(batch: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
        is_paired = np.zeros(len(batch), bool)
        for pair_indices in _iter_unresolved_pairs(batch, pairs, tolerance):
            is_paired[pair_indices] = True
        return batch.select(["leader", "member", "is_open"]).filter(is_paired)

    schema = "leader bigint, member bigint, is_open boolean"
    candidates = map_tiles(
        _tile_members(members, "counts"), filter_paired_lines, schema
    )
    leaders = sort_array(collect_set("leader")).alias("leaders")
    return candidates.groupBy("member", "is_open").agg(leaders)


def _find_duplicates_in_groups(
    candidates: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return the ``member`` and position of unresolved lines that match an earlier group member."""

    def find_duplicates(batch: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
        verifier = EditDistanceVerifier(batch["line"])
        is_duplicate = np.zeros(len(batch), bool)
        for pair_indices in _iter_unresolved_pairs(batch, pairs, tolerance):
            pair_indices = pair_indices[:, ~is_duplicate[pair_indices[0]]]
            # Two lines that share several groups are compared only in the first of them.
            pair_indices = pair_indices[
                :, ~ragged.lists_overlap(batch["prior_leaders"], *pair_indices)
            ]
            max_edits = tolerance.edits(verifier.lengths[pair_indices].min(axis=0))
            is_duplicate[
                pair_indices[0, verifier.are_within(*pair_indices, max_edits)]
            ] = True
        return batch.select(["member", *_LINE_POSITION_KEY]).filter(is_duplicate)

    members = candidates.select("*", posexplode("leaders").alias("n_prior", "leader"))
    members = members.withColumn("prior_leaders", F.slice("leaders", 1, col("n_prior")))
    tiled = _tile_members(members.drop("leaders", "n_prior"), "line")
    return map_tiles(tiled, find_duplicates, _DUPLICATE_SCHEMA).distinct()


def _aggregate_by_document(
    distinct_lines: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Collect each document's first-occurrence (``new``) and near-duplicate (``near``) line numbers."""
    line_numbers = distinct_lines.select(
        *_DOCUMENT_KEY, col("number").alias("new")
    ).unionByName(
        near_duplicates.withColumnRenamed("number", "near"), allowMissingColumns=True
    )
    # A document's lines are scattered across partitions, so map-side aggregation would not help.
    grouped = line_numbers.repartition(*_DOCUMENT_KEY).groupBy(*_DOCUMENT_KEY)
    return grouped.agg(
        collect_list("new").alias("new"), collect_set("near").alias("near")
    )


def _rewrite_documents(annotated_docs: DataFrame) -> DataFrame:
    first_occurrences, near_duplicates = (
        coalesce(name, array().cast("array<int>")) for name in ("new", "near")
    )
    blank_indices = transform("lines", lambda line, index: when(_is_blank(line), index))
    split_docs = annotated_docs.withColumn("lines", split("row.text", "\n"))
    split_docs = split_docs.withColumn("blanks", array_compact(blank_indices))

    retained_indices = sort_array(
        concat(array_except(first_occurrences, near_duplicates), "blanks")
    )
    n_lines = array_size("lines") - array_size("blanks")
    output_columns = {
        "text": array_join(
            transform(retained_indices, lambda index: get("lines", index)), "\n"
        ),
        "n_lines": n_lines.cast("bigint"),
        "n_exact_repeats": (n_lines - array_size(first_occurrences)).cast("bigint"),
        "n_near_repeats": array_size(near_duplicates).cast("bigint"),
    }
    row = col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return split_docs.select(row.alias("row")).select("row.*")
