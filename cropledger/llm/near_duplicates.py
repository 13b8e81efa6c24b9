"""Near-duplicate document clustering with b-bit MinHash and exact Jaccard verification.

1. Deduplicate documents with identical shingle sets.
2. Treat sets that share an LSH band as candidates. Compare each with a single well-connected
   leader, which connects a cluster of near duplicates in linear time.
3. Where a leader's sets still span several connected components, compare all cross-component
   pairs so that no connection is missed.

Pairs are prefiltered on their signatures, and text is joined only for those that pass.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from cropledger.llm.columns import document_sort_keys, sanitize_text
from cropledger.llm.minhash import MinHash
from cropledger.llm.tiles import Pairs, assign_tiles, map_tiles
from cropledger.operators.graphs import connected_components
from cropledger.operators.joins import join_group_summary_salted, lookup_join
from cropledger.sources.scratch import materialize, passing_tables

_DOCUMENT_KEY = ["doc_id", "text_hash"]

Materializer = Callable[[DataFrame], DataFrame]


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` per input row.
    ``component_id`` is the smallest id in the connected component; that document is marked ``kept``.

    Texts that are null or have no words match nothing. Long texts are compared in full. Null ids
    sort last. Different texts with the same id are separate documents, ordered by hash. Duplicate
    rows get identical results. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        "doc_id", _text_hash().alias("text_hash"), sanitize_text("text").alias("text")
    )
    with passing_tables(docs.sparkSession) as materialize_temp:
        sketched_texts = texts.withColumn("sketch", minhash.sketch(col("text")))
        sketches = materialize_temp(sketched_texts.select(*_DOCUMENT_KEY, "sketch.*"))
        shingle_sets = materialize_temp(_deduplicate_shingle_sets(sketches))
        candidates = materialize_temp(
            _join_texts(materialize_temp(_find_lsh_candidates(shingle_sets)), texts)
        )
        groups = materialize_temp(
            _assign_groups(
                shingle_sets, _find_components(candidates, minhash, materialize_temp)
            )
        )

        doc_key = struct(*document_sort_keys())
        canonical_key = coalesce("first", doc_key)
        doc_digests = sketches.select(*_DOCUMENT_KEY, "n_shingles", "digest")
        return materialize(
            join_group_summary_salted(doc_digests, groups, ["digest"], "copies").select(
                "doc_id",
                "n_shingles",
                canonical_key["doc_id"].alias("component_id"),
                (canonical_key == doc_key).alias("kept"),
                "text_hash",
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving all columns."""
    canonical_docs = find_near_duplicate_groups(docs, minhash).filter("kept")
    canonical_keys = canonical_docs.select(
        struct(*_DOCUMENT_KEY).alias("key")
    ).distinct()
    join_key = struct("doc_id", _text_hash().alias("text_hash")).alias("key")
    keyed_docs = docs.select(join_key, struct("*").alias("row"))

    # Each task shuffles only one row per key, and the join reuses the window's shuffle.
    dedup_window = Window.partitionBy("key").orderBy(
        col("row").dropFields("text").cast("string")
    )
    distinct_docs = keyed_docs.withColumn(
        "copy", row_number().over(dedup_window)
    ).filter("copy = 1")
    return distinct_docs.join(canonical_keys, "key", "semi").select("row.*")


def _text_hash() -> Column:
    return xxhash64(sanitize_text("text"))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    earliest = F.min(
        struct(struct(*document_sort_keys()).alias("first"), "bands", "signature")
    )
    grouped = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    shingle_sets = grouped.agg(earliest.alias("earliest"), count("*").alias("copies"))
    member_id = xxhash64("digest").alias("member")
    return shingle_sets.select(
        member_id, "digest", "n_shingles", "copies", "earliest.*"
    )


def _find_lsh_candidates(shingle_sets: DataFrame) -> DataFrame:
    """Return sets with LSH collisions, adding the shared ``buckets`` and their total size, ``reach``."""
    entries = shingle_sets.select("member", explode("bands").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    by_member = lookup_join(entries, shared_buckets, ["bucket"], "inner").groupBy(
        "member"
    )
    member_buckets = by_member.agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("reach")
    )
    return shingle_sets.drop("bands", "copies").join(member_buckets, "member")


def _join_texts(shingle_sets: DataFrame, texts: DataFrame) -> DataFrame:
    keyed_sets = shingle_sets.select("*", "first.doc_id", "first.text_hash").drop(
        "first"
    )
    texts_with_size = texts.withColumn("n_bytes", octet_length("text"))
    joined = lookup_join(
        texts_with_size, keyed_sets, _DOCUMENT_KEY, "inner", nulls_match=True
    )
    return joined.drop(*_DOCUMENT_KEY).dropDuplicates(["digest"])


def _find_components(
    candidates: DataFrame, minhash: MinHash, materialize_temp: Materializer
) -> DataFrame:
    """Map each ``digest`` to its component's ``root``, omitting roots and unmatched sets."""

    def find_edges(members: DataFrame, is_probe: Column) -> DataFrame:
        tiled = assign_tiles(members, is_probe, col("n_bytes"))
        prefiltered = _prefilter_candidates(tiled, minhash)
        texts = candidates.select("digest", "text")
        return materialize_temp(
            _verify_candidates(
                lookup_join(prefiltered, texts, ["digest"], "inner"), minhash
            )
        )

    sketches = candidates.drop("text", "buckets", "reach")
    assignments = materialize_temp(_group_by_leader(candidates))
    leader_groups = materialize_temp(
        _keep_top_leaders(assignments).join(sketches, "member")
    )
    is_leader = col("member") == col("bucket")
    roots = connected_components(
        find_edges(leader_groups.withColumn("component", col("digest")), is_leader)
    )

    cross_buckets = materialize_temp(
        _find_cross_component_buckets(
            assignments, sketches, roots.toDF("digest", "root")
        )
    )
    cross_edges = find_edges(cross_buckets, col("component") != col("largest"))
    if not cross_edges.isEmpty():
        roots = connected_components(roots.union(cross_edges))
    return roots.toDF("digest", "root")


def _group_by_leader(candidates: DataFrame) -> DataFrame:
    """Count the bands per leader and ``member``, using the leader's id as the new ``bucket``.

    Near duplicates collide in dozens of bands. Merging bands by leader avoids repeat comparisons.
    """
    entries = candidates.select("member", "reach", explode("buckets").alias("band"))
    leader = F.max(struct("reach", "member"))["member"].alias("bucket")
    entries_with_leader = lookup_join(
        entries, entries.groupBy("band").agg(leader), ["band"], "inner"
    )
    return entries_with_leader.groupBy("bucket", "member").count()


def _keep_top_leaders(assignments: DataFrame) -> DataFrame:
    """Assign each set to its most frequent leader, and add each chosen leader to its own bucket."""
    top_leader = F.max(struct("count", "bucket"))["bucket"].alias("bucket")
    top_assignments = (
        assignments.filter("member != bucket").groupBy("member").agg(top_leader)
    )
    member_and_leader = explode(array("member", "bucket")).alias("member")
    return top_assignments.select("bucket", member_and_leader).distinct()


def _find_cross_component_buckets(
    assignments: DataFrame, sketches: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the members of multi-component buckets, with each bucket's ``largest`` component."""
    sketches_with_root = lookup_join(sketches, roots, ["digest"])
    members = sketches_with_root.withColumn(
        "component", coalesce("root", "digest")
    ).join(assignments, "member")
    component_sizes = members.groupBy("bucket", "component").count()
    largest_component = F.max(struct("count", "component"))["component"].alias(
        "largest"
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        largest_component, count("*").alias("n_components")
    )
    cross_buckets = bucket_stats.filter("n_components > 1").drop("n_components")
    return lookup_join(
        members.drop("root", "count"), cross_buckets, ["bucket"], "inner"
    )


def _prefilter_candidates(tiled: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep members that have a candidate match from another component in the same tile."""

    def filter_paired_members(batch: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
        is_paired = np.zeros(len(batch), bool)
        for left, right in _filter_candidate_pairs(
            batch, pairs, _encode_component_ids(batch), minhash
        ):
            is_paired[left] = is_paired[right] = True
        return batch.filter(is_paired)

    members = tiled.select(
        "tile", "side", "digest", "component", "n_shingles", "signature"
    )
    return map_tiles(
        members, filter_paired_members, members.schema.toNullable().toDDL()
    )


def _verify_candidates(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify pairs by exact Jaccard similarity and return a spanning forest of each tile's matches."""

    def find_spanning_edges(batch: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
        shingle_sets = minhash.shingle_sets(batch["text"])
        components = _encode_component_ids(batch)
        edges = []
        for left_indices, right_indices in _filter_candidate_pairs(
            batch, pairs, components, minhash
        ):
            for left, right in zip(left_indices.tolist(), right_indices.tolist()):
                is_cross_component = components[left] != components[right]
                if is_cross_component and minhash.are_alike(
                    shingle_sets[left], shingle_sets[right]
                ):
                    components[components == components[right]] = components[left]
                    edges.append((left, right))
        endpoints = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.record_batch(
            [batch["digest"].take(indices) for indices in endpoints], ["one", "other"]
        )

    return map_tiles(candidates, find_spanning_edges, "one binary, other binary")


def _encode_component_ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch["component"].dictionary_encode().indices.to_numpy().copy()


def _filter_candidate_pairs(
    batch: pa.RecordBatch, pairs: Pairs, components: np.ndarray, minhash: MinHash
) -> Pairs:
    """Yield cross-component pairs that pass the size and signature filters, most similar first."""
    planes = minhash.bit_planes(batch["signature"])
    sizes = batch["n_shingles"].to_numpy()
    for left, right in pairs:
        min_sizes, max_sizes = np.sort([sizes[left], sizes[right]], axis=0)
        size_mask = 100 * min_sizes >= minhash.min_percent * max_sizes
        candidate_indices = np.flatnonzero(
            size_mask & (components[left] != components[right])
        )
        estimates = minhash.estimate(
            planes[left[candidate_indices]], planes[right[candidate_indices]]
        )
        passing_indices = np.flatnonzero(estimates >= minhash.lowest_plausible_estimate)
        ranked_indices = candidate_indices[
            passing_indices[np.argsort(-estimates[passing_indices])]
        ]
        yield left[ranked_indices], right[ranked_indices]


def _assign_groups(shingle_sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each set to its component's ``first`` document, omitting single-document components."""
    sets_with_root = lookup_join(
        shingle_sets.select("digest", "copies", "first"), roots, ["digest"]
    )
    sets_with_root = sets_with_root.withColumn("root", coalesce("root", "digest"))
    aggregations = F.min("first").alias("first"), F.sum("copies").alias("size")
    component_stats = (
        sets_with_root.groupBy("root").agg(*aggregations).filter("size > 1")
    )
    joined = join_group_summary_salted(
        sets_with_root.drop("first"), component_stats, ["root"], "size"
    )
    return joined.filter(isnotnull("size")).select("digest", "copies", "first")
