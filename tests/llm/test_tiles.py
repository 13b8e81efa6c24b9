"""Tests that tiles cover each pair with an active member once and stay small for any bucket size."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cropledger.llm import tiles
from cropledger.llm.tiles import assign_tiles, map_tiles


def test_each_pair_with_an_active_member_is_generated_exactly_once(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(tiles, "BLOCK_BYTES", 50)
    monkeypatch.setattr(tiles, "PAIRS_AT_ONCE", 5)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})

    def emit_pairs(rows, pairs):
        members = rows["member"].to_numpy()
        member_pairs = np.hstack(
            [np.sort(members[[left, right]], axis=0) for left, right in pairs]
        )
        return pa.record_batch(list(member_pairs), ["low", "high"])

    members_df = spark.range(70).selectExpr("id AS member", "id DIV 60 AS bucket")
    tiled_df = assign_tiles(members_df, col("member") % 7 < 3, lit(10))
    assert sorted(
        map(tuple, map_tiles(tiled_df, emit_pairs, "low bigint, high bigint").collect())
    ) == [
        (low, high)
        for low, high in combinations(range(70), 2)
        if low // 60 == high // 60 and min(low % 7, high % 7) < 3
    ]


def test_large_mostly_inactive_bucket_is_split_with_low_replication(spark):
    members_df = spark.range(100_000).selectExpr(
        "id", "xxhash64(id) AS member", "0 AS bucket"
    )
    tile_sizes_df = (
        assign_tiles(members_df, col("id") < 3, lit(10)).groupBy("tile").count()
    )
    max_tile_rows, total_rows = tile_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_tile_rows < 150 and total_rows < 110_000
