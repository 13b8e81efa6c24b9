"""Approximate weighing statistics from mergeable sketches: one scan each, with minimal shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from cropledger.functions.dates import parse_date
from cropledger.functions.numbers import is_positive

# 2^14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# With this many counters, a count is off by at most 0.05% of all rows.
FREQUENCY_COUNTERS = 6000

# Per-partition sketches are pre-merged into this many groups to bound the final single-task merge.
SKETCH_GROUPS = 256

# Maps each metric to the column whose distinct values it counts.
ACTIVE_COUNT_COLUMNS = {
    "harvesters": "harvester_name",
    "batches": "batch_number",
    "greenhouses": "gh_name",
}

QUANTILES = {"p01_kg": 0.01, "p50_kg": 0.5, "p99_kg": 0.99}

KEY_COLUMNS = ("gh_name", "batch_number", "sku_name", "harvester_name")


def estimate_active_counts(inbound_df: DataFrame) -> DataFrame:
    """Estimate distinct harvesters, batches and greenhouses per month, per year and overall.

    Only monthly sketches are built from rows; longer periods are unions of those sketches.
    """
    dated_df = inbound_df.withColumn(
        "month", trunc(parse_date("harvest_date"), "month")
    )
    monthly_df = (
        dated_df.filter(isnotnull("month"))
        .groupBy("month")
        .agg(
            count("*").alias("rows"),
            *[
                _build_hll_sketch(column).alias(name)
                for name, column in ACTIVE_COUNT_COLUMNS.items()
            ],
        )
        .withColumn("year", trunc("month", "year"))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ACTIVE_COUNT_COLUMNS
    ]
    rollup_df = monthly_df.rollup("year", "month").agg(
        F.sum("rows").alias("row_count"), *estimates
    )

    period_level = (
        when(isnotnull("month"), "month")
        .when(isnotnull("year"), "year")
        .otherwise("all")
    )
    period_start = coalesce("month", "year").alias("period_start")
    return rollup_df.select(
        period_level.alias("period_level"),
        period_start,
        "row_count",
        *ACTIVE_COUNT_COLUMNS,
    )


def estimate_weight_quantiles(inbound_df: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th weight percentiles for each SKU."""
    quantiles = percentile_approx(
        "bruto_kg", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    sku_stats_df = (
        inbound_df.filter(isnotnull("sku_name") & is_positive("bruto_kg"))
        .groupBy("sku_name")
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
    )
    quantile_columns = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return sku_stats_df.select("sku_name", "row_count", *quantile_columns)


def find_frequent_keys(inbound_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find frequent key values (heavy hitters) using approximate top-k sketches.

    The result includes every value in at least ``min_share`` of the rows, and none below half that.
    """
    threshold = 0.75 * min_share
    # Upper bound on how many values can reach the threshold, even if null takes a top-k slot.
    max_items = int(1 / threshold) + 1
    sketches = [
        expr(f"approx_top_k_accumulate({name}, {FREQUENCY_COUNTERS}) AS {name}")
        for name in KEY_COLUMNS
    ]
    partition_groups = inbound_df.withColumn(
        "group", spark_partition_id() % SKETCH_GROUPS
    ).groupBy("group")
    sketches_df = partition_groups.agg(count("*").alias("rows"), *sketches)

    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {FREQUENCY_COUNTERS}), {max_items})"
    column_groups = sketches_df.unpivot(
        "rows", KEY_COLUMNS, "column_name", "sketch"
    ).groupBy("column_name")
    frequencies_df = column_groups.agg(
        expr(top_k_expr).alias("top"), F.sum("rows").alias("total_rows")
    ).select(
        "column_name", inline("top").alias("key_value", "estimated_rows"), "total_rows"
    )
    is_frequent = col("estimated_rows") >= threshold * col("total_rows")
    return frequencies_df.filter(isnotnull("key_value") & is_frequent)


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)
