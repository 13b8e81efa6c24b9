"""Outlier detection and sampling of weighings for manual review against the paper slips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    try_divide,
    xxhash64,
)

from cropledger.loads.weighings import usable_weighings
from cropledger.operators.medians import with_median_and_deviation
from cropledger.operators.sequences import top_n_per_group
from cropledger.sources.scratch import materialize, passing_tables

# Converts the median absolute deviation (MAD) of normally distributed data to a standard deviation.
MAD_SCALE_FACTOR = 1.4826


def find_outliers(
    inbound_df: DataFrame, min_weighings: int = 10, max_score: float = 6.0
) -> DataFrame:
    """Return weights that are outliers within their batch, such as grams entered as kilograms.

    Uses a robust z-score based on the median and MAD, which the outliers themselves cannot inflate.
    """
    robust_score = try_divide(
        col("bruto_kg") - col("median"), MAD_SCALE_FACTOR * col("deviation")
    )
    with passing_tables(inbound_df.sparkSession) as materialize_temp:
        weighings_df = materialize_temp(
            usable_weighings(inbound_df).filter(isnotnull("batch_id"))
        )
        with_stats_df = with_median_and_deviation(
            weighings_df, ["gh_name", "batch_id"], "bruto_kg"
        )
        scored_df = with_stats_df.filter(col("size") >= min_weighings).select(
            "harvest_date",
            col("batch_id").alias("batch_number"),
            "gh_name",
            "bruto_kg",
            col("median").alias("median_kg"),
            col("deviation").alias("mad_kg"),
            robust_score.alias("robust_score"),
        )
        return materialize(scored_df.filter(F.abs("robust_score") > max_score))


def audit_sample(
    inbound_df: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample distinct weighings, stratified by greenhouse, with each population size.

    Weighings are ranked by a seeded hash of their values, so the sample is deterministic regardless
    of row order or task retries.
    """
    slip_columns = ["harvest_date", "batch_number", "sku_name", "bruto_kg"]
    weighings_df = (
        inbound_df.filter(isnotnull("gh_name"))
        .select("gh_name", *slip_columns)
        .distinct()
    )
    populations_df = weighings_df.groupBy("gh_name").agg(count("*").alias("population"))

    # xxhash64 skips nulls, so include null indicators to distinguish which columns are null.
    sample_hash = xxhash64(
        lit(seed), "gh_name", *slip_columns, *map(isnull, slip_columns)
    )
    sample_df = top_n_per_group(
        weighings_df, ["gh_name"], [sample_hash, *slip_columns], sample_size, "draw_no"
    )
    return sample_df.join(populations_df, "gh_name").select(
        "gh_name", "draw_no", "population", *slip_columns
    )
