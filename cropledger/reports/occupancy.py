"""Greenhouse occupancy reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, expr, isnotnull

from cropledger.functions.dates import days_spanned
from cropledger.loads.masters import cast_batches


def idle_periods(raw_batches_df: DataFrame) -> DataFrame:
    """Return each greenhouse's idle periods between plantings.

    Plantings are first aggregated to one row per start date, which bounds the window partition size.
    """
    is_valid_planting = isnotnull("gh_name") & expr("transplant_date <= batch_end_date")
    plantings_df = (
        cast_batches(raw_batches_df)
        .filter(is_valid_planting)
        .groupBy("gh_name", "transplant_date")
        .agg(F.max("batch_end_date").alias("end"))
    )
    window = Window.partitionBy("gh_name").orderBy("transplant_date")
    occupied_until = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = plantings_df.select(
        "gh_name",
        date_add(occupied_until, 1).alias("idle_start"),
        date_sub("transplant_date", 1).alias("idle_end"),
    )
    gap_durations_df = gaps_df.withColumn(
        "idle_days", days_spanned("idle_start", "idle_end")
    )
    return gap_durations_df.filter(col("idle_days") > 0)
