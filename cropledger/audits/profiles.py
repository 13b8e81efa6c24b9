"""Data profiling for staging tables: row counts, missing values and arrival lag."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    datediff,
    desc,
    expr,
    inline,
    isnull,
    trunc,
    try_divide,
    when,
)

from cropledger.functions.dates import parse_date
from cropledger.operators.cleaning import union_with_label
from cropledger.sources.staging import Staging

# Event date column of each log table.
LOG_DATE_COLUMNS = {
    "daily_inbound": "harvest_date",
    "packing_house": "tanggal_proses",
    "cogs_transaction": "usage_date",
    "gh_status": "start_date",
}

# Inclusive upper bound of each lag bucket, in days. Larger lags fall into "later".
LAG_BUCKETS = {"early": -1, "same_day": 0, "week": 7, "month": 31}


def count_table_rows(staging: Staging, tables: Iterable[str]) -> DataFrame:
    """Return the ``record_count`` of each table. For Parquet, no column data is read."""
    record_count = count("*").alias("record_count")
    return union_with_label(
        {name: staging.read(name).agg(record_count) for name in tables}, "table_name"
    )


def count_missing_values(staging: Staging, tables: Iterable[str]) -> DataFrame:
    """Count nulls and empty strings in every column, scanning each table once."""
    profiles = {name: _count_missing_per_column(staging.read(name)) for name in tables}
    missing_share = try_divide(col("null_rows") + col("empty_rows"), "row_count")
    return union_with_label(profiles, "table_name").withColumn(
        "missing_share", missing_share
    )


def get_latest_arrivals(log_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recently synced rows, numbered by ``preview_no``."""
    tiebreakers = [
        asc_nulls_last(name) for name in log_df.columns if name != "synced_at"
    ]
    sort_columns = [desc("synced_at"), *tiebreakers]
    row_number = F.row_number().over(Window.orderBy(*sort_columns)).alias("preview_no")
    return log_df.orderBy(*sort_columns).limit(limit).select(row_number, "*")


def profile_arrival_lags(staging: Staging) -> DataFrame:
    """Return the distribution of lag from event date to sync date, per log table and sync month."""
    lags_by_table = {
        name: _compute_lags(staging.read(name), date_column)
        for name, date_column in LOG_DATE_COLUMNS.items()
    }
    bucket = when(isnull("lag"), "undated")
    for name, max_lag in LAG_BUCKETS.items():
        bucket = bucket.when(col("lag") <= max_lag, name)

    group_keys = ["table_name", "sync_month"]
    buckets_df = (
        union_with_label(lags_by_table, "table_name")
        .groupBy(*group_keys, bucket.otherwise("later").alias("lag_band"))
        .agg(count("*").alias("row_count"), F.max("lag").alias("max_lag_days"))
    )
    monthly_total = F.sum("row_count").over(Window.partitionBy(*group_keys))
    return buckets_df.withColumn("row_share", col("row_count") / monthly_total)


def _count_missing_per_column(df: DataFrame) -> DataFrame:
    def build_profile_expr(name: str, dtype: str) -> str:
        is_empty = f"`{name}` = ''" if dtype == "string" else "false"
        return f"""struct(
            '{name}' AS column_name, count(*) AS row_count,
            count(*) - count(`{name}`) AS null_rows, count_if({is_empty}) AS empty_rows)"""

    column_profiles = array(
        *[expr(build_profile_expr(name, dtype)) for name, dtype in df.dtypes]
    )
    return df.agg(column_profiles.alias("columns")).select(inline("columns"))


def _compute_lags(log_df: DataFrame, date_column: str) -> DataFrame:
    event_date = (
        parse_date(date_column)
        if dict(log_df.dtypes)[date_column] == "string"
        else col(date_column)
    )
    sync_date = col("synced_at").cast("date")
    return log_df.select(
        trunc(sync_date, "month").alias("sync_month"),
        datediff(sync_date, event_date).alias("lag"),
    )
