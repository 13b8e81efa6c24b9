"""Summary tables maintained by streaming aggregations.

Spark aggregates each micro-batch map-side before updating the state, so a hot key costs one row
per task. Only changed keys are upserted into the target table.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    expr,
    struct,
    weekday,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cropledger.functions.numbers import is_finite
from cropledger.functions.rules import all_not_null
from cropledger.loads.status import cast_stages
from cropledger.loads.weighings import cast_weighings
from cropledger.operators.merge import replace_keys
from cropledger.sources.warehouse import TableSpec
from cropledger.streaming.feed import Feed

WEEKLY_HARVEST = TableSpec(
    "weekly_harvest",
    """gh_name string, week_start date, on_time_rows bigint, on_time_kg double, late_rows bigint,
    late_kg double""",
    dated_by="week_start",
)
STATUS_BOARD = TableSpec(
    "status_board",
    """batch_id string, gh_name string, status string, start_date date, rows_seen bigint,
    last_synced_at timestamp_ntz, listed_on date""",
    dated_by="listed_on",
)

# Measured from the start of the harvest week (Monday 00:00).
ALLOWED_LATENESS = timedelta(days=14)


def total_weeks(feed: Feed) -> StreamingQuery:
    """Aggregate weighings by greenhouse and week, with separate on-time and late totals."""
    is_valid = all_not_null(["harvest_date", "gh_name"]) & is_finite("bruto_kg")
    week_start = date_sub("harvest_date", weekday("harvest_date"))
    is_late = col("synced_at") >= week_start.cast("timestamp_ntz") + ALLOWED_LATENESS
    weekly_df = (
        cast_weighings(feed.read("daily_inbound"))
        .filter(is_valid)
        .groupBy("gh_name", week_start.alias("week_start"))
        .agg(
            *_count_and_weight_aggregates("on_time", ~is_late),
            *_count_and_weight_aggregates("late", is_late),
        )
    )
    return _start_streaming_upsert(
        feed, WEEKLY_HARVEST, weekly_df, ["gh_name", "week_start"]
    )


def track_stages(feed: Feed) -> StreamingQuery:
    """Maintain each batch's current stage. Late updates to earlier stages never overwrite it.

    Rows are partitioned by the processing date on which the batch was first seen. That date is
    stable even if a micro-batch is replayed, so upserts find the row without a full table scan.
    """
    batch_key = ["batch_id", "gh_name"]
    processing_date = date_from_unix_date(
        expr("int(unix_seconds(current_timestamp()) DIV 86400)")
    )
    batches_df = (
        cast_stages(feed.read("gh_status"))
        .filter(all_not_null(batch_key))
        .withColumn("delivered_on", processing_date)
        .groupBy(*batch_key)
        .agg(
            F.max(struct("start_date", "synced_at", "status")).alias("latest"),
            count("*").alias("rows_seen"),
            F.max("synced_at").alias("last_synced_at"),
            F.min("delivered_on").alias("listed_on"),
        )
    )
    status_df = batches_df.select("*", "latest.*").drop("latest")
    return _start_streaming_upsert(
        feed, STATUS_BOARD, status_df, [*batch_key, "listed_on"]
    )


def _count_and_weight_aggregates(prefix: str, condition: Column) -> list[Column]:
    weight = F.sum(when(condition, col("bruto_kg")).otherwise(0.0))
    return [
        count_if(condition).alias(f"{prefix}_rows"),
        F.round(weight, 3).alias(f"{prefix}_kg"),
    ]


def _start_streaming_upsert(
    feed: Feed, spec: TableSpec, aggregated_df: DataFrame, keys: Sequence[str]
) -> StreamingQuery:
    table = feed.warehouse.table(spec)
    upsert = partial(table.merge, keys=keys, combine=replace_keys)
    return feed.start_aggregation(spec.name, aggregated_df, upsert)
