"""Streaming alerts for harvests that do not reach the packing house in time."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from cropledger.functions.dates import timestamp_ntz_literal
from cropledger.functions.rules import all_not_null
from cropledger.loads.weighings import cast_weighings
from cropledger.operators.cleaning import union_by_name
from cropledger.operators.merge import replace_keys, anti_join
from cropledger.sources.warehouse import TableSpec, Warehouse
from cropledger.streaming.feed import Feed

_PICK_COLUMNS = """
    gh_name string, harvest_date date, weighed_at timestamp_ntz, packed_at timestamp_ntz"""

# Picks that missed the packing deadline, and recent unpacked picks that are still within it.
UNPACKED_PICKS = TableSpec(
    "unpacked_picks", f"{_PICK_COLUMNS}, alert string", dated_by="harvest_date"
)
PENDING_PICKS = TableSpec("pending_picks", _PICK_COLUMNS)

PICK_KEY = ("gh_name", "harvest_date")
PACKING_TIMEOUT = timedelta(hours=72)


def watch_packing(feed: Feed) -> StreamingQuery:
    """Match weighings to packing lots and maintain alerts for ``late`` or ``missing`` picks.

    The streams are unioned and aggregated rather than joined, so the state is one row per pick.
    The grand total row holds the latest ``synced_at`` of either stream, used as the current time.
    """
    weighings_df = cast_weighings(feed.read("daily_inbound"))
    lots_df = feed.read("packing_house").withColumnsRenamed(
        {"gh_actual": "gh_name", "tanggal_panen": "harvest_date"}
    )
    events_df = union_by_name(
        df.select(*PICK_KEY, "synced_at", col("synced_at").alias(timestamp_col))
        for timestamp_col, df in {
            "weighed_at": weighings_df,
            "packed_at": lots_df,
        }.items()
    )
    picks_df = events_df.groupingSets([PICK_KEY, []], *PICK_KEY).agg(
        F.min("weighed_at").alias("weighed_at"),
        F.min("packed_at").alias("packed_at"),
        F.max("synced_at").alias("clock"),
    )
    write_batch = partial(_update_alerts, feed.warehouse)
    return feed.start_aggregation(UNPACKED_PICKS.name, picks_df, write_batch)


def _update_alerts(warehouse: Warehouse, changed: DataFrame) -> None:
    """Re-evaluate alerts for picks that have changed or timed out.

    A pick is removed from the pending table only after its alert commits, so a crash loses no data.
    """
    max_event_time = changed.agg(F.max("clock")).first()[0]
    if max_event_time is None:
        return
    deadline = col("weighed_at") + PACKING_TIMEOUT
    is_late = col("packed_at") > deadline
    is_unpacked = isnull("packed_at")
    is_missing = is_unpacked & (deadline < timestamp_ntz_literal(max_event_time))
    alert = when(is_late, "late").when(is_missing, "missing")

    picks_df = changed.filter(all_not_null([*PICK_KEY, "weighed_at"]))
    pending_df = anti_join(warehouse.table(PENDING_PICKS).read(), picks_df, PICK_KEY)
    updates_df = union_by_name([picks_df, pending_df.filter(is_missing)]).withColumn(
        "alert", alert
    )
    warehouse.table(UNPACKED_PICKS).merge(updates_df, PICK_KEY, _replace_alerts)
    warehouse.publish(
        PENDING_PICKS,
        union_by_name([picks_df, pending_df]).filter(is_unpacked & ~is_missing),
    )


def _replace_alerts(
    stored: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return replace_keys(stored, updates_df, keys).filter(isnotnull("alert"))
