"""Streaming queries that validate, deduplicate and aggregate incoming weighings.

Deduplication looks up previously seen records in a stored table, by date, instead of using a
streaming ``dropDuplicates``. That would keep every weighing in state indefinitely and send all
duplicates of a record to the same task; here duplicates are combined on the map side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from cropledger.loads.harvest import HARVEST_COLUMNS
from cropledger.loads.weighings import (
    HARVEST_KEY,
    INBOUND_COLUMN_MAPPING,
    VARIANT_COLUMN,
    WEIGHING_KEY,
    check_each_weighing,
    validate_harvest,
    collapse_copies,
    complete_weighings,
    aggregate_by_day,
    cast_weighings,
)
from cropledger.operators.cleaning import union_by_name
from cropledger.operators.duplicates import deduplicate_by_min
from cropledger.operators.joins import filter_possible_matches, split_by_hot_keys
from cropledger.operators.merge import replace_keys, anti_join
from cropledger.operators.quarantine import filter_passed, filter_rejected
from cropledger.sources.scratch import cached
from cropledger.sources.warehouse import (
    LOAD_ID_COLUMN,
    MonthPartitionedTable,
    TableSpec,
)
from cropledger.streaming.feed import Feed

VALID_WEIGHINGS = TableSpec(
    "valid_weighings", f"{HARVEST_COLUMNS}, synced_at timestamp_ntz"
)
INVALID_WEIGHINGS = TableSpec(
    "invalid_weighings", f"{VALID_WEIGHINGS.schema}, error_reason string"
)

UNIQUE_WEIGHINGS = TableSpec(
    "unique_weighings",
    """harvest_date date, batch_number string, gh_name string, bruto_kg double, sku_name string,
    harvester_name string, synced_at timestamp_ntz""",
    dated_by="harvest_date",
)

COUNTED_WEIGHINGS = TableSpec(
    "counted_weighings", HARVEST_COLUMNS, dated_by="harvest_date"
)
LIVE_HARVEST = TableSpec(
    "live_harvest", f"outcome string, {HARVEST_COLUMNS}", dated_by="harvest_date"
)


def validate_weighings(feed: Feed) -> StreamingQuery:
    """Append each incoming weighing to the valid table, or to the invalid one with its errors."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(check_each_weighing(batch_df, feed.tables)) as checked_df:
            feed.warehouse.table(VALID_WEIGHINGS).append(
                filter_passed(checked_df), load_id
            )
            feed.warehouse.table(INVALID_WEIGHINGS).append(
                filter_rejected(checked_df), load_id
            )

    stream_df = cast_weighings(feed.read("daily_inbound")).drop("harvester_name")
    return feed.start(VALID_WEIGHINGS.name, stream_df, process_batch)


def deduplicate_weighings(feed: Feed) -> StreamingQuery:
    """Write each complete weighing once, no matter how often or how late duplicates arrive."""
    key = ["harvest_date", "batch_number", "gh_name", "bruto_kg"]

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(
            deduplicate_by_min(batch_df, key, by=["synced_at"])
        ) as deduplicated_df:
            _append_new_keys(
                feed.warehouse.table(UNIQUE_WEIGHINGS), deduplicated_df, key, load_id
            )

    reverse_mapping = {
        name: source_name for source_name, name in INBOUND_COLUMN_MAPPING.items()
    }
    stream_df = complete_weighings(feed.read("daily_inbound")).withColumnsRenamed(
        reverse_mapping
    )
    return feed.start(UNIQUE_WEIGHINGS.name, stream_df, process_batch)


def keep_harvest_current(feed: Feed) -> StreamingQuery:
    """Upsert validated daily totals, correcting stored totals when weighings arrive late.

    The totals affected by a micro-batch are recomputed from the batch and a table of previously
    counted weighings, to which the new weighings are then appended. Both steps share one shuffle.
    """
    key = [*WEIGHING_KEY, VARIANT_COLUMN]
    counted_table = feed.warehouse.table(COUNTED_WEIGHINGS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        existing_df = counted_table.read_days_of(batch_df).filter(
            col(LOAD_ID_COLUMN) != load_id
        )
        with cached(
            _get_weighings_for_affected_keys(batch_df, existing_df.select(*key))
        ) as affected_df:
            totals_df = aggregate_by_day(collapse_copies(affected_df))
            checked_df = validate_harvest(totals_df, feed.tables).withColumn(
                LOAD_ID_COLUMN, lit(load_id)
            )
            with cached(checked_df):
                feed.warehouse.table(LIVE_HARVEST).merge(
                    checked_df, HARVEST_KEY, replace_keys
                )
            # Append last, because writing to a table invalidates cached DataFrames read from it.
            counted_table.append(affected_df.filter("is_unseen"), load_id)

    stream_df = complete_weighings(feed.read("daily_inbound")).filter(
        isnotnull("batch_id")
    )
    return feed.start(LIVE_HARVEST.name, stream_df.select(*key), process_batch)


def _get_weighings_for_affected_keys(
    batch_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return distinct weighings for the batch's harvest keys, flagging new ones ``is_unseen``."""
    hot_df, non_hot_df = split_by_hot_keys(batch_df, batch_df.columns)
    new_df = union_by_name([hot_df.distinct(), non_hot_df]).withColumn(
        "_new", lit(True)
    )
    old_df = filter_possible_matches(existing_df, batch_df, HARVEST_KEY).withColumn(
        "_new", lit(False)
    )
    grouped = (
        union_by_name([new_df, old_df])
        .repartition(*HARVEST_KEY)
        .groupBy(*batch_df.columns)
    )
    distinct_df = grouped.agg(
        F.min("_new").alias("is_unseen"), F.max("_new").alias("_wanted")
    )
    is_affected = F.max("_wanted").over(Window.partitionBy(*HARVEST_KEY))
    return (
        distinct_df.withColumn("_wanted", is_affected).filter("_wanted").drop("_wanted")
    )


def _append_new_keys(
    table: MonthPartitionedTable, df: DataFrame, key: Sequence[str], load_id: str
) -> None:
    """Append rows whose key has not been written by another load, using null-safe equality."""
    if not table.exists():
        table.append(df, load_id)
        return
    existing_df = table.read_days_of(df).filter(col(LOAD_ID_COLUMN) != load_id)
    with cached(anti_join(df, existing_df, key, nulls_match=True)) as new_df:
        table.append(new_df, load_id)
