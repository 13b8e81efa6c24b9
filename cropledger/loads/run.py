"""Execution context for a job run: its sources, target warehouse and load timestamp."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cropledger.functions.dates import to_farm_time, timestamp_ntz_literal
from cropledger.operators.merge import replace_keys, upsert
from cropledger.sources.scratch import passing_tables
from cropledger.sources.staging import Staging, SyncWindow
from cropledger.sources.warehouse import (
    LOAD_ID_COLUMN,
    LoadedTables,
    TableReader,
    TableSpec,
    Warehouse,
)

LOAD_TIME_COLUMN = "loading_datetime"


@dataclass(frozen=True)
class Run:
    """A run identified by job name and time. Rerunning it does not write duplicate rows.

    Incremental jobs read only the log rows in ``window``. Upstream tables must already be loaded
    in the warehouse, unless ``lookups`` provides another source.
    """

    job: str
    staging: Staging
    warehouse: Warehouse
    time: datetime
    window: SyncWindow = SyncWindow()
    lookups: TableReader | None = None

    @property
    def load_id(self) -> str:
        """The ID recorded on the rows that this run inserts."""
        return f"{to_farm_time(self.time):%Y%m%dT%H%M%S}-{self.job}"

    @property
    def tables(self) -> TableReader:
        """The reader for upstream tables, such as the masters used in foreign key checks."""
        return self.lookups or LoadedTables(self.warehouse)

    @contextmanager
    def delivery(self, table_name: str) -> Iterator[DataFrame]:
        """Yield a staging log's rows in the sync window, for reuse within a ``with`` block.

        Finding recent rows requires a full scan, so they are materialized until the block exits.
        """
        df = self.window.select(self.staging.require(table_name))
        with passing_tables(df.sparkSession) as materialize:
            yield df if self.window.since is None else materialize(df)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add load ID, time and date audit columns. A table stores only those in its schema."""
        load_time = timestamp_ntz_literal(self.time)
        return df.withColumns(
            {
                LOAD_ID_COLUMN: lit(self.load_id),
                LOAD_TIME_COLUMN: load_time,
                "error_date": load_time.cast("date"),
            }
        )

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append ``df`` to a table."""
        self.warehouse.table(spec).append(self.stamp(df), self.load_id)

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite a table with ``df``, unless ``df`` is empty."""
        self.warehouse.table(spec).replace(self.stamp(df), to_farm_time(self.time))

    def upsert(
        self,
        spec: TableSpec,
        df: DataFrame,
        keys: Sequence[str],
        update: Sequence[str],
        if_changed: Sequence[str] = (),
        prefer: Sequence[str] = (),
    ) -> None:
        """Upsert into a month-partitioned table; see :func:`cropledger.operators.merge.upsert`."""
        combine = partial(
            upsert,
            update=[*update, LOAD_TIME_COLUMN],
            if_changed=if_changed,
            prefer=prefer,
        )
        self._merge(spec, df, keys, combine)

    def replace_keys(self, spec: TableSpec, df: DataFrame, keys: Sequence[str]) -> None:
        """Replace all rows of a month-partitioned table whose keys appear in ``df``."""
        self._merge(spec, df, keys, replace_keys)

    def side_by_side(self, *writes: Callable[[], None]) -> None:
        """Write to different tables concurrently. All writes finish before any failure is raised.

        Small tables and the straggler tasks of large ones would otherwise leave the cluster idle.
        """
        spark = self.warehouse.spark
        with ThreadPoolExecutor(len(writes)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(write)) for write in writes
            ]
        for future in futures:
            future.result()

    def actions_on(self, spec: TableSpec) -> DataFrame:
        """Read a merged table with this run's ``last_action`` per row: inserted, updated or kept."""
        action = (
            when(col(LOAD_ID_COLUMN) == self.load_id, "inserted")
            .when(
                col(LOAD_TIME_COLUMN).cast("timestamp_ntz")
                == timestamp_ntz_literal(self.time),
                "updated",
            )
            .otherwise("kept")
        )
        return (
            self.warehouse.table(spec)
            .read()
            .withColumn("last_action", action)
            .drop(LOAD_ID_COLUMN)
        )

    def _merge(
        self,
        spec: TableSpec,
        df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
    ) -> None:
        def merge_idempotently(
            target_df: DataFrame, source_df: DataFrame, merge_keys: Sequence[str]
        ) -> DataFrame:
            # On a rerun, drop this run's earlier inserts so rows with a null key are not duplicated.
            return combine(
                target_df.filter(col(LOAD_ID_COLUMN) != self.load_id),
                source_df,
                merge_keys,
            )

        self.warehouse.table(spec).merge(self.stamp(df), keys, merge_idempotently)


Job = Callable[[Run], None]
