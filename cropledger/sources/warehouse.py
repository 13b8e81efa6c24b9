"""The warehouse layer: clean, error and mart tables stored as directories of immutable files.

Each write adds files under a new ``version`` and then publishes a commit listing the table's active
files. Readers use the latest commit, so changes are atomic no matter where a job fails. Files are
never deleted automatically; see :meth:`Table.obsolete_files`.
"""

import math
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence, Set
from dataclasses import dataclass
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dayofmonth,
    floor,
    lit,
    struct,
    substring_index,
    year,
)
from pyspark.sql.types import StructType

from cropledger.functions.dates import is_in_dates
from cropledger.operators.cleaning import EmptyInputError
from cropledger.operators.merge import semi_join
from cropledger.session import parquet_codec
from cropledger.sources.commits import Commit, CommitLog
from cropledger.sources.files import HadoopFileSystem

LOAD_ID_COLUMN = "load_id"
_SNAPSHOT_PARTITION = "snapshot"

# Approximate number of days spread across the shuffle partitions, whose count scales with data
# volume. A file therefore covers a month on a single machine, and one day on a large cluster.
_DAYS_OF_HISTORY = 1000


class MissingTableError(EmptyInputError):
    """Raised when a job depends on a table that has never been loaded."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning.

    Rows are cast to ``schema`` on write. Without one, the table takes the schema of the DataFrame
    that overwrites it. If ``dated_by`` is set, the table is partitioned by that column's month.
    """

    name: str
    schema: str | None = None
    dated_by: str | None = None


class TableReader(Protocol):
    """Interface for reading warehouse tables."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table described by ``spec``."""


class Table:
    """A table partitioned by load, for appends and full overwrites."""

    _partition = "load"

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, file_format: str
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.file_format = file_format
        self._files = HadoopFileSystem(spark, path)
        self._log = CommitLog(self._files, path)

    def exists(self) -> bool:
        """Return whether the table has any commit, even from an empty load."""
        return self._log.latest().number > 0

    def is_vacant(self) -> bool:
        """Return whether the table path has no files at all, including those of other programs."""
        return not self._files.matching(f"{self.path}/*")

    def replaced_at(self) -> datetime | None:
        """Return the run timestamp of the last full overwrite, if recorded."""
        timestamp = self._log.latest().replaced_at
        return datetime.fromisoformat(timestamp) if timestamp else None

    def obsolete_files(self) -> list[str]:
        """List files from old snapshots and failed writes. Safe to delete while no job runs."""
        data_files = self._files.matching(f"{self.path}/*=*/version=*/part-*")
        active_files = self._log.latest().files
        return [
            file for file in data_files if _relative_path(file) not in active_files
        ] + self._log.superseded()

    def read(self) -> DataFrame:
        """Read the latest snapshot, including ``load_id``. An unwritten table has no rows."""
        snapshot = self._log.latest()
        return self._rows(snapshot, snapshot.files)

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append a load idempotently: rerunning the same ``load_id`` does not duplicate rows."""
        snapshot = self._log.latest()
        df = df.withColumn(LOAD_ID_COLUMN, lit(load_id))
        self._commit(snapshot, df, self._within(snapshot, [load_id]))

    def replace(
        self, df: DataFrame, time: datetime | None = None, even_by_none: bool = False
    ) -> None:
        """Overwrite the table. An empty ``df`` keeps existing data unless ``even_by_none``."""
        snapshot = self._log.latest()
        df = self._conformed(df.withColumn(LOAD_ID_COLUMN, lit(_SNAPSHOT_PARTITION)))
        new_files = self._write(df)
        if new_files or even_by_none or not snapshot.number:
            replaced_at = time.isoformat() if time else None
            self._log.publish(
                Commit(
                    snapshot.number + 1,
                    new_files,
                    _nullable_schema_ddl(df),
                    replaced_at,
                )
            )

    def _commit(self, snapshot: Commit, df: DataFrame, stale_files: Set[str]) -> None:
        """Write ``df`` and commit a snapshot in which its files replace ``stale_files``."""
        df = self._conformed(df)
        files = snapshot.files - stale_files | self._write(df)
        if files != snapshot.files or not snapshot.number:
            self._log.publish(
                Commit(
                    snapshot.number + 1,
                    files,
                    _nullable_schema_ddl(df),
                    snapshot.replaced_at,
                )
            )

    def _write(self, df: DataFrame) -> frozenset[str]:
        version = uuid.uuid4().hex
        writer = self._arranged(df).withColumn("version", lit(version)).write
        if self.file_format == "parquet":
            writer = writer.option("compression", parquet_codec(self.spark))
        writer.save(self.path, self.file_format, "append", [self._partition, "version"])
        new_files = self._files.matching(
            f"{self.path}/{self._partition}=*/version={version}/part-*"
        )
        return frozenset(map(_relative_path, new_files))

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._partition, col(LOAD_ID_COLUMN))

    def _conformed(self, df: DataFrame) -> DataFrame:
        if self.spec.schema is None:
            return df
        schema = StructType.fromDDL(f"{self.spec.schema}, {LOAD_ID_COLUMN} string")
        return df.selectExpr(*schema.names).to(schema)

    def _rows(self, snapshot: Commit, files: Set[str]) -> DataFrame:
        schema = (
            f"{self.spec.schema}, {LOAD_ID_COLUMN} string"
            if self.spec.schema
            else snapshot.schema
        )
        if schema is None:
            raise MissingTableError(f"There is no table in {self.path}.")
        if not files:
            return _empty_dataframe(self.spark, schema)
        paths = [f"{self.path}/{file}" for file in sorted(files)]
        return self.spark.read.load(paths, self.file_format, schema)

    def _within(self, snapshot: Commit, partitions: Iterable) -> set[str]:
        partition_dirs = {f"{self._partition}={partition}" for partition in partitions}
        return {
            file for file in snapshot.files if file.partition("/")[0] in partition_dirs
        }


class MonthPartitionedTable(Table):
    """A table partitioned by calendar month, such as ``month=202401``, that supports merges.

    Each file covers a date range, narrower for large tables, and a write rewrites only the
    affected files. Rows with a null date go to ``month=0``. Writes evaluate their input more than
    once, so cache it first.
    """

    _partition = "month"

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows for the dates present in ``df``."""
        snapshot = self._log.latest()
        dates = self._days_of(df)
        return self._rows(
            snapshot, self._within(snapshot, map(month_of, dates))
        ).filter(self._on(dates))

    def append(self, df: DataFrame, load_id: str) -> None:
        snapshot, stale_files = self._log.latest(), set()
        df = df.withColumn(LOAD_ID_COLUMN, lit(load_id))
        is_same_load = col(LOAD_ID_COLUMN) == load_id
        if snapshot.files:
            candidate_files = self._within(snapshot, map(month_of, self._days_of(df)))
            stale_files = self._holding(
                snapshot,
                candidate_files,
                lambda target_df: target_df.filter(is_same_load),
            )
        other_loads_df = self._rows(snapshot, stale_files).filter(~is_same_load)
        self._commit(
            snapshot, other_loads_df.unionByName(self._conformed(df)), stale_files
        )

    def replace_months(self, df: DataFrame, months: Collection[int]) -> None:
        """Overwrite the given month partitions with ``df``, clearing any that receive no rows."""
        snapshot = self._log.latest()
        self._commit(snapshot, df, self._within(snapshot, months))

    def merge(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
    ) -> None:
        """Rewrite the affected files with ``combine(their existing rows, source_df, keys)``.

        If the date column is in ``keys``, these are the files containing a date in ``source_df``.
        Otherwise a matching row may have any date, so the key columns of all files are scanned.
        """
        snapshot = self._log.latest()
        if snapshot.files and self.spec.dated_by in keys:
            dates = self._days_of(source_df)
            candidate_files = self._within(snapshot, map(month_of, dates))
            stale_files = self._holding(
                snapshot, candidate_files, lambda df: df.filter(self._on(dates))
            )
        else:
            stale_files = self._holding(
                snapshot, snapshot.files, lambda df: semi_join(df, source_df, keys)
            )
        self._commit(
            snapshot,
            combine(self._rows(snapshot, stale_files), source_df, keys),
            stale_files,
        )

    def _days_of(self, df: DataFrame) -> list[date | None]:
        """Collect the distinct dates in ``df``. Their cardinality is low enough for the driver."""
        date_rows = df.agg(collect_set(struct(self.spec.dated_by))).first()[0]
        return [day for (day,) in date_rows]

    def _on(self, dates: Collection[date | None]) -> Column:
        return is_in_dates(self.spec.dated_by, dates)

    def _holding(
        self,
        snapshot: Commit,
        files: Set[str],
        filter_rows: Callable[[DataFrame], DataFrame],
    ) -> set[str]:
        """Return the subset of ``files`` with at least one row that passes ``filter_rows``."""
        if not files:
            return set()
        file_col = substring_index("_metadata.file_path", "/", -3)
        matched_df = filter_rows(
            self._rows(snapshot, files).withColumn("_file", file_col)
        )
        return set(matched_df.agg(collect_set("_file")).first()[0])

    def _arranged(self, df: DataFrame) -> DataFrame:
        date_col = self.spec.dated_by
        month = coalesce(year(date_col) * 100 + F.month(date_col), lit(0))
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        day_bucket = floor(
            dayofmonth(date_col) / math.ceil(_DAYS_OF_HISTORY / num_partitions)
        )
        # Rebalancing coalesces a small bucket into one file and splits a large one across tasks.
        bucketed_df = df.withColumns({self._partition: month, "_span": day_bucket})
        rebalanced_df = bucketed_df.hint("rebalance", self._partition, "_span").drop(
            "_span"
        )
        return rebalanced_df.sortWithinPartitions(self._partition, date_col)


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables in a file format that Spark can write, such as Parquet or ORC."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def table(self, spec: TableSpec) -> Table:
        """Return the table described by ``spec``."""
        table_cls = MonthPartitionedTable if spec.dated_by else Table
        return table_cls(
            self.spark, f"{self.folder}/{spec.name}", spec, self.file_format
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table without its ``load_id`` metadata column."""
        return self.table(spec).read().drop(LOAD_ID_COLUMN)

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a result table, even if ``df`` is empty, and read it back."""
        self.table(spec).replace(df, even_by_none=True)
        return self.read(spec)


@dataclass(frozen=True)
class LoadedTables:
    """A reader for downstream jobs that raises on a missing table rather than treat it as empty."""

    warehouse: Warehouse

    def table(self, spec: TableSpec) -> Table:
        """Return a table, raising :class:`MissingTableError` if it has never been loaded."""
        table = self.warehouse.table(spec)
        if not table.exists():
            raise MissingTableError(
                f"Table {spec.name} has never been loaded into {table.path}."
            )
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a previously loaded table without its ``load_id`` metadata column."""
        return self.table(spec).read().drop(LOAD_ID_COLUMN)


def month_of(day: date | None) -> int:
    """Return the ``yyyyMM`` partition value for a date, or 0 for ``None``."""
    return day.year * 100 + day.month if day else 0


def _relative_path(file: str) -> str:
    return "/".join(file.split("/")[-3:])


def _nullable_schema_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()


def _empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    null_struct = lit(None).cast(StructType.fromDDL(schema))
    return spark.range(0).select(null_struct.alias("row")).select("row.*").limit(0)
