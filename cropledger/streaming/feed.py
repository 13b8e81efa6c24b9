"""Source, checkpoint and trigger configuration shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cropledger.session import settings_applied
from cropledger.sources.scratch import new_scratch_path
from cropledger.sources.staging import Staging
from cropledger.sources.warehouse import (
    LOAD_ID_COLUMN,
    LoadedTables,
    TableReader,
    Warehouse,
)

BatchWriter = Callable[[DataFrame, str], None]

# Rows may arrive months late, so state is never evicted. Keep it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """Streams files from staging into a warehouse.

    Without a trigger ``interval``, such as ``"5 minutes"``, a job processes the available files and
    stops. Keys are validated against the warehouse's master tables unless ``lookups`` is set.
    """

    staging: Staging
    warehouse: Warehouse
    lookups: TableReader | None = None
    files_per_delivery: int | None = None
    interval: str | None = None

    @property
    def tables(self) -> TableReader:
        """Reader for the clean lookup tables used to validate keys, as of each micro-batch."""
        return self.lookups or LoadedTables(self.warehouse)

    def read(self, table: str) -> DataFrame:
        """Read a staging table as a stream."""
        return self.staging.stream(table, self.files_per_delivery)

    def start(
        self, name: str, stream_df: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its load ID.

        The checkpoint is stored in the warehouse under ``name``, so a job resumes where it stopped.
        An interrupted micro-batch is replayed with the same ID, so the writer must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.warehouse.folder}/stream_progress/{name}"
            )
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"{name}-{batch_id}")
            )
            .trigger(**trigger)
        )
        # A streaming query copies the session configuration when it starts.
        with settings_applied(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
            return writer.start()

    def start_aggregation(
        self,
        name: str,
        aggregated_df: DataFrame,
        write_batch: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch's updated groups, tagged with its ``load_id``.

        Spark disables AQE for stateful streams, but merges need it to write well-sized files. The
        updates are therefore written to a scratch directory and reread in the warehouse's session.
        """
        spark = self.warehouse.spark
        path = new_scratch_path(spark, "changes")

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            batch_df.write.parquet(path, mode="overwrite")
            updates_df = spark.read.schema(batch_df.schema).parquet(path)
            write_batch(updates_df.withColumn(LOAD_ID_COLUMN, lit(load_id)))

        return self.start(name, aggregated_df, process_batch)


StreamJob = Callable[[Feed], StreamingQuery]
