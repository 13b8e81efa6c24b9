"""Read unresolved errors from error tables that retain the history of every run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cropledger.functions.dates import timestamp_ntz_literal
from cropledger.loads import harvest, masters, status
from cropledger.loads.run import LOAD_TIME_COLUMN
from cropledger.loads.weighings import HARVEST_KEY
from cropledger.operators.duplicates import keep_greatest
from cropledger.operators.joins import flag_key_exists, lookup_join
from cropledger.sources.warehouse import (
    LOAD_ID_COLUMN,
    LoadedTables,
    TableSpec,
    Warehouse,
)


@dataclass(frozen=True)
class OpenErrorReader:
    """Reads the latest record of each error, excluding errors resolved by a later run."""

    warehouse: Warehouse

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the unresolved rows of an error table."""
        match spec:
            case masters.GREENHOUSE_ERRORS:
                return self._of_last_run(spec, masters.GREENHOUSES)
            case masters.BATCH_ERRORS:
                return self._of_last_run(spec, masters.BATCHES)
            case status.STATUS_ERRORS:
                return self._stages()
            case harvest.HARVEST_ERRORS:
                return self._totals()
        raise ValueError(f"It is not defined when an error in {spec.name} is resolved.")

    def _since_replacement(
        self, error_spec: TableSpec, clean_spec: TableSpec
    ) -> DataFrame:
        """Return errors since the clean table's last overwrite, which revalidated the whole sheet."""
        errors_df = LoadedTables(self.warehouse).table(error_spec).read()
        errors_df = errors_df.withColumn(
            LOAD_TIME_COLUMN, col(LOAD_TIME_COLUMN).cast("timestamp_ntz")
        )
        cutoff = self.warehouse.table(clean_spec).replaced_at()
        return (
            errors_df.filter(col(LOAD_TIME_COLUMN) >= timestamp_ntz_literal(cutoff))
            if cutoff
            else errors_df
        )

    def _of_last_run(self, error_spec: TableSpec, clean_spec: TableSpec) -> DataFrame:
        df = self._since_replacement(error_spec, clean_spec)
        return df.filter(
            col(LOAD_ID_COLUMN) == df.agg(F.max(LOAD_ID_COLUMN)).scalar()
        ).drop(LOAD_ID_COLUMN)

    def _stages(self) -> DataFrame:
        errors_df = self._since_replacement(status.STATUS_ERRORS, status.STATUS)
        latest_df = keep_greatest(
            errors_df,
            [*status.STAGE_KEY, *status.STAGE_VALUE_COLUMNS],
            by=[LOAD_TIME_COLUMN],
        )
        batch_ids_df = (
            LoadedTables(self.warehouse).read(masters.BATCHES).select("batch_id")
        )
        flagged_df = flag_key_exists(latest_df, "batch_id", batch_ids_df, "known")
        invalid_df = flagged_df.filter(
            ~col("known") | (col("error_flag") == status.REPEATED)
        )
        return self._not_loaded_since(
            invalid_df.drop("known"), status.STATUS, status.EXTENDED_STAGE_KEY
        )

    def _totals(self) -> DataFrame:
        errors_df = self._since_replacement(harvest.HARVEST_ERRORS, harvest.HARVEST)
        renamed_df = errors_df.withColumnRenamed("batch_number", "batch_id")
        latest_df = keep_greatest(renamed_df, HARVEST_KEY, by=[LOAD_TIME_COLUMN])
        unresolved_df = self._not_loaded_since(latest_df, harvest.HARVEST, HARVEST_KEY)
        return unresolved_df.withColumnRenamed("batch_id", "batch_number")

    def _not_loaded_since(
        self, errors_df: DataFrame, clean_spec: TableSpec, key: tuple
    ) -> DataFrame:
        loaded_at = col(LOAD_TIME_COLUMN).cast("timestamp_ntz").alias("loaded_at")
        loaded_df = self.warehouse.read(clean_spec).select(*key, loaded_at)
        is_loaded_later = col("loaded_at") > col(LOAD_TIME_COLUMN)
        return lookup_join(
            errors_df, loaded_df, key, "anti", where=is_loaded_later
        ).drop(LOAD_ID_COLUMN)
