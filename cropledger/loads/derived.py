"""Derive warehouse tables directly from staging, for use without a persisted warehouse."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cropledger.loads import assignment, costs, harvest, masters, people, status
from cropledger.loads.weighings import validate_harvest, compute_daily_totals
from cropledger.operators.quarantine import filter_passed, filter_rejected
from cropledger.sources.scratch import materialize
from cropledger.sources.staging import Staging
from cropledger.sources.warehouse import TableSpec


class DerivedTables:
    """Compute the rows a fresh load would write, using the same validation as the load jobs.

    Tables listed in ``stored`` are materialized; the rest are recomputed as part of each Spark
    action. Materializing is only worthwhile for tables read by multiple actions.
    """

    def __init__(self, staging: Staging, stored: Collection[TableSpec] = ()):
        self._staging = staging
        self._stored = stored
        self._tables: dict[TableSpec, DataFrame] = {}

    def read(self, spec: TableSpec) -> DataFrame:
        """Return a clean or error table without the load timestamp."""
        if spec not in self._tables:
            df = self._derive(spec)
            self._tables[spec] = materialize(df) if spec in self._stored else df
        return self._tables[spec]

    def _derive(self, spec: TableSpec) -> DataFrame:
        read_staging = self._staging.read
        match spec:
            case masters.VEGETABLES:
                return filter_passed(
                    masters.validate_vegetables(read_staging("vegetable_master"))
                )
            case masters.SKUS:
                return filter_passed(
                    masters.validate_skus(read_staging("harvest_master"))
                )
            case masters.GREENHOUSES:
                return masters.clean_greenhouses(read_staging("gh_construction"))
            case masters.GREENHOUSE_ERRORS:
                return masters.get_greenhouse_errors(read_staging("gh_construction"))
            case masters.BATCHES:
                return filter_passed(
                    masters.validate_batches(read_staging("batch_master"), self)
                )
            case masters.BATCH_ERRORS:
                return filter_rejected(
                    masters.validate_batches(read_staging("batch_master"), self)
                )
            case masters.IDEAL_YIELD:
                return read_staging("ideal_yield")
            case people.STAFF_ASSIGNMENTS:
                return people.clean_staff_assignments(read_staging("pic_allocation"))
            case status.STATUS:
                return filter_passed(
                    status.validate_stages(read_staging("gh_status"), self)
                )
            case status.STATUS_ERRORS:
                return status.get_rejected_stages(
                    status.validate_stages(read_staging("gh_status"), self)
                )
            case harvest.HARVEST:
                return filter_passed(self._checked_totals())
            case harvest.HARVEST_ERRORS:
                return harvest.get_rejected_totals(self._checked_totals())
            case assignment.ASSIGNED_HARVEST:
                return filter_passed(
                    assignment.check_assigned_totals(
                        read_staging("daily_inbound"), self
                    )
                )
            case costs.UNITS:
                return filter_passed(costs.check_units(read_staging("cogs_uom")))
            case costs.BOOKINGS:
                return costs.get_latest_bookings(read_staging("cogs_transaction"))
        raise ValueError(f"Table {spec.name} cannot be derived from staging.")

    def _checked_totals(self) -> DataFrame:
        return validate_harvest(
            compute_daily_totals(self._staging.read("daily_inbound")), self
        )


def derived_tables(spark: SparkSession, staging_dir: str) -> DerivedTables:
    """Create a reader that derives tables from the sheets in a staging directory."""
    return DerivedTables(Staging(spark, staging_dir))
