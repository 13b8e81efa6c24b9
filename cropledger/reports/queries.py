"""Entry points that run each report against a staging directory."""

from pyspark.sql import DataFrame, SparkSession

from cropledger.loads.costs import BOOKINGS, UNITS
from cropledger.loads.derived import derived_tables
from cropledger.loads.masters import GREENHOUSES
from cropledger.loads.people import STAFF_ASSIGNMENTS
from cropledger.loads.trial import run_once
from cropledger.reports import costs, harvest, occupancy, packing, stages
from cropledger.sources.staging import Staging


def harvest_site_rollup(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Roll up harvest by month, site and construction phase, with subtotals and a grand total."""
    read_staging = Staging(spark, staging_dir).read
    return harvest.summarise_by_site(
        read_staging("daily_inbound"), read_staging("gh_construction")
    )


def harvest_by_farmer(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Aggregate harvest by month and by the farmer assigned on the harvest date."""
    assignments_df = derived_tables(spark, staging_dir).read(STAFF_ASSIGNMENTS)
    return harvest.summarise_by_farmer(
        Staging(spark, staging_dir).read("daily_inbound"), assignments_df
    )


def top_harvesters(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the top three harvesters by weight for each greenhouse and month."""
    return harvest.best_harvesters(Staging(spark, staging_dir).read("daily_inbound"))


def batch_yield_progress(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compare each batch's running harvest total with the ideal yield for its age."""
    read_staging = Staging(spark, staging_dir).read
    return harvest.yield_progress(
        read_staging("daily_inbound"),
        read_staging("batch_master"),
        read_staging("ideal_yield"),
    )


def harvest_packing_reconciliation(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Reconcile the harvested weight with the weight received for packing."""
    read_staging = Staging(spark, staging_dir).read
    return packing.reconcile_weights(
        read_staging("daily_inbound"), read_staging("packing_house")
    )


def packing_waste_monthly(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Aggregate net yield, stalk waste, rot and wait time by product and month."""
    return packing.monthly_waste(Staging(spark, staging_dir).read("packing_house"))


def packing_rule_counts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count the packing lots that violate each rule per month."""
    packing_df = Staging(spark, staging_dir).read("packing_house")
    return packing.count_rule_violations(packing_df, derived_tables(spark, staging_dir))


def cogs_monthly_cost(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Aggregate material cost by month, site and category, with the month-over-month change."""
    return costs.monthly_cost(derived_tables(spark, staging_dir).read(BOOKINGS))


def gh_cost_per_kg(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Calculate the material cost per harvested kilogram for each greenhouse and quarter."""
    tables = derived_tables(spark, staging_dir)
    inbound_df = Staging(spark, staging_dir).read("daily_inbound")
    return costs.cost_per_kg(
        inbound_df, tables.read(BOOKINGS), tables.read(GREENHOUSES)
    )


def cogs_base_quantities(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return each item's usage, converted to base units."""
    tables = derived_tables(spark, staging_dir)
    return costs.usage_in_base_units(tables.read(BOOKINGS), tables.read(UNITS))


def gh_idle_periods(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return each greenhouse's idle periods between plantings."""
    return occupancy.idle_periods(Staging(spark, staging_dir).read("batch_master"))


def latest_batch_status(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the latest status row for each batch and greenhouse."""
    return stages.get_latest_stages(Staging(spark, staging_dir).read("gh_status"))


def gh_status_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Publish and return the history of every status row, with each version's validity period."""
    return run_once(spark, staging_dir, stages.publish_status_history).read(
        stages.STATUS_HISTORY
    )
