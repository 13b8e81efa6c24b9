"""Entry points that run each repair against a staging directory."""

from pyspark.sql import DataFrame, SparkSession

from cropledger.loads.derived import DerivedTables
from cropledger.loads.harvest import HARVEST_ERRORS
from cropledger.loads.trial import run_once
from cropledger.repairs import identities, quarantine, suggestions
from cropledger.repairs.root_causes import find_root_causes
from cropledger.sources.staging import Staging


def quarantine_union(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Publish and return the work list of errors from the harvest, greenhouse, batch and status jobs."""
    return run_once(spark, staging_dir, quarantine.publish_work_list).read(
        quarantine.WORK_LIST
    )


def inbound_quarantine_replay(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the quarantined harvest totals, with case and whitespace errors in their keys repaired."""
    warehouse = run_once(spark, staging_dir, quarantine.replay_quarantine)
    recovered_df = warehouse.read(quarantine.RECOVERED_HARVEST)
    return recovered_df.unionByName(warehouse.read(quarantine.UNRECOVERED_HARVEST))


def quarantine_root_causes(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the unknown keys of quarantined totals, and whether each master row is rejected or missing."""
    staging = Staging(spark, staging_dir)
    return find_root_causes(DerivedTables(staging).read(HARVEST_ERRORS), staging)


def orphan_batch_suggestions(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Suggest the closest matching batch for each unknown batch number."""
    staging = Staging(spark, staging_dir)
    return suggestions.suggest_batches(
        staging.read("daily_inbound"), staging.read("batch_master")
    )


def gh_code_lineage(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Map each former greenhouse code to its current code, and count the weighings using the former."""
    staging = Staging(spark, staging_dir)
    return identities.resolve_code_lineage(
        staging.read("gh_construction"), staging.read("daily_inbound")
    )


def farmer_identity_clusters(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Map each enrolled contract farmer ID to a canonical person ID."""
    return identities.resolve_farmer_identities(
        Staging(spark, staging_dir).read("mitra_group")
    )
