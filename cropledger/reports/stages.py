"""Reports on the latest stage of each batch and the change history of stage records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, isnull, unix_date

from cropledger.functions.dates import OPEN_END
from cropledger.functions.rules import all_of, all_not_null
from cropledger.loads.run import Run
from cropledger.loads.status import STAGE_KEY, cast_stages
from cropledger.operators.duplicates import keep_greatest
from cropledger.operators.sequences import with_lag_and_lead
from cropledger.sources.scratch import materialize
from cropledger.sources.warehouse import TableSpec

STATUS_HISTORY = TableSpec(
    "gh_status_history",
    """batch_id string, gh_name string, vegetable_variety string, start_date date, version_no int,
    status string, leader string, remarks string, actual_population double,
    valid_from timestamp_ntz, valid_to timestamp_ntz""",
)

TRACKED_COLUMNS = ("status", "leader", "remarks", "actual_population")


def get_latest_stages(status_df: DataFrame) -> DataFrame:
    """Return the latest record of the most recently started stage per batch and greenhouse."""
    batch_key = ["batch_id", "gh_name"]
    order_cols = ["start_date", "synced_at", "status", "end_date", "actual_population"]
    stages_df = (
        cast_stages(status_df)
        .filter(all_not_null(batch_key))
        .select(*batch_key, *order_cols)
    )
    return keep_greatest(stages_df, batch_key, by=order_cols).select(
        *batch_key,
        "status",
        "start_date",
        "end_date",
        "actual_population",
        (col("end_date") == OPEN_END).alias("is_open"),
    )


def build_stage_versions(status_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each stage, with ``valid_from`` and ``valid_to`` timestamps.

    A re-synced row with no change in :data:`TRACKED_COLUMNS` does not create a new version.
    """
    stages_df = cast_stages(status_df).filter(all_not_null(STAGE_KEY))
    version_key = [*STAGE_KEY, "synced_at"]
    deduped_df = keep_greatest(
        stages_df.select(*version_key, *TRACKED_COLUMNS), version_key
    )

    epoch_hour = unix_date(col("synced_at").cast("date")).cast("bigint") * 24 + hour(
        "synced_at"
    )
    lagged_df = with_lag_and_lead(
        deduped_df, STAGE_KEY, ["synced_at"], epoch_hour, TRACKED_COLUMNS
    )
    is_unchanged = all_of(
        col(name).eqNullSafe(col("previous")[name]) for name in TRACKED_COLUMNS
    )
    changes_df = materialize(
        lagged_df.filter(isnull("previous") | ~is_unchanged).select(*deduped_df.columns)
    )

    return with_lag_and_lead(changes_df, STAGE_KEY, ["synced_at"], epoch_hour).select(
        *STAGE_KEY,
        col("position").cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        col("synced_at").alias("valid_from"),
        col("next.synced_at").alias("valid_to"),
    )


def publish_status_history(run: Run) -> None:
    """Rebuild the status history table from staging."""
    run.warehouse.publish(
        STATUS_HISTORY, build_stage_versions(run.staging.read("gh_status"))
    )
