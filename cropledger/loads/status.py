"""Load the status log of each batch's lifecycle stages, from nursery to the end of the batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from cropledger.functions.dates import parse_date, parse_end_date
from cropledger.functions.numbers import whole_count
from cropledger.loads.masters import BATCHES
from cropledger.loads.run import Run
from cropledger.operators.duplicates import KEY_COUNT_COLUMN, is_duplicate
from cropledger.operators.foreign_keys import with_key_checks
from cropledger.operators.quarantine import filter_passed, filter_rejected, split
from cropledger.sources.scratch import cached
from cropledger.sources.warehouse import TableReader, TableSpec

_STATUS_COLUMNS = """
    batch_id string, gh_name string, vegetable_variety string, start_date date, status string,
    end_date date, leader string, pic string, pic_2 string, reason_to_exterminate string,
    remarks string, actual_population bigint"""
STATUS = TableSpec(
    "gh_status", f"{_STATUS_COLUMNS}, loading_datetime string", dated_by="start_date"
)
STATUS_ERRORS = TableSpec(
    "gh_status_errors",
    f"{_STATUS_COLUMNS}, error_flag string, pk_count bigint, loading_datetime string",
)

STAGE_KEY = ("batch_id", "gh_name", "vegetable_variety", "start_date")
EXTENDED_STAGE_KEY = (*STAGE_KEY, "status", "actual_population")
STAGE_VALUE_COLUMNS = (
    "status",
    "end_date",
    "leader",
    "pic",
    "pic_2",
    "reason_to_exterminate",
    "remarks",
    "actual_population",
)

UNKNOWN_STAFF = "N/A"

# The values of error_flag.
REPEATED = "Duplicate"
UNKNOWN_BATCH = "Not Passed FK Check"


def cast_stages(status_df: DataFrame) -> DataFrame:
    """Parse the status log's dates; a stage without a parseable end date is treated as open."""
    return status_df.withColumns(
        {"start_date": parse_date("start_date"), "end_date": parse_end_date("end_date")}
    )


def clean_stages(status_df: DataFrame) -> DataFrame:
    """Cast dates and plant counts, fill null ``pic`` and ``pic_2``, and select the target columns."""
    typed_df = cast_stages(status_df).withColumn(
        "actual_population", whole_count("actual_population")
    )
    return typed_df.fillna(UNKNOWN_STAFF, ["pic", "pic_2"]).select(
        *STAGE_KEY, *STAGE_VALUE_COLUMNS
    )


def validate_stages(
    status_df: DataFrame, masters: TableReader, key: Sequence[str] = EXTENDED_STAGE_KEY
) -> DataFrame:
    """Reject all rows with a duplicate key, then any remaining rows with an unknown batch."""
    reference_keys = {"batch_id": masters.read(BATCHES).select("batch_id")}
    flagged_df = with_key_checks(
        clean_stages(status_df), reference_keys, key, nulls_equal=False
    )
    is_orphan = ~col("batch_id_known")
    error_flag = when(is_duplicate(), REPEATED).when(is_orphan, UNKNOWN_BATCH)
    annotated_df = flagged_df.select(
        *STAGE_KEY,
        *STAGE_VALUE_COLUMNS,
        error_flag.alias("error_flag"),
        when(is_duplicate(), col(KEY_COUNT_COLUMN)).alias("pk_count"),
    )
    return split(annotated_df, isnull("error_flag"))


def get_rejected_stages(validated_df: DataFrame) -> DataFrame:
    """Return the distinct rejected rows for the error table."""
    return filter_rejected(validated_df).distinct()


def load_status(run: Run) -> None:
    """Overwrite the status table and quarantine rows with a duplicate key or unknown batch."""
    with cached(
        validate_stages(run.staging.require("gh_status"), run.tables)
    ) as validated_df:
        run.side_by_side(
            lambda: run.replace(STATUS, filter_passed(validated_df)),
            lambda: run.append(STATUS_ERRORS, get_rejected_stages(validated_df)),
        )


def upsert_status(run: Run, key: Sequence[str] = STAGE_KEY) -> None:
    """Upsert the run's status rows, updating an existing row only when a value has changed.

    With :data:`EXTENDED_STAGE_KEY` as ``key``, a new status or plant count inserts a new row.
    """
    with run.delivery("gh_status") as status_df, cached(
        validate_stages(status_df, run.tables, key)
    ) as validated_df:
        run.side_by_side(
            lambda: run.upsert(
                STATUS,
                filter_passed(validated_df),
                key,
                STAGE_VALUE_COLUMNS,
                if_changed=STAGE_VALUE_COLUMNS,
            ),
            lambda: run.append(STATUS_ERRORS, get_rejected_stages(validated_df)),
        )
