"""Load individual weighings with a surrogate key, validated against the raw staging sheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, explode, isnull, when

from cropledger.functions.rules import all_of, all_not_null
from cropledger.loads.run import Run
from cropledger.operators.duplicates import is_duplicate
from cropledger.operators.foreign_keys import with_key_checks
from cropledger.operators.quarantine import (
    FAILED_RULE_COLUMN,
    OUTCOME_COLUMN,
    filter_passed,
    filter_rejected,
    route_rows,
)
from cropledger.sources.scratch import cached
from cropledger.sources.staging import SCHEMAS, Staging
from cropledger.sources.warehouse import TableSpec

KEYED_WEIGHINGS = TableSpec(
    "keyed_weighings", f"{SCHEMAS['daily_inbound']}, surrogate_key string"
)
KEYED_WEIGHING_ERRORS = TableSpec(
    "keyed_weighing_errors", f"{FAILED_RULE_COLUMN} string, {KEYED_WEIGHINGS.schema}"
)

SURROGATE_KEY_COLUMNS = ("sku_name", "gh_name", "batch_number", "harvest_date")


def surrogate_key() -> Column:
    """Concatenate the key columns with underscores, or return null if any is null."""
    return when(
        all_not_null(SURROGATE_KEY_COLUMNS), concat_ws("_", *SURROGATE_KEY_COLUMNS)
    )


def validate_raw_weighings(staging: Staging) -> DataFrame:
    """Validate foreign keys and the surrogate key, emitting one error row per failed rule.

    A greenhouse may be referenced by its code or its long name.
    """
    reference_keys = {
        "batch_number": staging.read("batch_master").select("batch_id"),
        "gh_name": staging.read("gh_construction").select(
            explode(array("gh_code", "nama_gh"))
        ),
        "sku_name": staging.read("harvest_master").select("sku_variant_name"),
    }
    inbound_df = staging.read("daily_inbound").withColumn(
        "surrogate_key", surrogate_key()
    )
    flagged_df = with_key_checks(
        inbound_df, reference_keys, ["surrogate_key"], nulls_equal=False
    )
    fk_error = ~all_of(col(f"{column}_known") for column in reference_keys)
    key_error = isnull("surrogate_key") | is_duplicate()
    routed_df = route_rows(
        flagged_df,
        ~fk_error & ~key_error,
        {"fk_error": fk_error, "key_error": key_error},
    )
    include_key = ~col(FAILED_RULE_COLUMN).eqNullSafe("fk_error")
    result_df = routed_df.select(
        *inbound_df.columns, FAILED_RULE_COLUMN, OUTCOME_COLUMN
    )
    return result_df.withColumn(
        "surrogate_key", when(include_key, col("surrogate_key"))
    )


def load_raw_weighings(run: Run) -> None:
    """Overwrite the keyed weighings table with the valid rows and quarantine the rest."""
    with cached(validate_raw_weighings(run.staging)) as validated_df:
        run.side_by_side(
            lambda: run.replace(KEYED_WEIGHINGS, filter_passed(validated_df)),
            lambda: run.append(KEYED_WEIGHING_ERRORS, filter_rejected(validated_df)),
        )
