"""Identify the source sheet fixes that would recover the most quarantined harvest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from cropledger.functions.rules import flag
from cropledger.loads.weighings import UNKNOWN_KEY_REASONS, VARIANT_COLUMN
from cropledger.operators.cleaning import union_with_label
from cropledger.operators.joins import lookup_join
from cropledger.operators.quarantine import FAILED_RULE_COLUMN, explode_failures
from cropledger.sources.staging import Staging

# The source sheet and column referenced by each foreign key of a harvest total.
KEY_SOURCE_COLUMNS = {
    "gh_name": ("gh_construction", "gh_code"),
    VARIANT_COLUMN: ("harvest_master", "sku_variant_name"),
    "batch_id": ("batch_master", "batch_id"),
}


def find_root_causes(errors_df: DataFrame, staging: Staging) -> DataFrame:
    """Return the count and weight of quarantined totals for each unknown key value.

    The ``cause`` is ``rejected_master_row`` if the value is in the sheet but was rejected on load,
    and ``not_in_sheet`` otherwise. ``sole_fault_totals`` counts totals with no other unknown key.
    """
    failure_conditions = {
        name: col("error_reason").contains(reason)
        for name, reason in UNKNOWN_KEY_REASONS.items()
    }
    totals_df = errors_df.withColumnRenamed("batch_number", "batch_id")
    key_value = coalesce(
        *[
            when(col(FAILED_RULE_COLUMN) == name, col(name))
            for name in failure_conditions
        ]
    )
    unknown_keys_df = (
        explode_failures(totals_df, failure_conditions)
        .groupBy(
            col(FAILED_RULE_COLUMN).alias("column_name"), key_value.alias("key_value")
        )
        .agg(
            count("*").alias("totals"),
            count_if(sum(map(flag, failure_conditions.values())) == 1).alias(
                "sole_fault_totals"
            ),
            F.sum("bruto_kg").alias("bruto_kg"),
        )
    )

    keys_by_column = {
        name: staging.read(sheet).select(col(column).alias("key_value"))
        for name, (sheet, column) in KEY_SOURCE_COLUMNS.items()
    }
    source_keys_df = union_with_label(keys_by_column, "column_name").distinct()
    causes_df = source_keys_df.withColumn("cause", lit("rejected_master_row"))
    return lookup_join(unknown_keys_df, causes_df, source_keys_df.columns).fillna(
        {"cause": "not_in_sheet"}
    )
