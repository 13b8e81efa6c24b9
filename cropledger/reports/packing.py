"""Packing house intake and waste reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
)

from cropledger.functions.dates import month_start
from cropledger.functions.numbers import is_positive
from cropledger.functions.rules import all_not_null
from cropledger.loads.packing import LOT_KEY, SORTING_RESULT_COLUMNS, get_lot_violations
from cropledger.loads.weighings import usable_weighings
from cropledger.operators.duplicates import is_duplicate, keep_greatest
from cropledger.operators.joins import pivot_totals_by_source
from cropledger.operators.quarantine import FAILED_RULE_COLUMN
from cropledger.sources.warehouse import TableReader

# Daily packed-to-harvested weight ratios that count as a match, allowing for differences between scales.
MATCH_RATIO_BOUNDS = (0.95, 1.05)


def reconcile_weights(inbound_df: DataFrame, packing_df: DataFrame) -> DataFrame:
    """Reconcile the harvested weight with the weight received for packing, per greenhouse and day."""
    is_valid = all_not_null(["tanggal_panen", "gh_actual"]) & is_positive("bruto_kg")
    lots_df = packing_df.filter(is_valid).select(*LOT_KEY).distinct()
    received_df = lots_df.withColumnsRenamed(
        {"gh_actual": "gh_name", "tanggal_panen": "harvest_date"}
    )
    source_dfs = {"field_kg": usable_weighings(inbound_df), "packed_kg": received_df}
    daily_df = pivot_totals_by_source(
        source_dfs, ["gh_name", "harvest_date"], "bruto_kg"
    )

    packed_share = col("packed_kg") / col("field_kg")
    match_status = (
        when(isnull("packed_kg"), "field_only")
        .when(isnull("field_kg"), "packing_only")
        .when(F.round(packed_share, 6).between(*MATCH_RATIO_BOUNDS), "matched")
        .otherwise("differs")
    )
    return daily_df.withColumns({"packed_share": packed_share, "verdict": match_status})


def monthly_waste(packing_df: DataFrame) -> DataFrame:
    """Aggregate net yield, stalk waste, rot and wait time by product and month, using each lot's latest record."""
    valid_df = packing_df.filter(all_not_null(LOT_KEY) & is_positive("bruto_kg"))
    latest_df = keep_greatest(
        valid_df.select(*LOT_KEY, "synced_at", *SORTING_RESULT_COLUMNS), LOT_KEY
    )
    return (
        latest_df.filter(isnotnull("netto_kg"))
        .groupBy("harvest_name_final", month_start("tanggal_proses"))
        .agg(
            count("*").alias("lots"),
            F.sum("bruto_kg").alias("bruto_kg"),
            F.sum("netto_kg").alias("netto_kg"),
            _share_of_gross("waste_tangkai").alias("stalk_share"),
            _share_of_gross("waste_buah_busuk").alias("rot_share"),
            avg(datediff("tanggal_proses", "tanggal_panen")).alias("mean_wait_days"),
        )
    )


def count_rule_violations(packing_df: DataFrame, masters: TableReader) -> DataFrame:
    """Count the lots that violate each rule per sync month, and how many of them are still loaded.

    The error table cannot provide this breakdown, as it uses the same description for every rule.
    """
    grouped = get_lot_violations(packing_df, masters).groupBy(
        month_start("synced_at"), FAILED_RULE_COLUMN
    )
    return grouped.agg(
        count("*").alias("lots"), count_if(~is_duplicate()).alias("loaded_anyway")
    )


def _share_of_gross(waste_column: str) -> Column:
    return coalesce(F.sum(waste_column), lit(0.0)) / F.sum("bruto_kg")
