"""Harvest reports by location, person and batch.

To limit skew, weighings are pre-aggregated by greenhouse or batch and by day or month before any
join or window. The date range therefore bounds the rows per task, even for the busiest greenhouse.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    grouping,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from cropledger.functions.dates import MAX_DATE, month_start
from cropledger.loads.masters import clean_batches
from cropledger.loads.people import farmer_name_or_null
from cropledger.loads.weighings import usable_weighings
from cropledger.operators.duplicates import keep_unrepeated
from cropledger.operators.joins import lookup_join
from cropledger.operators.periods import join_periods
from cropledger.operators.sequences import top_n_per_group


def summarise_by_site(inbound_df: DataFrame, construction_df: DataFrame) -> DataFrame:
    """Roll up harvest by month, site and phase, with site and month subtotals and a grand total.

    Greenhouses with an unknown or duplicate code are grouped under a null site and phase.
    """
    locations_df = keep_unrepeated(construction_df, ["gh_code"]).selectExpr(
        "gh_code AS gh_name", "site", "phase"
    )
    monthly_df = _totals(
        usable_weighings(inbound_df), "gh_name", month_start("harvest_date")
    )
    rollup_level = (
        when(grouping("month_start") == 1, "all")
        .when(grouping("site") == 1, "month")
        .when(grouping("phase") == 1, "site")
        .otherwise("phase")
    )
    grouped = lookup_join(monthly_df, locations_df, ["gh_name"]).rollup(
        "month_start", "site", "phase"
    )
    report_df = grouped.agg(
        *_greenhouse_aggregates(), rollup_level.alias("rollup_level")
    )
    return report_df.select("rollup_level", *report_df.drop("rollup_level").columns)


def summarise_by_farmer(inbound_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Aggregate harvest by month and by the farmer assigned to the greenhouse on the harvest date.

    If assignments overlap, the latest handover applies. Harvest outside any assignment has a null farmer.
    """
    period_columns = ("ho_date", "end_date")
    farmer_assignments_df = assignments_df.filter(farmer_name_or_null().isNotNull())
    periods_df = (
        farmer_assignments_df.withColumn(
            "end_date", coalesce("end_date", lit(MAX_DATE))
        )
        .groupBy("gh_name", *period_columns)
        .agg(F.min("farmer_name").alias("farmer_name"))
    )
    daily_df = _totals(usable_weighings(inbound_df), "gh_name", "harvest_date")
    joined_df = join_periods(
        daily_df, periods_df, ["gh_name"], "harvest_date", period_columns, "left"
    )

    latest_assignment = F.min(
        struct(datediff("harvest_date", "ho_date"), "farmer_name")
    )
    attributed_df = joined_df.groupBy("gh_name", "harvest_date").agg(
        latest_assignment["farmer_name"].alias("farmer_name"),
        *[F.max(name).alias(name) for name in ("weighings", "bruto_kg")],
    )
    return attributed_df.groupBy("farmer_name", month_start("harvest_date")).agg(
        *_greenhouse_aggregates()
    )


def best_harvesters(inbound_df: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` harvesters by weight for each greenhouse and month."""
    weighings_df = usable_weighings(inbound_df, "harvester_name")
    totals_df = _totals(
        weighings_df, "gh_name", month_start("harvest_date"), "harvester_name"
    )
    rounded_df = totals_df.withColumn("bruto_kg", F.round("bruto_kg", 3))
    keys = ["gh_name", "month_start"]
    order_by = [desc("bruto_kg"), "harvester_name"]
    ranked_df = top_n_per_group(rounded_df, keys, order_by, n, "place")
    return ranked_df.select(*keys, "place", "harvester_name", "weighings", "bruto_kg")


def picking_days(inbound_df: DataFrame, raw_batches_df: DataFrame) -> DataFrame:
    """Return each batch's daily weight (``day_kg``), master data and days since transplant (``hst``)."""
    weighings_df = usable_weighings(inbound_df).filter(isnotnull("batch_id"))
    daily_df = weighings_df.groupBy("batch_id", "harvest_date").agg(
        F.sum("bruto_kg").alias("day_kg")
    )
    matched_df = lookup_join(
        daily_df, clean_batches(raw_batches_df), ["batch_id"], "inner"
    )
    return matched_df.withColumn("hst", datediff("harvest_date", "transplant_date"))


def yield_progress(
    inbound_df: DataFrame, raw_batches_df: DataFrame, ideal_yield_df: DataFrame
) -> DataFrame:
    """Compare each batch's daily running total with the ideal yield for its plant count and age."""
    yield_curve_df = ideal_yield_df.groupBy(
        col("days_from_transplant").alias("hst")
    ).agg(F.max("cumulative_yield").alias("kg_per_plant"))
    cumulative_window = Window.partitionBy("batch_id").orderBy("harvest_date")
    progress_df = lookup_join(
        picking_days(inbound_df, raw_batches_df), yield_curve_df, ["hst"]
    ).select(
        "batch_id",
        "harvest_date",
        "hst",
        "day_kg",
        F.sum("day_kg").over(cumulative_window).alias("cumulative_kg"),
        (col("number_population") * col("kg_per_plant")).alias("ideal_kg"),
    )
    return progress_df.withColumn("attainment", try_divide("cumulative_kg", "ideal_kg"))


def _totals(weighings_df: DataFrame, *keys: Column | str) -> DataFrame:
    return weighings_df.groupBy(*keys).agg(
        count("*").alias("weighings"), F.sum("bruto_kg").alias("bruto_kg")
    )


def _greenhouse_aggregates() -> list[Column]:
    return [
        F.sum("weighings").alias("weighings"),
        count_distinct("gh_name").alias("greenhouses"),
        F.sum("bruto_kg").alias("bruto_kg"),
    ]
