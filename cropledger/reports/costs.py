"""Material usage and cost reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    trunc,
    try_divide,
    when,
)

from cropledger.functions.dates import month_start
from cropledger.functions.numbers import is_positive
from cropledger.functions.rules import all_not_null
from cropledger.loads.weighings import usable_weighings
from cropledger.operators.duplicates import deduplicate_by_min
from cropledger.operators.graphs import resolve_chains
from cropledger.operators.joins import lookup_join, pivot_totals_by_source
from cropledger.sources.scratch import materialize


def monthly_cost(bookings_df: DataFrame) -> DataFrame:
    """Aggregate material cost by month, site and category, and compare it with the previous calendar month."""
    keys = ["site", "category_1"]
    monthly_df = (
        bookings_df.filter(isnotnull("usage_date"))
        .groupBy(month_start("usage_date"), *keys)
        .agg(
            count("*").alias("bookings"),
            _round_currency(F.sum("final_usage")).alias("total_cost"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("month_start")
    is_consecutive_month = lag("month_start").over(window) == add_months(
        "month_start", -1
    )
    previous_cost = when(is_consecutive_month, lag("total_cost").over(window))
    comparison_df = monthly_df.withColumn("previous_cost", previous_cost)
    return comparison_df.withColumn("growth", try_divide("total_cost", "previous_cost"))


def cost_per_kg(
    inbound_df: DataFrame, bookings_df: DataFrame, greenhouses_df: DataFrame
) -> DataFrame:
    """Calculate the material cost per harvested kilogram for each known greenhouse and quarter.

    Costs booked to shared facilities are not allocated to the greenhouses.
    """
    keys = ["gh_name", "quarter_start"]

    def select_with_quarter(
        df: DataFrame, location_column: str, date_column: str, amount_column: str
    ) -> DataFrame:
        dated_df = df.filter(isnotnull(date_column))
        return dated_df.select(
            location_column, trunc(date_column, "quarter"), amount_column
        ).toDF(*keys, "amount")

    source_dfs = {
        "kg": select_with_quarter(
            usable_weighings(inbound_df), "gh_name", "harvest_date", "bruto_kg"
        ),
        "cost": select_with_quarter(
            bookings_df, "usage_location", "usage_date", "final_usage"
        ),
    }
    gh_codes_df = greenhouses_df.select(col("gh_code").alias("gh_name"))
    cost = _round_currency(col("cost"))
    return lookup_join(
        pivot_totals_by_source(source_dfs, keys, "amount"),
        gh_codes_df,
        ["gh_name"],
        "semi",
    ).select(
        *keys,
        coalesce("kg", lit(0.0)).alias("bruto_kg"),
        cost.alias("total_cost"),
        try_divide(cost, "kg").alias("cost_per_kg"),
    )


def resolve_base_unit_factors(units_df: DataFrame) -> DataFrame:
    """Return the ``base_unit`` and cumulative conversion ``factor`` of each unit that has a base unit.

    A base unit converts to itself. If a unit has several rules, the one with the lowest ID is used.
    """
    required_columns = ["unit_name_yes", "unit_id", "unit_name_conv"]
    valid_df = units_df.filter(
        all_not_null(required_columns) & is_positive("rate_conv")
    ).select(*required_columns, "rate_conv")
    rules_df = materialize(
        deduplicate_by_min(
            valid_df.toDF("source", "id", "target", "factor"), ["source"]
        )
    )

    is_base = col("source") == col("target")
    base_units_df = rules_df.filter(is_base).selectExpr(
        "source", "target AS end", "1D AS factor"
    )
    chains_df = lookup_join(
        resolve_chains(rules_df.filter(~is_base)),
        base_units_df.select("end"),
        ["end"],
        "semi",
    )
    return base_units_df.unionByName(chains_df.drop("hops")).toDF(
        "units", "base_unit", "factor"
    )


def usage_in_base_units(bookings_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Sum each item's usage in base units. Unconvertible units are grouped under a null base unit."""
    usage_df = bookings_df.groupBy("item_name", "units").agg(
        count("*").alias("bookings"), F.sum("quantity_used").alias("quantity")
    )
    joined_df = lookup_join(usage_df, resolve_base_unit_factors(units_df), ["units"])
    return joined_df.groupBy("item_name", "base_unit").agg(
        F.sum("bookings").alias("bookings"),
        F.sum(col("quantity") * col("factor")).alias("base_quantity"),
    )


def _round_currency(amount: Column) -> Column:
    return F.round(coalesce(amount, lit(0.0)), 2)
