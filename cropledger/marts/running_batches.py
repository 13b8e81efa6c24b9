"""Identify running batches and aggregate the harvest over their growing periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from cropledger.functions.dates import OPEN_END
from cropledger.loads.harvest import HARVEST
from cropledger.loads.masters import BATCHES, SKUS, VEGETABLES
from cropledger.loads.status import STATUS
from cropledger.loads.weighings import VARIANT_COLUMN
from cropledger.operators.joins import lookup_join
from cropledger.operators.merge import semi_join
from cropledger.operators.periods import sum_by_period
from cropledger.sources.scratch import materialize
from cropledger.sources.warehouse import TableReader

VARIETY_COLUMN = "vegetable_variety"
GREENHOUSE_BATCH_KEY = ("gh_name", "batch_id")
PLANTING_ATTRIBUTES = (
    "batch_start_date",
    "transplant_date",
    "batch_end_date",
    "original_population",
)


def get_distinct_plantings(tables: TableReader) -> DataFrame:
    """Deduplicate the batch master, recording each row's occurrence count as ``batch_copies``."""
    by_planting = tables.read(BATCHES).groupBy(
        "batch_id", "gh_name", VARIETY_COLUMN, *PLANTING_ATTRIBUTES
    )
    return by_planting.agg(count("*").alias("batch_copies"))


def sum_harvest_by_batch(plantings_df: DataFrame, tables: TableReader) -> DataFrame:
    """Sum the harvest for each planting's greenhouse and variety from transplant to batch end.

    The harvest's own batch ID is ignored, so overlapping batches each count the same weight.
    Weight also counts once per occurrence of a duplicated batch, SKU or variety row; duplicates are
    applied as multipliers to avoid join fan-out. A batch whose variety has no SKU is kept with a
    null variety.
    """
    period_totals_df = sum_by_period(
        _sum_harvest_by_variety(tables),
        plantings_df,
        ["gh_name", VARIETY_COLUMN],
        "harvest_date",
        ("transplant_date", "batch_end_date"),
        "bruto_kg",
    )
    by_batch = lookup_join(
        period_totals_df, _get_varieties_with_sku(tables), [VARIETY_COLUMN]
    ).groupBy(
        "batch_id",
        "gh_name",
        when(isnotnull("variety_copies"), col(VARIETY_COLUMN)).alias(VARIETY_COLUMN),
        "vegetable_subcategory",
        *PLANTING_ATTRIBUTES,
    )
    return by_batch.agg(
        expr("sum(bruto_kg * batch_copies * variety_copies)").alias("bruto_kg")
    )


def get_running_batches(tables: TableReader) -> DataFrame:
    """Return one row per greenhouse and batch that has an open stage, with its harvest to date.

    The harvest is counted once per open stage. Every other column takes its latest non-null value
    by stage start date.
    """
    stage_columns = [
        "status",
        "start_date",
        "end_date",
        "actual_population",
        VARIETY_COLUMN,
    ]
    is_open = (col("end_date") == OPEN_END) & isnotnull("gh_name")
    open_stages_df = materialize(
        tables.read(STATUS)
        .filter(is_open)
        .select(*GREENHOUSE_BATCH_KEY, *stage_columns)
    )

    # Filter to running batches before the range join, and aggregate their totals to one row per
    # join key to avoid a many-to-many join with the stages.
    plantings_df = semi_join(
        get_distinct_plantings(tables), open_stages_df, GREENHOUSE_BATCH_KEY
    )
    join_keys = [*GREENHOUSE_BATCH_KEY, VARIETY_COLUMN]
    batch_columns = ["vegetable_subcategory", *PLANTING_ATTRIBUTES]
    totals_df = (
        sum_harvest_by_batch(plantings_df, tables)
        .groupBy(*join_keys)
        .agg(
            *[F.max(column).alias(column) for column in batch_columns],
            F.sum("bruto_kg").alias("kg"),
        )
    )

    return (
        lookup_join(open_stages_df, totals_df, join_keys, nulls_match=True)
        .groupBy(*GREENHOUSE_BATCH_KEY)
        .agg(
            *[_latest_non_null(column) for column in stage_columns + batch_columns],
            coalesce(F.sum("kg"), lit(0.0)).alias("bruto_kg"),
        )
    )


def _sum_harvest_by_variety(tables: TableReader) -> DataFrame:
    skus_df = (
        tables.read(SKUS)
        .groupBy(VARIANT_COLUMN, VARIETY_COLUMN)
        .agg(count("*").alias("sku_copies"))
    )
    harvest_df = lookup_join(tables.read(HARVEST), skus_df, [VARIANT_COLUMN], "inner")
    by_day = harvest_df.groupBy("gh_name", VARIETY_COLUMN, "harvest_date")
    return by_day.agg(expr("sum(bruto_kg * sku_copies)").alias("bruto_kg"))


def _get_varieties_with_sku(tables: TableReader) -> DataFrame:
    """Return the varieties that have a SKU, with one row per variety and subcategory."""
    varieties_df = tables.read(VEGETABLES).withColumnRenamed(
        "vegetable_variant", VARIETY_COLUMN
    )
    sku_varieties_df = lookup_join(
        tables.read(SKUS).select(VARIETY_COLUMN).distinct(),
        varieties_df,
        [VARIETY_COLUMN],
    )
    return sku_varieties_df.groupBy(VARIETY_COLUMN, "vegetable_subcategory").agg(
        count("*").alias("variety_copies")
    )


def _latest_non_null(column: str) -> Column:
    """Return the non-null value with the latest ``start_date``, breaking ties by greatest value."""
    sort_key = struct("start_date", col(column).alias("value"))
    return F.max(when(isnotnull(column), sort_key))["value"].alias(column)
