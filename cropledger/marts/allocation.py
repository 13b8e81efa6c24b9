"""The allocation mart: area, staff, targets and yield for each running batch."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    regexp_replace,
    try_divide,
    try_sum,
    when,
)

from cropledger.functions.dates import CURRENT_PERIOD_END, to_farm_time
from cropledger.loads.masters import GREENHOUSES, IDEAL_YIELD
from cropledger.loads.people import STAFF_ASSIGNMENTS, farmer_name_or_null
from cropledger.loads.run import Run
from cropledger.loads.status import UNKNOWN_STAFF
from cropledger.marts.running_batches import GREENHOUSE_BATCH_KEY, get_running_batches
from cropledger.operators.cleaning import require_non_empty
from cropledger.operators.joins import lookup_join
from cropledger.sources.scratch import materialize
from cropledger.sources.warehouse import TableReader, TableSpec

# No schema is declared, so each build overwrites the schema along with the data.
ALLOCATION_MART = TableSpec("allocation_mart")

CROP_LIFE_DAYS = 360

# Crops whose green and red subcategories are reported as one.
TWO_COLOURED_CROPS = ("Big Chili", "Rawit Chili")

# Ideal yield per crop in kg per square metre. The first entry contained in the subcategory applies.
IDEAL_KG_PER_SQM = {"Big Chili": 7.0, "Rawit Chili": 4.5, "Tomato Cherry": 6.0}

GREENHOUSE_ATTRIBUTES = (
    "gh_long_name",
    "phase_breakdown",
    "area_sqm",
    "no_of_gables",
    "tandon_netsuite",
    "tank_assign",
    "gh_population",
)


def with_area_share(batches: DataFrame, greenhouses: DataFrame) -> DataFrame:
    """Add greenhouse attributes and each batch's share of the area and gables.

    ``variety_sqm`` allocates the whole area across running batches in proportion to plant count,
    while the ``actual_*`` columns use the fraction of greenhouse capacity that the batch occupies.
    ``batches`` is read twice, so callers should materialize it.
    """
    renamed_df = greenhouses.withColumnsRenamed(
        {"gh_code": "gh_name", "no_of_polybags": "gh_population"}
    )
    plant_count = col("original_population").cast("double")
    plant_totals_df = batches.groupBy("gh_name").agg(
        F.sum(plant_count).alias("all_plants")
    )
    lookup_df = plant_totals_df.join(
        renamed_df.select("gh_name", *GREENHOUSE_ATTRIBUTES), "gh_name", "left"
    )

    occupancy = try_divide(plant_count, "gh_population")
    return lookup_join(batches, lookup_df, ["gh_name"]).select(
        *batches.columns,
        *GREENHOUSE_ATTRIBUTES,
        try_divide(col("area_sqm") * plant_count, "all_plants").alias("variety_sqm"),
        (occupancy * col("area_sqm")).alias("actual_area_sqm"),
        (occupancy * col("no_of_gables")).alias("actual_gable"),
    )


def get_current_staff(assignments_df: DataFrame) -> DataFrame:
    """Return the distinct teams with an open-ended greenhouse assignment."""
    end_date = col("end_date")
    current_df = assignments_df.filter(
        end_date.isNull() | (end_date == CURRENT_PERIOD_END)
    )
    teams_df = current_df.select(
        "gh_name", "farmer_name", "agronomist", "block_leader"
    ).distinct()
    return teams_df.withColumn("end_date", lit(CURRENT_PERIOD_END))


def with_staff(batches: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Join batches to their greenhouse's current staff, producing one row per batch and team."""
    teams_df = get_current_staff(assignments_df).drop("end_date")
    person_in_charge = coalesce(farmer_name_or_null(), lit(UNKNOWN_STAFF)).alias("pic")
    # A second lookup_join on gh_name would reuse the first one's shuffle, so neither join could
    # have its skewed partitions split.
    joined_df = batches.join(teams_df, "gh_name", "left")
    return joined_df.select(
        *batches.columns, person_in_charge, "agronomist", "block_leader"
    )


def with_age_targets(
    batches: DataFrame, ideal_yield: DataFrame, report_day: date
) -> DataFrame:
    """Add each batch's age in days (``hst``) and its harvest relative to the ideal for that age."""
    with_age_df = batches.withColumn(
        "hst", datediff(lit(report_day), "transplant_date")
    )
    yield_curve_df = ideal_yield.selectExpr(
        "days_from_transplant AS hst", "days_from_transplant", "cumulative_yield"
    )
    ideal_kg = col("cumulative_yield") * col("actual_population")
    return lookup_join(with_age_df, yield_curve_df, ["hst"]).select(
        *with_age_df.columns,
        (CROP_LIFE_DAYS - col("hst")).alias("remaining_days"),
        coalesce("days_from_transplant", lit(0)).alias("days_from_transplant"),
        col("cumulative_yield").alias("hst_ideal_yield_per_polybag_kg"),
        ideal_kg.alias("hst_ideal_yield_kg"),
        try_divide("bruto_kg", ideal_kg).alias("productivity_per_hst_ideal_yield"),
    )


def crop_name() -> Column:
    """Return the subcategory with the colour and breeder stripped from two-coloured crops."""
    subcategory = col("vegetable_subcategory")
    for crop in TWO_COLOURED_CROPS:
        subcategory = regexp_replace(subcategory, rf"(Green|Red) {crop}[^\n]*", crop)
    return subcategory


def with_productivity(batches: DataFrame) -> DataFrame:
    """Normalize crop names and add each batch's harvest relative to the ideal for its area."""
    subcategory = col("vegetable_subcategory")
    kg_per_sqm = coalesce(
        *[when(subcategory.contains(crop), kg) for crop, kg in IDEAL_KG_PER_SQM.items()]
    )
    ideal_kg = when(kg_per_sqm.isNull(), 0.0).otherwise(kg_per_sqm * col("variety_sqm"))
    productivity = when(ideal_kg == 0, 0.0).otherwise(try_divide("bruto_kg", ideal_kg))
    return batches.withColumn("vegetable_subcategory", crop_name()).withColumns(
        {
            "ideal_yield_kg": ideal_kg,
            "yield_per_plant": try_divide("bruto_kg", "actual_population"),
            "productivity_per_ideal_yield": productivity,
            "seeding_date": col("batch_start_date"),
            # A placeholder that the dashboards expect.
            "days_after_seeding": lit("2099-12-31"),
        }
    )


def build_allocation(
    batches: DataFrame, tables: TableReader, report_day: date
) -> DataFrame:
    """Build the mart with one row per running batch, assigned team and ideal yield for its age."""
    return (
        batches.transform(with_area_share, tables.read(GREENHOUSES))
        .transform(with_staff, tables.read(STAFF_ASSIGNMENTS))
        .transform(with_age_targets, tables.read(IDEAL_YIELD), report_day)
        .transform(with_productivity)
    )


def build_allocation_mart(run: Run, report_day: date | None = None) -> None:
    """Overwrite the mart as of ``report_day`` (default: the run date). Fail if it would be empty."""
    batches_df = require_non_empty(
        materialize(get_running_batches(run.tables)), "The allocation mart"
    )
    mart_df = build_allocation(
        batches_df, run.tables, report_day or to_farm_time(run.time).date()
    )
    run.warehouse.table(ALLOCATION_MART).replace(mart_df)


def build_scorecard(mart_df: DataFrame) -> DataFrame:
    """Aggregate the mart by agronomist and crop, counting each batch once per agronomist."""
    group_columns = ["agronomist", "vegetable_subcategory"]
    measures = ["actual_population", "bruto_kg", "ideal_yield_kg"]
    batches_df = mart_df.select(
        *group_columns, *GREENHOUSE_BATCH_KEY, *measures
    ).distinct()

    has_target = col("ideal_yield_kg") > 0
    harvested_kg, ideal_kg = (
        F.sum(when(has_target, col(column)))
        for column in ("bruto_kg", "ideal_yield_kg")
    )
    return batches_df.groupBy(*group_columns).agg(
        count("*").alias("batches"),
        count_distinct("gh_name").alias("greenhouses"),
        try_sum("actual_population").alias("plants"),
        F.sum("bruto_kg").alias("bruto_kg"),
        count_if(has_target).alias("rated_batches"),
        try_divide(harvested_kg, ideal_kg).alias("productivity"),
    )
