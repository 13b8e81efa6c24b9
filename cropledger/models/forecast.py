"""Forecast each greenhouse's weekly harvest from its recent weekly totals.

All greenhouses share one autoregressive model. It uses past Mondays as forecast origins and
regresses each of the weeks after an origin on the weeks before it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
)

from cropledger.loads.run import Run
from cropledger.loads.weighings import usable_weighings
from cropledger.models.scores import mean_absolute_errors, report_scores
from cropledger.operators.cleaning import union_by_name
from cropledger.sources.scratch import materialize
from cropledger.sources.warehouse import TableSpec

HARVEST_FORECAST = TableSpec(
    "harvest_forecast",
    "gh_name string, week_start date, actual_kg double, baseline_kg double, forecast_kg double",
)

# Length of both the lookback window and the forecast horizon.
HORIZON_WEEKS = 4

# Weights above this threshold were entered in grams.
MAX_LOAD_KG = 1000


def build_forecast_samples(inbound: DataFrame, start_date: date) -> DataFrame:
    """Build one row per active greenhouse, forecast ``origin`` and week ``ahead``.

    Origin 0 is ``start_date``, origin -1 is :data:`HORIZON_WEEKS` weeks earlier, and so on. Each row
    has the ``recent`` weekly totals before its origin, latest first, and the week's ``actual_kg``.
    """
    week = floor(datediff("harvest_date", lit(start_date)) / 7)
    weighings = usable_weighings(inbound).filter(
        (col("bruto_kg") <= MAX_LOAD_KG) & (week < HORIZON_WEEKS)
    )

    # Each weighing contributes to a label for the previous origin and a feature for the next one.
    prev_origin = floor(week / HORIZON_WEEKS)
    exploded = weighings.withColumn(
        "origin", explode(array(prev_origin, prev_origin + 1))
    )
    exploded = exploded.filter("origin <= 0").withColumn(
        "week", week - col("origin") * HORIZON_WEEKS
    )

    def sum_by_week(offsets: range) -> list[Column]:
        return [expr(f"sum(if(week = {offset}, bruto_kg, 0))") for offset in offsets]

    origin_totals = exploded.groupBy("gh_name", "origin").agg(
        array(sum_by_week(range(-1, -HORIZON_WEEKS - 1, -1))).alias("recent"),
        array(sum_by_week(range(HORIZON_WEEKS))).alias("coming"),
        expr(f"sum(if(week < 0, bruto_kg, 0)) / {HORIZON_WEEKS}").alias("baseline_kg"),
    )
    samples = origin_totals.filter("baseline_kg > 0")
    return samples.select("*", posexplode("coming").alias("ahead", "actual_kg")).drop(
        "coming"
    )


def train(samples: DataFrame) -> list[float]:
    """Fit one coefficient per forecast step and lag, in a single pass over the samples.

    Samples are weighted by the inverse of their baseline, so the largest greenhouse cannot dominate.
    A 1 kg pseudo-observation per coefficient makes a model without history predict the baseline.
    """
    prior = samples.sparkSession.range(HORIZON_WEEKS**2, numPartitions=1).selectExpr(
        f"transform(sequence(0, {HORIZON_WEEKS - 1}), back -> double(back = id % {HORIZON_WEEKS})) AS recent",
        f"int(id DIV {HORIZON_WEEKS}) AS ahead",
        f"1 / {HORIZON_WEEKS} AS actual_kg",
        f"1 / {HORIZON_WEEKS} AS baseline_kg",
    )
    training_data = union_by_name([samples, prior]).select(
        array_to_vector(array(_feature_columns())).alias("features"),
        col("actual_kg").alias("label"),
        (1 / col("baseline_kg")).alias("weight"),
    )
    regression = GeneralizedLinearRegression(weightCol="weight", fitIntercept=False)
    return regression.fit(training_data).coefficients.toArray().tolist()


def predict(coefficients: Sequence[float], samples: DataFrame) -> DataFrame:
    """Add ``forecast_kg``, which is never negative."""
    forecast = sum(
        feature * coef
        for feature, coef in zip(_feature_columns(), coefficients, strict=True)
    )
    return samples.withColumn("forecast_kg", greatest(forecast, lit(0.0)))


def forecast_weeks(inbound: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the weeks starting at the cutoff, using only the weighings dated before it."""
    samples = materialize(build_forecast_samples(inbound, cutoff))
    predictions = predict(
        train(samples.filter("origin < 0")), samples.filter("origin = 0")
    )
    week_start = date_add(lit(cutoff), col("ahead") * 7).alias("week_start")
    return predictions.select(
        "gh_name", week_start, "actual_kg", "baseline_kg", "forecast_kg"
    )


def publish_forecast(run: Run, cutoff: date) -> None:
    """Publish each active greenhouse's forecast for the four weeks starting at the cutoff."""
    predictions = forecast_weeks(run.staging.read("daily_inbound"), cutoff)
    published = run.warehouse.publish(HARVEST_FORECAST, predictions)
    errors = mean_absolute_errors(published, "actual_kg", "forecast_kg", "baseline_kg")
    report_scores(run, "harvest_forecast", errors)


def _feature_columns() -> list[Column]:
    """Return the lag features, with a separate block of columns for each forecast step."""
    return [
        expr(f"if(ahead = {step}, recent[{lag}], 0)")
        for step in range(HORIZON_WEEKS)
        for lag in range(HORIZON_WEEKS)
    ]
