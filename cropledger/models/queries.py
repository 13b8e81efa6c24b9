"""Trial runs of each model: train on earlier staging data and predict on later data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cropledger.loads.trial import run_once
from cropledger.models import failure_risk, forecast, net_weight
from cropledger.models.yield_curves import fit_yield_curves
from cropledger.sources.staging import Staging


def yield_curve_fit(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Fit a curve of yield per plant against plant age for each variety."""
    read_sheet = Staging(spark, staging_dir).read
    return fit_yield_curves(read_sheet("daily_inbound"), read_sheet("batch_master"))


def batch_failure_risk(
    spark: SparkSession, staging_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Predict the extermination risk of each batch transplanted on or after the cutoff."""
    job = partial(failure_risk.publish_batch_risks, cutoff=cutoff)
    return run_once(spark, staging_dir, job).read(failure_risk.BATCH_RISKS)


def packing_net_model(
    spark: SparkSession, staging_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the sellable weight of each lot processed on or after the cutoff."""
    job = partial(net_weight.publish_net_weights, cutoff=cutoff)
    predictions = run_once(spark, staging_dir, job).read(
        net_weight.NET_WEIGHT_PREDICTIONS
    )
    return predictions.drop("baseline_netto_kg")


def harvest_forecast(
    spark: SparkSession, staging_dir: str, cutoff: date = date(2025, 6, 2)
) -> DataFrame:
    """Return each active greenhouse's forecast and actual harvest for four weeks from the cutoff."""
    job = partial(forecast.publish_forecast, cutoff=cutoff)
    return run_once(spark, staging_dir, job).read(forecast.HARVEST_FORECAST)
