"""Predict a packing lot's sellable weight from its product, wait time and season.

Spoilage grows linearly with wait time, at a rate that depends on the product and season. The model
is therefore a table of per-segment linear regressions of the net share, fitted in one aggregation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnull,
    when,
)

from cropledger.functions.dates import in_wet_season
from cropledger.functions.numbers import clamp, is_finite, is_positive
from cropledger.functions.rules import all_not_null
from cropledger.loads.run import Run
from cropledger.models.scores import mean_absolute_errors, report_scores
from cropledger.operators.joins import lookup_join
from cropledger.sources.scratch import materialize
from cropledger.sources.warehouse import TableSpec

# The row with a null product and season holds the global fit over all lots.
NET_WEIGHT_MODEL = TableSpec(
    "net_weight_model",
    """harvest_name_final string, wet_season boolean, lots bigint, fresh_share double,
    share_per_day double, usual_wait double, mean_share double""",
)
NET_WEIGHT_PREDICTIONS = TableSpec(
    "net_weight_predictions",
    """tanggal_proses date, tanggal_panen date, gh_actual string, harvest_name_final string,
    bruto_kg double, netto_kg double, predicted_netto_kg double, baseline_netto_kg double""",
)

SEGMENT_KEY = ("harvest_name_final", "wet_season")

# Each segment is shrunk toward the global fit, as if it had this many extra lots on that line.
PRIOR_LOTS = 10

# Waits that are long relative to this scale are likely mistyped dates, so they are down-weighted.
WAIT_SCALE_DAYS = 10


def prepare_lot_features(packing: DataFrame) -> DataFrame:
    """Keep lots with both dates and a positive gross weight, and add ``wait`` and ``wet_season``.

    ``wait`` is null if the processing date precedes the harvest date.
    """
    is_valid = all_not_null(["tanggal_proses", "tanggal_panen"]) & is_positive(
        "bruto_kg"
    )
    wait = datediff("tanggal_proses", "tanggal_panen").cast("double")
    return packing.filter(is_valid).withColumns(
        {"wait": when(wait >= 0, wait), "wet_season": in_wet_season("tanggal_panen")}
    )


def train(lots: DataFrame) -> DataFrame:
    """Regress the net share on wait time, both per product and season and globally."""
    moments = materialize(_weighted_moments(lots.filter(is_finite("netto_kg"))))
    global_moments = moments.filter(isnull("wet_season")).select(
        "wait", "share", "spread", "trend"
    )
    global_wait, global_share, sxx, sxy = global_moments.first() or (0.0, 1.0, 0.0, 0.0)
    global_slope = sxy / (sxx + PRIOR_LOTS)

    # Each pseudo-observation is one day from the mean wait, so it adds 1 to the sum of squares.
    slope = (col("trend") + PRIOR_LOTS * global_slope) / (col("spread") + PRIOR_LOTS)
    prior_share = global_share + global_slope * (col("wait") - global_wait)
    segment_weight = col("weight") / (col("weight") + PRIOR_LOTS)
    smoothed_share = prior_share + segment_weight * (col("share") - prior_share)
    return moments.select(
        *SEGMENT_KEY,
        "lots",
        (smoothed_share - slope * col("wait")).alias("fresh_share"),
        slope.alias("share_per_day"),
        col("wait").alias("usual_wait"),
        "mean_share",
    )


def predict(model: DataFrame, lots: DataFrame) -> DataFrame:
    """Add the predicted net weight, and a baseline that applies the global mean share to every lot.

    A model trained on empty input predicts no loss.
    """
    param_cols = ["fresh_share", "share_per_day", "usual_wait"]
    global_fit = (
        model.filter(isnull("wet_season")).select(*param_cols, "mean_share").first()
    )
    *global_params, mean_share = global_fit or (1.0, 0.0, 0.0, 1.0)

    joined = lookup_join(
        lots, model.select(*SEGMENT_KEY, *param_cols), SEGMENT_KEY, nulls_match=True
    )
    share = clamp(
        expr("fresh_share + share_per_day * coalesce(wait, usual_wait)"), 0, 1
    )
    return joined.fillna(dict(zip(param_cols, global_params))).select(
        *lots.columns,
        (col("bruto_kg") * share).alias("predicted_netto_kg"),
        (col("bruto_kg") * mean_share).alias("baseline_netto_kg"),
    )


def publish_net_weights(run: Run, cutoff: date) -> None:
    """Publish a model trained on lots processed before the cutoff, and predictions for the rest."""
    lots = prepare_lot_features(run.staging.read("packing_house"))
    is_train = col("tanggal_proses") < cutoff
    model = run.warehouse.publish(NET_WEIGHT_MODEL, train(lots.filter(is_train)))
    predictions = run.warehouse.publish(
        NET_WEIGHT_PREDICTIONS, predict(model, lots.filter(~is_train))
    )
    errors = mean_absolute_errors(
        predictions, "netto_kg", "predicted_netto_kg", "baseline_netto_kg"
    )
    report_scores(run, "packing_net_model", errors)


def _weighted_moments(lots: DataFrame) -> DataFrame:
    """Compute the weighted regression statistics, per segment and globally.

    ``wait`` and ``share`` are means, ``spread`` is the centred sum of squares of the wait (Sxx),
    and ``trend`` is the centred sum of cross products of wait and share (Sxy).
    """
    wait = col("wait")
    share = clamp(col("netto_kg") / col("bruto_kg"), 0, 1)
    weight = (1 + (wait / WAIT_SCALE_DAYS) ** 2) ** -2

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    moments = lots.groupingSets([SEGMENT_KEY, []], *SEGMENT_KEY).agg(
        count("*").alias("lots"),
        F.sum(weight).alias("weight"),
        mean(wait).alias("wait"),
        coalesce(mean(share), avg(share)).alias("share"),
        (F.sum(weight) * (mean(wait * wait) - mean(wait) ** 2)).alias("spread"),
        (F.sum(weight) * (mean(wait * share) - mean(wait) * mean(share))).alias(
            "trend"
        ),
        (F.sum("netto_kg") / F.sum("bruto_kg")).alias("mean_share"),
    )
    return moments.fillna(0.0, ["weight", "wait", "spread", "trend"])
