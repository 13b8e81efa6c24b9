"""Compute and record model evaluation metrics on held-out data."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, struct

from cropledger.loads.run import Run
from cropledger.sources.warehouse import TableSpec

log = logging.getLogger(__name__)

MODEL_SCORES = TableSpec(
    "model_scores",
    "model string, metric string, value double, loading_datetime timestamp_ntz",
)


def mean_absolute_errors(
    df: DataFrame, actual_col: str, prediction_col: str, baseline_col: str
) -> dict[str, float | None]:
    """Return the MAE of a model and of its baseline, over rows with a non-null actual value."""
    errors = df.agg(
        avg(F.abs(col(prediction_col) - col(actual_col))).alias("model_error_kg"),
        avg(F.abs(col(baseline_col) - col(actual_col))).alias("baseline_error_kg"),
    )
    return errors.first().asDict()


def report_scores(
    run: Run, model_name: str, scores: Mapping[str, float | None]
) -> None:
    """Log the scores and append them to the warehouse. Null marks a metric that is undefined."""
    log.info("Scores of %s: %s", model_name, scores)
    metric_structs = [
        struct(lit(metric).alias("metric"), lit(value).cast("double").alias("value"))
        for metric, value in scores.items()
    ]
    scores_df = run.warehouse.spark.tvf.inline(array(metric_structs))
    run.append(MODEL_SCORES, scores_df.withColumn("model", lit(model_name)))
