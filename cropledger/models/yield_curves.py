"""Fit per-variety curves of daily yield per plant against plant age."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    covar_pop,
    expr,
    isnotnull,
    ln,
)

from cropledger.functions.numbers import is_positive
from cropledger.marts.allocation import CROP_LIFE_DAYS
from cropledger.reports.harvest import picking_days

MIN_DISTINCT_AGES = 10


def fit_yield_curves(inbound: DataFrame, batch_sheet: DataFrame) -> DataFrame:
    """Fit ``ln(kg per plant) = a + b x + c x^2`` by least squares for each variety.

    ``x`` is the age in hundreds of days. A single aggregation computes the means and covariances of
    ``x``, ``x^2`` and ``y``, and Cramer's rule then solves for the two slopes.
    """
    is_valid = (
        isnotnull("vegetable_variety")
        & is_positive("number_population")
        & col("hst").between(0, CROP_LIFE_DAYS)
    )
    x = col("hst") / 100
    y = ln(col("day_kg") / col("number_population"))
    points = picking_days(inbound, batch_sheet).filter(is_valid)
    by_variety = points.withColumns({"x": x, "q": x * x, "y": y}).groupBy(
        "vegetable_variety"
    )
    moments = by_variety.agg(
        count("*").alias("points"),
        bitmap_count(bitmap_construct_agg("hst")).alias("ages"),
        *[avg(name).alias(f"mean_{name}") for name in "xqy"],
        *[
            covar_pop(a, b).alias(a + b)
            for a, b in ("xx", "xq", "qq", "xy", "qy", "yy")
        ],
    )
    slopes = moments.filter(col("ages") >= MIN_DISTINCT_AGES).withColumns(
        {
            "coef_b": expr("(xy * qq - qy * xq) / (xx * qq - xq * xq)"),
            "coef_c": expr("(qy * xx - xy * xq) / (xx * qq - xq * xq)"),
        }
    )
    return slopes.selectExpr(
        "vegetable_variety",
        "points",
        "mean_y - coef_b * mean_x - coef_c * mean_q AS coef_a",
        "coef_b",
        "coef_c",
        "sqrt(greatest(yy - coef_b * xy - coef_c * qy, 0)) AS rmse",
    )
