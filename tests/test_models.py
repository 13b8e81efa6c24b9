"""Test that models beat their baselines on held-out data, avoid leakage and handle edge cases."""

import bisect
import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from cropledger.definitions import get_definition
from cropledger.loads.trial import create_trial_run
from cropledger.models import failure_risk, forecast, net_weight, queries
from cropledger.models.scores import MODEL_SCORES
from tests.comparison import assert_same_rows, create_staging_database
from tests.frames import make_df, make_staging_df

MONDAY = date(2025, 6, 2)


@pytest.fixture
def run(spark, data_dir):
    return create_trial_run(spark, str(data_dir / "sf0.1"))


def read_model_scores(run) -> dict[str, float]:
    return dict(run.warehouse.read(MODEL_SCORES).select("metric", "value").collect())


def test_yield_curves_match_least_squares_fit(spark, mixed_dir):
    points = create_staging_database(mixed_dir).sql(
        f"""
        SELECT vegetable_variety, hst / 100 AS x, ln(day_kg / number_population) AS y
        FROM ({get_definition("picking_days")})
        WHERE hst BETWEEN 0 AND 360 AND number_population > 0 AND isfinite(number_population)"""
    )
    expected = []
    for variety, group in points.df().groupby("vegetable_variety"):
        if group.x.nunique() >= 10:
            coefficients = np.polyfit(group.x, group.y, 2)
            rmse = math.sqrt(
                np.mean((group.y - np.polyval(coefficients, group.x)) ** 2)
            )
            expected.append((variety, len(group), *coefficients[::-1].tolist(), rmse))
    assert expected
    assert_same_rows(queries.yield_curve_fit(spark, mixed_dir), expected)


def test_failure_risk_meets_auc_threshold_and_saved_model_scores_unseen_batches(
    spark, run
):
    failure_risk.publish_batch_risks(run, date(2024, 4, 1))
    risks = run.warehouse.read(failure_risk.BATCH_RISKS).collect()
    negative_scores = sorted(row.risk for row in risks if row.label == 0)
    concordant_counts = [
        (
            bisect.bisect_left(negative_scores, row.risk)
            + bisect.bisect_right(negative_scores, row.risk)
        )
        / 2
        for row in risks
        if row.label == 1
    ]
    auc = np.mean(concordant_counts) / len(negative_scores)
    assert auc >= 0.70
    assert read_model_scores(run) == {"area_under_roc": pytest.approx(auc, abs=1e-3)}

    schema = (
        "batch_id string, vegetable_variety string, construction_type string, label int"
    )
    unseen_df = make_df(spark, schema, [("B", "new", None, None)]).withColumn(
        "wet_season", lit(True)
    )
    model = PipelineModel.load(failure_risk.model_path(run))
    assert 0 < failure_risk.score(model, unseen_df).first().risk < 1


@pytest.mark.parametrize(
    "cutoff", [date(2024, 4, 1), date(1990, 1, 1)], ids=["history", "none"]
)
def test_every_holdout_batch_has_label_and_risk_score(spark, mixed_dir, cutoff):
    expected = create_staging_database(mixed_dir).sql(f"""
        SELECT batch_id, (
            SELECT max(CASE status WHEN 'exterminated' THEN 1 WHEN 'finished' THEN 0 END)
            FROM gh_status s WHERE s.batch_id = b.batch_id)
        FROM (
            FROM ({get_definition("typed_batches")})
            QUALIFY count(batch_id) OVER (PARTITION BY batch_id) = 1) b
        WHERE transplant_date >= DATE '{cutoff}'""")
    risks = queries.batch_failure_risk(spark, mixed_dir, cutoff).collect()
    assert_same_rows([row[:2] for row in risks], expected.fetchall())
    assert all(0 <= row.risk <= 1 for row in risks)


def test_net_weight_model_beats_mean_share_baseline(run):
    net_weight.publish_net_weights(run, date(2025, 1, 1))
    (mean_share,) = create_staging_database(run.staging.folder).execute(f"""
        SELECT sum(netto_kg) / sum(bruto_kg) FROM ({get_definition("typed_lots")})
        WHERE tanggal_proses < DATE '2025-01-01' AND tanggal_panen IS NOT NULL
            AND bruto_kg > 0 AND netto_kg IS NOT NULL""").fetchone()
    lots = run.warehouse.read(net_weight.NET_WEIGHT_PREDICTIONS).toArrow().to_pandas()
    errors = {
        "model_error_kg": (lots.predicted_netto_kg - lots.netto_kg).abs().mean(),
        "baseline_error_kg": (lots.bruto_kg * mean_share - lots.netto_kg).abs().mean(),
    }
    assert errors["model_error_kg"] <= 0.75 * errors["baseline_error_kg"]
    assert read_model_scores(run) == pytest.approx(errors)


@pytest.mark.parametrize(
    "cutoff", [date(2025, 1, 1), date(1990, 1, 1)], ids=["history", "none"]
)
def test_every_holdout_lot_has_predicted_net_weight_within_bounds(
    spark, mixed_dir, cutoff
):
    expected = create_staging_database(mixed_dir).sql(f"""
        SELECT tanggal_proses, tanggal_panen, gh_actual, harvest_name_final, bruto_kg, netto_kg
        FROM ({get_definition("typed_lots")})
        WHERE tanggal_proses >= DATE '{cutoff}' AND tanggal_panen IS NOT NULL
            AND bruto_kg > 0 AND isfinite(bruto_kg)""")
    lots = queries.packing_net_model(spark, mixed_dir, cutoff).collect()
    assert_same_rows([lot[:-1] for lot in lots], expected.fetchall())
    assert all(0 <= lot.predicted_netto_kg <= lot.bruto_kg for lot in lots)


def predict_net_shares(
    spark, train_rows: list[tuple], test_rows: list[tuple]
) -> list[float]:
    """Train on (product, wait days, net share) rows and predict shares for (product, wait days)."""

    def make_features(rows: list[tuple]):
        records = [
            {
                "harvest_name_final": product,
                "tanggal_panen": MONDAY,
                "tanggal_proses": MONDAY + timedelta(wait_days),
                "bruto_kg": 1.0,
                "netto_kg": share[0] if share else float(index),
            }
            for index, (product, wait_days, *share) in enumerate(rows)
        ]
        return net_weight.prepare_lot_features(
            make_staging_df(spark, "packing_house", records)
        )

    predictions_df = net_weight.predict(
        net_weight.train(make_features(train_rows)), make_features(test_rows)
    )
    return [
        lot.predicted_netto_kg for lot in predictions_df.orderBy("netto_kg").collect()
    ]


LINEAR_SPOILAGE_HISTORY = [
    ("Kale", wait_days, 0.9 - 0.02 * wait_days) for wait_days in range(6)
] * 200


def test_net_share_is_linear_in_wait_days_and_robust_to_date_outliers(spark):
    train_rows = [*LINEAR_SPOILAGE_HISTORY, ("Kale", 6_570, 0.9), ("Kale", -30, 0.1)]
    shares = predict_net_shares(
        spark, train_rows, [("Kale", wait_days) for wait_days in (0, 7, 20, -30)]
    )
    assert shares == pytest.approx([0.9, 0.76, 0.5, 0.85], abs=0.01)


def test_shrinkage_toward_global_fit_decreases_smoothly_with_sample_size(spark):
    sample_sizes = [0, 1, 19, 20, 21, 200]
    train_rows = [
        *LINEAR_SPOILAGE_HISTORY,
        *((f"P{size}", 2, 0.5) for size in sample_sizes for _ in range(size)),
    ]
    shares = predict_net_shares(
        spark, train_rows, [(f"P{size}", 2) for size in sample_sizes]
    )
    assert all(np.diff(shares) < 0) and shares[-1] < 0.52
    assert shares[2] - shares[3] == pytest.approx(shares[3] - shares[4], rel=0.1)


def test_forecast_beats_recent_average_baseline(run):
    forecast.publish_forecast(run, MONDAY)
    weeks = run.warehouse.read(forecast.HARVEST_FORECAST).toArrow().to_pandas()
    errors = {
        "model_error_kg": (weeks.forecast_kg - weeks.actual_kg).abs().mean(),
        "baseline_error_kg": (weeks.baseline_kg - weeks.actual_kg).abs().mean(),
    }
    assert errors["model_error_kg"] <= 0.95 * errors["baseline_error_kg"]
    assert read_model_scores(run) == pytest.approx(errors)


def test_forecast_covers_four_weeks_per_active_greenhouse(spark, mixed_dir):
    expected = create_staging_database(mixed_dir).sql(f"""
        SELECT
            gh_name, DATE '{MONDAY}' + ahead::INT,
            coalesce(sum(bruto_kg) FILTER (day_no BETWEEN ahead AND ahead + 6), 0),
            sum(bruto_kg) FILTER (day_no BETWEEN -28 AND -1) / 4 AS baseline_kg
        FROM (
            SELECT *, harvest_date - DATE '{MONDAY}' AS day_no, unnest([0, 7, 14, 21]) AS ahead
            FROM ({get_definition("usable_weighings")}) WHERE bruto_kg <= 1000)
        GROUP BY ALL
        HAVING baseline_kg IS NOT NULL""")
    weeks = queries.harvest_forecast(spark, mixed_dir).collect()
    assert_same_rows([week[:-1] for week in weeks], expected.fetchall())
    assert weeks and all(0 <= week.forecast_kg < math.inf for week in weeks)


def test_forecast_does_not_leak_future_data(spark, mixed_dir):
    inbound_df = create_trial_run(spark, mixed_dir).staging.read("daily_inbound")
    history_df = inbound_df.where(col("harvest_date") < str(MONDAY))
    assert_same_rows(
        forecast.forecast_weeks(inbound_df, MONDAY).drop("actual_kg"),
        forecast.forecast_weeks(history_df, MONDAY).drop("actual_kg"),
    )


def test_forecast_falls_back_to_baseline_without_history(spark):
    rows = [
        {"gh_name": "G", "harvest_date": str(MONDAY - timedelta(3)), "bruto_kg": 80.0}
    ]
    weeks = forecast.forecast_weeks(
        make_staging_df(spark, "daily_inbound", rows), MONDAY
    ).collect()
    assert [week.forecast_kg for week in weeks] == pytest.approx([20.0] * 4, rel=1e-3)
