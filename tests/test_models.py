"""Test the models for holdout accuracy, target leakage and valid output on edge-case input."""

import math
import statistics
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from fieldlake.plans.anomalies.risk import backtest_risk_model
from fieldlake.plans.consent.verification import predict_review_probabilities
from fieldlake.plans.registry import QUERIES
from fieldlake.plans.submissions.forecast import forecast_volume
from fieldlake.plans.submissions.versions import get_current_versions
from fieldlake.plans.visits.weights import detect_weight_outliers
from fieldlake.sources.tables import read_table, read_tables
from fieldlake.study import TRAINING_CUTOFF
from tests.support.compare import assert_rows_equal, run_sql


@pytest.fixture
def held_out(spark, data_root):
    return (
        lambda name: QUERIES[name](spark, str(data_root / "sf0.1"))
        .toArrow()
        .to_pandas()
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_visit_risk_meets_auc_and_calibration_thresholds(held_out):
    predictions = held_out("visit_anomaly_risk")
    assert compute_roc_auc(predictions.flagged, predictions.risk) > 0.7
    assert abs(predictions.risk.mean() - predictions.flagged.mean()) < 0.03


def test_review_probabilities_meet_auc_threshold(held_out):
    predictions = held_out("icf_verification_forecast")
    assert compute_roc_auc(predictions.reviewed, predictions.chance) > 0.7


def test_weight_model_meets_error_threshold_and_flags_outliers(held_out):
    predictions = held_out("weight_outlier_model")
    assert (
        statistics.median(
            abs(predictions.expected_kg - predictions.weight_kg) / predictions.weight_kg
        )
        < 0.08
    )
    assert predictions.suspect[predictions.weight_kg > 200].all()
    assert predictions.suspect.mean() < 0.02


def test_volume_forecast_meets_error_threshold(held_out):
    forecast = held_out("submission_volume_forecast")
    assert abs(forecast.predicted - forecast.actual).sum() < forecast.actual.sum() / 4


def test_visit_risk_has_no_target_leakage(spark, awkward_dir, tmp_path):
    visits_df, detections_df = read_tables(
        spark, awkward_dir, "form_safety", "anomalies_detection"
    )
    scored_df = QUERIES["visit_anomaly_risk"](spark, awkward_dir)
    labels_sql = """
        SELECT instance_key,
            EXISTS (FROM anomalies_detection d WHERE d.instance_key = v.instance_key)
        FROM form_safety v WHERE todays_date IS NULL OR todays_date >= DATE '2023-11-01'
    """
    assert_rows_equal(
        scored_df.drop("risk"), run_sql(awkward_dir, labels_sql).fetchall()
    )
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())

    train_detections_df = detections_df.join(scored_df, "instance_key", "left_anti")
    rescored_df = backtest_risk_model(
        visits_df, train_detections_df, TRAINING_CUTOFF, f"{tmp_path}/model"
    )
    assert_rows_equal(rescored_df.drop("flagged"), scored_df.drop("flagged").collect())


def test_review_probabilities_ignore_future_snapshots(spark, data_dir):
    scored_df = QUERIES["icf_verification_forecast"](spark, data_dir)
    labels_sql = """
        SELECT extid, count(safety_icf_status) FILTER (run_date > '2023-11-16') > 0
        FROM icf_hist WHERE extid IS NOT NULL GROUP BY extid
        HAVING bool_and(safety_icf_status IS NULL) FILTER (run_date = '2023-11-16')
    """
    assert_rows_equal(
        scored_df.drop("chance"), run_sql(data_dir, labels_sql).fetchall()
    )
    assert all(0 <= row.chance <= 1 for row in scored_df.collect())

    past_snapshots_df = read_table(spark, data_dir, "icf_hist").where(
        "run_date <= '2023-11-16'"
    )
    assert_rows_equal(
        predict_review_probabilities(past_snapshots_df, date(2023, 11, 16)),
        scored_df.drop("reviewed").collect(),
    )


def test_weight_model_has_no_target_leakage(spark, awkward_dir):
    scored_df = QUERIES["weight_outlier_model"](spark, awkward_dir)
    eligible_rows_sql = """
        SELECT DISTINCT parent_key, repeat_no, weight_kg
        FROM safety_repeat_individual
        ANTI JOIN form_safety ON parent_key = instance_key AND todays_date < DATE '2023-11-01'
        WHERE age_years IS NOT NULL AND isfinite(height_cm) AND isfinite(weight_kg)
            AND height_cm > 0 AND weight_kg > 0
    """
    assert_rows_equal(
        scored_df.drop("expected_kg", "suspect"),
        run_sql(awkward_dir, eligible_rows_sql).fetchall(),
    )
    for _, _, weight, expected, is_outlier in scored_df.collect():
        assert 0 < expected < math.inf
        assert is_outlier == (weight > 2 * expected or weight < expected / 2)

    visits_df, individuals_df = read_tables(
        spark, awkward_dir, "form_safety", "safety_repeat_individual"
    )
    is_scored = col("parent_key").isin([row.parent_key for row in scored_df.collect()])
    perturbed_df = individuals_df.withColumn(
        "weight_kg", col("weight_kg") * when(is_scored, 3).otherwise(1)
    )
    columns = ["parent_key", "repeat_no", "expected_kg"]
    assert_rows_equal(
        detect_weight_outliers(perturbed_df, visits_df, TRAINING_CUTOFF).select(
            *columns
        ),
        scored_df.select(*columns).collect(),
    )


def test_volume_forecast_ignores_data_from_forecast_week(spark, data_dir):
    scored_df = QUERIES["submission_volume_forecast"](spark, data_dir)
    actuals_sql = """
        SELECT form_id, day, count(*) FILTER (submitted_at::DATE = day)
        FROM (SELECT *, DATE '2023-11-24' + unnest(range(7))::INTEGER AS day FROM submissions)
        WHERE landing_id IN (SELECT max(landing_id) FROM submissions GROUP BY instance_key)
        GROUP BY form_id, day HAVING min(submitted_at) < DATE '2023-11-24'
    """
    assert_rows_equal(
        scored_df.drop("predicted"), run_sql(data_dir, actuals_sql).fetchall()
    )
    assert all(0 <= row.predicted < math.inf for row in scored_df.collect())

    current_df = get_current_versions(read_table(spark, data_dir, "submissions"))
    rescored_df = forecast_volume(
        current_df.where("date(submitted_at) < '2023-11-24'"), date(2023, 11, 24)
    )
    assert_rows_equal(rescored_df.drop("actual"), scored_df.drop("actual").collect())
