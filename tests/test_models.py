"""Tests for the models against a closed-form solution and on held-out seasons."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallywing.models import queries
from tallywing.models.at_risk import forecast_risk
from tallywing.models.conditions import HOLDOUT_START
from tallywing.models.observer_effects import estimate_observer_effects
from tallywing.models.survey_counts import forecast_counts
from tallywing.schema import SURVEY_KEY
from tallywing.sources.tables import read_table
from tests.support.compare import collect_rows, values
from tests.support.tables import make_arrow_table, read_rows, table

LATER_SURVEY = {"survey_date": date(2024, 5, 1)}


def count_detections_per_survey(rows):
    keys = (tuple(row[name] for name in SURVEY_KEY) for row in rows)
    return Counter(key for key in keys if None not in key)


def assert_optimal_effects(actual, detections):
    """Assert that effects match closed-form ridge regression on one-hot plots and observers."""
    detection_counts = count_detections_per_survey(detections)
    effects = sorted(
        {("plot", key[0]) for key in detection_counts}
        | {("observer", key[3]) for key in detection_counts}
    )
    assert len(actual) == sum(kind == "observer" for kind, _ in effects)
    if not actual:
        return
    feature_index = {effect: index for index, effect in enumerate(effects)}
    design = np.zeros((len(detection_counts), len(effects)))
    for index, (plot, _, _, observer) in enumerate(detection_counts):
        design[
            index, [feature_index["plot", plot], feature_index["observer", observer]]
        ] = 1
    y = np.log(list(detection_counts.values()))
    y -= y.mean()
    coefficients = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(effects)), design.T @ y
    )
    for row in actual:
        index = feature_index["observer", row["observer"]]
        observer_mask = design[:, index] == 1
        assert row["surveys"] == observer_mask.sum()
        assert row["raw_factor"] == pytest.approx(math.exp(y[observer_mask].mean()))
        assert row["adjusted_factor"] == pytest.approx(
            math.exp(coefficients[index]), rel=1e-3
        )


def test_observer_effects_match_closed_form_solution(spark, any_data):
    actual = collect_rows(queries.observer_effects(spark, any_data))
    assert_optimal_effects(actual, read_rows(any_data, "observations"))


def test_observer_effects_converge_with_minimal_overlap(spark):
    """Convergence is slowest for a chain of observers, each linked to the next by one survey."""
    rows = [
        {
            "plot_name": f"P-{observer_id + (day == 0)}",
            "observer": f"O-{observer_id}",
            "start_time": str(day),
        }
        for observer_id in range(6)
        for day in range(300)
        for _ in range(1 + observer_id)
    ]
    actual = collect_rows(
        estimate_observer_effects(table(spark, "observations", *rows))
    )
    assert_optimal_effects(actual, make_arrow_table("observations", rows).to_pylist())


def test_every_holdout_detection_is_scored(spark, any_data):
    rows = read_rows(any_data, "observations")
    holdout_rows = [
        row for row in rows if (row["survey_date"] or date.min) >= HOLDOUT_START
    ]
    plot_day_counts = Counter(
        (row["plot_name"], row["survey_date"]) for row in holdout_rows
    )
    at_risk_counts = Counter(
        (row["plot_name"], row["survey_date"]) for row in holdout_rows if row["at_risk"]
    )
    scores = queries.at_risk_classifier(spark, any_data).collect()
    expected = {
        (*key, count, at_risk_counts[key]): 1 for key, count in plot_day_counts.items()
    }
    assert Counter(row[:4] for row in scores) == expected
    assert all(0 < row.probability < 1 for row in scores)


def test_every_holdout_survey_has_a_prediction(spark, any_data):
    detection_counts = count_detections_per_survey(read_rows(any_data, "observations"))
    expected = {
        (*key, count): 1
        for key, count in detection_counts.items()
        if key[1] >= HOLDOUT_START
    }
    predictions = queries.survey_count_model(spark, any_data).collect()
    assert Counter(row[:5] for row in predictions) == expected
    assert all(0 <= row.predicted < math.inf for row in predictions)


def test_risk_model_beats_constant_baseline_on_holdout(spark, sample_data):
    observations = read_table(spark, sample_data, "observations")
    base_rate = np.mean(
        values(observations.filter(col("survey_date") < HOLDOUT_START), "at_risk")
    )
    forecast = forecast_risk(observations)
    n, positives, p = np.array(
        values(
            forecast.predictions, "observations", "at_risk_observations", "probability"
        )
    ).T
    log_losses = [
        -(positives * np.log(q) + (n - positives) * np.log(1 - q)).sum() / n.sum()
        for q in (p, base_rate)
    ]
    assert [forecast.error, forecast.baseline_error] == pytest.approx(log_losses)
    assert forecast.error < 0.97 * forecast.baseline_error


def test_count_model_beats_constant_baseline_on_holdout(spark, sample_data):
    detection_counts = count_detections_per_survey(
        read_rows(sample_data, "observations")
    )
    train_mean = np.mean(
        [count for key, count in detection_counts.items() if key[1] < HOLDOUT_START]
    )
    forecast = forecast_counts(read_table(spark, sample_data, "observations"))
    actual, predicted = np.array(
        values(forecast.predictions, "detections", "predicted")
    ).T
    rmse_values = [
        math.sqrt(np.mean((actual - estimate) ** 2))
        for estimate in (predicted, train_mean)
    ]
    assert [forecast.error, forecast.baseline_error] == pytest.approx(rmse_values)
    assert forecast.error < 0.97 * forecast.baseline_error


def test_species_and_holdout_labels_do_not_leak_into_scores(spark, tiny_data):
    observations = read_table(spark, tiny_data, "observations")
    altered_df = observations.drop(
        "common_name", "aou_code", "pif_watchlist_status"
    ).withColumn("at_risk", col("at_risk") != (col("survey_date") >= HOLDOUT_START))
    original_scores, altered_scores = (
        values(
            forecast_risk(df).predictions.orderBy("plot_name", "survey_date"),
            "probability",
        )
        for df in (observations, altered_df)
    )
    assert altered_scores == pytest.approx(original_scores)


def test_out_of_range_features_are_clipped(spark):
    train_rows = [{"start_hour": hour, "at_risk": hour < 7} for hour in (5, 6, 7, 8)]
    out_of_range_row = LATER_SURVEY | {
        "plot_name": "A",
        "start_hour": -(2**31),
        "temperature": 1e308,
    }
    boundary_row = LATER_SURVEY | {
        "plot_name": "B",
        "start_hour": 3,
        "temperature": 45.0,
    }
    forecast = forecast_risk(
        table(spark, "observations", *train_rows, out_of_range_row, boundary_row)
    )
    first, second = values(forecast.predictions, "probability")
    assert first == second > 0.5


def test_risk_probability_is_half_without_training_rows(spark):
    forecast = forecast_risk(
        table(spark, "observations", LATER_SURVEY, {"survey_date": None})
    )
    assert values(forecast.predictions, "observations", "probability") == [(1, 0.5)]


@pytest.mark.parametrize("other", [{"at_risk": True}, {"habitat_source": "Grassland"}])
def test_single_class_or_separable_training_data_does_not_saturate_probability(
    spark, other
):
    forecast = forecast_risk(
        table(spark, "observations", {"at_risk": True}, other, LATER_SURVEY)
    )
    [probability] = values(forecast.predictions, "probability")
    assert 0.5 < probability < 1
    assert math.isfinite(forecast.error)
