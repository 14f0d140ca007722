"""Predict the probability that a detection is a conservation-priority species, given conditions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
)

from tallywing.models.conditions import HOLDOUT_START, Forecast, encode_conditions, fit
from tallywing.storage import materialize

# Clip probabilities away from 0 and 1 so one misprediction cannot make the log loss infinite.
MIN_PROBABILITY = 1e-6


def _clip_probability(probability: Column) -> Column:
    return least(greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY))


def _log_loss(probability: Column) -> Column:
    total_count = col("observations")
    at_risk_count = col("at_risk_observations")
    log_likelihood = at_risk_count * log(probability) + (
        total_count - at_risk_count
    ) * log1p(-probability)
    return -F.sum(log_likelihood) / F.sum(total_count)


def forecast_risk(
    observations: DataFrame, holdout_start: date = HOLDOUT_START
) -> Forecast:
    """Train a logistic regression on pre-holdout seasons and score the holdout per plot and day.

    Species and species flags are not used as features. Detections without a date are excluded.
    """
    encoded = encode_conditions(observations)
    survey_date = col("survey_date")
    model = fit(
        encoded.filter(survey_date < holdout_start),
        col("at_risk").cast("int"),
        "binomial",
        0.5,
    )
    scores = materialize(
        encoded.filter(survey_date >= holdout_start)
        .groupBy("plot_name", "survey_date")
        .agg(
            count("*").alias("observations"),
            count_if("at_risk").alias("at_risk_observations"),
            avg(_clip_probability(model.prediction())).alias("probability"),
        )
    )
    baseline = _clip_probability(lit(model.training_mean))
    errors = scores.agg(_log_loss(scores.probability), _log_loss(baseline)).first()
    forecast = Forecast(scores, "log loss", *errors)
    forecast.log()
    return forecast
