"""Model the effect of weather, disturbance and time of day on bird detections per survey."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt

from tallywing.analyses.surveys import aggregate_by_survey
from tallywing.models.conditions import (
    CONDITIONS,
    HOLDOUT_START,
    Forecast,
    encode_conditions,
    fit,
)
from tallywing.schema import SURVEY_KEY
from tallywing.storage import materialize


def _rmse(predicted: Column) -> Column:
    return sqrt(avg(F.pow(col("detections") - predicted, 2)))


def forecast_counts(
    observations: DataFrame, holdout_start: date = HOLDOUT_START
) -> Forecast:
    """Train a Poisson regression on pre-holdout surveys and predict detections per holdout survey.

    If a survey's rows have conflicting values for a condition, the highest encoded value is used.
    """
    conditions = [F.max(name).alias(name) for name in CONDITIONS]
    surveys = aggregate_by_survey(encode_conditions(observations), *conditions)
    survey_date = col("survey_date")
    model = fit(
        surveys.filter(survey_date < holdout_start), col("detections"), "poisson", 1.0
    )
    predictions = materialize(
        surveys.filter(survey_date >= holdout_start).select(
            *SURVEY_KEY, "detections", model.prediction().alias("predicted")
        )
    )
    baseline = lit(model.training_mean)
    errors = predictions.agg(_rmse(predictions.predicted), _rmse(baseline)).first()
    forecast = Forecast(predictions, "root mean squared error", *errors)
    forecast.log()
    return forecast
