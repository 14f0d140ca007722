"""Entry points that run each model on the `observations` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallywing.models import observer_effects as effects
from tallywing.models.at_risk import forecast_risk
from tallywing.models.survey_counts import forecast_counts
from tallywing.sources.tables import read_table


def observer_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each observer's reporting bias relative to other observers at the same plots."""
    return effects.estimate_observer_effects(
        read_table(spark, data_dir, "observations")
    )


def at_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fraction of at-risk detections per plot and day in the holdout seasons."""
    return forecast_risk(read_table(spark, data_dir, "observations")).predictions


def survey_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual detection counts for each survey in the holdout seasons."""
    return forecast_counts(read_table(spark, data_dir, "observations")).predictions
