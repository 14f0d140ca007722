"""Regression on survey conditions, shared by the risk model and the count model.

Conditions are encoded using the survey protocol's vocabulary and fixed numeric ranges, which
requires no pass over the data and avoids leakage from later seasons. It also bounds the number
of feature combinations: one scan aggregates a dataset of any size to one weighted row per
combination, and training iterates over those rows only.
"""

import logging
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    isnull,
    lit,
    rint,
    when,
)

from tallywing import vocabulary as words
from tallywing.functions.numeric import finite
from tallywing.functions.text import ordinal_encode
from tallywing.storage import Scratch

log = logging.getLogger(__name__)

# Models are trained on seasons before this date and evaluated on the rest.
HOLDOUT_START = date(2023, 1, 1)


class NumericScale(NamedTuple):
    """The plausible range and quantization step of a numeric feature."""

    low: float
    high: float
    step: float


# Listed values are one-hot encoded; missing or unlisted values form the reference category.
CATEGORIES = {
    "habitat_source": words.HABITATS,
    "sky_clean": tuple(words.SKY_LABELS.values()),
    "wind_category": words.WIND_LEVELS,
    "disturbance_level": words.DISTURBANCE_LEVELS,
    "survey_month": tuple(range(1, 13)),
}
SCALES = {
    "temperature": NumericScale(-10, 45, 1),
    "humidity": NumericScale(0, 100, 5),
    "start_hour": NumericScale(3, 15, 1),
}
CONDITIONS = [*CATEGORIES, *SCALES]

# The ridge penalty is roughly equivalent to this many training rows: enough to stabilize the
# coefficients of rare categories, but negligible on a large dataset.
PRIOR_ROWS = 20.0


@dataclass(frozen=True)
class Forecast:
    """Holdout predictions, with the errors of the model and of a constant baseline."""

    predictions: DataFrame
    metric: str
    error: float | None
    baseline_error: float | None

    def log(self) -> None:
        """Log the model and baseline errors."""
        log.info(
            "held-out %s %s, baseline %s", self.metric, self.error, self.baseline_error
        )


@dataclass(frozen=True)
class ConditionModel:
    """A fitted model that falls back to the training mean if it has no coefficients."""

    family: str
    training_mean: float
    intercept: float = 0.0
    coefficients: dict[str, float] | None = None

    def prediction(self) -> Column:
        """Return the expected label as a column expression over `encode_conditions` output."""
        if self.coefficients is None:
            return lit(self.training_mean)
        features = _build_features()
        score = sum(
            features[name] * weight for name, weight in self.coefficients.items()
        )
        exp_score = exp(score + self.intercept)
        return exp_score / (1 + exp_score) if self.family == "binomial" else exp_score


def encode_conditions(df: DataFrame) -> DataFrame:
    """Ordinal-encode categorical conditions and quantize numeric ones to integer bin indices.

    Numeric values are clamped to their range so that data entry errors cannot distort the fit.
    """
    codes = {
        name: ordinal_encode(col(name), values) for name, values in CATEGORIES.items()
    }
    for name, (low, high, step) in SCALES.items():
        value = finite(col(name).cast("double"))
        clamped = when(value < low, low).when(value > high, high).otherwise(value)
        codes[name] = rint((clamped - low) / step).cast("int")
    return df.withColumns(codes)


def _build_features() -> dict[str, Column]:
    """Build one-hot categorical features and linear, squared and is-missing numeric features."""
    features = {
        f"{name}={value}": col(name).eqNullSafe(code)
        for name, values in CATEGORIES.items()
        for code, value in enumerate(values, 1)
    }
    for name, (low, high, step) in SCALES.items():
        scaled = coalesce(col(name) * (2 * step / (high - low)) - 1, lit(0.0))
        features |= {
            name: scaled,
            f"{name}^2": scaled * scaled,
            f"{name} missing": isnull(name),
        }
    return {name: feature.cast("double") for name, feature in features.items()}


def fit(
    encoded: DataFrame, label: Column, family: str, default: float
) -> ConditionModel:
    """Fit a "binomial" or "poisson" GLM. With no training rows, the model predicts `default`."""
    grouped = encoded.groupBy(*CONDITIONS)
    with Scratch(encoded.sparkSession) as scratch:
        train_df = scratch.store(
            grouped.agg(avg(label).alias("label"), count("*").alias("rows"))
        )
        row_count, label_sum, label_varies = train_df.agg(
            F.sum("rows"),
            F.sum(train_df.label * train_df.rows),
            F.min("label") < F.max("label"),
        ).first()
        if not label_varies:
            return ConditionModel(
                family, label_sum / row_count if row_count else default
            )
        features = _build_features()
        model = GeneralizedLinearRegression(
            family=family, weightCol="rows", regParam=PRIOR_ROWS / row_count, tol=1e-4
        ).fit(
            train_df.withColumn("features", array_to_vector(array(*features.values())))
        )
    coefficients = dict(zip(features, model.coefficients.toArray().tolist()))
    return ConditionModel(family, label_sum / row_count, model.intercept, coefficients)
