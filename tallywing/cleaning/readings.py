"""Cleaning rules for instrument readings, based on per-group statistics.

Each rule has two functions: one computes a small statistics table from parsed readings, and the
other applies that table to the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, percentile_approx, when

from tallywing.functions.flags import is_set
from tallywing.functions.numeric import round_tenth
from tallywing.operators.combine import Lookup
from tallywing.operators.quantiles import exact_quantiles
from tallywing.operators.tallies import filter_not_null

# Tukey's rule: an outlier lies more than 1.5 interquartile ranges beyond a quartile.
IQR_MULTIPLIER = 1.5


def _with_fences(quartiles: DataFrame, iqr_multiplier: float) -> DataFrame:
    q1, q3 = col("q1"), col("q3")
    margin = iqr_multiplier * (q3 - q1)
    return quartiles.withColumns(
        {
            "lower_fence": round_tenth(q1 - margin),
            "upper_fence": round_tenth(q3 + margin),
        }
    )


def compute_outlier_fences(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute `lower_fence` and `upper_fence` for each group from its exact quartiles."""
    quartiles = exact_quantiles(
        filter_not_null(df, *group_cols),
        value_col,
        group_cols,
        {"q1": 0.25, "q3": 0.75},
    )
    return _with_fences(quartiles, iqr_multiplier).drop("q1", "q3")


def estimate_outlier_fences(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    iqr_multiplier: float = IQR_MULTIPLIER,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate fences from approximate quartiles `q1` and `q3` (rank error at most 1/accuracy)."""
    approx_quartiles = percentile_approx(value_col, [0.25, 0.75], accuracy)
    return (
        filter_not_null(df, *group_cols)
        .groupBy(*group_cols)
        .agg(
            count(value_col).alias("readings"),
            approx_quartiles[0].alias("q1"),
            approx_quartiles[1].alias("q3"),
        )
        .filter(col("readings") > 0)
        .transform(_with_fences, iqr_multiplier)
    )


def cap_outliers(df: DataFrame, value_col: str, fences: Lookup) -> DataFrame:
    """Clamp readings to their group's fences and round them; `capped` flags the clamped rows."""
    value = col(value_col)
    lower = col("lower_fence")
    upper = col("upper_fence")
    clamped = when(value < lower, lower).when(value > upper, upper).otherwise(value)
    return fences.attach(df).withColumns(
        {
            value_col: round_tenth(clamped),
            "capped": is_set((value < lower) | (value > upper)),
        }
    )


def compute_group_medians(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact `median` for each group that has readings and no null key columns."""
    return exact_quantiles(
        filter_not_null(df, *group_cols), value_col, group_cols, {"median": 0.5}
    )


def impute_median(df: DataFrame, value_col: str, medians: Lookup) -> DataFrame:
    """Fill nulls with the group median and round all readings; `imputed` flags the filled rows."""
    value, median = col(value_col), col("median")
    imputed_columns = {
        value_col: round_tenth(coalesce(value, median)),
        "imputed": value.isNull() & median.isNotNull(),
    }
    return medians.attach(df).withColumns(imputed_columns).drop("median")
