"""Shared aggregations over weighted observation counts.

Common and scientific names do not map one to one. Richness counts scientific names, while
observation and at-risk species counts use the common name, to match field reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tallywing.functions.numeric import mean_of_tenths, tenths
from tallywing.operators.tallies import (
    WEIGHT,
    count_distinct,
    total,
    ensure_weight,
    filter_not_null,
)
from tallywing.vocabulary import HABITATS

SPECIES_NAME_COLUMNS = ["common_name", "scientific_name"]

_WEATHER_MEANS = {"temperature": "avg_temp", "humidity": "avg_humidity"}


def count_named_observations() -> Column:
    """Count detections with a non-null common name."""
    return total(isnotnull("common_name")).alias("observations")


def unique_species() -> Column:
    """Count distinct scientific names (species richness)."""
    return count_distinct("scientific_name").alias("unique_species")


def at_risk_observations() -> Column:
    """Count detections of species on either conservation list."""
    return total(col("at_risk")).alias("at_risk_observations")


def at_risk_species() -> Column:
    """Count distinct species on either conservation list."""
    return count_distinct("common_name", col("at_risk")).alias("at_risk_species")


def pif_species() -> Column:
    """Count distinct species on the PIF watchlist."""
    return count_distinct("common_name", col("pif_watchlist_status")).alias(
        "pif_species"
    )


def habitat_count_columns() -> list[Column]:
    """Return aggregate expressions for the `forest` and `grassland` detection counts."""
    return [
        total(col("habitat_source") == habitat).alias(habitat.lower())
        for habitat in HABITATS
    ]


def abundance_and_richness(observations: DataFrame, *keys: str) -> DataFrame:
    """Compute `observations` and `unique_species`, grouped by `keys`."""
    grouped = ensure_weight(filter_not_null(observations, *keys)).groupBy(*keys)
    return grouped.agg(count_named_observations(), unique_species())


def aggregate_with_weather(
    observations: DataFrame, *keys: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate raw or pre-aggregated detections to counts and partial sums for `weather_means`."""
    agg_exprs = {WEIGHT: total()}
    for measure in _WEATHER_MEANS:
        value_tenths = tenths(col(measure))
        agg_exprs[f"{measure}_tenths"] = F.sum(value_tenths * col(WEIGHT))
        agg_exprs[f"{measure}_readings"] = total(value_tenths.isNotNull())
    if agg_exprs.keys() <= set(observations.columns):
        agg_exprs = {name: F.sum(name) for name in agg_exprs}
    aliased_exprs = [agg_exprs[name].alias(name) for name in agg_exprs]
    return ensure_weight(observations).groupBy(*keys).agg(*aliased_exprs, *also)


def weather_means() -> list[Column]:
    """Compute `avg_temp` and `avg_humidity` to one decimal from `aggregate_with_weather` output."""
    return [
        mean_of_tenths(F.sum(f"{measure}_tenths"), F.sum(f"{measure}_readings")).alias(
            output_col
        )
        for measure, output_col in _WEATHER_MEANS.items()
    ]
