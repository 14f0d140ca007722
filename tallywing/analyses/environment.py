"""Survey weather and disturbance statistics, and detection counts by condition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, try_divide, when

from tallywing.analyses.measures import (
    SPECIES_NAME_COLUMNS,
    abundance_and_richness,
    habitat_count_columns,
    count_named_observations,
    unique_species,
)
from tallywing.functions.numeric import finite
from tallywing.operators.binning import density_grid, hexbin, histogram
from tallywing.operators.correlation import pearson_test
from tallywing.operators.profiling import describe_readings
from tallywing.operators.ranking import order_by_levels, with_rank
from tallywing.operators.tallies import (
    WEIGHT,
    count_by_keys,
    total,
    ensure_weight,
    filter_not_null,
)
from tallywing.vocabulary import WIND_LEVELS

_HABITAT_KEY = ["habitat_source"]


def temperature_histogram(observations: DataFrame, bins: int = 30) -> DataFrame:
    """Count temperatures in equal-width bins, using each habitat's own range."""
    return histogram(observations, "temperature", _HABITAT_KEY, bins)


def temperature_summary(observations: DataFrame) -> DataFrame:
    """Compute descriptive statistics of temperature per habitat."""
    stat_names = ("mean", "std", "min", "q1", "median", "q3", "max")
    summary = describe_readings(observations, "temperature", _HABITAT_KEY)
    return summary.withColumnsRenamed({name: f"{name}_temp" for name in stat_names})


def temperature_humidity_correlation(observations: DataFrame) -> DataFrame:
    """Run a Pearson correlation test on temperature and humidity."""
    return pearson_test(observations, "temperature", "humidity")


def temperature_humidity_hexbin(
    observations: DataFrame, gridsize: int = 30
) -> DataFrame:
    """Count temperature and humidity pairs on a hexagonal grid."""
    return hexbin(observations, "temperature", "humidity", gridsize)


def temperature_humidity_density(observations: DataFrame, bins: int = 25) -> DataFrame:
    """Bin temperature and humidity per habitat, on a shared grid so habitats are comparable."""
    return density_grid(observations, "temperature", "humidity", _HABITAT_KEY, bins)


def unit_temperature_richness(observations: DataFrame) -> DataFrame:
    """Compute mean temperature, richness and observation count per park."""
    temperature = finite(col("temperature"))
    weighted_mean = try_divide(
        F.sum(temperature * col(WEIGHT)), total(temperature.isNotNull())
    )
    return (
        ensure_weight(filter_not_null(observations, "admin_unit_code"))
        .groupBy("admin_unit_code")
        .agg(
            weighted_mean.alias("avg_temp"),
            unique_species(),
            count_named_observations(),
        )
    )


def sky_summary(observations: DataFrame, rank_by: str = "unique_species") -> DataFrame:
    """Count observations and species per sky condition, ranked by the `rank_by` metric."""
    return with_rank(
        abundance_and_richness(observations, "sky_clean"), rank_by, ["sky_clean"]
    )


def disturbance_summary(
    observations: DataFrame, levels: Sequence[str] | None = None
) -> DataFrame:
    """Count observations and species per disturbance level.

    Results are ranked by richness, or filtered to and ordered by `levels` if given.
    """
    summary = abundance_and_richness(observations, "disturbance_level")
    if levels is None:
        return with_rank(summary, "unique_species", ["disturbance_level"])
    return order_by_levels(summary, "disturbance_level", levels, "place")


def sky_disturbance_summary(observations: DataFrame) -> DataFrame:
    """Rank sky conditions by observation count and disturbance levels by richness in one scan."""
    factors = [
        col("sky_clean").alias("sky"),
        col("disturbance_level").alias("disturbance"),
    ]
    condition_counts = count_by_keys(
        observations, *factors, *SPECIES_NAME_COLUMNS
    ).unpivot([*SPECIES_NAME_COLUMNS, WEIGHT], None, "factor", "category")
    is_sky = col("factor") == "sky"
    metric = when(is_sky, col("observations")).otherwise(col("unique_species"))
    rank_window = Window.partitionBy("factor").orderBy(metric.desc(), "category")
    summary = abundance_and_richness(condition_counts, "factor", "category")
    return summary.withColumn("place", row_number().over(rank_window))


def wind_by_habitat(
    observations: DataFrame, levels: Sequence[str] = WIND_LEVELS
) -> DataFrame:
    """Count forest and grassland detections for the wind categories in `levels`, in that order."""
    counts = (
        ensure_weight(observations)
        .groupBy("wind_category")
        .agg(*habitat_count_columns())
    )
    ordered_counts = order_by_levels(counts, "wind_category", levels, "wind_order")
    return ordered_counts.select("wind_category", "wind_order", *counts.columns[1:])


def wind_counts(observations: DataFrame) -> DataFrame:
    """Count detections per wind category and habitat in long format, including unmapped labels."""
    keys = ["wind_category", *_HABITAT_KEY]
    return count_by_keys(filter_not_null(observations, *keys), *keys).withColumnRenamed(
        WEIGHT, "observations"
    )
