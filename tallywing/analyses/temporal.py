"""Detection counts and trends by hour, month, season and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, row_number, try_divide

from tallywing.analyses.measures import abundance_and_richness, habitat_count_columns
from tallywing.operators.ranking import order_by_levels
from tallywing.operators.tallies import (
    WEIGHT,
    count_by_keys,
    total,
    ensure_weight,
    filter_not_null,
)
from tallywing.schema import SURVEY_KEY
from tallywing.vocabulary import MONTH_NAMES, SEASONS


def _sorted_counts(observations: DataFrame, *keys: str) -> DataFrame:
    counts = count_by_keys(filter_not_null(observations, *keys), *keys)
    return counts.withColumnRenamed(WEIGHT, "observations").orderBy(*keys)


def monthly_counts(observations: DataFrame) -> DataFrame:
    """Count detections per calendar month across all years."""
    return _sorted_counts(observations, "survey_month", "month_name")


def hourly_counts(observations: DataFrame) -> DataFrame:
    """Count detections per survey start hour."""
    return _sorted_counts(observations, "start_hour")


def activity_by_month_and_hour(observations: DataFrame) -> DataFrame:
    """Count detections per month and per hour in one table, flagging the peak of each."""
    periods = [col("survey_month").alias("month"), col("start_hour").alias("hour")]
    rank_window = Window.partitionBy("period_kind").orderBy(
        desc("observations"), "period_no"
    )
    return (
        count_by_keys(observations, *periods)
        .unpivot(WEIGHT, None, "period_kind", "period_no")
        .filter(isnotnull("period_no"))
        .groupBy("period_kind", "period_no")
        .agg(total().alias("observations"))
        .withColumn("is_peak", row_number().over(rank_window) == 1)
    )


def year_month_pivot(observations: DataFrame, named_months: bool = False) -> DataFrame:
    """Pivot detection counts per `survey_year` into month columns: m01 to m12, or Jan to Dec."""
    month_counts = [
        total(col("survey_month") == month).alias(
            name if named_months else f"m{month:02}"
        )
        for month, name in enumerate(MONTH_NAMES, 1)
    ]
    dated = filter_not_null(observations, "survey_year", "survey_month")
    return (
        ensure_weight(dated)
        .groupBy("survey_year")
        .agg(*month_counts)
        .orderBy("survey_year")
    )


def season_by_habitat(observations: DataFrame, wide: bool = False) -> DataFrame:
    """Count detections per season (spring to winter) and habitat; `wide` pivots on habitat."""
    weighted = ensure_weight(observations)
    if wide:
        counts = weighted.groupBy("season").agg(*habitat_count_columns())
    else:
        counts = weighted.groupBy("season", "habitat_source").agg(
            total().alias("observations")
        )
    ordered = order_by_levels(counts, "season", SEASONS, "season_order")
    return ordered.select("season", "season_order", *counts.columns[1:])


def yearly_trend(observations: DataFrame) -> DataFrame:
    """Compute observation counts and species richness per habitat and year of `survey_date`."""
    with_year = observations.withColumn("calendar_year", F.year("survey_date"))
    return abundance_and_richness(with_year, "calendar_year", "habitat_source")


def population_trends(observations: DataFrame) -> DataFrame:
    """Compute detections per survey and their yearly trend for each species and habitat.

    `trend` is the least-squares slope of the yearly rate, weighted by each year's survey count.
    Weight times rate equals the year's detection count, so years with no detections of a species
    are covered by the habitat totals and do not need zero-filled rows.
    """
    habitat = "habitat_source"
    year = col("year")
    effort = col(WEIGHT)
    valid_observations = filter_not_null(observations, *SURVEY_KEY)
    survey_year = F.year("survey_date").cast("long").alias("year")

    habitat_window = Window.partitionBy(habitat)
    mean_year = F.sum(effort * year).over(habitat_window) / F.sum(effort).over(
        habitat_window
    )
    habitat_stats = (
        count_by_keys(
            valid_observations.select(habitat, *SURVEY_KEY).distinct(),
            habitat,
            survey_year,
        )
        .withColumn("mean_year", mean_year)
        .groupBy(habitat, "mean_year")
        .agg(
            total().alias("surveys"),
            F.sum(effort * F.pow(year - col("mean_year"), 2)).alias("year_spread"),
        )
    )
    species_groups = (
        count_by_keys(
            filter_not_null(valid_observations, "aou_code"),
            habitat,
            "aou_code",
            survey_year,
        )
        .join(habitat_stats, habitat)
        .groupBy(habitat, "aou_code")
    )
    slope_numerator = F.sum(col(WEIGHT) * (year - col("mean_year")))
    return species_groups.agg(
        total().alias("detections"),
        count("*").alias("years_seen"),
        (total() / F.max("surveys")).alias("mean_rate"),
        try_divide(slope_numerator, F.max("year_spread")).alias("trend"),
    )
