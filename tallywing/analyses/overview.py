"""Dataset-level summary metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, mode

from tallywing.analyses.measures import (
    SPECIES_NAME_COLUMNS,
    at_risk_species,
    pif_species,
    unique_species,
)
from tallywing.functions.text import concat_distinct, lookup
from tallywing.operators.combine import merge_summaries
from tallywing.operators.profiling import value_frequencies
from tallywing.operators.ranking import leader
from tallywing.operators.tallies import (
    WEIGHT,
    count_distinct,
    count_by_keys,
    total,
    ensure_weight,
)
from tallywing.schema import UNIT_HABITAT

SHARE_COLUMNS = (
    "habitat_source",
    "id_method",
    "interval_length",
    "distance_clean",
    "pif_watchlist_status",
)
WATCHLIST_LABELS = {True: "Watchlisted", False: "Not Watchlisted"}

_SPECIES_STATUS_COLUMNS = [*SPECIES_NAME_COLUMNS, "pif_watchlist_status", "at_risk"]


def date_range(df: DataFrame) -> list[Column]:
    """Return `first_date` and `last_date` expressions for raw or pre-aggregated detections."""
    range_cols = ("first_date", "last_date")
    start_col, end_col = (
        range_cols if set(range_cols) <= set(df.columns) else ["survey_date"] * 2
    )
    return [F.min(start_col).alias("first_date"), F.max(end_col).alias("last_date")]


def aggregate_with_dates(observations: DataFrame, *keys: str) -> DataFrame:
    """Count detections by `keys`, including each group's `first_date` and `last_date`."""
    grouped = ensure_weight(observations).groupBy(*keys)
    return grouped.agg(total().alias(WEIGHT), *date_range(observations))


def _species_metrics(observations: DataFrame) -> DataFrame:
    return count_by_keys(observations, *_SPECIES_STATUS_COLUMNS).agg(
        total().alias("total_observations"),
        count_distinct("common_name").alias("common_names"),
        count_distinct("scientific_name").alias("scientific_names"),
        pif_species(),
        at_risk_species(),
    )


def _field_effort(observations: DataFrame) -> DataFrame:
    return observations.agg(
        count_distinct("observer").alias("observers"),
        count_distinct("plot_name").alias("plots"),
    )


def key_metrics(observations: DataFrame) -> DataFrame:
    """Return one row with total detections and distinct species, observer and plot counts.

    Each subquery reads only the columns it needs and aggregates them map-side. A single
    aggregation would expand every row once per distinct count.
    """
    return merge_summaries(_species_metrics(observations), _field_effort(observations))


def dataset_overview(
    observations: DataFrame,
    species_counts: DataFrame | None = None,
    calendar_counts: DataFrame | None = None,
) -> DataFrame:
    """Return a one-row data quality summary: size, coverage, key metrics, and peak month and hour.

    Pass materialized `species_counts` and `calendar_counts`, if available, to avoid two scans.
    """
    keys = [*UNIT_HABITAT, "survey_year", "month_name", "start_hour"]
    calendar_counts = aggregate_with_dates(
        observations if calendar_counts is None else calendar_counts, *keys
    )
    total_exprs = {
        f"per_{key}": F.sum(WEIGHT).over(Window.partitionBy(key)) for key in keys[-2:]
    }
    # The row count is bounded by parks, years, months and hours, so one partition is enough.
    period_totals = calendar_counts.repartition(1).withColumns(total_exprs)
    coverage = period_totals.agg(
        *date_range(calendar_counts),
        concat_distinct("admin_unit_code", "|").alias("units"),
        concat_distinct("habitat_source", "|").alias("habitats"),
        concat_distinct("survey_year", "|").alias("survey_years"),
        leader(col("month_name"), col("per_month_name")).alias("peak_month"),
        leader(col("start_hour"), col("per_start_hour")).alias("peak_hour"),
    )
    metrics = _species_metrics(
        observations if species_counts is None else species_counts
    )
    return merge_summaries(metrics, _field_effort(observations), coverage).select(
        "total_observations",
        lit(len(observations.columns)).alias("column_count"),
        "first_date",
        "last_date",
        "units",
        "habitats",
        "survey_years",
        "common_names",
        "scientific_names",
        "observers",
        "plots",
        "pif_species",
        "at_risk_species",
        "peak_month",
        "peak_hour",
    )


def headline_figures(observations: DataFrame) -> DataFrame:
    """Compute the dashboard KPIs: total detections, date range, species counts and park count."""
    species_counts = aggregate_with_dates(
        observations, "admin_unit_code", *_SPECIES_STATUS_COLUMNS
    )
    return species_counts.agg(
        total().alias("total_observations"),
        *date_range(species_counts),
        unique_species(),
        at_risk_species(),
        pif_species(),
        count_distinct("admin_unit_code").alias("admin_units"),
    )


def category_shares(
    observations: DataFrame, columns: Sequence[str] = SHARE_COLUMNS
) -> DataFrame:
    """Compute the detection count and percentage for each value in each of `columns`."""
    status_col = "pif_watchlist_status"
    if status_col in columns:
        observations = observations.withColumn(
            status_col, lookup(col(status_col), WATCHLIST_LABELS)
        )
    return value_frequencies(observations, columns)


def distribution(observations: DataFrame, column: str) -> DataFrame:
    """Return the frequency distribution of a column, such as habitat, by descending count."""
    shares = category_shares(observations, [column]).withColumnRenamed(
        "category", column
    )
    return shares.drop("column_name").orderBy(desc("observations"), column)


def most_frequent(observations: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return one row with the most frequent value of `column`, aliased as `output_col`."""
    return count_by_keys(observations, column).agg(
        leader(col(column), col(WEIGHT)).alias(output_col)
    )


def peak_values(observations: DataFrame) -> DataFrame:
    """Return one row with the most frequent month, start hour, species and wind category."""
    return observations.agg(
        mode("month_name", deterministic=True).alias("peak_month"),
        mode("start_hour", deterministic=True).alias("peak_hour"),
        mode("common_name", deterministic=True).alias("top_species"),
        mode("wind_category", deterministic=True).alias("common_wind"),
    )
