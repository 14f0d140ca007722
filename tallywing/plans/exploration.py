"""Exploratory report job: build summary tables and key findings for the full dataset."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallywing.analyses import (
    conservation,
    diversity,
    environment,
    overview,
    species,
    temporal,
)
from tallywing.operators.combine import merge_summaries
from tallywing.operators.correlation import correlate, with_significance
from tallywing.operators.profiling import null_profile
from tallywing.operators.ranking import leader
from tallywing.plans.tallies import NamedTables, CountAggregates, materialize_aggregates
from tallywing.storage import (
    Scratch,
    run_concurrently,
    subfolder,
    write_table,
    write_tables,
)
from tallywing.vocabulary import DISTURBANCE_LEVELS, OTHER

KEY_FINDINGS = "key_findings"


def explore(observations: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the report under `output_dir` and return the stored tables by name."""
    spark = observations.sparkSession
    with Scratch(spark) as scratch:
        aggregates, correlation_df = run_concurrently(
            spark,
            [
                lambda: materialize_aggregates(observations, scratch),
                lambda: scratch.store(
                    correlate(observations, "temperature", "humidity")
                ),
            ],
        )
        report = write_tables(
            spark,
            _build_report_tables(observations, aggregates, correlation_df),
            output_dir,
        )
        findings_df = _build_key_findings(report, aggregates, correlation_df)
        return report | {
            KEY_FINDINGS: write_table(findings_df, subfolder(output_dir, KEY_FINDINGS))
        }


def _build_report_tables(
    observations: DataFrame, aggregates: CountAggregates, correlation_df: DataFrame
) -> NamedTables:
    yield "overview", overview.dataset_overview(
        observations, aggregates.species, aggregates.calendar
    )
    yield "null_profile", null_profile(observations)
    yield "habitat_counts", overview.distribution(aggregates.calendar, "habitat_source")

    yield "monthly_counts", temporal.monthly_counts(aggregates.calendar)
    yield "year_month_pivot", temporal.year_month_pivot(aggregates.calendar)
    yield "season_by_habitat", temporal.season_by_habitat(
        aggregates.calendar, wide=True
    )
    yield "hourly_counts", temporal.hourly_counts(aggregates.calendar)

    yield "unit_richness", diversity.unit_richness(aggregates.species)
    yield "shannon_diversity", diversity.shannon_diversity(aggregates.species)
    yield "top_plots", diversity.top_plots(observations, k=15, within=())

    yield "top_species", species.top_species(aggregates.species, k=20)
    yield "habitat_preference", species.habitat_preference(aggregates.species, k=12)
    yield "sex_distribution", species.sex_distribution(aggregates.species, k=10)
    yield "id_methods", overview.distribution(aggregates.methods, "id_method")
    yield "distances", overview.distribution(aggregates.methods, "distance_clean")

    yield "temperature_summary", environment.temperature_summary(aggregates.readings)
    yield "temperature_histogram", environment.temperature_histogram(
        aggregates.readings
    )
    yield "temperature_humidity_hexbin", environment.temperature_humidity_hexbin(
        aggregates.readings
    )
    yield "temperature_humidity_correlation", with_significance(correlation_df)
    yield "sky_summary", environment.sky_summary(aggregates.conditions)
    yield "wind_by_habitat", environment.wind_by_habitat(aggregates.conditions)
    disturbance_levels = [*DISTURBANCE_LEVELS, OTHER]
    yield "disturbance_summary", environment.disturbance_summary(
        aggregates.conditions, disturbance_levels
    )

    yield "watchlist_split", overview.distribution(
        aggregates.species, "pif_watchlist_status"
    )
    yield "at_risk_by_unit", conservation.at_risk_by_unit(aggregates.species)


def _build_key_findings(
    report: Mapping[str, DataFrame],
    aggregates: CountAggregates,
    correlation_df: DataFrame,
) -> DataFrame:
    """Build a single-row summary of the top-ranked results from the stored tables."""

    def select_top_ranked(table_name: str, **columns_by_alias: str) -> DataFrame:
        return (
            report[table_name]
            .filter(col("place") == 1)
            .select(*columns_by_alias.values())
            .toDF(*columns_by_alias)
        )

    richest_unit_df = select_top_ranked(
        "unit_richness",
        richest_unit="admin_unit_code",
        richest_habitat="habitat_source",
        richest_species="unique_species",
    )
    at_risk_units_df = report["at_risk_by_unit"].filter(col("at_risk_observations") > 0)
    most_at_risk = leader(col("admin_unit_code"), col("at_risk_species"))
    return merge_summaries(
        report["overview"],
        richest_unit_df,
        select_top_ranked("top_species", top_species="common_name"),
        select_top_ranked("sky_summary", best_sky="sky_clean"),
        at_risk_units_df.agg(most_at_risk.alias("most_at_risk_unit")),
        overview.most_frequent(aggregates.conditions, "wind_category", "common_wind"),
        correlation_df,
    ).select(
        "total_observations",
        col("common_names").alias("unique_species"),
        "at_risk_species",
        "pif_species",
        *richest_unit_df.columns,
        "peak_month",
        "peak_hour",
        "top_species",
        "common_wind",
        "most_at_risk_unit",
        "best_sky",
        F.round("pearson_r", 3).alias("pearson_r"),
    )
