"""Dashboard refresh job: build the tables for every tab from one filter selection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallywing.analyses import (
    conservation,
    diversity,
    environment,
    geography,
    overview,
    species,
    temporal,
)
from tallywing.analyses.selection import (
    DEFAULT_SELECTION,
    Selection,
    filter_options,
    resolve_date,
)
from tallywing.operators.combine import union_by_name
from tallywing.plans.tallies import NamedTables, CountAggregates, materialize_aggregates
from tallywing.sources.parks import default_park_locations
from tallywing.storage import Scratch, write_tables

HEADLINE = "headline"


def refresh_dashboard(
    observations: DataFrame,
    output_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    locations: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the dashboard tables under `output_dir` and return the stored tables by name.

    A selection that matches no rows produces empty tables with the same schemas.
    """
    spark = observations.sparkSession
    locations = default_park_locations(spark) if locations is None else locations
    filtered_df = selection.apply(observations)
    with Scratch(spark) as scratch:

        def build_tables() -> NamedTables:
            yield "filter_options", filter_options(resolve_date(observations))
            yield from _build_tables_from_scans(filtered_df)
            yield from _build_tables_from_aggregates(
                materialize_aggregates(filtered_df, scratch), locations
            )

        return write_tables(spark, build_tables(), output_dir)


def build_sex_chart(
    observations: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return counts by sex for the selection's top 12 species, without a full refresh."""
    return species.sex_counts(selection.apply(observations), k=12)


def build_habitat_charts(
    observations: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Union the species-by-habitat and wind-by-habitat counts into one long-format table."""
    filtered_df = selection.apply(observations)
    charts = {
        "species": species.habitat_counts(filtered_df, k=15).drop("place"),
        "wind": environment.wind_counts(filtered_df),
    }
    columns = ["chart", "category", "habitat_source", "observations"]
    return union_by_name(
        df.select(lit(chart), "*").toDF(*columns) for chart, df in charts.items()
    )


def _build_tables_from_scans(filtered_df: DataFrame) -> NamedTables:
    """Yield tables that need a finer grain than the aggregates; each scans only its own columns."""
    yield "yearly_trend", temporal.yearly_trend(filtered_df)
    yield "top_plots", diversity.top_plots(filtered_df, k=20)
    yield "unit_temperature_richness", environment.unit_temperature_richness(
        filtered_df
    )
    yield "at_risk_by_observer", conservation.at_risk_by_observer(filtered_df)


def _build_tables_from_aggregates(
    aggregates: CountAggregates, locations: DataFrame
) -> NamedTables:
    yield HEADLINE, overview.headline_figures(aggregates.species)

    yield "year_month_pivot", temporal.year_month_pivot(
        aggregates.calendar, named_months=True
    )
    yield "season_by_habitat", temporal.season_by_habitat(aggregates.calendar)
    yield "hourly_counts", temporal.hourly_counts(aggregates.calendar)

    yield "unit_summary", diversity.unit_summary(aggregates.species)
    yield "richness_hierarchy", diversity.richness_hierarchy(aggregates.species)

    yield "top_species", species.top_species_flagged(aggregates.species, k=25)
    yield "habitat_preference", species.habitat_counts(aggregates.species, k=15)
    yield "sex_distribution", species.sex_counts(aggregates.species, k=12)
    yield "id_methods", overview.distribution(aggregates.methods, "id_method")
    yield "intervals", overview.distribution(aggregates.methods, "interval_length")
    yield "distances", overview.distribution(aggregates.methods, "distance")

    yield "sky_summary", environment.sky_summary(
        aggregates.conditions, rank_by="observations"
    )
    yield "wind_by_habitat", environment.wind_counts(aggregates.conditions)
    yield "disturbance_summary", environment.disturbance_summary(aggregates.conditions)
    yield "temperature_humidity_density", environment.temperature_humidity_density(
        aggregates.readings
    )
    yield "flyover_rate", species.flyover_rate(aggregates.methods)

    yield "risk_split", conservation.risk_split_long(aggregates.species)
    yield "at_risk_registry", conservation.at_risk_registry(aggregates.species)
    yield "conservation_status", conservation.conservation_status(aggregates.species)
    yield "top_at_risk_codes", conservation.top_at_risk_codes(aggregates.species, k=10)

    yield "park_geo_summary", geography.park_geo_summary(aggregates.species, locations)
    yield "conservation_hotspots", geography.conservation_hotspots(
        aggregates.species, locations
    )
    yield "species_range", geography.species_range(aggregates.species, locations)
    ranges_df = geography.species_range_by_habitat(aggregates.species, locations)
    yield "species_range_by_habitat", ranges_df
    yield "habitat_footprint", geography.habitat_footprint(
        aggregates.species, locations
    )
