"""Analysis queries over the `observations` table in a data directory.

Exploratory queries read the full table as stored. Dashboard queries apply the default selection:
detections with a non-null park, habitat and date, with the at-risk flag recomputed.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywing.analyses import (
    conservation,
    diversity,
    environment,
    estimates,
    geography,
    observers,
    occurrence,
    overview,
    selection,
    species,
    surveys,
    temporal,
)
from tallywing.operators import profiling
from tallywing.sources.tables import read_table
from tallywing.vocabulary import FOREST

AT_RISK_IN_FOREST = selection.Selection(
    habitats=[FOREST], years=range(2018, 2023), at_risk_only=True
)


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _read_selected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.DEFAULT_SELECTION.apply(_read_observations(spark, data_dir))


def _read_map_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_selected_observations(spark, data_dir), read_table(
        spark, data_dir, "park_locations"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observation columns that still have missing values."""
    return profiling.null_profile(_read_observations(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality report and key metrics as a single row."""
    return overview.dataset_overview(_read_observations(spark, data_dir))


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections and distinct species, observers and plots in the full dataset."""
    return overview.key_metrics(_read_observations(spark, data_dir))


def approx_key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of species, plots, observers and surveys, per park and overall."""
    return estimates.approx_key_metrics(_read_observations(spark, data_dir))


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's headline metrics without building its per-tab tables."""
    return overview.headline_figures(_read_selected_observations(spark, data_dir))


def peak_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent month, start hour, species and wind condition."""
    return overview.peak_values(_read_observations(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shares by habitat, method, interval, distance band and watchlist status."""
    return overview.category_shares(_read_observations(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available values for the dashboard's four filters."""
    return selection.filter_options(_read_observations(spark, data_dir))


def filter_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an example selection: at-risk forest birds from 2018 to 2022."""
    return AT_RISK_IN_FOREST.apply(_read_observations(spark, data_dir))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per month across all years, including the month name."""
    return temporal.monthly_counts(_read_observations(spark, data_dir))


def activity_by_month_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per month and per hour of the day, flagging the peaks."""
    return temporal.activity_by_month_and_hour(_read_observations(spark, data_dir))


def year_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot detection counts by year and month for the heatmap."""
    return temporal.year_month_pivot(_read_observations(spark, data_dir))


def season_by_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per season and habitat."""
    return temporal.season_by_habitat(_read_observations(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observation counts and species richness per year and habitat."""
    return temporal.yearly_trend(_read_selected_observations(spark, data_dir))


def population_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' yearly trend, adjusted for survey effort."""
    return temporal.population_trends(_read_observations(spark, data_dir))


def unit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize species richness and at-risk species counts per park and habitat."""
    return diversity.unit_summary(_read_selected_observations(spark, data_dir))


def unit_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank parks and habitats by species richness, including undated detections."""
    return diversity.unit_richness(_read_observations(spark, data_dir))


def shannon_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute species richness and Shannon diversity per park and habitat."""
    return diversity.shannon_diversity(_read_observations(spark, data_dir))


def richness_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return species richness for the treemap of parks within habitats."""
    return diversity.richness_hierarchy(_read_selected_observations(spark, data_dir))


def top_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 plots by species richness, keyed by park, habitat and plot."""
    return diversity.top_plots(_read_selected_observations(spark, data_dir))


def richest_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 plots by species richness, regardless of recorded park and habitat."""
    return diversity.top_plots(_read_observations(spark, data_dir), k=15, within=())


def repeat_visit_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the species that each repeat visit adds to a plot's list for the year."""
    return diversity.repeat_visit_gain(_read_observations(spark, data_dir))


def park_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a biodiversity scorecard for every park in the `parks` table."""
    return diversity.park_scorecard(
        _read_observations(spark, data_dir), read_table(spark, data_dir, "parks")
    )


def top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most detected species in the full dataset."""
    return species.top_species(_read_observations(spark, data_dir))


def top_species_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most detected species with an at-risk flag."""
    return species.top_species_flagged(_read_selected_observations(spark, data_dir))


def habitat_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forest and grassland counts for the 12 most detected species."""
    return species.habitat_preference(_read_observations(spark, data_dir))


def sex_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return male, female and undetermined counts for the 10 most detected species."""
    return species.sex_distribution(_read_observations(spark, data_dir))


def species_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each species' detections by distance band and flyover status."""
    return species.species_distance_profile(_read_observations(spark, data_dir))


def flyover_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flyover percentage per park and habitat."""
    return species.flyover_rate(_read_selected_observations(spark, data_dir))


def at_risk_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize at-risk species and detections per park."""
    return conservation.at_risk_by_unit(_read_observations(spark, data_dir))


def risk_split_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count at-risk and not-at-risk detections per park and habitat, in long format."""
    return conservation.risk_split_long(_read_selected_observations(spark, data_dir))


def at_risk_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the at-risk species in each habitat."""
    return conservation.at_risk_registry(_read_selected_observations(spark, data_dir))


def conservation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count species per conservation status."""
    return conservation.conservation_status(
        _read_selected_observations(spark, data_dir)
    )


def top_at_risk_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 species codes most often recorded as at risk."""
    return conservation.top_at_risk_codes(_read_selected_observations(spark, data_dir))


def at_risk_by_observer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the at-risk species recorded by each observer."""
    return conservation.at_risk_by_observer(
        _read_selected_observations(spark, data_dir)
    )


def watchlist_trends_by_park(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survey detection frequency and turnover of watchlist species per park and year."""
    return occurrence.watchlist_trends(_read_observations(spark, data_dir))


def habitat_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each species' affinity for forest or grassland, adjusted for survey effort."""
    return occurrence.habitat_affinity(_read_observations(spark, data_dir))


def observer_species_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the species that each observer reports more or less often than expected."""
    return observers.observer_species_bias(_read_observations(spark, data_dir))


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a temperature histogram per habitat with 30 equal-width bins."""
    return environment.temperature_histogram(_read_observations(spark, data_dir))


def temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for temperature per habitat."""
    return environment.temperature_summary(_read_observations(spark, data_dir))


def temperature_humidity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between temperature and humidity."""
    return environment.temperature_humidity_correlation(
        _read_observations(spark, data_dir)
    )


def temperature_humidity_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin temperature and humidity pairs on a hexagonal grid 30 cells wide."""
    return environment.temperature_humidity_hexbin(_read_observations(spark, data_dir))


def temperature_humidity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin temperature and humidity pairs per habitat on a 25 by 25 grid."""
    return environment.temperature_humidity_density(
        _read_selected_observations(spark, data_dir)
    )


def unit_temperature_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature and species richness per park."""
    return environment.unit_temperature_richness(
        _read_selected_observations(spark, data_dir)
    )


def sky_disturbance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observation counts and richness per sky condition and per disturbance level."""
    return environment.sky_disturbance_summary(
        _read_selected_observations(spark, data_dir)
    )


def wind_by_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forest and grassland detections per wind category, ordered from calm to strong."""
    return environment.wind_by_habitat(_read_observations(spark, data_dir))


def environment_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between survey conditions, detection counts and species richness."""
    return surveys.environment_correlations(_read_observations(spark, data_dir))


def weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each survey with the latest external weather reading as of its start time."""
    readings = read_table(spark, data_dir, "weather_readings")
    return surveys.weather_enrichment(_read_observations(spark, data_dir), readings)


def park_geo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return park map data: coordinates, richness, risk, weather and most detected species."""
    return geography.park_geo_summary(*_read_map_inputs(spark, data_dir))


def park_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return park map markers with richness normalized to the maximum, plus the map centre."""
    return geography.map_layer(park_geo_summary(spark, data_dir), "unique_species")


def conservation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parks with an at-risk detection count at or above the 60th percentile."""
    return geography.conservation_hotspots(*_read_map_inputs(spark, data_dir))


def species_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return range map data for each species, including parks where it was not recorded."""
    return geography.species_range(*_read_map_inputs(spark, data_dir))


def species_range_by_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return range map data for each species, separately for forest and grassland."""
    return geography.species_range_by_habitat(*_read_map_inputs(spark, data_dir))


def habitat_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forest and grassland within each park that has a known location."""
    return geography.habitat_footprint(*_read_map_inputs(spark, data_dir))
