"""Query entry points for the star schema's tables, views and analyses, built from `staging_rows`.

Except for `fact_observations`, each query derives only the tables it needs and persists nothing.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywing.sources.tables import read_table
from tallywing.warehouse import facts, integrity, questions, views
from tallywing.warehouse.star import OBSERVER_TABLE, PLOT_TABLE, SPECIES_TABLE, Star
from tallywing.warehouse.store import Warehouse


def _build_star_schema(spark: SparkSession, data_dir: str) -> Star:
    return Star.from_staging(read_table(spark, data_dir, "staging_rows"))


def fact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and return it joined with observer names."""
    warehouse = Warehouse.private(spark)
    warehouse.replace_facts(_build_star_schema(spark, data_dir))
    return warehouse.star().facts_with(OBSERVER_TABLE).select(facts.FACT_COLUMNS)


def dim_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the species dimension: one row per code, even when source names or flags conflict."""
    return _build_star_schema(spark, data_dir).table(SPECIES_TABLE)


def dim_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plot dimension: one row per survey point."""
    return _build_star_schema(spark, data_dir).table(PLOT_TABLE)


def dim_observer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observer dimension with its surrogate keys."""
    return _build_star_schema(spark, data_dir).table(OBSERVER_TABLE)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with the fact count for each day."""
    return questions.calendar_coverage(_build_star_schema(spark, data_dir))


def fact_admission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging rows accepted as facts, and the rejected rows by reason."""
    return facts.count_validation_outcomes(read_table(spark, data_dir, "staging_rows"))


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts with no matching species, plot or calendar row."""
    return integrity.count_orphaned_facts(_build_star_schema(spark, data_dir))


def vw_diversity_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abundance, richness, at-risk counts and mean weather per park, habitat and year."""
    return views.view(_build_star_schema(spark, data_dir), views.DIVERSITY_BY_UNIT)


def vw_temporal_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations and species per year, month, park and habitat."""
    return views.view(_build_star_schema(spark, data_dir), views.TEMPORAL_HEATMAP)


def vw_top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations and survey days per species, park and habitat."""
    return views.view(_build_star_schema(spark, data_dir), views.TOP_SPECIES)


def vw_environmental_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations and species per park, habitat and combination of conditions."""
    return views.view(_build_star_schema(spark, data_dir), views.ENVIRONMENTAL_IMPACT)


def top_diverse_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten park, habitat and year combinations by species count."""
    return views.top_diverse_units(vw_diversity_by_unit(spark, data_dir))


def seasonal_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's sightings with the latest prior year that has data for that month."""
    return questions.seasonal_yoy(_build_star_schema(spark, data_dir))


def plot_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative detection counts for each plot."""
    return questions.plot_running_total(_build_star_schema(spark, data_dir))


def richness_by_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count species by plot location type and by source workbook habitat."""
    return questions.richness_by_habitat(_build_star_schema(spark, data_dir))


def sex_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the male-to-female ratio for each species."""
    return questions.sex_ratio(_build_star_schema(spark, data_dir))


def distance_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per distance band and season."""
    return questions.distance_by_season(_build_star_schema(spark, data_dir))


def top_method_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent detection method for each location type."""
    return questions.top_method_by_location(_build_star_schema(spark, data_dir))


def flyover_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flyovers as a percentage of all facts."""
    return questions.flyover_pct(_build_star_schema(spark, data_dir))


def busy_observers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observers with an above-average observation count."""
    return questions.busy_observers(_build_star_schema(spark, data_dir))


def richness_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare species richness for each visit number with the previous visit."""
    return questions.richness_by_visit(_build_star_schema(spark, data_dir))


def watchlist_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank watchlist species by sightings."""
    return questions.watchlist_ranking(_build_star_schema(spark, data_dir))


def year_month_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings and species per calendar year and month."""
    return questions.year_month_richness(_build_star_schema(spark, data_dir))
