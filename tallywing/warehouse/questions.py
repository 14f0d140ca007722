"""Standard analytical queries over the star schema.

Each query pre-aggregates the facts before joining dimensions, so a high-volume plot or a common
species cannot skew a join. Window functions run over those aggregates, never over raw facts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    isnotnull,
    lag,
    rank,
    try_divide,
)

from tallywing.functions.numeric import percent
from tallywing.operators.combine import with_summary
from tallywing.operators.tallies import WEIGHT, count_by_keys, total
from tallywing.vocabulary import FEMALE, MALE
from tallywing.warehouse.star import (
    CALENDAR_TABLE,
    OBSERVER_TABLE,
    PLOT_TABLE,
    SPECIES_TABLE,
    Star,
)

# All fact columns these queries read, except the observer key.
ANALYSIS_COLUMNS = [
    "plot_name",
    "date_key",
    "aou_code",
    "habitat_source",
    "visit",
    "id_method",
    "season",
    "distance",
    "flyover_observed",
    "sex",
]

_YEAR_MONTH_COLUMNS = ["calendar_year", "calendar_month"]


def _count_distinct_species() -> Column:
    return count_distinct("scientific_name").alias("species_count")


def seasonal_yoy(star: Star) -> DataFrame:
    """Compare each month's sightings with the latest prior year that has data for that month."""
    prev_year_sightings = lag("total_sightings").over(
        Window.partitionBy("calendar_month").orderBy("calendar_year")
    )
    return (
        star.join(count_by_keys(star.facts, "date_key"), CALENDAR_TABLE)
        .groupBy(*_YEAR_MONTH_COLUMNS)
        .agg(total().alias("total_sightings"))
        .withColumn("prev_year", prev_year_sightings)
        .withColumn("yoy_change", col("total_sightings") - col("prev_year"))
    )


def plot_running_total(star: Star) -> DataFrame:
    """Return each plot's daily detection count and its running total across all years."""
    running_window = Window.partitionBy("plot_name").orderBy("date_key")
    return star.join(
        count_by_keys(star.facts, "plot_name", "date_key"), CALENDAR_TABLE, PLOT_TABLE
    ).select(
        "plot_name",
        "date_key",
        col(WEIGHT).alias("daily_count"),
        F.sum(WEIGHT).over(running_window).alias("running_total"),
    )


def richness_by_habitat(star: Star) -> DataFrame:
    """Count species by plot location type and by workbook habitat, distinguished by `basis`."""
    occurrences_df = star.facts.select(
        "plot_name", "habitat_source", "aou_code"
    ).distinct()
    plot_types_df = star.table(PLOT_TABLE).select("plot_name", "location_type")
    habitat_species_df = (
        occurrences_df.join(plot_types_df, "plot_name", "left")
        .unpivot("aou_code", ["location_type", "habitat_source"], "basis", "habitat")
        .filter(isnotnull("habitat"))
        .distinct()
    )
    return (
        star.join(habitat_species_df, SPECIES_TABLE)
        .groupBy("basis", "habitat")
        .agg(_count_distinct_species())
    )


def sex_ratio(star: Star) -> DataFrame:
    """Return counts by sex and the male-to-female ratio for each species with a recorded sex."""
    sex = col("sex")
    male_count = total(sex == MALE)
    female_count = total(sex == FEMALE)
    return (
        star.join(
            count_by_keys(star.facts.filter(sex.isin(MALE, FEMALE)), "aou_code", "sex"),
            SPECIES_TABLE,
        )
        .groupBy("scientific_name")
        .agg(
            male_count.alias("male_count"),
            female_count.alias("female_count"),
            try_divide(male_count, female_count).alias("ratio"),
        )
    )


def distance_by_season(star: Star) -> DataFrame:
    """Count detections per distance band and season, including unknowns, highest count first."""
    counts_df = star.facts.groupBy("distance", "season").agg(
        count("*").alias("observations")
    )
    return counts_df.orderBy(desc("observations"), "distance", "season")


def top_method_by_location(star: Star) -> DataFrame:
    """Return the most frequent detection method for each location type, including ties."""
    rank_window = Window.partitionBy("location_type").orderBy(desc("cnt"))
    return (
        star.join(count_by_keys(star.facts, "plot_name", "id_method"), PLOT_TABLE)
        .groupBy("location_type", "id_method")
        .agg(total().alias("cnt"))
        .withColumn("rnk", rank().over(rank_window))
        .filter(col("rnk") == 1)
    )


def flyover_pct(star: Star) -> DataFrame:
    """Return one row with flyovers as a percentage of all facts, including those with a null flag."""
    fact_count = count("*")
    flyover_count = count_if("flyover_observed")
    return star.facts.agg(
        fact_count.alias("total_facts"),
        flyover_count.alias("flyovers"),
        percent(flyover_count, fact_count).alias("flyover_pct"),
    )


def busy_observers(star: Star) -> DataFrame:
    """Return observers whose fact count exceeds the per-observer average, rounded down."""
    counts_df = star.facts.groupBy(star.keys[OBSERVER_TABLE]).agg(
        count("*").alias("total_obs")
    )
    average_df = counts_df.agg(floor(avg("total_obs")).alias("avg_obs"))
    above_avg_df = with_summary(counts_df, average_df).filter(
        col("total_obs") > col("avg_obs")
    )
    named_df = (
        above_avg_df
        if "observer_name" in above_avg_df.columns
        else star.join(above_avg_df, OBSERVER_TABLE)
    )
    return named_df.select("observer_name", "total_obs", "avg_obs")


def richness_by_visit(star: Star) -> DataFrame:
    """Return species counts for each visit number and the previous one; a null visit sorts first."""
    return (
        star.join(count_by_keys(star.facts, "visit", "aou_code"), SPECIES_TABLE)
        .groupBy("visit")
        .agg(_count_distinct_species())
        .withColumn("prev_visit", lag("species_count").over(Window.orderBy("visit")))
    )


def watchlist_ranking(star: Star) -> DataFrame:
    """Rank PIF watchlist species by sightings, using the species dimension's watchlist flag."""
    return (
        star.join(count_by_keys(star.facts, "aou_code"), SPECIES_TABLE)
        .filter("pif_watchlist_status")
        .groupBy("scientific_name")
        .agg(total().alias("sightings"))
        .withColumn("rnk", rank().over(Window.orderBy(desc("sightings"))))
    )


def year_month_richness(star: Star) -> DataFrame:
    """Count sightings and species per calendar month, in chronological order."""
    return (
        star.join(
            count_by_keys(star.facts, "date_key", "aou_code"),
            CALENDAR_TABLE,
            SPECIES_TABLE,
        )
        .groupBy(*_YEAR_MONTH_COLUMNS)
        .agg(total().alias("total_sightings"), _count_distinct_species())
        .orderBy(*_YEAR_MONTH_COLUMNS)
    )


def calendar_coverage(star: Star) -> DataFrame:
    """Return every calendar day with its `facts` count, to reveal gaps in a load."""
    daily_counts_df = star.facts.groupBy("date_key").agg(count("*").alias("facts"))
    return (
        star.table(CALENDAR_TABLE)
        .join(daily_counts_df, "date_key", "left")
        .fillna(0, ["facts"])
    )


ANALYSIS_QUERIES = (
    seasonal_yoy,
    plot_running_total,
    richness_by_habitat,
    sex_ratio,
    distance_by_season,
    top_method_by_location,
    flyover_pct,
    busy_observers,
    richness_by_visit,
    watchlist_ranking,
    year_month_richness,
)
