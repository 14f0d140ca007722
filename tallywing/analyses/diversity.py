"""Species richness and diversity metrics by park, habitat and plot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnotnull,
    lit,
    log,
    rank,
    when,
)

from tallywing.analyses.measures import (
    SPECIES_NAME_COLUMNS,
    at_risk_species,
    count_named_observations,
    aggregate_with_weather,
    unique_species,
    weather_means,
)
from tallywing.operators.ranking import top_k, with_rank
from tallywing.operators.tallies import WEIGHT, count_by_keys, total, filter_not_null
from tallywing.schema import SURVEY_KEY, UNIT_HABITAT

# Epsilon added to each proportion before the log; a single-species group scores about -1e-12.
SHANNON_OFFSET = 1e-12


def _richness(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    return filter_not_null(observations, *keys).groupBy(*keys).agg(unique_species())


def unit_richness(observations: DataFrame) -> DataFrame:
    """Count distinct species per park and habitat, ranked descending."""
    return with_rank(
        _richness(observations, UNIT_HABITAT), "unique_species", UNIT_HABITAT
    )


def unit_summary(observations: DataFrame) -> DataFrame:
    """Summarise species counts and mean weather per park and habitat, ranked by richness."""
    valid_observations = filter_not_null(observations, *UNIT_HABITAT)
    summary = (
        aggregate_with_weather(
            valid_observations, *UNIT_HABITAT, *SPECIES_NAME_COLUMNS, "at_risk"
        )
        .groupBy(*UNIT_HABITAT)
        .agg(
            count_named_observations(),
            unique_species(),
            at_risk_species(),
            *weather_means()
        )
    )
    return with_rank(summary, "unique_species", UNIT_HABITAT)


def richness_hierarchy(observations: DataFrame) -> DataFrame:
    """Build treemap nodes for parks nested within habitats.

    A habitat's area must equal the total area of its parks, so its `richness` is their sum and
    counts a species once per park.
    """
    grouping_sets = [["habitat_source", "admin_unit_code"], ["habitat_source"]]
    node_kind = when(grouping("admin_unit_code") == 1, "habitat").otherwise("unit")
    return (
        _richness(observations, UNIT_HABITAT)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(node_kind.alias("node_kind"), F.sum("unique_species").alias("richness"))
        .select("node_kind", *grouping_sets[0], "richness")
    )


def _with_shannon_term(
    counts: DataFrame, group_cols: Sequence[str], species_col: str
) -> DataFrame:
    """Add `surprise`, each row's Shannon index term, to counts at species grain or finer."""
    identified_count = when(isnotnull(species_col), col(WEIGHT))
    group_total = F.sum(identified_count).over(Window.partitionBy(*group_cols))
    share = (
        F.sum(identified_count).over(Window.partitionBy(*group_cols, species_col))
        / group_total
    )
    return counts.withColumn(
        "surprise", -identified_count / group_total * log(share + SHANNON_OFFSET)
    )


def shannon_diversity(
    observations: DataFrame,
    group_cols: Sequence[str] = UNIT_HABITAT,
    species_col: str = "scientific_name",
) -> DataFrame:
    """Compute richness and the Shannon index per group; both are 0 if all species are null."""
    shannon_index = coalesce(F.sum("surprise"), lit(0.0))
    return (
        _with_shannon_term(
            count_by_keys(
                filter_not_null(observations, *group_cols), *group_cols, species_col
            ),
            group_cols,
            species_col,
        )
        .groupBy(*group_cols)
        .agg(
            count(species_col).alias("unique_species"), shannon_index.alias("shannon_h")
        )
        .orderBy(desc("shannon_h"), *group_cols)
    )


def top_plots(
    observations: DataFrame, k: int = 20, within: Sequence[str] = UNIT_HABITAT
) -> DataFrame:
    """Return the top k plots by richness, grouping by plot name and the `within` columns."""
    keys = ["plot_name", *within]
    return top_k(_richness(observations, keys), "unique_species", keys, k)


def park_scorecard(observations: DataFrame, parks: DataFrame) -> DataFrame:
    """Compute survey effort, richness, risk and diversity for all `parks`, ranked per region."""
    unit_col = "admin_unit_code"
    species_counts = count_by_keys(
        observations, unit_col, *SPECIES_NAME_COLUMNS, "at_risk"
    )
    species_metrics = (
        _with_shannon_term(species_counts, [unit_col], "scientific_name")
        .groupBy(unit_col)
        .agg(
            total().alias("observations"),
            unique_species(),
            at_risk_species(),
            F.sum("surprise").alias("shannon_h"),
        )
    )
    survey_counts = observations.groupBy(unit_col).agg(
        count_distinct(*SURVEY_KEY).alias("surveys")
    )
    count_cols = ["observations", "surveys", "unique_species", "at_risk_species"]
    rank_window = Window.partitionBy("region_name").orderBy(desc("unique_species"))
    return (
        parks.join(species_metrics, unit_col, "left")
        .join(survey_counts, unit_col, "left")
        .fillna(0, count_cols)
        .select(unit_col, "admin_unit_name", "region_name", *count_cols, "shannon_h")
        .withColumn("region_rank", rank().over(rank_window))
    )


def repeat_visit_gain(observations: DataFrame) -> DataFrame:
    """Count detected, new and cumulative species per visit, within each plot and year."""
    plot_year_keys = ["plot_name", "survey_year"]
    first_visit = F.min("visit").over(
        Window.partitionBy(*plot_year_keys, "scientific_name")
    )
    is_new = isnotnull("scientific_name") & (col("visit") == first_visit)
    cumulative_window = Window.partitionBy(*plot_year_keys).orderBy("visit")
    # After deduplication, each plot and year has at most visits * species rows, regardless of
    # skew, so the remaining three steps can share one shuffle.
    return (
        filter_not_null(observations, *plot_year_keys, "visit")
        .select(*plot_year_keys, "visit", "scientific_name")
        .distinct()
        .repartition(*plot_year_keys)
        .withColumn("is_new", is_new)
        .groupBy(*plot_year_keys, "visit")
        .agg(
            count("scientific_name").alias("visit_species"),
            count_if("is_new").alias("new_species"),
        )
        .withColumn("cumulative_species", F.sum("new_species").over(cumulative_window))
    )
