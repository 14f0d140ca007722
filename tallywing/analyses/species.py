"""Species rankings and breakdowns by habitat, sex, distance and flyover status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    struct,
    try_divide,
    when,
)

from tallywing.analyses.measures import habitat_count_columns
from tallywing.functions.numeric import percent, rounded_percent
from tallywing.operators.ranking import top_k
from tallywing.operators.tallies import (
    WEIGHT,
    count_by_keys,
    total,
    ensure_weight,
    filter_not_null,
)
from tallywing.schema import UNIT_HABITAT
from tallywing.vocabulary import SEXES

_NAME_COLUMN = "common_name"


def _top_species_with_measures(
    observations: DataFrame, k: int, *measures: Column
) -> DataFrame:
    """Return the k most detected species with additional measures, in a single aggregation."""
    grouped = ensure_weight(filter_not_null(observations, _NAME_COLUMN)).groupBy(
        _NAME_COLUMN
    )
    return top_k(
        grouped.agg(total().alias("observations"), *measures),
        "observations",
        [_NAME_COLUMN],
        k,
    )


def top_species(observations: DataFrame, k: int = 20) -> DataFrame:
    """Return the k most detected species."""
    return _top_species_with_measures(observations, k)


def top_species_flagged(observations: DataFrame, k: int = 25) -> DataFrame:
    """Return the k most detected species, flagged `at_risk` if any detection is at risk."""
    return _top_species_with_measures(
        observations, k, bool_or("at_risk").alias("at_risk")
    )


def habitat_preference(observations: DataFrame, k: int = 12) -> DataFrame:
    """Return forest and grassland counts for the k most detected species, in wide format."""
    return _top_species_with_measures(observations, k, *habitat_count_columns()).drop(
        "observations"
    )


def sex_distribution(observations: DataFrame, k: int = 10) -> DataFrame:
    """Return male, female and undetermined counts for the top k species by their combined total."""
    sex = col("sex")
    counts_by_sex = [total(sex == label).alias(label.lower()) for label in SEXES]
    return _top_species_with_measures(
        observations.filter(sex.isin(*SEXES)), k, *counts_by_sex
    ).drop("observations")


def _top_species_by_label(
    observations: DataFrame, k: int, label: Column, alias: str
) -> DataFrame:
    """Count detections per non-null label for the top k species, ranked on all detections."""
    counts = count_by_keys(observations, _NAME_COLUMN, label.alias(alias))
    label_count = when(
        isnotnull(alias), struct(alias, col(WEIGHT).alias("observations"))
    )
    ranked = _top_species_with_measures(
        counts, k, collect_list(label_count).alias("parts")
    )
    return ranked.select("place", _NAME_COLUMN, inline("parts"))


def habitat_counts(observations: DataFrame, k: int = 15) -> DataFrame:
    """Count detections by habitat for the top k species, in long format for stacked charts."""
    return _top_species_by_label(
        observations, k, col("habitat_source"), "habitat_source"
    )


def sex_counts(observations: DataFrame, k: int = 12) -> DataFrame:
    """Count detections by sex for the top k species, in long format.

    Detections with a value outside `SEXES` count towards the ranking but produce no output row.
    """
    sex = col("sex")
    return _top_species_by_label(observations, k, when(sex.isin(*SEXES), sex), "sex")


def species_distance_profile(observations: DataFrame) -> DataFrame:
    """Summarize each species' detections by distance band and flyover status."""
    near, middle, far = (total(col("distance_rank") == rank) for rank in (1, 2, 3))
    flyovers = total(col("flyover_observed"))
    return (
        ensure_weight(filter_not_null(observations, _NAME_COLUMN))
        .groupBy(_NAME_COLUMN)
        .agg(
            total().alias("observations"),
            near.alias("near_count"),
            middle.alias("middle_count"),
            far.alias("far_count"),
            flyovers.alias("flyovers"),
            try_divide(near, near + middle + far).alias("near_share"),
            percent(flyovers, total()).alias("flyover_pct"),
        )
    )


def flyover_rate(observations: DataFrame) -> DataFrame:
    """Compute the percentage of flyover detections per park and habitat, in descending order."""
    flyovers = total(col("flyover_observed"))
    return (
        ensure_weight(filter_not_null(observations, *UNIT_HABITAT))
        .groupBy(*UNIT_HABITAT)
        .agg(
            total().alias("row_count"),
            flyovers.alias("flyovers"),
            rounded_percent(flyovers, total()).alias("flyover_rate"),
        )
        .orderBy(desc("flyover_rate"), *UNIT_HABITAT)
    )
