"""Detections of PIF watchlist and regional priority species by location, species and observer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import bool_or, col, count, desc, when

from tallywing.analyses.measures import (
    SPECIES_NAME_COLUMNS,
    at_risk_observations,
    at_risk_species,
)
from tallywing.functions.flags import is_set
from tallywing.operators.ranking import top_k, with_rank
from tallywing.operators.tallies import (
    count_distinct,
    total,
    ensure_weight,
    filter_not_null,
)
from tallywing.schema import CONSERVATION_FLAGS, UNIT_HABITAT


def _group_at_risk_by(observations: DataFrame, *keys: str) -> GroupedData:
    return ensure_weight(
        filter_not_null(observations.filter("at_risk"), *keys)
    ).groupBy(*keys)


def risk_split(
    observations: DataFrame, group_cols: Sequence[str] = UNIT_HABITAT
) -> DataFrame:
    """Count at-risk detections, other detections and at-risk species per group."""
    other_count = total(~col("at_risk")).alias("other_observations")
    grouped = ensure_weight(filter_not_null(observations, *group_cols)).groupBy(
        *group_cols
    )
    return grouped.agg(at_risk_observations(), other_count, at_risk_species())


def at_risk_by_unit(observations: DataFrame) -> DataFrame:
    """Rank parks by at-risk detection count, descending."""
    keys = ["admin_unit_code"]
    return with_rank(risk_split(observations, keys), "at_risk_observations", keys)


def risk_split_long(observations: DataFrame) -> DataFrame:
    """Unpivot `risk_split` to two rows per park and habitat, for stacked charts."""
    status_cols = [
        col("at_risk_observations").alias("At_Risk_Obs"),
        col("other_observations").alias("Safe_Obs"),
    ]
    return (
        risk_split(observations)
        .unpivot(
            [*UNIT_HABITAT, "at_risk_species"], status_cols, "status", "observations"
        )
        .select(*UNIT_HABITAT, "status", "observations", "at_risk_species")
    )


def at_risk_registry(observations: DataFrame) -> DataFrame:
    """Return detection count, park count and conservation flags per at-risk species and habitat."""
    keys = [*SPECIES_NAME_COLUMNS, "habitat_source"]
    return (
        _group_at_risk_by(observations, *keys)
        .agg(
            total().alias("observations"),
            count_distinct("admin_unit_code").alias("admin_units"),
            bool_or(is_set("pif_watchlist_status")).alias("pif_watchlist"),
            bool_or(is_set("regional_stewardship_status")).alias("regional_priority"),
        )
        .orderBy(desc("observations"), *keys)
    )


def conservation_status(observations: DataFrame) -> DataFrame:
    """Count species per status. A common name counts once per distinct flag combination."""
    is_pif, is_regional = map(col, CONSERVATION_FLAGS)
    status = (
        when(is_pif & is_regional, "Both Watchlists")
        .when(is_pif, "PIF Watchlist")
        .when(is_regional, "Regional Priority")
        .otherwise("Not At-Risk")
    )
    return (
        observations.select("common_name", *CONSERVATION_FLAGS)
        .distinct()
        .groupBy(status.alias("status"))
        .agg(count("*").alias("species_count"))
    )


def top_at_risk_codes(observations: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k species codes by at-risk detection count."""
    counts = _group_at_risk_by(observations, "aou_code").agg(
        total().alias("observations")
    )
    return top_k(counts, "observations", ["aou_code"], k)


def at_risk_by_observer(observations: DataFrame) -> DataFrame:
    """Count at-risk species for each observer with an at-risk detection, sorted descending."""
    counts = _group_at_risk_by(observations, "observer").agg(at_risk_species())
    return counts.orderBy(desc("at_risk_species"), "observer")
