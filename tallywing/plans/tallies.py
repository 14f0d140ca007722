"""The five count aggregates from which most report and dashboard tables are derived.

Their size depends on the cardinality of parks, species and labels, not on the number of
observations. Each takes one scan of a few columns, making dozens of downstream tables cheap.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallywing.analyses.measures import SPECIES_NAME_COLUMNS, aggregate_with_weather
from tallywing.analyses.overview import date_range, aggregate_with_dates
from tallywing.operators.tallies import count_by_keys
from tallywing.schema import CONSERVATION_FLAGS, UNIT_HABITAT
from tallywing.storage import Scratch

NamedTables = Iterator[tuple[str, DataFrame]]

_HABITAT_COLUMN = "habitat_source"
_SPECIES_COLUMNS = [
    *SPECIES_NAME_COLUMNS,
    "aou_code",
    "sex",
    *CONSERVATION_FLAGS,
    "at_risk",
]
_CALENDAR_COLUMNS = [
    "survey_year",
    "survey_month",
    "month_name",
    "season",
    "start_hour",
]
_CONDITION_COLUMNS = ["sky_clean", "wind_category", "disturbance_level"]
_METHOD_COLUMNS = [
    "id_method",
    "interval_length",
    "distance",
    "distance_clean",
    "flyover_observed",
]


class CountAggregates(NamedTuple):
    """Materialized counts of the same observations, each grouped by one subject area's columns."""

    species: DataFrame
    calendar: DataFrame
    conditions: DataFrame
    methods: DataFrame
    readings: DataFrame


def materialize_aggregates(
    observations: DataFrame, scratch: Scratch
) -> CountAggregates:
    """Compute the count aggregates concurrently and write them to scratch storage."""
    stored_dfs = scratch.store_all(
        aggregate_with_weather(
            observations,
            *UNIT_HABITAT,
            *_SPECIES_COLUMNS,
            also=date_range(observations)
        ),
        aggregate_with_dates(observations, *UNIT_HABITAT, *_CALENDAR_COLUMNS),
        count_by_keys(
            observations, _HABITAT_COLUMN, *SPECIES_NAME_COLUMNS, *_CONDITION_COLUMNS
        ),
        count_by_keys(observations, *UNIT_HABITAT, *_METHOD_COLUMNS),
        count_by_keys(observations, _HABITAT_COLUMN, "temperature", "humidity"),
    )
    return CountAggregates(*stored_dfs)
