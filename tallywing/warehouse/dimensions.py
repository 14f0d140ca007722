"""Dimension tables of the star schema.

Staging rows can have conflicting attributes for a species or plot. Each dimension deduplicates
by keeping the entire candidate row that sorts first. This is independent of input order, and
merging two dimension tables gives the same rows as building one from their combined input.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_add,
    date_format,
    desc,
    lit,
    month,
    quarter,
    year,
)

from tallywing.functions.calendar import date_key, season
from tallywing.functions.flags import is_set
from tallywing.functions.parsing import flag, whole_number
from tallywing.functions.text import trim_to_null
from tallywing.operators.dedup import keep_first
from tallywing.operators.ranking import number_rows
from tallywing.operators.tallies import filter_not_null
from tallywing.schema import CONSERVATION_FLAGS

CALENDAR_START = date(2015, 1, 1)
CALENDAR_END = date(2030, 12, 31)

SPECIES_COLUMNS = [
    "aou_code",
    "common_name",
    "scientific_name",
    "accepted_tsn",
    "taxon_code",
    *CONSERVATION_FLAGS,
]
PLOT_COLUMNS = [
    "plot_name",
    "site_name",
    "admin_unit_code",
    "sub_unit_code",
    "location_type",
]
OBSERVER_TYPES = {"observer_id": "int", "observer_name": "string"}

_NAME_COLUMNS = ["common_name", "scientific_name"]
_TAXON_ID_COLUMNS = ["accepted_tsn", "taxon_code"]


def _candidates(
    staging: DataFrame, columns: list[str], required: list[str]
) -> DataFrame:
    trimmed_df = staging.select(*[trim_to_null(name) for name in columns]).toDF(
        *columns
    )
    return filter_not_null(trimmed_df, *required).distinct()


def choose_species(candidates: DataFrame) -> DataFrame:
    """Deduplicate by species code, ordering by names, then flags (true first), then taxon IDs."""
    order_by = [
        *_NAME_COLUMNS,
        *map(desc, CONSERVATION_FLAGS),
        *map(asc_nulls_last, _TAXON_ID_COLUMNS),
    ]
    return keep_first(candidates, ["aou_code"], order_by)


def dim_species(staging: DataFrame) -> DataFrame:
    """Build the species dimension: one row per code staged with a common and scientific name."""
    taxon_ids = {name: whole_number(col(name), "bigint") for name in _TAXON_ID_COLUMNS}
    flags = {name: is_set(flag(col(name))) for name in CONSERVATION_FLAGS}
    candidates = _candidates(
        staging, SPECIES_COLUMNS, required=["aou_code", *_NAME_COLUMNS]
    )
    return choose_species(candidates.withColumns(taxon_ids | flags))


def choose_plots(candidates: DataFrame) -> DataFrame:
    """Deduplicate by plot name, ordering by location type, park, site and sub-unit (nulls last)."""
    order_by = ["location_type", "admin_unit_code", "site_name", "sub_unit_code"]
    return keep_first(
        candidates, ["plot_name"], [asc_nulls_last(name) for name in order_by]
    )


def dim_plot(staging: DataFrame) -> DataFrame:
    """Build the plot dimension: one row per plot staged with a park and a location type."""
    required = ["plot_name", "admin_unit_code", "location_type"]
    return choose_plots(_candidates(staging, PLOT_COLUMNS, required))


def get_distinct_observer_names(staging: DataFrame) -> DataFrame:
    """Return distinct `observer_name` values, treating each spelling as a separate observer."""
    return _candidates(staging, ["observer"], ["observer"]).toDF("observer_name")


def dim_observer(staging: DataFrame) -> DataFrame:
    """Build the observer dimension, with consecutive surrogate keys starting at 1."""
    return number_rows(
        get_distinct_observer_names(staging), "observer_name", "observer_id"
    )


def dim_admin_unit(parks: DataFrame) -> DataFrame:
    """Build the admin unit dimension: one row per listed park, including unsurveyed parks."""
    return parks.select("admin_unit_code", "admin_unit_name", "region_name")


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension: one row per day from `start` to `end`, inclusive."""
    days = spark.range(0, (end - start).days + 1, numPartitions=1)
    day = date_add(lit(start), days.id.cast("int"))
    return days.select(
        date_key(day).alias("date_key"),
        day.alias("date_value"),
        year(day).alias("calendar_year"),
        month(day).alias("calendar_month"),
        date_format(day, "MMMM").alias("month_name"),
        quarter(day).alias("calendar_quarter"),
        season(day).alias("season"),
        date_format(day, "EEEE").alias("day_of_week"),
    )
