"""Canonical schema for observations.

One row is one bird detected during a ten-minute survey of a plot. Tables use the snake_case
names; workbooks and CSV files use the header names.
"""

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """A column's name in tables, its name in file headers and its data type after cleaning."""

    name: str
    header: str
    type: str = "string"


RECORDED_FIELDS = (
    Field("admin_unit_code", "Admin_Unit_Code"),
    Field("sub_unit_code", "Sub_Unit_Code"),
    Field("site_name", "Site_Name"),
    Field("plot_name", "Plot_Name"),
    Field("location_type", "Location_Type"),
    Field("survey_year", "Year", "int"),
    Field("survey_date", "Date", "date"),
    Field("start_time", "Start_Time"),
    Field("end_time", "End_Time"),
    Field("observer", "Observer"),
    Field("visit", "Visit", "int"),
    Field("interval_length", "Interval_Length"),
    Field("id_method", "ID_Method"),
    Field("distance", "Distance"),
    Field("flyover_observed", "Flyover_Observed", "boolean"),
    Field("sex", "Sex"),
    Field("common_name", "Common_Name"),
    Field("scientific_name", "Scientific_Name"),
    Field("accepted_tsn", "AcceptedTSN", "bigint"),
    Field("taxon_code", "TaxonCode", "bigint"),
    Field("aou_code", "AOU_Code"),
    Field("pif_watchlist_status", "PIF_Watchlist_Status", "boolean"),
    Field("regional_stewardship_status", "Regional_Stewardship_Status", "boolean"),
    Field("temperature", "Temperature", "double"),
    Field("humidity", "Humidity", "double"),
    Field("sky", "Sky"),
    Field("wind", "Wind"),
    Field("disturbance", "Disturbance"),
    Field("previously_obs", "Previously_Obs", "boolean"),
    Field("initial_three_min_cnt", "Initial_Three_Min_Cnt", "boolean"),
)

PROVENANCE_FIELDS = (
    Field("habitat_source", "Habitat_Source"),
    Field("source_sheet", "Source_Sheet"),
)

DERIVED_FIELDS = (
    Field("survey_month", "Month", "int"),
    Field("month_name", "Month_Name"),
    Field("season", "Season"),
    Field("start_hour", "Start_Hour", "int"),
    Field("sky_clean", "Sky_Clean"),
    Field("distance_clean", "Distance_Clean"),
    Field("distance_rank", "Distance_Rank", "int"),
    Field("wind_category", "Wind_Category"),
    Field("disturbance_level", "Disturbance_Level"),
    Field("interval_mid_min", "Interval_Mid_Min", "double"),
    Field("at_risk", "At_Risk", "boolean"),
)

CLEAN_FIELDS = RECORDED_FIELDS + PROVENANCE_FIELDS + DERIVED_FIELDS

RAW_COLUMNS = [field.name for field in RECORDED_FIELDS + PROVENANCE_FIELDS]
CLEAN_COLUMNS = [field.name for field in CLEAN_FIELDS]
EXPORT_HEADER = [field.header for field in CLEAN_FIELDS]

# Flags for the two conservation lists; a species on either is "at risk".
CONSERVATION_FLAGS = ["pif_watchlist_status", "regional_stewardship_status"]

# Composite key for a survey: one observer's ten-minute count at one plot.
SURVEY_KEY = ["plot_name", "survey_date", "start_time", "observer"]

# Deduplication key: rows that match on all of these columns are treated as the same bird.
SIGHTING_KEY = [
    "admin_unit_code",
    "plot_name",
    "survey_date",
    "start_time",
    "observer",
    "common_name",
    "distance",
    "sex",
]

# The grain of most spatial analyses: a park ("unit") and a habitat.
UNIT_HABITAT = ["admin_unit_code", "habitat_source"]


def get_clean_types(col_names: Iterable[str]) -> dict[str, str]:
    """Return the declared types of the given clean columns, preserving their order."""
    types_by_name = {field.name: field.type for field in CLEAN_FIELDS}
    return {col_name: types_by_name[col_name] for col_name in col_names}
