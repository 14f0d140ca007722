"""Cleaning queries over the `forest_sheets` and `grassland_sheets` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallywing.cleaning import audit, observations, readings, rules
from tallywing.cleaning.layout import SHEET_ORDER, combine_habitats
from tallywing.functions.parsing import DATE_FORMATS
from tallywing.operators.dedup import drop_exact_duplicates
from tallywing.schema import CONSERVATION_FLAGS, RAW_COLUMNS
from tallywing.sources.tables import read_sheets


def align_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both habitats' sheets under a common schema of 32 string columns."""
    return combine_habitats(*read_sheets(spark, data_dir))


def sheet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded rows per habitat and source sheet."""
    return audit.sheet_counts(align_layouts(spark, data_dir))


def parse_dates_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date and times, and derive the month, season and start hour."""
    parsed = align_layouts(spark, data_dir).withColumns(rules.dates_and_times())
    return rules.derive_calendar(parsed).select(
        *SHEET_ORDER,
        "survey_date",
        "survey_month",
        "month_name",
        "season",
        "start_time",
        "end_time",
        "start_hour",
    )


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats matched in each sheet, including day-first and year-first formats."""
    formats = (*DATE_FORMATS, "d/M/yyyy", "yyyy/MM/dd")
    return audit.date_format_audit(align_layouts(spark, data_dir), formats)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_layouts(spark, data_dir).withColumns(rules.readings())


def cap_temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each row's temperature at its habitat's interquartile range (IQR) fences."""
    parsed = _readings(spark, data_dir)
    capped = readings.cap_outliers(
        parsed, "temperature", observations.temperature_fences(parsed)
    )
    return capped.select(
        *SHEET_ORDER, "temperature", "lower_fence", "upper_fence", "capped"
    )


def approx_temperature_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature quartiles and outlier fences per habitat in a single pass."""
    parsed = _readings(spark, data_dir)
    fences = readings.estimate_outlier_fences(
        parsed, "temperature", observations.FENCE_GROUP_KEYS
    )
    return fences.withColumnsRenamed({"q1": "q1_temp", "q3": "q3_temp"})


def impute_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing humidity with the median for the row's park and habitat."""
    parsed = _readings(spark, data_dir)
    imputed = readings.impute_median(
        parsed, "humidity", observations.humidity_medians(parsed)
    )
    return imputed.select(*SHEET_ORDER, "admin_unit_code", "humidity", "imputed")


def normalize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize sex, parse boolean and integer fields, and derive `at_risk`."""
    normalized = align_layouts(spark, data_dir).withColumns(rules.normalized_fields())
    return rules.derive_risk(normalized).select(
        *SHEET_ORDER,
        "sex",
        "flyover_observed",
        *CONSERVATION_FLAGS,
        "previously_obs",
        "initial_three_min_cnt",
        "at_risk",
        "survey_year",
        "visit",
        "accepted_tsn",
        "taxon_code",
    )


def label_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the sky, distance, wind, disturbance and interval labels."""
    labelled = align_layouts(spark, data_dir).withColumns(rules.condition_labels())
    return labelled.select(
        *SHEET_ORDER,
        "sky_clean",
        "distance_clean",
        "distance_rank",
        "wind_category",
        "disturbance_level",
        "interval_mid_min",
    )


def dedup_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sighting with its first occurrence and row count."""
    return observations.count_sightings(align_layouts(spark, data_dir))


def _clean_without_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.clean_observations(align_layouts(spark, data_dir), dedup=False)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the cleaned rows, keeping rows that only share a sighting key."""
    return drop_exact_duplicates(_clean_without_dedup(spark, data_dir), ["row_id"])


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after exact and sighting-key deduplication."""
    # Derived columns were just computed from the cleaned source columns, so comparing them is redundant.
    return audit.dedup_audit(
        _clean_without_dedup(spark, data_dir), compared=RAW_COLUMNS
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues and cleaning corrections per habitat."""
    return audit.cleaning_audit(align_layouts(spark, data_dir))
