"""Audit reports on data quality issues and the changes made during cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    size,
)

from tallywing.cleaning.observations import correct_readings, compute_reading_statistics
from tallywing.cleaning.rules import dates_and_times, normalized_sex, readings
from tallywing.functions.parsing import DATE_FORMATS, parse_date_with_format, strip_time
from tallywing.functions.text import first_match, concat_distinct, strip
from tallywing.operators.tallies import WEIGHT, count_by_keys, total, ensure_weight
from tallywing.schema import CLEAN_COLUMNS, SIGHTING_KEY


def sheet_counts(raw: DataFrame) -> DataFrame:
    """Count loaded rows per habitat and source sheet. `raw` may be pre-aggregated."""
    return (
        ensure_weight(raw)
        .groupBy("habitat_source", "source_sheet")
        .agg(total().alias("row_count"))
    )


def habitat_counts(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count rows per habitat before and after deduplication. `raw` may be pre-aggregated."""
    raw_counts = (
        ensure_weight(raw).groupBy("habitat_source").agg(total().alias("rows_before"))
    )
    cleaned_counts = cleaned.groupBy("habitat_source").agg(
        count("*").alias("rows_after")
    )
    return raw_counts.join(cleaned_counts, "habitat_source", "left").fillna(0)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Report date range, outlier fences, capped and missing readings and sex values per habitat."""
    return (
        correct_readings(
            raw.withColumns(dates_and_times() | readings()),
            *compute_reading_statistics(raw)
        )
        .groupBy("habitat_source")
        .agg(
            count("*").alias("row_count"),
            F.min("survey_date").alias("first_date"),
            F.max("survey_date").alias("last_date"),
            F.max("lower_fence").alias("lower_fence"),
            F.max("upper_fence").alias("upper_fence"),
            count_if("capped").alias("capped_rows"),
            count_if(isnull("temperature")).alias("missing_temperature"),
            count_if(isnull("humidity") | col("imputed")).alias("missing_humidity"),
            count_if("imputed").alias("imputed_humidity"),
            concat_distinct(normalized_sex(), "|").alias("sex_values"),
        )
    )


def date_format_audit(
    raw: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Count dates per habitat, sheet and matching format, including unparseable and missing ones.

    As in cleaning, the first matching format is used. A date counts towards `ambiguous_rows` if
    a later format parses it differently, e.g. 5/4/2020 with M/d/yyyy and d/M/yyyy. Each distinct
    date string is parsed once per sheet.
    """
    sheet_keys = ["habitat_source", "source_sheet"]
    date_text = col("text")
    parsed_dates = array(
        *[parse_date_with_format(strip_time(date_text), fmt) for fmt in date_formats]
    )
    matches = [
        (col("readings")[i].isNotNull(), fmt) for i, fmt in enumerate(date_formats)
    ]
    format_label = first_match([*matches, (date_text != "", "unreadable")], "missing")
    distinct_dates = array_distinct(array_compact("readings"))
    return (
        count_by_keys(raw, *sheet_keys, "survey_date")
        .withColumn("text", strip("survey_date"))
        .withColumn("readings", parsed_dates)
        .groupBy(*sheet_keys, format_label.alias("date_format"))
        .agg(
            total().alias("row_count"),
            total(size(distinct_dates) > 1).alias("ambiguous_rows"),
            F.min(get(distinct_dates, 0)).alias("first_date"),
            F.max(get(distinct_dates, 0)).alias("last_date"),
        )
    )


def dedup_audit(
    cleaned: DataFrame, compared: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return a single-row summary of row counts after exact and sighting-key deduplication.

    Exact duplicates match on the `compared` columns, which must include the sighting key. All of
    these columns are shuffled, so omit any that are functionally dependent on the others.
    """
    sightings = (
        count_by_keys(cleaned, *compared)
        .groupBy(*SIGHTING_KEY)
        .agg(total().alias(WEIGHT), count("*").alias("variants"))
    )
    return sightings.agg(
        total().alias("rows_before"),
        coalesce(F.sum("variants"), lit(0)).alias("rows_after_exact"),
        count("*").alias("rows_after_sighting"),
        (total() - count("*")).alias("rows_removed"),
    )
