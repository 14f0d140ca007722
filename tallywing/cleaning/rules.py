"""Row-level cleaning rules. None of them drops rows.

Text parsing rules return a mapping of column names to expressions for `withColumns`. They are
independent, so any subset runs as a single projection. The `derive_` functions take the parsed
output.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, month, substring

from tallywing import vocabulary as words
from tallywing.functions.calendar import season, short_month_name
from tallywing.functions.flags import is_at_risk
from tallywing.functions.parsing import (
    DATE_FORMATS,
    clock_time,
    finite_number,
    flag,
    leading_date,
    whole_number,
)
from tallywing.functions.text import keyword_label, lookup, apply_to_stripped, strip
from tallywing.schema import RECORDED_FIELDS


def dates_and_times(date_formats: Sequence[str] = DATE_FORMATS) -> dict[str, Column]:
    """Parse the survey date (first matching format) and the start and end times (as HH:mm:ss)."""
    time_columns = {
        col_name: apply_to_stripped(col_name, clock_time)
        for col_name in ("start_time", "end_time")
    }
    return {
        "survey_date": leading_date(strip("survey_date"), date_formats),
        **time_columns,
    }


def readings() -> dict[str, Column]:
    """Parse temperature and humidity as numbers, without rounding."""
    return {
        col_name: apply_to_stripped(col_name, finite_number)
        for col_name in ("temperature", "humidity")
    }


def normalized_sex() -> Column:
    """Trim `sex` and default nulls to undetermined, as observers omit it when they cannot tell."""
    return coalesce(strip("sex"), lit(words.UNDETERMINED))


def normalized_fields() -> dict[str, Column]:
    """Parse the boolean and integer fields and normalize `sex`."""
    columns = {"sex": normalized_sex()}
    for col_name, _, data_type in RECORDED_FIELDS:
        if data_type == "boolean":
            columns[col_name] = flag(col(col_name), words.SHEET_BOOLEAN_VALUES)
        elif data_type in ("int", "bigint"):
            columns[col_name] = apply_to_stripped(
                col_name, partial(whole_number, kind=data_type)
            )
    return columns


def condition_labels() -> dict[str, Column]:
    """Standardize the raw sky, distance, wind, disturbance and interval values."""
    distance = strip("distance")
    wind_category = keyword_label(
        "wind", words.WIND_KEYWORDS, words.UNKNOWN, words.STRONG_WIND_LEVEL
    )
    disturbance_level = keyword_label(
        "disturbance", words.DISTURBANCE_KEYWORDS, words.UNKNOWN, words.OTHER
    )
    return {
        "sky_clean": lookup(strip("sky"), words.SKY_LABELS, words.OTHER),
        "distance_clean": distance,
        "distance_rank": lookup(distance, words.DISTANCE_RANKS),
        "wind_category": wind_category,
        "disturbance_level": disturbance_level,
        "interval_mid_min": lookup(strip("interval_length"), words.INTERVAL_MIDPOINTS),
    }


def text_rules(date_formats: Sequence[str] = DATE_FORMATS) -> dict[str, Column]:
    """Return all text parsing expressions, keyed by output column name."""
    return (
        dates_and_times(date_formats)
        | readings()
        | normalized_fields()
        | condition_labels()
    )


def parse_text(
    raw_df: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Apply all text parsing rules."""
    return raw_df.withColumns(text_rules(date_formats))


def derive_calendar(parsed_df: DataFrame) -> DataFrame:
    """Add the month number, month name, season and start hour."""
    date = col("survey_date")
    return parsed_df.withColumns(
        {
            "survey_month": month(date),
            "month_name": short_month_name(date),
            "season": season(date),
            "start_hour": substring("start_time", 1, 2).cast("int"),
        }
    )


def derive_risk(normalized_df: DataFrame) -> DataFrame:
    """Add `at_risk`: whether the species is on either conservation list."""
    return normalized_df.withColumn("at_risk", is_at_risk())
