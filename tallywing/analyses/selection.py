"""Dashboard filters for the observations table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, month, row_number, when

from tallywing.functions.calendar import short_month_name
from tallywing.functions.flags import is_at_risk
from tallywing.functions.parsing import leading_date
from tallywing.functions.text import strip
from tallywing.schema import CONSERVATION_FLAGS
from tallywing.vocabulary import DATE_HEADERS

DATE_COLUMNS = ("observation_date", "survey_date", *DATE_HEADERS)


def resolve_date(df: DataFrame, candidates: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Set `survey_date` from the first candidate column present, then derive year and month."""
    source_column = next((name for name in candidates if name in df.columns), None)
    if source_column is None:
        raise ValueError(
            f"No date column among {list(candidates)}; the table has {df.columns}"
        )
    is_string = dict(df.dtypes)[source_column] == "string"
    survey_date = col("survey_date")
    return df.withColumn(
        "survey_date",
        (
            leading_date(strip(source_column))
            if is_string
            else col(source_column).cast("date")
        ),
    ).withColumns(
        {
            "survey_year": F.year(survey_date),
            "survey_month": month(survey_date),
            "month_name": short_month_name(survey_date),
        }
    )


def recompute_at_risk(df: DataFrame) -> DataFrame:
    """Recompute `at_risk`, defaulting missing conservation flag columns to false."""
    defaults = {
        name: lit(False) for name in CONSERVATION_FLAGS if name not in df.columns
    }
    return (df.withColumns(defaults) if defaults else df).withColumn(
        "at_risk", is_at_risk()
    )


def refresh_derived_columns(df: DataFrame) -> DataFrame:
    """Recompute derived columns that become stale when a date or flag is edited manually."""
    return recompute_at_risk(resolve_date(df))


@dataclass(frozen=True)
class Selection:
    """Dashboard filter settings.

    For units, habitats and years, `None` matches any non-null value and an empty list matches
    nothing. An empty species list matches all detections, including those with a null name.
    """

    units: Sequence[str] | None = None
    habitats: Sequence[str] | None = None
    years: Sequence[int] | None = None
    species: Sequence[str] = ()
    at_risk_only: bool = False

    def apply(self, observations: DataFrame) -> DataFrame:
        """Return the matching detections, with year, month and `at_risk` recomputed."""
        df = refresh_derived_columns(observations)
        for condition in self._conditions():
            df = df.filter(condition)
        return df

    def _conditions(self) -> list[Column]:
        """Build filter conditions, using stored columns where possible for predicate pushdown."""
        survey_date = col("survey_date")
        conditions = [
            _matches_filter(col("admin_unit_code"), self.units),
            _matches_filter(col("habitat_source"), self.habitats),
            (
                survey_date.isNotNull()
                if self.years is None
                else F.year(survey_date).isin(list(self.years))
            ),
        ]
        if self.years:
            start_date = date(min(self.years), 1, 1)
            end_date = date(max(self.years), 12, 31)
            conditions.append(survey_date.between(start_date, end_date))
        if self.species:
            conditions.append(col("common_name").isin(list(self.species)))
        if self.at_risk_only:
            conditions.append(
                col("pif_watchlist_status") | col("regional_stewardship_status")
            )
        return conditions


DEFAULT_SELECTION = Selection()


def _matches_filter(column: Column, allowed_values: Sequence | None) -> Column:
    return (
        column.isNotNull()
        if allowed_values is None
        else column.isin(list(allowed_values))
    )


def filter_options(observations: DataFrame) -> DataFrame:
    """List the distinct values for each of the four filters, numbered in ascending order."""
    options = observations.select(
        col("admin_unit_code").alias("unit"),
        col("habitat_source").alias("habitat"),
        F.year("survey_date").alias("year"),
        col("common_name").alias("species"),
    ).distinct()
    year = when(col("filter_name") == "year", col("option_value").try_cast("int"))
    option_window = Window.partitionBy("filter_name").orderBy(year, "option_value")
    return (
        options.withColumn("year", col("year").cast("string"))
        .unpivot([], None, "filter_name", "option_value")
        .filter(isnotnull("option_value"))
        .distinct()
        .withColumn("place", row_number().over(option_window))
    )
