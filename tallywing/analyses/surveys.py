"""Survey-level analyses. A survey is one observer's ten-minute count at a single plot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, concat_ws, count, count_distinct, when

from tallywing.functions.numeric import finite
from tallywing.functions.parsing import is_clock_time
from tallywing.functions.text import ordinal_encode
from tallywing.operators.asof import asof_join
from tallywing.operators.correlation import correlation_matrix
from tallywing.operators.tallies import filter_not_null
from tallywing.schema import SURVEY_KEY
from tallywing.vocabulary import DISTURBANCE_LEVELS, WIND_LEVELS

WEATHER_COLUMNS = [
    "read_at",
    "air_temperature",
    "relative_humidity",
    "wind_mph",
    "rain_mm",
]


def aggregate_by_survey(observations: DataFrame, *measures: Column) -> DataFrame:
    """Compute `detections` and any extra measures per survey, dropping rows with null keys."""
    surveys = filter_not_null(observations, *SURVEY_KEY).groupBy(*SURVEY_KEY)
    return surveys.agg(count("*").alias("detections"), *measures)


def environment_correlations(observations: DataFrame) -> DataFrame:
    """Correlate survey conditions, detection counts and richness, weighting surveys equally."""
    wind = ordinal_encode(col("wind_category"), WIND_LEVELS, start=0)
    disturbance = ordinal_encode(col("disturbance_level"), DISTURBANCE_LEVELS, start=0)
    surveys = aggregate_by_survey(
        observations,
        count_distinct("scientific_name").alias("richness"),
        avg(finite(col("temperature"))).alias("temperature"),
        avg(finite(col("humidity"))).alias("humidity"),
        avg(wind).alias("wind"),
        avg(disturbance).alias("disturbance"),
    ).drop(*SURVEY_KEY)
    return correlation_matrix(surveys, surveys.columns).withColumnRenamed(
        "pairs", "surveys"
    )


def weather_enrichment(observations: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each survey to the latest external reading for its plot and date as of its start time.

    Revised readings supersede originals. Both sides use local time, so no time zone is applied.
    """
    start_timestamp = when(
        is_clock_time(col("start_time")), concat_ws(" ", "survey_date", "start_time")
    )
    surveys = aggregate_by_survey(observations).withColumn(
        "moment", start_timestamp.try_cast("timestamp_ntz")
    )
    weather = readings.select(
        "plot_name",
        col("read_at").cast("date").alias("survey_date"),
        col("read_at").alias("moment"),
        "fetched_at",
        "reading_id",
        *WEATHER_COLUMNS,
    )
    enriched = asof_join(
        surveys,
        weather,
        ["plot_name", "survey_date"],
        "moment",
        newest=["fetched_at", "reading_id"],
    )
    return enriched.select(*SURVEY_KEY, "detections", *WEATHER_COLUMNS)
