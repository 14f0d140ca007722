"""Streaming aggregation of detections into daily metrics per park and habitat.

The state has one entry per day, park and habitat, holding two counts and a species list, so its
size grows with the number of days rather than the number of detections.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, size
from pyspark.sql.streaming import StreamingQuery

from tallywing.operators.tallies import filter_not_null
from tallywing.schema import UNIT_HABITAT, get_clean_types
from tallywing.streaming.sinks import MergedTable, StreamFolder

DAILY_ACTIVITY = "daily_activity"

# Ten years of data for forty parks and two habitats need fewer than 300,000 state entries.
STATE_PARTITIONS = 8

_KEY = ["survey_date", *UNIT_HABITAT]
INPUT_COLUMNS = [*_KEY, "at_risk", "scientific_name"]
_METRIC_COLUMNS = ["observations", "at_risk_observations", "unique_species"]


def daily_activity(observations: DataFrame) -> DataFrame:
    """Compute daily detections, at-risk detections and exact species richness (batch or stream)."""
    return (
        filter_not_null(observations, *_KEY)
        .groupBy(*_KEY)
        .agg(
            count("*").alias("observations"),
            count_if("at_risk").alias("at_risk_observations"),
            size(collect_set("scientific_name")).cast("long").alias("unique_species"),
        )
    )


def _get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest metrics per key. Metrics never decrease, so the maximum is the latest."""
    return metrics.groupBy(*_KEY).agg(
        *[F.max(name).alias(name) for name in _METRIC_COLUMNS]
    )


def _table(folder: StreamFolder) -> MergedTable:
    column_types = get_clean_types(_KEY) | dict.fromkeys(_METRIC_COLUMNS, "long")
    return MergedTable(
        folder,
        DAILY_ACTIVITY,
        column_types,
        _get_latest_metrics,
        sorted_by="survey_date",
    )


def _with_isolated_session(stream: DataFrame, shuffle_partitions: int) -> DataFrame:
    """Rebind `stream` to a new session with the same config, overriding only shuffle partitions."""
    spark = stream.sparkSession
    isolated_session = stream.sparkSession.newSession()
    for key, value in spark.conf.getAll.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    isolated_session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    view_name = f"tallywing_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def track_daily_activity(
    observations: DataFrame,
    output_dir: str,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Upsert the daily metrics changed by each micro-batch into `<output_dir>/daily_activity`.

    `state_partitions` sets the number of state stores and cannot change after the first run.
    Detections are aggregated map-side, so it does not need to scale with input volume. The query
    runs in an isolated session and does not modify the caller's config.
    """
    observations = _with_isolated_session(observations, state_partitions)
    folder = StreamFolder(observations.sparkSession, output_dir)
    return folder.start(
        daily_activity(observations), _table(folder).upsert, interval, "update"
    )


def read_daily_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the daily metrics as of the last committed batch."""
    return _table(StreamFolder(spark, output_dir)).read()
