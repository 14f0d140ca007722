"""Backfills that run the streaming jobs over the tables in a data directory.

Each replays its input in a few micro-batches into a new output directory and returns the result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallywing.sources.tables import table_path
from tallywing.storage import new_temp_path, run_concurrently
from tallywing.streaming import activity, sightings, warehouse, workbooks
from tallywing.streaming.inbox import replay
from tallywing.warehouse.views import TOP_SPECIES, view

BATCHES = 3


def stream_workbook_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks incrementally and return the row counts per workbook and sheet."""
    output_dir = new_temp_path(spark, "inbox")
    workbook_stream = replay(spark, table_path(data_dir, "workbooks"), BATCHES)
    workbooks.ingest_workbook_stream(workbook_stream, output_dir).awaitTermination()
    return (
        workbooks.read_raw_rows(spark, output_dir)
        .groupBy("workbook_id", "source_sheet", "habitat_source")
        .agg(count("*").alias("data_rows"))
    )


def stream_sighting_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sheet rows incrementally and return the deduplicated sightings."""
    output_dir = new_temp_path(spark, "sightings")
    paths = [
        table_path(data_dir, name) for name in ("forest_sheets", "grassland_sheets")
    ]
    forest, grassland = run_concurrently(
        spark, [partial(replay, spark, p, BATCHES) for p in paths]
    )
    sightings.upsert_sightings(forest, grassland, output_dir).awaitTermination()
    return sightings.read_sightings(spark, output_dir)


def stream_warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging rows into the star schema incrementally and return the top species view."""
    output_dir = new_temp_path(spark, "star")
    staging = replay(spark, table_path(data_dir, "staging_rows"), BATCHES)
    warehouse.merge_into_star(staging, output_dir).awaitTermination()
    return view(warehouse.read_star(spark, output_dir), TOP_SPECIES)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived detections incrementally and return the daily metrics."""
    output_dir = new_temp_path(spark, "activity")
    observations = replay(
        spark, table_path(data_dir, "observations"), BATCHES, activity.INPUT_COLUMNS
    )
    activity.track_daily_activity(observations, output_dir).awaitTermination()
    return activity.read_daily_activity(spark, output_dir)
