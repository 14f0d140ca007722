"""Incremental deduplication of sightings with late, duplicate and out-of-order input.

There are nearly as many sightings as rows, far too many for the state store, so the output table
holds the state. First occurrences and occurrence counts can be merged in any order, so each batch
writes only its own sightings without reading the table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywing.cleaning.layout import SHEET_ORDER, combine_habitats
from tallywing.cleaning.observations import sighting_keys
from tallywing.functions.parsing import DATE_FORMATS
from tallywing.operators.dedup import count_copies
from tallywing.schema import SIGHTING_KEY, get_clean_types
from tallywing.streaming.sinks import MergedTable, StreamFolder

SIGHTINGS = "sightings"

_TYPES = {"habitat_source": "string", "row_id": "long", **get_clean_types(SIGHTING_KEY)}
_TYPES["copies"] = "long"


def _table(folder: StreamFolder) -> MergedTable:
    merge_fn = partial(count_copies, keys=SIGHTING_KEY, order=SHEET_ORDER)
    return MergedTable(folder, SIGHTINGS, _TYPES, merge_fn, sorted_by="survey_date")


def upsert_sightings(
    forest: DataFrame,
    grassland: DataFrame,
    output_dir: str,
    interval: str | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> StreamingQuery:
    """Upsert the forest and grassland streams of sheet rows into `<output_dir>/sightings`."""
    folder = StreamFolder(forest.sparkSession, output_dir)
    sightings = sighting_keys(
        combine_habitats(forest, grassland), SHEET_ORDER, date_formats
    )
    return folder.start(sightings, _table(folder).upsert, interval)


def read_sightings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the deduplicated sightings, each with its first occurrence and `copies` count."""
    return _table(StreamFolder(spark, output_dir)).read()
