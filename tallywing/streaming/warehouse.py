"""Incremental loading of the star schema.

Facts and observers are append-only. Species and plots are upserted with the same deduplication
rules as a full load, so the result does not depend on batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tallywing.operators.ranking import number_rows
from tallywing.schema import get_clean_types
from tallywing.sources.parks import default_parks
from tallywing.storage import Scratch, run_concurrently
from tallywing.streaming.sinks import MergedTable, StreamFolder
from tallywing.warehouse import dimensions
from tallywing.warehouse.facts import (
    STORED_FACT_TYPES,
    get_valid_facts,
    add_fact_keys_and_load_time,
)
from tallywing.warehouse.star import (
    CALENDAR_TABLE,
    DIMENSION_KEYS,
    FACT_TABLE,
    OBSERVER_TABLE,
    PLOT_TABLE,
    SPECIES_TABLE,
    ADMIN_UNIT_TABLE,
    Star,
)

LOADS = "loads"

_STORED_TYPES = {
    FACT_TABLE: STORED_FACT_TYPES,
    SPECIES_TABLE: get_clean_types(dimensions.SPECIES_COLUMNS),
    PLOT_TABLE: get_clean_types(dimensions.PLOT_COLUMNS),
    OBSERVER_TABLE: dimensions.OBSERVER_TYPES,
}

# Per merged dimension, the functions that build candidates from staging and deduplicate them.
_MERGED_DIMENSIONS = {
    SPECIES_TABLE: (dimensions.dim_species, dimensions.choose_species),
    PLOT_TABLE: (dimensions.dim_plot, dimensions.choose_plots),
}


def _next_id(existing_df: DataFrame, id_column: str) -> int:
    return (existing_df.agg(F.max(id_column)).first()[0] or 0) + 1


def _append_observers(
    folder: StreamFolder, staging: DataFrame, batch_id: int
) -> DataFrame:
    """Append the batch's new observers with the next available IDs and return all observers."""
    existing_observers = folder.read_before(
        OBSERVER_TABLE, dimensions.OBSERVER_TYPES, batch_id
    )
    new_names = dimensions.get_distinct_observer_names(staging).join(
        existing_observers, "observer_name", "left_anti"
    )
    first_id = _next_id(existing_observers, "observer_id")
    new_observers = number_rows(new_names, "observer_name", "observer_id", first_id)
    return existing_observers.unionByName(
        folder.append(OBSERVER_TABLE, new_observers, batch_id)
    )


def _append_facts(
    folder: StreamFolder, staging: DataFrame, observers: DataFrame, batch_id: int
) -> None:
    """Append the batch's facts, taking the next ID from the load log to avoid a fact table scan."""
    first_id = _next_id(
        folder.read_before(LOADS, {"last_id": "long"}, batch_id), "last_id"
    )
    facts = folder.append(
        FACT_TABLE,
        add_fact_keys_and_load_time(get_valid_facts(staging), observers, first_id),
        batch_id,
    )
    load_stats = facts.agg(
        count("*").alias("facts"), F.max("observation_id").alias("last_id")
    )
    folder.append(LOADS, load_stats, batch_id)


def _dimension_table(folder: StreamFolder, name: str) -> MergedTable:
    _, deduplicate = _MERGED_DIMENSIONS[name]
    return MergedTable(
        folder, name, _STORED_TYPES[name], deduplicate, sorted_by=DIMENSION_KEYS[name]
    )


def _merge_dimension(
    name: str, table: MergedTable, staging: DataFrame, batch_id: int
) -> None:
    """Upsert candidates that are new or outrank the existing row. Most batches have none."""
    build_candidates, deduplicate = _MERGED_DIMENSIONS[name]
    with Scratch(staging.sparkSession) as scratch:
        candidates = scratch.store(build_candidates(staging))
        existing_df = table.versions().join(
            candidates, DIMENSION_KEYS[name], "left_semi"
        )
        changes = deduplicate(existing_df.unionByName(candidates)).subtract(existing_df)
        if not changes.isEmpty():
            table.upsert(changes, batch_id)


def merge_into_star(
    staging: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Load a stream of staging rows into the star schema under `output_dir`."""
    folder = StreamFolder(staging.sparkSession, output_dir)
    tables = {name: _dimension_table(folder, name) for name in _MERGED_DIMENSIONS}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Micro-batches get no column pruning, so the three dimensions share one cached projection.
        dimension_input = batch_df.select(
            "observer", *dimensions.SPECIES_COLUMNS, *dimensions.PLOT_COLUMNS
        )

        def load_facts() -> None:
            _append_facts(
                folder,
                batch_df,
                _append_observers(folder, dimension_input, batch_id),
                batch_id,
            )

        merge_actions = [
            partial(_merge_dimension, *entry, dimension_input, batch_id)
            for entry in tables.items()
        ]
        try:
            dimension_input.persist().count()
            run_concurrently(batch_df.sparkSession, [load_facts, *merge_actions])
        finally:
            dimension_input.unpersist()

    return folder.start(staging, write_batch, interval)


def read_star(
    spark: SparkSession, output_dir: str, parks: DataFrame | None = None
) -> Star:
    """Read the current star schema. The park and date dimensions do not depend on the stream."""
    folder = StreamFolder(spark, output_dir)

    def read_table(name: str) -> DataFrame:
        if name == ADMIN_UNIT_TABLE:
            return dimensions.dim_admin_unit(
                default_parks(spark) if parks is None else parks
            )
        if name == CALENDAR_TABLE:
            return dimensions.dim_date(spark)
        if name in _MERGED_DIMENSIONS:
            return _dimension_table(folder, name).read()
        return folder.read(name, _STORED_TYPES[name])

    return Star(read_table)
