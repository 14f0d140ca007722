"""Warehouse jobs: fully refresh the star schema, validate it and run the analysis queries."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.operators.profiling import row_counts
from tallywing.plans.ingest import REPORT, stage_exports
from tallywing.plans.prepare import prepare_sheets
from tallywing.schema import CLEAN_COLUMNS
from tallywing.sources.clean_csv import read_export
from tallywing.storage import (
    Scratch,
    write_and_count,
    subfolder,
    write_table,
    write_tables,
)
from tallywing.warehouse.integrity import (
    STAGING_TABLE,
    count_orphaned_facts,
    count_table_rows,
)
from tallywing.warehouse.questions import ANALYSIS_COLUMNS, ANALYSIS_QUERIES
from tallywing.warehouse.star import (
    CALENDAR_TABLE,
    FACT_TABLE,
    PLOT_TABLE,
    SPECIES_TABLE,
    Star,
)
from tallywing.warehouse.store import Warehouse
from tallywing.warehouse.views import DIVERSITY_BY_UNIT, top_diverse_units

log = logging.getLogger(__name__)

DIVERSITY = "diversity"


@dataclass(frozen=True)
class Load:
    """Validation results for a load. The `report` tables are stored alongside the star schema."""

    row_counts: dict[str, int]
    orphans: dict[str, int]
    report: dict[str, DataFrame]


def rebuild_warehouse(
    staging_df: DataFrame,
    warehouse: Warehouse,
    parks_df: DataFrame | None = None,
    staging_count: int | None = None,
) -> Load:
    """Overwrite the star schema from `staging_df`, publish the views and validate the result.

    The published diversity view is materialized once as the report's `diversity` table, which
    supplies the most diverse units and the fact row count. Pass `staging_count` if the staging
    row count is already known.
    """
    if missing := [name for name in CLEAN_COLUMNS if name not in staging_df.columns]:
        raise ValueError(
            f"Nothing was replaced, because the staging table lacks {missing}."
        )
    warehouse.replace_star(Star.from_staging(staging_df, parks_df))
    stored_star = warehouse.star()
    report_dir = subfolder(warehouse.location, REPORT)
    diversity_df = write_table(
        warehouse.table(DIVERSITY_BY_UNIT), subfolder(report_dir, DIVERSITY)
    )
    known_counts = {
        FACT_TABLE: diversity_df.agg(F.sum("total_observations")).first()[0] or 0
    }
    if staging_count is not None:
        known_counts[STAGING_TABLE] = staging_count
    checks = {
        "row_counts": count_table_rows(staging_df, stored_star, known_counts),
        "orphans": count_orphaned_facts(stored_star),
        "richest_units": top_diverse_units(diversity_df),
    }
    report = write_tables(warehouse.spark, checks.items(), report_dir) | {
        DIVERSITY: diversity_df
    }
    load_result = Load(
        dict(report["row_counts"].collect()), report["orphans"].first().asDict(), report
    )
    log.info("loaded %s: %s", warehouse.database, load_result.row_counts)
    if any(load_result.orphans.values()):
        log.warning("facts without a dimension row: %s", load_result.orphans)
    return load_result


def load_exports(
    source: str, warehouse: Warehouse, parks_df: DataFrame | None = None
) -> Load:
    """Rebuild the star schema from CSV exports in a directory or a table of file contents.

    The report's `files` table lists the rejected files and the number of skipped records.
    """
    ingest_result = stage_exports(warehouse.spark, source, warehouse.location)
    with Scratch(warehouse.spark) as scratch:
        load_result = rebuild_warehouse(
            scratch.store(ingest_result.rows), warehouse, parks_df
        )
    load_result.report["files"] = ingest_result.account
    return load_result


def load_sheets(
    forest_df: DataFrame,
    grassland_df: DataFrame,
    output_dir: str,
    warehouse: Warehouse,
    parks_df: DataFrame | None = None,
) -> Load:
    """Run the full pipeline: clean the sheets, export to `output_dir` and load that export."""
    prepared = prepare_sheets(forest_df, grassland_df, output_dir)
    with Scratch(warehouse.spark) as scratch:
        export_df = read_export(warehouse.spark, prepared.export_folder, as_text=True)
        staging_df, staging_count = write_and_count(export_df, scratch.store)
        clean_count = prepared.clean.rows_after
        if staging_count != clean_count:
            raise RuntimeError(
                f"{clean_count} clean rows were exported, but {staging_count} staged."
            )
        load_result = rebuild_warehouse(staging_df, warehouse, parks_df, staging_count)
    load_result.row_counts["clean"] = clean_count
    return load_result


def run_analysis_queries(star: Star, output_dir: str) -> DataFrame:
    """Write the result of each analysis query under `output_dir` and return the row counts."""
    results = ((query.__name__, query(star)) for query in ANALYSIS_QUERIES)
    stored_tables = write_tables(star.facts.sparkSession, results, output_dir)
    return row_counts(stored_tables).withColumnRenamed("table_name", "analysis")


def run_analysis_from_staging(staging_df: DataFrame, output_dir: str) -> DataFrame:
    """Run the analysis queries without a warehouse, materializing the tables they need once."""
    star = Star.from_staging(staging_df)
    required_tables = {
        name: star.table(name) for name in (SPECIES_TABLE, PLOT_TABLE, CALENDAR_TABLE)
    }
    required_tables[FACT_TABLE] = star.facts.select("observer_name", *ANALYSIS_COLUMNS)
    with Scratch(staging_df.sparkSession) as scratch:
        stored_tables = dict(
            zip(required_tables, scratch.store_all(*required_tables.values()))
        )
        return run_analysis_queries(
            Star(stored_tables.__getitem__, observer_key="observer_name"), output_dir
        )
