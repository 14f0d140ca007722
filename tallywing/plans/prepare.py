"""Preparation job: build the clean table, its quality report and its CSV export from raw rows.

Writes `clean` (Parquet), `export` (CSV) and the `report` tables to the output directory.
Uncompressed, the export is many times the size of the table, so it is gzipped unless `compress`
is False.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywing.analyses.overview import dataset_overview
from tallywing.cleaning.audit import habitat_counts, sheet_counts
from tallywing.cleaning.layout import SHEET_ORDER, combine_habitats
from tallywing.cleaning.observations import clean_observations, aggregate_raw_rows
from tallywing.functions.parsing import DATE_FORMATS
from tallywing.operators.profiling import null_profile
from tallywing.operators.tallies import total
from tallywing.plans.ingest import REPORT, ingest_workbooks
from tallywing.schema import CLEAN_COLUMNS
from tallywing.sources.clean_csv import write_export
from tallywing.sources.workbooks import WORKBOOK_ORDER, Sources
from tallywing.storage import (
    Scratch,
    run_concurrently,
    write_and_count,
    subfolder,
    write_table,
    write_tables,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanTable:
    """The stored clean table, with row counts before and after deduplication."""

    rows: DataFrame
    rows_before: int
    rows_after: int


@dataclass(frozen=True)
class PreparationResult:
    """Outputs of the preparation job."""

    clean: CleanTable
    export_folder: str
    report: dict[str, DataFrame]


def write_clean_table(
    raw_df: DataFrame,
    output_dir: str,
    order: Sequence[str] = SHEET_ORDER,
    dedup: bool = True,
    date_formats: Sequence[str] = DATE_FORMATS,
    raw_agg_df: DataFrame | None = None,
) -> CleanTable:
    """Clean schema-aligned raw rows and write them to `<output_dir>/clean`.

    Given a materialized `raw_agg_df`, the raw rows are scanned only once.
    """
    clean_df = clean_observations(raw_df, order, dedup, date_formats, raw_agg_df)
    stored_df, rows_after = write_and_count(
        clean_df, partial(write_table, path=subfolder(output_dir, "clean"))
    )
    rows_before = (
        raw_df.count() if raw_agg_df is None else raw_agg_df.agg(total()).first()[0]
    )
    log.info("%d rows before deduplication, %d after", rows_before, rows_after)
    return CleanTable(stored_df, rows_before, rows_after)


def _build_quality_report(
    raw_df: DataFrame, observations: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    yield "quality", dataset_overview(observations)
    yield "remaining_nulls", null_profile(observations)
    yield "rows_per_sheet", sheet_counts(raw_df)
    yield "rows_per_habitat", habitat_counts(raw_df, observations)


def prepare(
    raw_df: DataFrame,
    output_dir: str,
    order: Sequence[str] = SHEET_ORDER,
    dedup: bool = True,
    date_formats: Sequence[str] = DATE_FORMATS,
    compress: bool = True,
) -> PreparationResult:
    """Clean schema-aligned raw rows once, then build the export and report from the stored table.

    The raw rows are scanned twice: once for the count aggregate that supplies all their
    statistics, and once for cleaning.
    """
    spark = raw_df.sparkSession
    with Scratch(spark) as scratch:
        raw_agg_df = scratch.store(aggregate_raw_rows(raw_df))
        clean_table = write_clean_table(
            raw_df, output_dir, order, dedup, date_formats, raw_agg_df
        )
        observations = clean_table.rows.select(CLEAN_COLUMNS)
        export_dir = subfolder(output_dir, "export")
        tables = _build_quality_report(raw_agg_df, observations)
        report_dir = subfolder(output_dir, REPORT)
        _, report = run_concurrently(
            spark,
            [
                partial(write_export, observations, export_dir, compress),
                partial(write_tables, spark, tables, report_dir),
            ],
        )
    return PreparationResult(clean_table, export_dir, report)


def prepare_sheets(
    forest_df: DataFrame,
    grassland_df: DataFrame,
    output_dir: str,
    dedup: bool = True,
    date_formats: Sequence[str] = DATE_FORMATS,
    compress: bool = True,
) -> PreparationResult:
    """Run the preparation job on rows already extracted from each habitat's workbooks."""
    raw_df = combine_habitats(forest_df, grassland_df)
    return prepare(raw_df, output_dir, SHEET_ORDER, dedup, date_formats, compress)


def prepare_workbooks(
    spark: SparkSession,
    sources: Sources,
    output_dir: str,
    dedup: bool = True,
    date_formats: Sequence[str] = DATE_FORMATS,
    compress: bool = True,
) -> PreparationResult:
    """Run the preparation job on workbooks, given a single path or paths with their habitats."""
    ingest_result = ingest_workbooks(spark, sources, output_dir)
    prepared = prepare(
        ingest_result.rows, output_dir, WORKBOOK_ORDER, dedup, date_formats, compress
    )
    prepared.report["sheets"] = ingest_result.account
    return prepared
