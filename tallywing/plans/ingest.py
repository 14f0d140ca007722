"""Ingestion jobs: read delivered files and record unusable input in an audit table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywing.analyses.selection import refresh_derived_columns
from tallywing.sources import delivered_csv, workbooks
from tallywing.sources.csv_records import BlockLimits
from tallywing.storage import Scratch, subfolder, write_table

REPORT = "report"

_bind_exact_headers = partial(
    delivered_csv.bind_records, header_names=delivered_csv.HEADER_NAMES
)


@dataclass(frozen=True)
class IngestResult:
    """The valid ingested `rows` and a stored audit table (`account`) of every file or sheet."""

    rows: DataFrame
    account: DataFrame


def ingest_workbooks(
    spark: SparkSession, sources: workbooks.Sources, output: str
) -> IngestResult:
    """Decode workbooks into raw rows with a common schema.

    `sources` is a single path, or paths with their habitats. Each file is unzipped once, into
    `<output>/decoded`. Empty sheets and unreadable files are listed in `<output>/report/sheets`
    and do not fail the job.
    """
    files_df = workbooks.read_workbook_files(spark, sources)
    decoded_df = write_table(
        workbooks.decode_workbooks(files_df), subfolder(output, "decoded")
    )
    inventory_df = write_table(
        workbooks.build_sheet_inventory(decoded_df), subfolder(output, REPORT, "sheets")
    )
    workbooks.log_inventory(inventory_df)
    return IngestResult(workbooks.extract_raw_rows(decoded_df), inventory_df)


def _ingest_exports(
    spark: SparkSession,
    source: str,
    output: str,
    limits: BlockLimits,
    is_header_valid: Column,
    bind_records: Callable[[DataFrame], DataFrame] = _bind_exact_headers,
) -> IngestResult:
    """Ingest the files that satisfy `is_header_valid` as string columns.

    Each record is parsed once, into `<output>/records`. Each file's header, validation result and
    skipped records are reported in `<output>/report/files`.
    """
    with Scratch(spark) as scratch:
        blocks_df = delivered_csv.read_export_blocks(spark, source, scratch, limits)
        bound_df = bind_records(blocks_df.withColumn("accepted", is_header_valid))
        records_df = write_table(bound_df, subfolder(output, "records"))
    checks_df = delivered_csv.check_files(records_df).withColumn(
        "accepted", is_header_valid
    )
    audit_df = write_table(checks_df, subfolder(output, REPORT, "files"))
    delivered_csv.log_checks(audit_df)
    return IngestResult(
        delivered_csv.select_valid_rows(records_df.filter("accepted")), audit_df
    )


def reload_exports(
    spark: SparkSession, source: str, output: str, limits: BlockLimits = BlockLimits()
) -> IngestResult:
    """Reload the CSV exports at `source` with their declared types, without recomputing columns.

    The first column is `file_id`. Columns missing from a file are null.
    """
    ingest_result = _ingest_exports(spark, source, output, limits, lit(True))
    return IngestResult(
        delivered_csv.restore_types(ingest_result.rows), ingest_result.account
    )


def stage_exports(
    spark: SparkSession, source: str, output: str, limits: BlockLimits = BlockLimits()
) -> IngestResult:
    """Read the CSV exports at `source` as 43 string columns, rejecting files missing any."""
    ingest_result = _ingest_exports(
        spark, source, output, limits, delivered_csv.has_all_columns()
    )
    return IngestResult(ingest_result.rows.drop("file_id"), ingest_result.account)


def load_dashboard_exports(
    spark: SparkSession, source: str, output: str, limits: BlockLimits = BlockLimits()
) -> IngestResult:
    """Load hand-edited CSV exports, recomputing year, month and risk, which may be stale.

    Files without a date column are rejected; the audit table lists the columns they contain.
    """
    has_date_column = delivered_csv.has_date_column()
    bind_records = delivered_csv.bind_drifting_records
    ingest_result = _ingest_exports(
        spark, source, output, limits, has_date_column, bind_records
    )
    refreshed_df = refresh_derived_columns(
        delivered_csv.restore_types(ingest_result.rows)
    )
    return IngestResult(
        refreshed_df.withColumn("observation_date", col("survey_date")),
        ingest_result.account,
    )
