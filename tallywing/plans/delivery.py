"""Delivery audit job: clean the delivered workbooks and report per-file results for their senders.

Writes `clean` and `report/files` to the output directory, alongside `report/sheets` from ingestion.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from tallywing.cleaning.observations import apply_rules, count_sightings
from tallywing.functions.parsing import DATE_FORMATS
from tallywing.functions.text import first_match
from tallywing.operators.dedup import keep_first
from tallywing.plans.ingest import REPORT, IngestResult, ingest_workbooks
from tallywing.schema import CLEAN_COLUMNS, SIGHTING_KEY
from tallywing.sources.workbooks import (
    EMPTY,
    LOADED,
    UNREADABLE,
    WORKBOOK_ORDER,
    Sources,
)
from tallywing.storage import subfolder, write_tables

_COUNT_COLUMNS = [
    "data_rows",
    "previously_obs_rows",
    "capped_rows",
    "imputed_rows",
    "kept_rows",
]


def _build_file_audit(
    sheets_df: DataFrame, cleaned_df: DataFrame, sightings_df: DataFrame
) -> DataFrame:
    status_rules = [
        (bool_or(col("status") == status), status) for status in (UNREADABLE, LOADED)
    ]
    files_df = sheets_df.groupBy("workbook_id", "file_name", "habitat_source").agg(
        first_match(status_rules, EMPTY).alias("status"),
        F.min("problem").alias("problem"),
    )
    cleaning_counts_df = cleaned_df.groupBy("workbook_id").agg(
        count("*").alias("data_rows"),
        count("previously_obs").alias("previously_obs_rows"),
        count_if("capped").alias("capped_rows"),
        count_if("imputed").alias("imputed_rows"),
    )
    deduped_counts_df = sightings_df.groupBy("workbook_id").agg(
        count("*").alias("kept_rows")
    )
    counts_df = cleaning_counts_df.join(deduped_counts_df, "workbook_id", "left")
    return files_df.join(counts_df, "workbook_id", "left").fillna(0, _COUNT_COLUMNS)


def audit_delivery(
    spark: SparkSession,
    sources: Sources,
    output_dir: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> IngestResult:
    """Clean and deduplicate rows across all workbooks in `sources`, and audit each file.

    In the result, `rows` is the stored clean table and `account` is the audit table. The audit
    lists each file's `status` (loaded, empty, or unreadable with the error in `problem`) and
    `data_rows`, plus how many rows have a non-null `previously_obs`, had their temperature capped
    or humidity imputed, and were retained as the first row per sighting key. A rerun overwrites
    both tables.
    """
    ingest_result = ingest_workbooks(spark, sources, output_dir)
    cleaned_df = apply_rules(ingest_result.rows, date_formats)
    sightings_df = count_sightings(ingest_result.rows, WORKBOOK_ORDER, date_formats)
    tables = {
        "clean": keep_first(cleaned_df, SIGHTING_KEY, WORKBOOK_ORDER).select(
            CLEAN_COLUMNS
        ),
        subfolder(REPORT, "files"): _build_file_audit(
            ingest_result.account, cleaned_df, sightings_df
        ),
    }
    return IngestResult(*write_tables(spark, tables.items(), output_dir).values())
