"""Streaming ingestion of workbooks."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit, substr, when
from pyspark.sql.streaming import StreamingQuery

from tallywing.operators.ranking import number_rows
from tallywing.schema import RAW_COLUMNS
from tallywing.sources import workbooks
from tallywing.sources.folders import BINARY_FILE_SCHEMA, list_files, listing_options
from tallywing.storage import Scratch, qualify_path, subfolder, write_table
from tallywing.streaming.inbox import NO_FILE_AGE_LIMIT, FILES_PER_BATCH
from tallywing.streaming.sinks import StreamFolder

log = logging.getLogger(__name__)

RAW = "raw"
SHEETS = "sheets"
UNREAD = "unread"

_POSITION_TYPES = {"workbook_id": "long", "sheet_no": "int", "row_no": "int"}

# Each batch of standalone files gets its own ID range, so IDs follow arrival order.
_IDS_PER_BATCH = 1 << 32


def _make_batch_appender(folder: StreamFolder) -> Callable[[DataFrame, int], None]:
    def append_batch(files: DataFrame, batch_id: int) -> None:
        with Scratch(files.sparkSession) as scratch:
            decoded_df = scratch.store(workbooks.decode_workbooks(files))
            folder.append(RAW, workbooks.extract_raw_rows(decoded_df), batch_id)
            inventory = folder.append(
                SHEETS, workbooks.build_sheet_inventory(decoded_df), batch_id
            )
        workbooks.log_inventory(inventory)

    return append_batch


def ingest_workbook_stream(
    files: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Decode a stream of binary workbook records and append their rows to `<output_dir>/raw`.

    `<output_dir>/sheets` records every sheet and every unreadable file.
    """
    folder = StreamFolder(files.sparkSession, output_dir)
    return folder.start(files, _make_batch_appender(folder), interval)


def _resolve_habitat(
    spark: SparkSession, inbox: str, habitats: Sequence[tuple[str, str]]
) -> Column:
    path = col("path")
    relative_path = substr(path, lit(len(qualify_path(spark, inbox)) + 1))
    explicit_habitats = [
        when(
            concat(path, lit("/")).startswith(f"{qualify_path(spark, source)}/"),
            habitat,
        )
        for source, habitat in reversed(workbooks.normalize_sources(habitats))
    ]
    return coalesce(
        *explicit_habitats, workbooks.infer_habitat_from_path(relative_path)
    )


def _report_unread(folder: StreamFolder, inbox: str) -> None:
    files = list_files(folder.spark, inbox, "xlsx")
    inbox_df = folder.spark.createDataFrame(
        files, "file_name string, below string, length long"
    )
    processed_df = folder.read(SHEETS, {"file_name": "string"})
    unread_df = inbox_df.drop("below").join(processed_df, "file_name", "left_anti")
    if unread_count := write_table(unread_df, subfolder(folder.folder, UNREAD)).count():
        log.warning("%d workbooks in %s have not been read", unread_count, inbox)


def watch_workbooks(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    habitats: Sequence[tuple[str, str]] = (),
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest standalone XLSX files as they arrive in `inbox`, like `ingest_workbook_stream`.

    `habitats` maps the inbox, or paths within it, to a habitat; later entries override earlier
    ones. For any other file, the path relative to the inbox must name exactly one habitat.

    The stream skips files whose names start with `_` or `.` (uploads in progress) and files that
    were empty when first discovered. `<output_dir>/unread` lists all unprocessed workbooks and
    is refreshed at startup and after each batch. Rename a skipped file to trigger its ingestion.
    """
    folder, inbox = StreamFolder(spark, output_dir), str(inbox)
    append_batch = _make_batch_appender(folder)
    habitat = _resolve_habitat(spark, inbox, habitats)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Safe to broadcast: a batch has at most `files_per_batch` paths.
        file_numbers = broadcast(number_rows(batch_df.select("path"), "path", "number"))
        files = batch_df.join(file_numbers, "path").select(
            (col("number").cast("long") + batch_id * _IDS_PER_BATCH).alias(
                "workbook_id"
            ),
            col("path").alias("file_name"),
            habitat.alias("habitat_source"),
            col("content").alias("file_bytes"),
        )
        append_batch(files, batch_id)
        _report_unread(folder, inbox)

    _report_unread(folder, inbox)
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(
            **listing_options("xlsx"),
            **NO_FILE_AGE_LIMIT,
            maxFilesPerTrigger=files_per_batch,
        )
        .load(inbox)
    )
    return folder.start(stream, write_batch, interval)


def read_raw_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows ingested so far, aligned to the raw schema."""
    column_types = _POSITION_TYPES | dict.fromkeys(RAW_COLUMNS, "string")
    return StreamFolder(spark, output_dir).read(RAW, column_types)
