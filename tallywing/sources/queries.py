"""Input validation queries for the `workbooks` and `export_files` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallywing.sources import delivered_csv, workbooks
from tallywing.sources.csv_records import BlockLimits, read_packed_blocks
from tallywing.sources.tables import read_table, table_path


def sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every input sheet with its row count, including empty sheets and unreadable files."""
    files = workbooks.read_workbook_files(spark, table_path(data_dir, "workbooks"))
    return workbooks.build_sheet_inventory(workbooks.decode_workbooks(files)).drop(
        "file_name", "problem"
    )


def check_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV export against the 43 expected columns before it is loaded."""
    blocks = read_packed_blocks(
        read_table(spark, data_dir, "export_files"), BlockLimits()
    )
    checks = delivered_csv.check_files(delivered_csv.bind_records(blocks, {}))
    return checks.drop("file_name", "header", "broken_records")
