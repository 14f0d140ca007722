"""Read cleaned exports returned by third parties, handling schema drift and malformed records.

Spark's CSV reader maps all files in a directory to one header by position, which would silently
misalign the columns of any file that differs. Here each record block carries its file's header
and is mapped by column name, so mixed layouts are read in one scan. Each record is parsed once;
both the data rows and the per-file validation results are derived from these *bound* records.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    when,
)

from tallywing.functions.parsing import finite_number, flag, leading_date, whole_number
from tallywing.functions.text import apply_to_stripped
from tallywing.schema import (
    CLEAN_COLUMNS,
    CLEAN_FIELDS,
    CONSERVATION_FLAGS,
    EXPORT_HEADER,
    Field,
)
from tallywing.sources.csv_records import (
    BlockLimits,
    fields,
    read_file_blocks,
    read_packed_blocks,
)
from tallywing.sources.files import HeaderBinding, is_packed
from tallywing.sources.folders import FileListing, list_files
from tallywing.storage import Scratch
from tallywing.vocabulary import DATE_HEADERS

log = logging.getLogger(__name__)

HEADER_NAMES = {field.name: [field.header] for field in CLEAN_FIELDS}

EXTENSIONS = ("csv", "csv.gz")

GOOD, MISFIT, BROKEN = "good", "misfit", "broken"


def read_export_blocks(
    spark: SparkSession,
    source: str,
    scratch: Scratch,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Read exports as record blocks from a directory, a single file or a packed table of files."""
    if is_packed(source):
        return read_packed_blocks(spark.read.parquet(str(source)), limits)
    listing = FileListing(
        spark, [source], list_files(spark, source, *EXTENSIONS), *EXTENSIONS
    )
    return read_file_blocks(listing, limits, scratch)


def missing_columns() -> Column:
    """Return the expected column names that are missing from a file's `header`."""
    return array_except(lit(EXPORT_HEADER), "header")


def has_all_columns() -> Column:
    """Check whether a file's `header` contains all 43 expected columns, in any order."""
    return size(missing_columns()) == 0


def has_date_column() -> Column:
    """Check whether a file's `header` contains any known alias of the date column."""
    return arrays_overlap("header", lit(list(DATE_HEADERS)))


def bind_records(blocks: DataFrame, header_names: Mapping[str, list[str]]) -> DataFrame:
    """Explode blocks into one row per record, with `file_id`, `status` and the mapped columns.

    The mapped columns are valid only if the record's field count matches its header. An empty
    block produces one row with a null status. `file_name` and `header` are populated only on the
    first row of each block; any other block columns are copied to every row.
    """
    binding = HeaderBinding(header_names)
    values = col("fields")
    matches_header = size(values) == size("header")
    status = (
        when(matches_header, GOOD)
        .when(values.isNotNull(), MISFIT)
        .when(isnotnull("number"), BROKEN)
    )
    is_first = coalesce(col("number") == 0, lit(True))
    # Explode a single-element array so the value is evaluated once instead of at every reference.
    return (
        blocks.withColumn("positions", binding.positions(col("header")))
        .select("*", posexplode_outer("records").alias("number", "record"))
        .withColumn("fields", explode(array(fields(col("record")))))
        .select(
            *[
                name
                for name in blocks.columns
                if name not in ("file_name", "header", "records")
            ],
            *[
                when(is_first, col(name)).alias(name)
                for name in ("file_name", "header")
            ],
            status.alias("status"),
            *binding.columns("fields", "positions"),
        )
    )


def bind_drifting_records(blocks: DataFrame) -> DataFrame:
    """Apply `bind_records` for the 43 export columns, tolerating schema drift.

    The date column may use any of its known aliases. If a file lacks a conservation flag column,
    that flag defaults to false for all of its records.
    """
    defaults = {
        f"{name}_default": when(
            ~array_contains("header", HEADER_NAMES[name][0]), "False"
        )
        for name in CONSERVATION_FLAGS
    }
    return (
        bind_records(
            blocks.withColumns(defaults),
            HEADER_NAMES | {"survey_date": [*DATE_HEADERS]},
        )
        .withColumns(
            {name: coalesce(name, f"{name}_default") for name in CONSERVATION_FLAGS}
        )
        .drop(*defaults)
    )


def select_valid_rows(records: DataFrame) -> DataFrame:
    """Select `file_id` and the 43 string columns from bound records that match their header."""
    return records.filter(col("status") == GOOD).select("file_id", *CLEAN_COLUMNS)


def check_files(records: DataFrame) -> DataFrame:
    """Compare each file's header with the expected one and count its valid and invalid records.

    `broken_records` is a subset of `bad_records`. A single broken record may span many lines.
    """
    header = col("header")
    expected = lit(EXPORT_HEADER)
    status = col("status")
    extra_columns = F.filter(header, lambda name: ~array_contains(expected, name))
    counts = {
        "good_records": count_if(status == GOOD),
        "bad_records": count_if(status != GOOD),
        "broken_records": count_if(status == BROKEN),
    }
    by_header = records.groupBy("file_id", "file_name", header)
    by_file = by_header.agg(
        *[count.alias(name) for name, count in counts.items()]
    ).groupBy("file_id")
    return by_file.agg(
        *[F.max(name).alias(name) for name in ("file_name", "header")],
        *[F.sum(name).alias(name) for name in counts],
    ).select(
        "file_id",
        "file_name",
        header,
        size(header).alias("column_count"),
        array_join(missing_columns(), ",").alias("missing_columns"),
        array_join(extra_columns, ",").alias("extra_columns"),
        (header == expected).alias("in_order"),
        *counts,
    )


def log_checks(checks: DataFrame) -> None:
    """Log a summary of file checks, which must include an `accepted` column.

    Logs a warning if any records were skipped or any files were rejected, empty or corrupt.
    """
    accepted = col("accepted")
    read_count, skipped_count = (
        coalesce(F.sum(when(accepted, col(name))), lit(0))
        for name in ("good_records", "bad_records")
    )
    is_corrupt_or_empty = (col("broken_records") > 0) | (col("column_count") == 0)
    counts = checks.agg(
        read_count, skipped_count, count_if(~accepted), count_if(is_corrupt_or_empty)
    ).first()
    level = logging.WARNING if any(counts[1:]) else logging.INFO
    log.log(
        level,
        "%d records read, %d skipped, %d files refused, %d empty or damaged",
        *counts,
    )


def _cast_field(field: Field) -> Column:
    if field.type == "boolean":
        return flag(col(field.name))
    parsers = {"date": leading_date, "double": finite_number}
    return apply_to_stripped(
        field.name, parsers.get(field.type, partial(whole_number, kind=field.type))
    )


def restore_types(df: DataFrame) -> DataFrame:
    """Cast the 43 string columns to their declared types; invalid values become null."""
    non_string_fields = [field for field in CLEAN_FIELDS if field.type != "string"]
    return df.withColumns(
        {field.name: _cast_field(field) for field in non_string_fields}
    )
