"""Export of the 43 clean columns as RFC 4180 CSV, for exchange with other tools.

This module writes exports and reads back unmodified exports of any size. For exports that may
have been edited externally, see `delivered_csv`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywing.functions.numeric import finite
from tallywing.functions.text import lookup
from tallywing.schema import CLEAN_COLUMNS, CLEAN_FIELDS, EXPORT_HEADER, Field
from tallywing.storage import check_replaceable
from tallywing.vocabulary import EXPORT_BOOLEAN_VALUES

# An explicit line separator stops the reader from normalizing line breaks inside quoted fields.
CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Quoted line breaks make a file unsplittable, so files are limited to about 100 MB.
RECORDS_PER_FILE = 250_000

# Records repeat long labels, so even the fastest gzip level compresses them well.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _to_export_column(field: Field) -> Column:
    column = col(field.name)
    if field.type == "boolean":
        return lookup(
            column, {flag: text for text, flag in EXPORT_BOOLEAN_VALUES.items()}
        )
    return finite(column) if field.type == "double" else column


def write_export(
    observations: DataFrame, export_dir: str, compress: bool = False
) -> None:
    """Overwrite the export in `export_dir` and verify its header.

    Booleans are written as True or False. Nulls, empty strings and non-finite numbers become empty
    fields. With `compress`, the output is `.csv.gz` files, which all the export readers support.
    """
    check_replaceable(observations.sparkSession, export_dir)
    columns = [_to_export_column(field).alias(field.header) for field in CLEAN_FIELDS]
    writer = observations.select(columns).write.options(
        **(GZIP_OPTIONS if compress else {})
    )
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
        export_dir,
        mode="overwrite",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_OPTIONS,
    )
    verify_header(observations.sparkSession, export_dir)


def verify_header(spark: SparkSession, export_dir: str) -> None:
    """Raise ValueError unless the export's header has the 43 expected names in order.

    Only one file is checked; `read_export` validates the header of every file it reads.
    """
    actual_header = spark.read.csv(export_dir, multiLine=True, **CSV_OPTIONS).columns
    if actual_header != EXPORT_HEADER:
        raise ValueError(
            f"The export in {export_dir} should have the {len(EXPORT_HEADER)} clean columns in order, "
            f"but has these {len(actual_header)}: {actual_header}"
        )


def read_export(
    spark: SparkSession, export_dir: str, as_text: bool = False
) -> DataFrame:
    """Read an export with its declared types, or as 43 string columns for staging.

    No records are skipped: a mismatched header or a malformed record fails the read.
    """
    schema = ", ".join(
        f"{field.header} {'string' if as_text else field.type}"
        for field in CLEAN_FIELDS
    )
    df = spark.read.csv(
        export_dir,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )
    return df.toDF(*CLEAN_COLUMNS)
