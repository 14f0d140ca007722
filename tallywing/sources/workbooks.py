"""Read field survey workbooks: XLSX files with one sheet per park, in a forest or grassland layout.

Ingestion has three stages, each a DataFrame. *Files* hold the binary content. *Decoded* rows hold
the cells of each data row, plus placeholders for empty sheets and corrupt files. Both the *raw
rows* and the *inventory* derive from the decoded rows, so a job that needs both materializes the
decoded rows to unzip each file only once.
"""

import logging
from collections.abc import Sequence
from os import PathLike

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    decode,
    explode,
    floor,
    greatest,
    inline_outer,
    isnotnull,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallywing.cleaning.layout import drop_forest_resightings
from tallywing.functions.text import first_match
from tallywing.operators.combine import broadcast_if_small
from tallywing.operators.tallies import filter_not_null
from tallywing.schema import RAW_COLUMNS, RECORDED_FIELDS
from tallywing.sources import xlsx
from tallywing.sources.files import HeaderBinding, is_packed
from tallywing.sources.folders import BINARY_FILE_SCHEMA, FileListing, list_files
from tallywing.vocabulary import HABITATS

log = logging.getLogger(__name__)

# Serialize the decoder with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Source row order, which determines the first occurrence among duplicate sightings.
WORKBOOK_ORDER = ["habitat_source", "workbook_id", "sheet_no", "row_no"]

# A workbook's sheets are split across tasks, with at most one task per megabyte of the file.
BYTES_PER_SPLIT = 1 << 20
MAX_SPLITS = 16

LOADED = "loaded"
EMPTY = "empty"
UNREADABLE = "unreadable"

# A single path, or a sequence of (path, habitat) pairs.
Sources = str | PathLike | Sequence[tuple[str | PathLike, str | None]]

_SHEET_COLUMNS = [
    "workbook_id",
    "file_name",
    "sheet_no",
    "habitat_source",
    "source_sheet",
]
_HEADER_BINDING = HeaderBinding(
    {field.name: [field.header] for field in RECORDED_FIELDS}
    | {"taxon_code": ["TaxonCode", "NPSTaxonCode"]}
)


def normalize_sources(sources: Sources) -> list[tuple[str, str | None]]:
    """Return (path, optional habitat) pairs, raising `ValueError` for an unknown habitat."""
    pairs = [(sources, None)] if isinstance(sources, str | PathLike) else sources
    if unknown := {habitat for _, habitat in pairs} - {*HABITATS, None}:
        raise ValueError(f"A habitat must be one of {HABITATS}, not {sorted(unknown)}.")
    return [(str(path), habitat) for path, habitat in pairs]


def infer_habitat_from_path(path: Column) -> Column:
    """Infer the habitat from a path, ignoring case; return null unless exactly one matches."""
    matches = F.filter(
        lit(list(HABITATS)), lambda name: lower(path).contains(lower(name))
    )
    return when(size(matches) == 1, matches[0])


def read_workbook_files(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read workbooks from a packed Parquet table, or from directories and individual files.

    Individual files are numbered in `sources` order, then by path within each directory. A file
    matched by two sources is included once, with the later source's habitat. If no habitat is
    specified, the file's path relative to its source must contain exactly one habitat name, or the
    file is reported as unreadable.
    """
    source_pairs = normalize_sources(sources)
    if any(is_packed(path) for path, _ in source_pairs):
        if len(source_pairs) > 1:
            raise ValueError(
                "A packed table has its own ids and cannot be mixed with other paths."
            )
        [(path, habitat)] = source_pairs
        packed = spark.read.parquet(path)
        return packed.withColumn("habitat_source", lit(habitat)) if habitat else packed
    files_by_path = {
        file.path: (file, habitat)
        for path, habitat in source_pairs
        for file in list_files(spark, path, "xlsx")
    }
    files = [file for file, _ in files_by_path.values()]
    habitats = [name for _, name in files_by_path.values()]
    listing = FileListing(spark, [path for path, _ in source_pairs], files, "xlsx")
    metadata = listing.table(
        "workbook_id", below=[file.below for file in files], stated=habitats
    )
    contents = listing.scan("binaryFile", BINARY_FILE_SCHEMA).select("path", "content")
    non_empty = contents.toDF("scanned", "file_bytes").join(
        metadata.where("length > 0"), "scanned"
    )
    empty = metadata.where("length = 0").withColumn("file_bytes", lit(b""))
    habitat = coalesce("stated", infer_habitat_from_path(col("below"))).alias(
        "habitat_source"
    )
    return non_empty.unionByName(empty).select(
        "workbook_id", "file_name", habitat, "file_bytes"
    )


def _num_splits(bytes_per_share: int) -> Column:
    """Return the number of splits for a file, capped at its sheet count.

    A ZIP archive stores each entry name twice, so the number of worksheet matches is halved.
    """
    splits_by_size = least(
        floor(length("file_bytes") / bytes_per_share) + 1, lit(MAX_SPLITS)
    )
    num_matches = regexp_count(
        decode("file_bytes", "ISO-8859-1"), lit(r"worksheets/\w+\.xml")
    )
    num_sheets = greatest(floor(num_matches / 2), lit(1))
    return when(splits_by_size > 1, least(splits_by_size, num_sheets)).otherwise(1)


def decode_workbooks(
    files: DataFrame, bytes_per_share: int = BYTES_PER_SPLIT
) -> DataFrame:
    """Decode workbooks into rows with columns mapped by header. Corrupt files never fail the job.

    Unzipping costs a hundred times more than shuffling the compressed bytes, so files are first
    repartitioned evenly across the cluster, and a large file's sheets are split across tasks.
    """
    num_partitions = max(
        files.rdd.getNumPartitions(), files.sparkSession.sparkContext.defaultParallelism
    )
    return (
        files.select("workbook_id", "file_name", "habitat_source", "file_bytes")
        .withColumn("shares", _num_splits(bytes_per_share))
        .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
        .repartition(num_partitions, "workbook_id", "share")
        .mapInArrow(xlsx.decode_batches, from_arrow_schema(xlsx.BLOCK_SCHEMA))
        .withColumn("positions", _HEADER_BINDING.positions(col("header")))
        .select("*", inline_outer("rows"))
        .select(
            *_SHEET_COLUMNS,
            "problem",
            "row_no",
            *_HEADER_BINDING.columns("cells", "positions"),
        )
    )


def extract_raw_rows(decoded: DataFrame) -> DataFrame:
    """Return each data row's workbook ID, sheet number, row number and 32 aligned string columns.

    If any part of a file is corrupt, all of its rows are excluded.
    """
    corrupt_ids = filter_not_null(decoded, "problem").select("workbook_id")
    return (
        filter_not_null(decoded, "row_no")
        .join(
            broadcast_if_small(corrupt_ids) or corrupt_ids, "workbook_id", "left_anti"
        )
        .select("workbook_id", "sheet_no", "row_no", *RAW_COLUMNS)
        .transform(drop_forest_resightings)
    )


def build_sheet_inventory(decoded: DataFrame) -> DataFrame:
    """List every sheet with its `data_rows` and `status`; an unreadable file appears as sheet 0."""
    has_error = isnotnull("problem")
    status = first_match(
        [(has_error, UNREADABLE), (col("data_rows") == 0, EMPTY)], LOADED
    )
    return (
        decoded.groupBy(*_SHEET_COLUMNS, "problem")
        .agg(count("row_no").alias("data_rows"))
        .withColumn(
            "first_problem", F.min("problem").over(Window.partitionBy("workbook_id"))
        )
        .where(col("problem").eqNullSafe(col("first_problem")))
        .select(*_SHEET_COLUMNS, "data_rows", status.alias("status"), "problem")
    )


def log_inventory(inventory: DataFrame) -> None:
    """Log inventory counts by status, at warning level if any file was unreadable."""
    status = col("status")
    loaded, empty, unreadable = inventory.agg(
        *[count_if(status == name) for name in (LOADED, EMPTY, UNREADABLE)]
    ).first()
    level = logging.WARNING if unreadable else logging.INFO
    log.log(
        level,
        "%d sheets loaded, %d empty, %d files unreadable",
        loaded,
        empty,
        unreadable,
    )
