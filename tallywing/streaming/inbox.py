"""Streaming sources for Parquet files, either live or replayed from an archive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywing.storage import new_temp_path

FILES_PER_BATCH = 10_000

# By default Spark skips files over a week older than the newest, which can exclude copied files.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the files of a Parquet table, partitioned or not, as they arrive."""
    reader = spark.readStream.schema(schema).options(
        **NO_FILE_AGE_LIMIT, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(str(folder))


def _file_count(df: DataFrame) -> int:
    """Count input files in the JVM to avoid copying a large list of paths to Python."""
    return len(df._jdf.inputFiles())


def replay(
    spark: SparkSession, path: str, batches: int, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Replay a stored table as a stream of roughly `batches` micro-batches, for backfills.

    The table is read in place unless it has too few files, in which case it is first copied
    into smaller ones.
    """
    archive = spark.read.parquet(path).select(*columns)
    num_files = _file_count(archive)
    if num_files < max(batches, 2):
        path = new_temp_path(spark, "replay")
        rows_per_file = (
            archive.count() // (batches * spark.sparkContext.defaultParallelism) + 1
        )
        archive.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        num_files = _file_count(spark.read.schema(archive.schema).parquet(path))
    stream = watch_folder(spark, path, archive.schema, math.ceil(num_files / batches))
    return stream.select(archive.columns)
