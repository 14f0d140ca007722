"""Storage utilities for intermediate and output tables.

Intermediate results are written to the shared directory set by `spark.checkpoint.dir`, so they
survive executor loss. Outputs are written to named subdirectories of a caller-supplied directory;
a rerun overwrites only those subdirectories.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

T = TypeVar("T")

CONCURRENT_JOBS = 6


def subfolder(folder: str, *names: str) -> str:
    """Join path components, with support for URIs such as s3a://bucket/key."""
    return "/".join([str(folder).rstrip("/"), *names])


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="tallywing-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    context.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared directory."""
    return subfolder(get_shared_folder(spark), f"tallywing-{label}-{uuid.uuid4().hex}")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a path exists on any file system accessible to Spark."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, matching how Spark reports input files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` is non-empty and contains no complete or partial Spark output."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    _, output_glob = resolve_hadoop_path(
        spark, subfolder(path, "{_SUCCESS,_temporary,part-*,*=*}")
    )
    if not file_system.globStatus(output_glob) and file_system.listStatus(hadoop_path):
        raise FileExistsError(
            f"{path} is not the output of an earlier run, so it is left alone."
        )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    check_replaceable(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory so they can be reused without recomputation."""
    return write_table(rows, new_temp_path(rows.sparkSession, "result"))


def write_and_count(
    rows: DataFrame, write_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Write `rows` with `write_fn` and return its result and the row count observed on write.

    `write_fn` must not shuffle its input: a retry upstream of a shuffle could double-count rows.
    """
    observation = Observation()
    written_df = write_fn(rows.observe(observation, count("*").alias("rows")))
    return written_df, observation.get["rows"]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def write_tables(
    spark: SparkSession, tables: Iterable[tuple[str, DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Write each table to its own subdirectory and return the written tables by name."""

    def write(name: str, rows: DataFrame) -> tuple[str, DataFrame]:
        return name, write_table(rows, subfolder(folder, name))

    return dict(
        run_concurrently(spark, (partial(write, name, rows) for name, rows in tables))
    )


class Scratch:
    """Context manager for a job's private directory of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` to truncate their lineage and give Spark accurate size statistics."""
        return write_table(rows, subfolder(self._folder, uuid.uuid4().hex))

    def store_all(self, *tables: DataFrame) -> list[DataFrame]:
        """Materialize multiple tables concurrently."""
        return run_concurrently(
            self._spark, (partial(self.store, rows) for rows in tables)
        )
