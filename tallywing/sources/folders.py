"""List and scan individual input files in directories.

Spark scans skip zero-byte files, as well as files and directories whose names start with `_` or
`.`. A job that relied only on scan results would silently drop them. Jobs therefore start from
a directory listing and use the scan only to read file contents.
"""

import posixpath
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, replace, url_decode

from tallywing.operators.combine import MAX_BROADCAST_BYTES
from tallywing.storage import (
    qualify_path,
    resolve_hadoop_path,
    new_temp_path,
    run_concurrently,
    subfolder,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Staging directories that Spark uses for uncommitted writes.
_TEMP_DIR_PATTERN = re.compile(r"_temporary|\.spark-staging-.*")

# Path components that Spark treats as hidden and skips.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[_.]|\._COPYING_(/|$)")


class FileInfo(NamedTuple):
    """A file's full path, its path relative to the listed directory, and its size in bytes."""

    path: str
    below: str
    length: int


def listing_options(*extensions: str) -> dict[str, str]:
    """Return reader options for a recursive, case-insensitive file lookup by extension."""
    extension_glob = re.sub(
        "[a-z]", lambda match: f"[{match[0]}{match[0].upper()}]", ",".join(extensions)
    )
    return {"pathGlobFilter": f"*.{{{extension_glob}}}", "recursiveFileLookup": "true"}


def _match_extension(path: str, extensions: Sequence[str]) -> str | None:
    return next((ext for ext in extensions if path.lower().endswith(f".{ext}")), None)


def _walk(
    file_system: Any, directory: Any, prefix: str, extensions: Sequence[str]
) -> Iterator[FileInfo]:
    for status in file_system.listStatus(directory):
        path = status.getPath().toString()
        name = posixpath.basename(path)
        if status.isDirectory():
            if not _TEMP_DIR_PATTERN.fullmatch(name):
                yield from _walk(
                    file_system, status.getPath(), f"{prefix}{name}/", extensions
                )
        elif _match_extension(name, extensions):
            yield FileInfo(path, prefix + name, status.getLen())


def list_files(spark: SparkSession, source: str, *extensions: str) -> list[FileInfo]:
    """Recursively list the files under `source` with the given extensions (case-insensitive).

    If `source` is a file, list only that file, regardless of its extension.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, str(source))
    status = file_system.getFileStatus(hadoop_path)
    if status.isDirectory():
        return sorted(_walk(file_system, status.getPath(), "", extensions))
    return [
        FileInfo(status.getPath().toString(), hadoop_path.getName(), status.getLen())
    ]


def input_file_path() -> Column:
    """Return a scanned row's source file path, in the same format as `list_files`."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def _copy(spark: SparkSession, source: str, target: str) -> None:
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
        False,
        hadoop_conf,
    )


def _is_hidden_file(spark: SparkSession, path: str) -> bool:
    if not _HIDDEN_PATH_PATTERN.search(posixpath.basename(path.rstrip("/"))):
        return False
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


class FileListing:
    """The `files` that `list_files` found in `sources`, numbered from 1 in input order.

    Files that Spark would skip because of their names are copied to the shared temporary directory
    under names it accepts. All other files are read in place. Contents are read on the executors.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: list[str],
        files: list[FileInfo],
        *extensions: str,
    ):
        self._spark = spark
        self._files = files
        self._extensions = extensions
        self._roots = [
            str(path) for path in sources if not _is_hidden_file(spark, str(path))
        ]
        # Spark does scan a hidden directory when its path is passed explicitly.
        hidden_dir_files = [
            file
            for file in files
            if _HIDDEN_PATH_PATTERN.search(posixpath.dirname(file.below))
        ]
        self._roots += sorted(
            {posixpath.dirname(file.path) for file in hidden_dir_files}
        )
        self._copies: dict[str, str] = {}
        paths_to_copy = [
            path
            for path, _, _ in files
            if _HIDDEN_PATH_PATTERN.search(posixpath.basename(path))
            or not _match_extension(path, extensions)
        ]
        if paths_to_copy:
            temp_dir = qualify_path(spark, new_temp_path(spark, "renamed"))
            self._roots.append(temp_dir)
            for index, path in enumerate(paths_to_copy):
                extension = _match_extension(path, extensions) or extensions[0]
                self._copies[path] = subfolder(temp_dir, f"{index}.{extension}")
            run_concurrently(
                spark, [partial(_copy, spark, *pair) for pair in self._copies.items()]
            )

    def table(self, id_col: str, **extra_columns: Sequence[str | None]) -> DataFrame:
        """Return one row of metadata per file.

        The columns are the file number (named by `id_col`), `length`, `file_name`, `scanned` (the
        path Spark reads) and any `extra_columns` as strings.
        """
        paths = [file.path for file in self._files]
        path_columns = {
            "file_name": paths,
            "scanned": [self._copies.get(path, path) for path in paths],
        }
        arrow_table = pa.table(
            {
                id_col: pa.array(range(1, len(paths) + 1), pa.int64()),
                "length": pa.array([file.length for file in self._files], pa.int64()),
                **{
                    name: pa.array(values, pa.string())
                    for name, values in (path_columns | extra_columns).items()
                },
            }
        )
        df = self._spark.createDataFrame(arrow_table)
        return broadcast(df) if arrow_table.nbytes <= MAX_BROADCAST_BYTES else df

    def scan(self, source_format: str, schema: str, **options: str) -> DataFrame:
        """Read the non-empty listed files; `input_file_path` identifies each row's source file."""
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root) for root in self._roots
        ]
        reader = self._spark.read.format(source_format).schema(schema)
        return reader.options(**listing_options(*self._extensions), **options).load(
            escaped_paths
        )
