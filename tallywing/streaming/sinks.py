"""Exactly-once writes from `foreachBatch`.

On restart, Spark replays the last batch with the same ID. Writes to both append-only and merged
tables are idempotent, so retrying a partially or fully written batch gives the same result.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallywing.storage import exists, resolve_hadoop_path, subfolder, write_table

BATCH_ID_COLUMN = "batch_id"

SEGMENTS_PER_TIER = 8

_COMMITTED = "_COMMITTED"


def _read(
    spark: SparkSession, paths: Sequence[str], column_types: Mapping[str, str]
) -> DataFrame:
    reader = spark.read.schema(
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    )
    return reader.parquet(*paths).select(*column_types)


class StreamFolder:
    """The output directory of a streaming job, containing its tables and checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        interval: str | None = None,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. "5 minutes"), or `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(write_batch)
            .outputMode(mode)
            .option("checkpointLocation", subfolder(self.folder, "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def read(self, table_name: str, column_types: Mapping[str, str]) -> DataFrame:
        """Read the given columns of an append-only table, which is empty until the first write."""
        path = subfolder(self.folder, table_name)
        return _read(
            self.spark, [path] if exists(self.spark, path) else [], column_types
        )

    def read_before(
        self, table_name: str, column_types: Mapping[str, str], batch_id: int
    ) -> DataFrame:
        """Read rows appended before `batch_id`, ignoring any interrupted attempt at that batch."""
        return (
            self.read(table_name, {**column_types, BATCH_ID_COLUMN: "long"})
            .filter(col(BATCH_ID_COLUMN) < batch_id)
            .drop(BATCH_ID_COLUMN)
        )

    def append(self, table_name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write `rows` to the table's partition for `batch_id` and read them back."""
        return write_table(
            rows, subfolder(self.folder, table_name, f"{BATCH_ID_COLUMN}={batch_id}")
        )


class _Segment(NamedTuple):
    """The merged changes of batches `first` to `last`, compacted `tier` times."""

    first: int
    last: int
    tier: int


class MergedTable:
    """A merge-on-read table with one row per key, stored as segments with tiered compaction.

    Each batch writes only its own changes, as a segment that is visible once it has a commit
    marker. When a tier reaches `SEGMENTS_PER_TIER` segments, they are compacted into one segment
    of the next tier, so read and write amplification grow logarithmically with the number of
    batches. `merge_fn` reduces the unioned rows to one per key; it must be associative, so that
    the result does not depend on how rows were previously grouped.
    """

    def __init__(
        self,
        folder: StreamFolder,
        name: str,
        column_types: Mapping[str, str],
        merge_fn: Callable[[DataFrame], DataFrame],
        sorted_by: str,
    ):
        self._spark = folder.spark
        self._folder = subfolder(folder.folder, name)
        self._types = column_types
        self._merge = merge_fn
        self._sorted_by = sorted_by
        self._written: set[_Segment] = set()

    def versions(self) -> DataFrame:
        """Return the unmerged rows of all live segments, so callers can filter before merging."""
        return self._rows(self._live())

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        live_segments = self._live()
        return (
            self._merge(self._rows(live_segments))
            if len(live_segments) > 1
            else self._rows(live_segments)
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changes, unless a previous attempt already committed them."""
        live_segments = self._live()
        if not live_segments or live_segments[-1].last < batch_id:
            live_segments.append(self._commit(_Segment(batch_id, batch_id, 0), changes))
        else:
            # A stateful query only commits its state when the batch is consumed.
            changes.write.format("noop").mode("overwrite").save()
        while (
            len(
                tier_segments := [
                    s for s in live_segments if s.tier == live_segments[-1].tier
                ]
            )
            >= SEGMENTS_PER_TIER
        ):
            compacted = _Segment(
                tier_segments[0].first,
                tier_segments[-1].last,
                tier_segments[-1].tier + 1,
            )
            if compacted.tier == 1:
                self._remove_superseded(live_segments)
            live_segments[-len(tier_segments) :] = [
                self._commit(compacted, self._rows(tier_segments))
            ]

    def _path(self, segment: _Segment) -> str:
        return subfolder(self._folder, "batches-{}-{}-tier-{}".format(*segment))

    def _rows(self, segments: Sequence[_Segment]) -> DataFrame:
        return _read(
            self._spark, [self._path(segment) for segment in segments], self._types
        )

    def _live(self) -> list[_Segment]:
        """List the committed segments not superseded by compaction, oldest first."""
        if not exists(self._spark, self._folder):
            return []
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        names = [
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        ]
        matches = [
            re.fullmatch(r"batches-(\d+)-(\d+)-tier-(\d+)", name) for name in names
        ]
        segments = [_Segment(*map(int, match.groups())) for match in matches if match]
        live_segments: list[_Segment] = []
        for segment in sorted(
            segments, key=lambda segment: (segment.first, -segment.tier)
        ):
            is_superseded = live_segments and segment.last <= live_segments[-1].last
            if not is_superseded and exists(
                self._spark, subfolder(self._path(segment), _COMMITTED)
            ):
                live_segments.append(segment)
        return live_segments

    def _commit(self, segment: _Segment, rows: DataFrame) -> _Segment:
        merged_df = (
            self._merge(rows).select(*self._types).sortWithinPartitions(self._sorted_by)
        )
        write_table(merged_df, self._path(segment))
        file_system, marker_path = resolve_hadoop_path(
            self._spark, subfolder(self._path(segment), _COMMITTED)
        )
        file_system.create(marker_path).close()
        self._written.add(segment)
        return segment

    def _remove_superseded(self, live_segments: Sequence[_Segment]) -> None:
        """Delete segments written by this run and superseded by an earlier compaction.

        Deletion is deferred to the next compaction to give in-flight readers time to finish.
        """
        for segment in self._written - set(live_segments):
            file_system, hadoop_path = resolve_hadoop_path(
                self._spark, self._path(segment)
            )
            file_system.delete(hadoop_path, True)
            self._written.remove(segment)
