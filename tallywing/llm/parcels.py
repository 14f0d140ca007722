"""Shuffle one record per word of a corpus using only a few bytes per record.

As Spark rows, these records would cost many times the disk space and time of the text itself. A
task therefore batches its records for one shard into a single row: a *message* of compressed
64-bit columns. Spark shuffles and sorts the messages, and a task then reads one shard at a time.
The number of shards scales with the corpus so that each shard stays small.

A message's contents depend on the order of the task's input rows. Every task here therefore sorts
its input first, so that a retry after executor loss produces identical messages.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallywing.llm.arrays import find_runs, with_memory_release

MESSAGE_SCHEMA = "shard long, kind long, records binary"

RECORDS_PER_SHARD = 1 << 20
RECORDS_PER_CHUNK = 1 << 19

# With more destinations than this, a task's messages would be too small to compress, so they
# are routed through multiple shuffle stages and merged at each one.
FAN_OUT = 1024

_MIN_PLANE_BYTES = 256


def _compress_records(
    records: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress each column's byte planes separately, so that unused high bytes cost nothing."""
    num_columns, num_records = records.shape
    value_bytes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(num_columns, num_records, 8)
    )
    planes = np.ascontiguousarray(value_bytes.transpose(0, 2, 1))
    stream = compressor.compressobj(size=records.nbytes)
    parts = [bytes([num_columns])]
    for plane in planes.reshape(
        num_columns * 8 if num_records >= _MIN_PLANE_BYTES else 1, -1
    ):
        parts += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def _decompress_records(payload: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], 8, -1
    )
    return np.stack([planes[:, byte] for byte in range(8)], axis=2).view(np.int64)[
        :, :, 0
    ]


def _iter_record_chunks(payloads: Iterable[bytes]) -> Iterator[np.ndarray]:
    buffer, num_records = [], 0
    for payload in payloads:
        buffer.append(_decompress_records(payload))
        num_records += buffer[-1].shape[1]
        if num_records >= RECORDS_PER_CHUNK:
            chunk = np.hstack(buffer)
            buffer = []
            num_records = 0
            yield chunk
    if buffer:
        yield np.hstack(buffer)


def _build_messages(kind: int, span: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    """Build one message per group of `span` shards.

    The first column is the shard id, which is included only if further routing is needed.
    """
    destinations = columns[0] // span
    order = np.argsort(destinations.astype(np.uint16), kind="stable")
    starts, sizes = find_runs(destinations[order])
    columns = [column.take(order) for column in (columns if span > 1 else columns[1:])]
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        _compress_records(
            np.stack([column[start : start + size] for column in columns]), compressor
        )
        for start, size in zip(starts, sizes)
    ]
    return pa.record_batch(
        {
            "shard": destinations[order[starts]],
            "kind": np.full(len(starts), kind),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _rows(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[tuple]:
    for batch in batches:
        payloads = (payload.as_py() for payload in batch["records"])
        yield from zip(*[batch[key].to_pylist() for key in keys], payloads)


def _forward_messages(
    span: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (_, kind), rows in groupby(_rows(batches, "shard", "kind"), itemgetter(0, 1)):
        for chunk in _iter_record_chunks(row[-1] for row in rows):
            yield _build_messages(kind, span, list(chunk))


def _repartition_by_shard(
    messages_df: DataFrame, num_salt_buckets: int = 1
) -> DataFrame:
    """Repartition each shard's messages across at most `num_salt_buckets` tasks.

    Partitions are sorted so that the order is deterministic across retries.
    """
    hashed_df = messages_df.withColumn("digest", xxhash64("records"))
    partitioned_df = hashed_df.repartition(
        "shard", pmod("digest", lit(num_salt_buckets))
    )
    return partitioned_df.sortWithinPartitions("shard", "kind", "digest")


class Shard:
    """Reader for the records sent to one shard. Message kinds must be read in ascending order."""

    def __init__(self, messages: Iterator[tuple[int, bytes]]):
        self._parcels = messages
        self._next = next(messages, None)

    def _of_kind(self, kind: int) -> Iterator[bytes]:
        while self._next is not None and self._next[0] == kind:
            yield self._next[1]
            self._next = next(self._parcels, None)

    def stream(self, kind: int) -> Iterator[np.ndarray]:
        """Iterate over the records of one kind in columnar chunks of bounded size."""
        return _iter_record_chunks(self._of_kind(kind))

    def take(self, kind: int, num_columns: int) -> np.ndarray:
        """Read all records of one kind into an array of shape `(num_columns, num_records)`."""
        return np.hstack([np.empty((num_columns, 0), np.int64), *self.stream(kind)])


class Exchange:
    """Partitions records into shards by a hash key that the sender supplies."""

    def __init__(self, num_shards: int, fan_out: int = FAN_OUT):
        self.shards, self._spans = num_shards, [1]
        while self._spans[0] * fan_out < num_shards:
            self._spans.insert(0, self._spans[0] * fan_out)

    @classmethod
    def sized_for(cls, spark: SparkSession, num_records: int) -> "Exchange":
        """Create an exchange sized for `num_records`, with at least one shard per shuffle partition."""
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(max(num_partitions, -(-num_records // RECORDS_PER_SHARD)))

    def shard_of(self, shard_keys: np.ndarray) -> np.ndarray:
        """Return the shard id for each 64-bit shard key."""
        return (shard_keys.view(np.uint64) % np.uint64(self.shards)).view(np.int64)

    def send(
        self, kind: int, shard_keys: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Encode records as messages within a task. Any 64-bit column is reinterpreted as int64."""
        columns = [
            self.shard_of(shard_keys),
            *[column.view(np.int64) for column in columns],
        ]
        return _build_messages(kind, self._spans[0], columns)

    def route(self, messages_df: DataFrame) -> DataFrame:
        """Forward messages through shuffle stages until each targets a single shard."""
        for span, next_span in zip(self._spans, self._spans[1:]):
            messages_df = _repartition_by_shard(messages_df, span).mapInArrow(
                partial(_forward_messages, next_span), MESSAGE_SCHEMA
            )
        return messages_df

    def dispatch(
        self, docs: DataFrame, send_fn: Callable[..., Iterable[pa.RecordBatch]]
    ) -> DataFrame:
        """Convert documents to messages with `send_fn(exchange, batches)` and route them."""
        sorted_df = docs.sortWithinPartitions("doc_id")
        return self.route(
            sorted_df.mapInArrow(
                with_memory_release(partial(send_fn, self)), MESSAGE_SCHEMA
            )
        )


def read_shards(
    routed_df: DataFrame,
    read_fn: Callable[[Shard], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Group messages by shard, apply `read_fn` to each shard and return the resulting rows."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches, "shard", "kind"), itemgetter(0)):
            yield from read_fn(Shard(row[1:] for row in rows))

    return _repartition_by_shard(routed_df).mapInArrow(
        with_memory_release(read_partition), schema
    )
