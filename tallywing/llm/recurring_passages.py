"""Find passages that a document shares with an earlier one by hashing sliding word windows."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    zip_with,
)

from tallywing.llm.arrays import (
    as_bytes,
    blocks,
    group_by_hash,
    hash_all,
    hash_columns,
    split_words,
)
from tallywing.llm.corpus import (
    WORD_PATTERN,
    attach,
    bind,
    join_by_document,
    releasing_shuffles,
)
from tallywing.llm.parcels import Exchange, Shard, read_shards
from tallywing.storage import Scratch

# Shuffle message types: windows to compare across blocks, and duplicates found within a block.
_WINDOWS, _REPEATS = range(2)

_REPEAT_COLUMNS = ["doc_id", "place", "origin_id", "origin_place"]

# Split passages at every 64th window of the origin document. This bounds their length, lets many
# duplicates share the same spans, and fits a span's window bitmask in a single long.
_WINDOWS_PER_SPAN = 64

_BYTES_PER_WORD = 6

# Odd multipliers for two independent polynomial hashes.
_KEY_BASE = 0x9E3779B97F4A7C15
_ADDRESS_BASE = 0xC2B2AE3D27D4EB4F


def _window_hashes(word_hashes: np.ndarray, window: int, base: int) -> np.ndarray:
    num_windows = max(len(word_hashes) - window + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window):
        hashes *= np.uint64(base)
        hashes += word_hashes[offset : offset + num_windows]
    return hashes


def _find_first_occurrences(windows: np.ndarray) -> np.ndarray:
    """Map each (hash, doc_id, position) window to the doc_id and position where it first occurs."""
    keys, doc_ids, positions = windows
    order, starts, sizes = group_by_hash(keys)
    doc_ids = doc_ids[order]
    origins = np.empty((2, len(keys)), np.int64)
    origins[0, order] = first_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, starts), sizes
    )
    masked_positions = np.where(
        doc_ids == first_doc_ids, positions[order], np.iinfo(np.int64).max
    )
    origins[1, order] = np.repeat(np.minimum.reduceat(masked_positions, starts), sizes)
    return origins


def _send_windows(
    window: int, exchange: Exchange, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit window hashes for the shuffle, deduplicating across documents within each block.

    Only the earliest document containing a window emits its hash. Later ones emit repeat records.
    """
    for block in blocks(batches):
        words = split_words(block["text"])
        hashes = hash_all(as_bytes(words.vocabulary))[words.codes]
        offsets = (
            np.arange(len(hashes))
            - (np.cumsum(words.counts) - words.counts)[words.rows]
        )
        starts = np.flatnonzero(offsets + window <= words.counts[words.rows])
        keys = _window_hashes(hashes, window, _KEY_BASE)[starts].view(np.int64)
        # Shard by a separate hash so the collision rate does not grow with corpus size.
        shard_keys = hash_columns(_window_hashes(hashes, window, _ADDRESS_BASE)[starts])
        windows = np.stack(
            [keys, block["doc_id"].to_numpy()[words.rows[starts]], offsets[starts]]
        )
        origins = _find_first_occurrences(windows)
        is_first = origins[0] == windows[1]
        yield exchange.send(_WINDOWS, shard_keys[is_first], *windows[:, is_first])
        repeats = np.vstack([windows[1:, ~is_first], origins[:, ~is_first]])
        yield exchange.send(_REPEATS, hash_columns(repeats[0]), *repeats)


def _read_repeated_windows(shard: Shard) -> Iterator[pa.RecordBatch]:
    windows = shard.take(_WINDOWS, 3)
    origins = _find_first_occurrences(windows)
    is_repeat = origins[0] != windows[1]
    yield pa.record_batch(
        [*windows[1:, is_repeat], *origins[:, is_repeat]], _REPEAT_COLUMNS
    )
    for repeats in shard.stream(_REPEATS):
        yield pa.record_batch(list(repeats), _REPEAT_COLUMNS)


def _merge_consecutive_windows(repeats: DataFrame, window: int) -> DataFrame:
    """Merge windows that are consecutive in both documents into spans.

    Each span has a `start` offset in the origin document and a length in `words`.
    """
    pos = col("origin_place")
    bit = col("origin_place") % _WINDOWS_PER_SPAN
    masks = repeats.groupBy(
        "doc_id",
        "origin_id",
        (pos - bit).alias("base"),
        (col("place") - pos).alias("shift"),
    ).agg(bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias("mask"))

    def find_set_bits(bits: Column) -> Column:
        return F.filter(
            lit(list(range(_WINDOWS_PER_SPAN))), lambda i: bit_get(bits, i) == 1
        )

    mask = col("mask")
    run_starts = find_set_bits(mask.bitwiseAND(bitwise_not(shiftleft(mask, 1))))
    run_ends = find_set_bits(mask.bitwiseAND(bitwise_not(shiftrightunsigned(mask, 1))))
    runs = zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(
            (col("base") + first).cast("int").alias("start"),
            (last - first + window).alias("words"),
        ),
    )
    return masks.select("doc_id", "origin_id", inline(runs))


def find_recurring_passages(
    docs: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return candidate duplicate passages as `doc_id`, `origin_id` and `passage`.

    A document's passages cover all its windows of `window` words that occur in an earlier document.
    The text is extracted from the earlier document (`origin_id`), with single spaces between words.
    """
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    exchange = Exchange.sized_for(spark, text_bytes // _BYTES_PER_WORD)
    messages = exchange.dispatch(docs, partial(_send_windows, window))
    schema = ", ".join(f"{name} long" for name in _REPEAT_COLUMNS)
    repeats = read_shards(messages, _read_repeated_windows, schema)
    with releasing_shuffles(spark):
        spans = scratch.store(_merge_consecutive_windows(repeats, window))

    def extract_passages(words: Column) -> Column:
        def with_passage(span: Column) -> Column:
            passage = array_join(F.slice(words, span["start"] + 1, span["words"]), " ")
            return span.withField("passage", passage)

        return transform("wanted", with_passage)

    join_keys = ["origin_id", "start", "words"]
    lookup = spans.select(*join_keys).distinct().groupBy("origin_id")
    lookup = scratch.store(
        lookup.agg(collect_list(struct("start", "words")).alias("wanted"))
    )
    origin_docs = join_by_document(docs, lookup.toDF("doc_id", "wanted"), "inner")
    passages = bind(regexp_extract_all("text", lit(WORD_PATTERN), 0), extract_passages)
    passages = origin_docs.select(col("doc_id").alias("origin_id"), inline(passages))
    with releasing_shuffles(spark):
        passages = scratch.store(passages)
    return attach(spans, passages, join_keys).select("doc_id", "origin_id", "passage")
