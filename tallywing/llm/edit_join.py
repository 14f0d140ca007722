"""An edit-distance self-join of lines using segment partitioning (Li et al., PVLDB 2011).

If a line is split into `max_edits + 1` segments, any line within `max_edits` edits contains one of
them unchanged, at a nearby position. Each line is indexed by (length, segment number, segment)
and probes the indexes for lengths up to its own with the few substrings that could match.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list

from tallywing.llm.arrays import (
    as_bytes,
    blocks,
    group_by_hash,
    hash_all,
    hash_columns,
    with_memory_release,
)
from tallywing.llm.buckets import TILE_WEIGHT, link_tiles, tile_buckets
from tallywing.llm.corpus import attach, join_by_document, releasing_shuffles
from tallywing.llm.edit_distance import within_edits
from tallywing.llm.parcels import Exchange, Shard, read_shards
from tallywing.storage import Scratch

_ENTRY_SCHEMA = "bucket long, node long, length long, indexed boolean, probing boolean"

# Exchange message types: a block's only entry for a bucket, a marker that a block has multiple
# entries for a bucket, and those entries themselves.
_ALONE, _CROWDED, _KEPT = range(3)

# Hashing uses about 50 bytes of memory per character in a block.
_BLOCK_BYTES = 3 << 19
_HASH_BASE = 0x9E3779B97F4A7C15

# Number of characters in a line that count as one unit of tile weight.
_CHARS_PER_WEIGHT = 2048

# An edit removes at most two character bigrams and adds at most two.
_SIGNATURE_BITS_PER_EDIT = 4
_DETAIL_WORDS = 4


def build_probe_plan(max_edits: int) -> list[tuple[int, int, int]]:
    """Return every (length difference, segment, shift) combination that a line must probe.

    At least one matching segment has no more edits before it than there are segments before it,
    and likewise after it. This bounds its shift from both ends of the line.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _split_lines(block: pa.RecordBatch) -> pa.RecordBatch:
    """Split documents into trimmed, non-blank lines. `node` is the 64-bit hash of a line's text."""
    line_lists = pc.split_pattern(block["text"], "\n")
    doc_indices = pc.list_parent_indices(line_lists)
    texts = pc.ascii_trim_whitespace(line_lists.flatten())
    lines = {
        "doc_id": block["doc_id"].take(doc_indices),
        "line_no": np.arange(len(doc_indices), dtype=np.int32)
        - line_lists.offsets.take(doc_indices).to_numpy(),
        "node": hash_all(as_bytes(texts)).view(np.int64),
        "text": texts,
    }
    return pa.record_batch(lines).filter(pc.not_equal(texts, ""))


def extract_line_positions(docs: DataFrame) -> DataFrame:
    """Return the `doc_id`, `line_no` and `node` of every non-blank line."""

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_split_lines(block).drop_columns("text") for block in blocks(batches))

    return docs.mapInArrow(
        with_memory_release(split_partition), "doc_id long, line_no int, node long"
    )


def _distinct_lines(block: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    lines = _split_lines(block)
    nodes, first_indices = np.unique(lines["node"].to_numpy(), return_index=True)
    return nodes, lines["text"].take(first_indices)


class _SubstringHashes:
    """Computes the polynomial hash of any substring of the loaded text in constant time."""

    def __init__(self):
        self._reserve(0)

    def _reserve(self, size: int) -> None:
        self._powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
        self._inverses = np.full(
            size, pow(_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()
        self._sums = np.zeros(size + 1, np.uint64)

    def load(self, characters: np.ndarray) -> None:
        if len(characters) > len(self._powers):
            self._reserve(len(characters) + min(len(characters), _BLOCK_BYTES) // 8)
        terms = self._sums[1 : len(characters) + 1]
        np.cumsum(
            np.multiply(self._powers[: len(characters)], characters, out=terms),
            out=terms,
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of `texts`, and each text's start offset and length."""
    strings = texts.to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    characters = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return characters, np.cumsum(lengths) - lengths, lengths


def _segment_keys(
    texts: pa.Array, hasher: _SubstringHashes, max_edits: int, min_chars: int
) -> list[np.ndarray]:
    """Return each probe's key, line index, line length and whether the line is indexed by it."""
    characters, starts, lengths = _code_points(texts)
    hasher.load(characters)
    probes = []
    for length_diff, segment, shift in build_probe_plan(max_edits):
        line_indices = np.flatnonzero(lengths - length_diff >= min_chars)
        target_lengths = lengths[line_indices] - length_diff
        probe_starts, probe_ends = (
            starts[line_indices] + shift + target_lengths * boundary // (max_edits + 1)
            for boundary in (segment, segment + 1)
        )
        keys = hash_columns(
            target_lengths * (max_edits + 1) + segment,
            hasher.between(probe_starts, probe_ends),
        )
        indexed = np.full(len(line_indices), length_diff == shift == 0, np.int64)
        probes.append((keys, line_indices, lengths[line_indices], indexed))
    return [np.concatenate(column) for column in zip(*probes)]


def _send_entries(
    max_edits: int,
    min_chars: int,
    exchange: Exchange,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send bucket entries. A bucket's shard gets one record per block, even for a hot bucket."""
    hasher = _SubstringHashes()
    for nodes, texts in map(_distinct_lines, blocks(batches, max_bytes=_BLOCK_BYTES)):
        keys, line_indices, lengths, indexed = _segment_keys(
            texts, hasher, max_edits, min_chars
        )
        # The upper 32 bits of a bucket id are its shard, which takes no extra space in a message.
        buckets = exchange.shard_of(keys) << 32 | (keys >> 32).view(np.int64)
        order, starts, sizes = group_by_hash(hash_columns(buckets))
        entries, is_singleton = (
            buckets,
            nodes[line_indices],
            lengths,
            indexed,
        ), np.zeros(len(order), bool)
        is_singleton[order[starts[sizes == 1]]] = True
        singletons, candidates = (
            [column[mask] for column in entries]
            for mask in (is_singleton, ~is_singleton)
        )
        multi_entry_buckets = buckets[order[starts[sizes > 1]]]
        yield exchange.send(_ALONE, singletons[0] >> 32, *singletons)
        yield exchange.send(_CROWDED, multi_entry_buckets >> 32, multi_entry_buckets)
        yield exchange.send(
            _KEPT, hash_columns(candidates[0], candidates[1]), *candidates
        )


def _filter_candidate_entries(shard: Shard) -> Iterator[pa.RecordBatch]:
    """Drop the entries that cannot form a candidate pair, which are the vast majority."""

    def to_record_batch(entries: np.ndarray) -> pa.RecordBatch:
        bucket, node, length, indexed = entries
        flags = {"indexed": indexed == 1, "probing": np.ones(len(indexed), bool)}
        return pa.record_batch(
            {"bucket": bucket, "node": node, "length": length, **flags}
        )

    singletons = shard.take(_ALONE, 4)
    order, starts, sizes = group_by_hash(hash_columns(singletons[0]))
    buckets = singletons[0][order[starts]]
    nodes = singletons[1][order]
    indexed = singletons[3][order]
    has_multiple_nodes = np.minimum.reduceat(nodes, starts) != np.maximum.reduceat(
        nodes, starts
    )
    is_candidate = has_multiple_nodes & (np.maximum.reduceat(indexed, starts) == 1)
    for [multi_entry_buckets] in shard.stream(_CROWDED):
        is_candidate |= pc.is_in(buckets, pa.array(multi_entry_buckets)).to_numpy(
            zero_copy_only=False
        )
    yield to_record_batch(singletons[:, order[np.repeat(is_candidate, sizes)]])
    yield from map(to_record_batch, shard.stream(_KEPT))


def _compute_signatures(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """Compute the `signature` and `detail` bit signatures of each text.

    Each character bigram flips one bit of `detail`, so an edit changes only a few bits.
    `signature` is `detail` XOR-folded to 64 bits, which is faster to compare but less selective.
    """
    characters, starts, lengths = _code_points(texts)
    hashes = hash_columns(characters.astype(np.uint64) << 32 | np.roll(characters, -1))
    bit_masks = np.uint64(1) << (hashes >> 58)
    word_indices = hashes.astype(np.uint8) % _DETAIL_WORDS
    bit_masks[starts + lengths - 1] = 0
    words = [
        np.bitwise_xor.reduceat(bit_masks * (word_indices == i), starts)
        for i in range(_DETAIL_WORDS)
    ]
    details = pa.array([row.tobytes() for row in np.stack(words, axis=1)], pa.binary())
    return {"signature": np.bitwise_xor.reduce(words).view(np.int64), "detail": details}


def _fetch_line_texts(
    docs: DataFrame, line_positions: DataFrame, nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the text and signatures of `nodes`, reading each from the first document with it."""

    def extract_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=_BLOCK_BYTES):
            block_nodes, texts = _distinct_lines(block)
            is_requested = np.isin(block_nodes, block["nodes"].flatten())
            block_nodes = block_nodes[is_requested]
            texts = texts.filter(is_requested)
            yield pa.record_batch(
                {"node": block_nodes, "text": texts, **_compute_signatures(texts)}
            )

    first_doc_ids = line_positions.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes_by_doc = (
        first_doc_ids.join(nodes, "node", "left_semi")
        .groupBy("doc_id")
        .agg(collect_list("node"))
    )
    source_docs = join_by_document(
        docs, scratch.store(nodes_by_doc.toDF("doc_id", "nodes")), "inner"
    )
    return source_docs.mapInArrow(
        with_memory_release(extract_lines),
        "node long, text string, signature long, detail binary",
    )


def find_similar_lines(
    docs: DataFrame,
    line_positions: DataFrame,
    scratch: Scratch,
    max_edits: int,
    min_chars: int,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return edges (`left`, `right`) that connect all lines within `max_edits` edits.

    Only lines of at least `min_chars` characters are compared, and only candidate lines have their
    text shuffled. `line_positions` is the stored output of `extract_line_positions(docs)`.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars.")
    spark = docs.sparkSession
    exchange = Exchange.sized_for(
        spark, line_positions.count() * len(build_probe_plan(max_edits))
    )
    messages = exchange.dispatch(docs, partial(_send_entries, max_edits, min_chars))
    entries = read_shards(messages, _filter_candidate_entries, _ENTRY_SCHEMA)
    with releasing_shuffles(spark):
        entries = scratch.store(entries.distinct())

    weight = ceil(col("length") / _CHARS_PER_WEIGHT)
    tiles = scratch.store(
        tile_buckets(entries, weight, scratch, tile_weight).drop("length")
    )
    texts = scratch.store(
        _fetch_line_texts(docs, line_positions, tiles.select("node"), scratch)
    )
    return link_tiles(
        attach(tiles, texts, "node"),
        _SIGNATURE_BITS_PER_EDIT * max_edits,
        partial(within_edits, max_edits=max_edits),
    )
