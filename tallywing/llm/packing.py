"""Pack documents into training sequences that each have the same mixture of sources."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    getbit,
    lit,
    rpad,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallywing.llm.arrays import blocks, expand_counts, with_memory_release
from tallywing.llm.corpus import attach, documents, join_by_document
from tallywing.llm.round_robin import DeficitRoundRobin, NestedRoundRobin
from tallywing.llm.tokens import TOKEN_ID_DTYPE, decompress_ids, tokenize
from tallywing.storage import Scratch, materialize

_PIECE_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)

_DOCUMENTS_PER_RANGE = 50_000
_MIN_RANGE_BITS = 10

# Weight for a queue with a zero share, so it is scheduled only after the others are exhausted.
_MIN_QUEUE_WEIGHT = 1e-12


def _assign_queues(tokens_df: DataFrame, target_sources: list[str]) -> DataFrame:
    """Assign each document a `queue` (0 if its source has no target) and a source hash, `leaf`."""
    queue = array_position(lit(target_sources).cast("array<string>"), col("source"))
    queue = coalesce(queue, lit(0)).alias("queue")
    return tokens_df.select(
        "doc_id", "doc_tokens", queue, xxhash64("source").alias("leaf")
    )


def _build_queue_scheduler(
    sizes_df: DataFrame, targets: Mapping[str, float], window: int
) -> DeficitRoundRobin:
    """Build the round-robin scheduler over the shared queue and one queue per target source."""
    tokens_by_queue = dict(sizes_df.groupBy("queue").agg(F.sum("tokens")).collect())
    totals = np.array(
        [tokens_by_queue.get(queue, 0) for queue in range(len(targets) + 1)]
    )
    shares = np.array([1 - sum(targets.values()), *targets.values()], float)
    return DeficitRoundRobin(totals, shares.clip(_MIN_QUEUE_WEIGHT), window)


def _forks(sizes_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the branch nodes (`forks`) from the root of a queue's tree to each of its sources.

    The tree is a binary trie over the bits of `leaf`.
    """
    paths_df = sizes_df.withColumn(
        "bit", explode(sequence(lit(0), lit(63)))
    ).withColumns(
        {
            "node": expr("shiftrightunsigned(shiftrightunsigned(leaf, bit), 1)"),
            "second": getbit("leaf", "bit").cast("long"),
        }
    )
    node_keys = ["queue", "bit", "node"]
    tokens = col("tokens")
    branch = col("second")
    branch_totals_df = paths_df.groupBy(node_keys).agg(
        F.sum(tokens * (1 - branch)).alias("early"),
        F.sum(tokens * branch).alias("late"),
    )
    paths_df = attach(
        paths_df,
        scratch.store(branch_totals_df.filter("early > 0 AND late > 0")),
        node_keys,
    )
    fork = struct(
        "bit",
        when(branch == 1, col("late")).otherwise(col("early")).alias("own"),
        when(branch == 1, -col("early")).otherwise(col("late")).alias("other"),
    )
    path_from_root = sort_array(collect_list(fork), asc=False)
    return paths_df.groupBy("queue", "leaf").agg(path_from_root.alias("forks"))


def _compute_source_offsets(queued_df: DataFrame, seed: int) -> DataFrame:
    """Compute each document's token offset (`ahead`) within its source, in a seeded random order.

    To avoid skew, the cumulative sum is computed within ranges of that order and then over the
    range totals, so the largest source is spread over as many tasks as any other.
    """
    range_bits = max(
        _MIN_RANGE_BITS, (queued_df.count() // _DOCUMENTS_PER_RANGE).bit_length()
    )
    sort_key = xxhash64("doc_id", lit(seed))
    source_keys = ["queue", "leaf"]
    queued_df = queued_df.withColumn("range", shiftright(sort_key, 64 - range_bits))

    def sum_preceding_tokens(window):
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("doc_tokens").over(frame) - col("doc_tokens")

    ranges_df = queued_df.groupBy(*source_keys, "range").agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    range_offset = sum_preceding_tokens(
        Window.partitionBy(*source_keys).orderBy("range")
    ).alias("before")
    local_offset = sum_preceding_tokens(
        Window.partitionBy(*source_keys, "range").orderBy(sort_key, "doc_id")
    )
    return queued_df.join(
        ranges_df.select(*source_keys, "range", range_offset), [*source_keys, "range"]
    ).select("doc_id", *source_keys, (col("before") + local_offset).alias("ahead"))


def _unpack_forks(forks: pa.ListArray) -> np.ndarray:
    """Return the `own` and `other` branch totals, indexed by document and depth.

    Shorter paths are padded with zeros, which act as no-op splits.
    """
    depths = forks.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    branch_totals = np.zeros((2, len(forks), depths.max(initial=0)), np.int64)
    for totals, name in zip(branch_totals, ("own", "other")):
        totals[expand_counts(depths)] = forks.flatten().field(name).to_numpy()
    return branch_totals


def _split_into_pieces(
    queue_scheduler: DeficitRoundRobin, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "compressed_ids"):
        scheduler = NestedRoundRobin(
            queue_scheduler, block["queue"].to_numpy(), *_unpack_forks(block["forks"])
        )
        doc_indices, starts, lengths, positions = scheduler.cut(
            np.arange(len(block)),
            *[block[name].to_numpy() for name in ("ahead", "doc_tokens")],
        )
        # The pieces are contiguous in the block's token id buffer, so no copy is needed.
        offsets = (np.r_[0, np.cumsum(lengths)] * TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [
            None,
            *map(pa.py_buffer, (offsets, decompress_ids(block["compressed_ids"]))),
        ]
        yield pa.record_batch(
            {
                **{
                    name: block[name].take(doc_indices)
                    for name in ("doc_id", "source", "doc_tokens")
                },
                "start": starts,
                "length": lengths,
                "sequence_id": positions // scheduler.window,
                "offset": positions % scheduler.window,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
            }
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    targets: Mapping[str, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces that fill sequences of `window` tokens; only the last is short.

    Each piece has its document's `doc_id`, `source` and `doc_tokens`, its `start` and `length` in
    the document, its `sequence_id` and `offset` in that sequence, and its `ids` as little-endian
    uint32.

    `targets` maps sources to their share of every sequence, until their tokens are exhausted. Any
    number of other sources split the remaining share in proportion to their sizes, each with its
    own deficit counter. Without `targets`, every source therefore keeps its share of the corpus
    through the last sequence. A null or missing `source` is treated as a single source. A null or
    empty text yields only `end_id`. The result depends on `seed`, not on input partitioning.
    """
    if targets and (min(targets.values()) < 0 or sum(targets.values()) > 1 + 1e-9):
        raise ValueError("Target shares must not be negative or add up to more than 1.")
    docs = documents(docs, source="source" if "source" in docs.columns else lit(None))
    tokens_df = materialize(tokenize(docs, tokenizer_file, end_id))
    targets = targets or {}
    with Scratch(docs.sparkSession) as scratch:
        queued_df = _assign_queues(tokens_df, list(targets))
        sizes_df = queued_df.groupBy("queue", "leaf").agg(
            F.sum("doc_tokens").alias("tokens")
        )
        sizes_df, offsets_df = scratch.store_all(
            sizes_df, _compute_source_offsets(queued_df, seed)
        )
        scheduler = _build_queue_scheduler(sizes_df, targets, window)
        forks_df = scratch.store(_forks(sizes_df, scratch))
        offsets_df = materialize(
            attach(offsets_df, forks_df, ["queue", "leaf"], "left").drop("leaf")
        )
    return join_by_document(tokens_df, offsets_df).mapInArrow(
        with_memory_release(partial(_split_into_pieces, scheduler)), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces_df: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with `sequence_id`, `n_tokens` and `ids`.

    `ids` is padded to `window` tokens unless the token count is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    n_tokens = F.sum("length")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
    )
    padded_ids = rpad(
        ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
    )
    return pieces_df.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"), padded_ids.alias("ids")
    )
