"""Detect near-duplicate documents using SimHash fingerprints (Charikar, STOC 2002)."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallywing.llm.arrays import as_bytes, blocks, hash_all, with_memory_release
from tallywing.llm.buckets import TILE_WEIGHT, link_tiles, tile_buckets
from tallywing.llm.components import connected_components
from tallywing.llm.corpus import attach, documents
from tallywing.llm.pigeonhole import (
    FINGERPRINT_BITS,
    PIECE_BITS,
    allocate_thresholds,
    generate_bucket_entries,
    compute_distance_fractions,
    estimate_costs,
    group_correlated_bits,
    choose_partition_count,
    extract_segment_values,
    unpack_bits,
)
from tallywing.storage import Scratch, materialize

_ENTRY_SCHEMA = (
    "bucket long, node long, signature long, indexed boolean, probing boolean"
)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    hashes = hash_all(map(b" ".join, shingles))
    bit_counts = unpack_bits(hashes).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2, bitorder="little").tobytes()


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's `doc_id` and 64-bit SimHash `fingerprint`.

    A fingerprint bit is set if it is set in more than half of the shingle hashes. Words are split
    on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle is treated as a single
    shingle, and text with no words has fingerprint 0.
    """

    def fingerprint_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            packed = b"".join(
                _compute_simhash(text, shingle_words)
                for text in as_bytes(block["text"])
            )
            values = np.frombuffer(packed, "<i8")
            yield pa.record_batch({"doc_id": block["doc_id"], "fingerprint": values})

    return documents(docs).mapInArrow(
        with_memory_release(fingerprint_partition), "doc_id long, fingerprint long"
    )


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _sum_counts(
    nodes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `count_fn` to each batch of fingerprints and sum the resulting fixed-shape arrays."""
    shape = count_fn(np.empty(0, np.uint64)).shape

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_fingerprints_as_uint64(batch)) for batch in batches),
            np.zeros(shape, np.int64),
        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partial_counts = nodes.select("fingerprint").mapInArrow(
        count_partition, "cell long, n long"
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(shape, np.int64)
    total.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return total


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    bits = unpack_bits(values).astype(np.float64)
    return (bits.T @ bits).astype(np.int64)


def _build_bucket_entries(
    nodes: DataFrame, max_distance: int, num_parts: int | None
) -> DataFrame:
    """Fit bit partitions and cost estimates on all fingerprints; emit index and probe entries."""
    num_nodes = nodes.count()
    cooccurrences = _sum_counts(nodes, _count_bit_cooccurrences)
    num_parts = num_parts or choose_partition_count(num_nodes, max_distance)
    bit_partitions = group_correlated_bits(cooccurrences, num_nodes, num_parts)

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        segments = extract_segment_values(values, bit_partitions)
        return np.stack(
            [np.bincount(segment, minlength=1 << PIECE_BITS) for segment in segments]
        )

    fractions = compute_distance_fractions(
        _sum_counts(nodes, compute_histograms), max_distance
    )
    broadcast_fractions = nodes.sparkSession.sparkContext.broadcast(fractions)

    def generate_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _fingerprints_as_uint64(batch)
            costs = estimate_costs(
                values, bit_partitions, broadcast_fractions.value, num_nodes
            )
            entries = generate_bucket_entries(
                values, bit_partitions, allocate_thresholds(costs)
            )
            for buckets, row_indices, indexed, probing in entries:
                yield pa.record_batch(
                    {
                        "bucket": buckets,
                        "node": batch["node"].take(row_indices),
                        "signature": batch["fingerprint"].take(row_indices),
                        "indexed": np.full(len(row_indices), indexed),
                        "probing": probing,
                    }
                )

    return nodes.mapInArrow(generate_entries, _ENTRY_SCHEMA)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    num_bit_partitions: int | None = None,
    tile_size: int = TILE_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the connected component's lowest `doc_id`.

    Two fingerprints are connected if their Hamming distance is at most `max_distance`. Identical
    fingerprints are deduplicated before the search. The result is exact: `num_bit_partitions`
    (chosen from the fingerprint count by default) and `tile_size` only affect performance.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}.")
    with Scratch(fingerprints.sparkSession) as scratch:
        fingerprints = scratch.store(fingerprints.select("doc_id", "fingerprint"))
        nodes = scratch.store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        entries = scratch.store(
            _build_bucket_entries(nodes, max_distance, num_bit_partitions)
        )
        edges = link_tiles(
            tile_buckets(entries, lit(1), scratch, tile_size), max_distance
        )
        components = connected_components(edges, scratch)
        min_doc_ids = components.groupBy("component").agg(
            F.min("node").alias("smallest")
        )
        clustered = attach(
            attach(fingerprints, nodes, "fingerprint"), components, "node", "left"
        )
        clustered = clustered.withColumn("component", coalesce("component", "node"))
        clustered = attach(clustered, scratch.store(min_doc_ids), "component", "left")
        component_id = coalesce("smallest", "node").alias("component_id")
        return materialize(clustered.select("doc_id", "fingerprint", component_id))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (its cluster's lowest ID).

    Filter on `doc_id == component_id` to keep one document per cluster.
    Null, empty and blank texts all have fingerprint 0, so they fall in the same cluster.
    """
    return cluster_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)
