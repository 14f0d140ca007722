"""The probe-and-verify stage of a similarity join, for buckets of any size.

An *entry* assigns a `node` to a `bucket` as `indexed`, `probing` or both. Each probing node is
compared with the bucket's indexed nodes. Skewed buckets are split into size-bounded tiles that
are distributed across tasks. Each tile emits a spanning forest of its matches, which preserves
connectivity without ever producing more edges than nodes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_list,
    explode,
    length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallywing.llm.arrays import flatten_to_bytes, with_memory_release
from tallywing.llm.components import label_components
from tallywing.llm.corpus import attach
from tallywing.storage import Scratch

TILE_WEIGHT = 1024

# Batch size for filtering out pairs that are already connected.
_PAIRS_PER_STEP = 256

MatchPredicate = Callable[[str, str], bool]


def tile_buckets(
    entries: DataFrame, weight: Column, scratch: Scratch, tile_weight: int = TILE_WEIGHT
) -> DataFrame:
    """Replicate materialized `entries` so that each candidate pair in a bucket shares one `tile`.

    A tile's probing and indexed entries each have a total weight of about `tile_weight`. Buckets
    that cannot produce a pair are dropped.
    """

    def count_splits(role: str) -> Column:
        return ceil(F.sum(when(col(role), weight)) / tile_weight)

    grid_sizes = (
        entries.groupBy("bucket")
        .agg(
            count_splits("probing").alias("rows"),
            count_splits("indexed").alias("columns"),
            (F.min("node") != F.max("node")).alias("shared"),
        )
        .filter("shared AND rows > 0 AND columns > 0")
        .drop("shared")
    )
    num_rows = col("rows")
    num_columns = col("columns")
    tile = col("tile")
    row = pmod(xxhash64("node"), num_rows)
    column = pmod(xxhash64("node"), num_columns)
    empty_array = array().cast("array<long>")
    row_tiles = sequence(row * num_columns, (row + 1) * num_columns - 1)
    column_tiles = sequence(column, num_rows * num_columns - 1, num_columns)
    tiles = array_union(
        when(col("probing"), row_tiles).otherwise(empty_array),
        when(col("indexed"), column_tiles).otherwise(empty_array),
    )
    return (
        attach(entries, scratch.store(grid_sizes), "bucket")
        .withColumn("tile", explode(tiles))
        .withColumns(
            {
                "probing": col("probing")
                & (tile - tile % num_columns == row * num_columns),
                "indexed": col("indexed") & (tile % num_columns == column),
            }
        )
        .drop("rows", "columns")
    )


def _rank_candidate_pairs(
    detail_signatures: pa.Array, left: np.ndarray, right: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs with detail signatures within Hamming distance `max_bits`, closest first."""
    words = (
        flatten_to_bytes(detail_signatures)[0]
        .view(np.uint64)
        .reshape(len(detail_signatures), -1)
    )
    distances = sum(
        np.bitwise_count(word[left] ^ word[right]).astype(np.uint16) for word in words.T
    )
    candidates = np.flatnonzero(distances <= max_bits)
    order = candidates[np.argsort(distances[candidates], kind="stable")]
    return left[order], right[order]


def _label_confirmed_components(
    texts: list[str], left: np.ndarray, right: np.ndarray, is_match: MatchPredicate
) -> np.ndarray:
    """Label the components formed by pairs that pass `is_match`, skipping already connected pairs."""
    labels = np.arange(len(texts))
    for start in range(0, len(left), _PAIRS_PER_STEP):
        left_batch, right_batch = (
            endpoints[start : start + _PAIRS_PER_STEP] for endpoints in (left, right)
        )
        is_unmerged = labels[left_batch] != labels[right_batch]
        for i, j in zip(
            left_batch[is_unmerged].tolist(), right_batch[is_unmerged].tolist()
        ):
            if labels[i] != labels[j] and is_match(texts[i], texts[j]):
                labels[labels == labels[i]] = labels[j]
    return labels


def _link_matching_nodes(
    max_bits: int, is_match: MatchPredicate | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        nodes, signatures, probing, indexed = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("node", "signature", "probing", "indexed")
        )
        signatures = signatures.view(np.uint64)
        root_indices = np.arange(len(nodes))
        end_offsets = np.cumsum(batch["members"].value_lengths().to_numpy()).tolist()
        for start, end in zip([0, *end_offsets], end_offsets):
            tile_signatures = signatures[start:end]
            [probes], [targets] = (
                probing[start:end].nonzero(),
                indexed[start:end].nonzero(),
            )
            is_close = (
                np.bitwise_count(
                    tile_signatures[probes, None] ^ tile_signatures[targets]
                )
                <= max_bits
            )
            rows, columns = (is_close & (probes[:, None] > targets)).nonzero()
            if not len(rows):
                continue
            pairs = probes[rows], targets[columns]
            if is_match is None:
                labels = label_components(end - start, *pairs)
            else:
                pairs = _rank_candidate_pairs(
                    members.field("detail")[start:end], *pairs, max_bits
                )
                texts = members.field("text")[start:end].to_pylist()
                labels = _label_confirmed_components(texts, *pairs, is_match)
            root_indices[start:end] = start + labels
        is_non_root = nodes != nodes[root_indices]
        yield pa.record_batch(
            {"left": nodes[is_non_root], "right": nodes[root_indices[is_non_root]]}
        )


def link_tiles(
    tiles: DataFrame, max_bits: int, is_match: MatchPredicate | None = None
) -> DataFrame:
    """Return edges (`left`, `right`) that connect all matching nodes within each tile.

    Nodes match if their 64-bit `signature` values are within Hamming distance `max_bits`. If
    `is_match` is given, the same limit applies to `detail`, a longer binary signature, and their
    `text` values must pass `is_match`. Each node probes only the nodes that sort before it: by
    text length (if `is_match` is given), then by node ID.
    """
    member_fields = ["node", "signature", "probing", "indexed"]
    if is_match is not None:
        member_fields = [
            length("text").alias("length"),
            *member_fields,
            "detail",
            "text",
        ]
    members = sort_array(collect_list(struct(*member_fields))).alias("members")
    grouped_df = (
        tiles.repartition("bucket", "tile").groupBy("bucket", "tile").agg(members)
    )
    link_nodes = partial(_link_matching_nodes, max_bits, is_match)
    return grouped_df.select("members").mapInArrow(
        with_memory_release(link_nodes), "left long, right long"
    )
