"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tallywing.llm.corpus import attach
from tallywing.storage import Scratch

# Once the contracted graph has at most this many edges, it is solved in a single task.
MAX_EDGES_PER_TASK = 500_000


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label in-memory nodes `0..num_nodes-1` with the smallest node ID in their component."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        labels = label_components(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})


def _select_leaders(edges: DataFrame, round_index: int) -> DataFrame:
    """Select each node's leader: the node or neighbour with the lowest random rank this round."""

    def with_rank(node_col: str):
        return struct(
            xxhash64(node_col, lit(round_index)).alias("rank"),
            col(node_col).alias("node"),
        )

    candidates = edges.select(
        explode(array("left", "right")).alias("node"),
        least(with_rank("left"), with_rank("right")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer.node", "offer.rank").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    edges = attach(edges, leaders.toDF("left", "one"), "left")
    edges = attach(edges, leaders.toDF("right", "other"), "right").filter(
        "one != other"
    )
    return edges.select(
        least("one", "other").alias("left"), greatest("one", "other").alias("right")
    ).distinct()


def connected_components(
    edges: DataFrame, scratch: Scratch, max_links_in_a_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return `node` and `component` (a representative node) for every `left` or `right` endpoint.

    Each round contracts nodes into their neighbours and is materialized, so losing an executor
    recomputes at most one round. The expected number of rounds is logarithmic, even for long
    chains, and no task has to hold a full component or adjacency list in memory.
    """
    edges, leaders_by_round = scratch.store(edges), []
    while not leaders_by_round or edges.count() > max_links_in_a_task:
        leaders_by_round.append(
            scratch.store(_select_leaders(edges, len(leaders_by_round)))
        )
        edges = scratch.store(_contract_edges(edges, leaders_by_round[-1]))
    labels = scratch.store(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "node long, component long"
        )
    )
    for leaders in reversed(leaders_by_round):
        joined_df = attach(
            leaders, labels.toDF("leader", "component"), "leader", "left"
        )
        component = coalesce("component", "leader").alias("component")
        labels = scratch.store(joined_df.select("node", component))
    return labels
