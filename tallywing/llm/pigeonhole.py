"""Hamming distance search using the generalised pigeonhole principle (Qin et al., ICDE 2018).

Split the 64 bits into m partitions and assign each a threshold of at least -1, such that the
thresholds sum to `max_distance - m + 1`. Two fingerprints within `max_distance` are then within
the threshold of at least one partition. Any such allocation finds every neighbour, so each
fingerprint uses its lowest-cost allocation. A threshold of -1 skips a partition, which lets a
fingerprint avoid probing a hot bucket.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np

from tallywing.llm.arrays import hash_columns

FINGERPRINT_BITS = 64

# Maximum width of a partition segment. Exact per-segment histograms estimate candidate counts.
PIECE_BITS = 16

# Shuffling one more probe costs about as much as verifying this many candidates.
PROBE_COST = 200.0

BitPartition = list[int]


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    raw_bytes = np.ascontiguousarray(values, "<u8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, FINGERPRINT_BITS)


def _probe_count(width: int, threshold: int) -> int:
    return sum(comb(width, flips) for flips in range(threshold + 1))


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [(total + part) // num_parts for part in range(num_parts)]


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost partition count. Larger corpora get fewer, wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        allocations = zip(
            _split_evenly(FINGERPRINT_BITS, num_partitions),
            _split_evenly(max_distance + 1, num_partitions),
        )
        return sum(
            PROBE_COST
            + _probe_count(width, units - 1)
            * (PROBE_COST + num_fingerprints / 2**width)
            for width, units in allocations
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, num_partitions: int
) -> list[BitPartition]:
    """Build each partition by greedily adding the unassigned bit most correlated with its bits.

    `cooccurrence[i, j]` is the number of fingerprints with both bits set.
    """
    frequencies = cooccurrence / max(num_fingerprints, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(abs_correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in _split_evenly(FINGERPRINT_BITS, num_partitions):
        selected = []
        while len(selected) < width:
            selected.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, selected or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(selected)
    return partitions


def _split_partition(partition: BitPartition) -> list[np.ndarray]:
    return np.array_split(partition, -(-len(partition) // PIECE_BITS))


def extract_segment_values(
    fingerprints: np.ndarray, partitions: list[BitPartition]
) -> np.ndarray:
    """Return every fingerprint's value in each segment, one row per segment in partition order."""
    bits = unpack_bits(fingerprints)
    segments = [
        segment for partition in partitions for segment in _split_partition(partition)
    ]
    return np.stack(
        [bits[:, segment] @ (1 << np.arange(len(segment))) for segment in segments]
    )


def compute_distance_fractions(histograms: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the fraction of fingerprints `d` bits from `value`, indexed `[segment, d, value]`."""
    fractions = np.zeros(
        (len(histograms), max_distance + 1, 1 << PIECE_BITS), np.float32
    )
    fractions[:, 0] = histograms / histograms.sum(axis=1, keepdims=True).clip(1)
    values = np.arange(1 << PIECE_BITS)
    for bit in range(PIECE_BITS):
        fractions[:, 1:] += fractions[:, :-1, values ^ (1 << bit)]
    return fractions


def estimate_costs(
    fingerprints: np.ndarray,
    partitions: list[BitPartition],
    distance_fractions: np.ndarray,
    num_indexed: int,
) -> np.ndarray:
    """Estimate candidates plus probe cost, indexed `[partition, threshold + 1, fingerprint]`."""
    distances = range(distance_fractions.shape[1])
    segments = zip(distance_fractions, extract_segment_values(fingerprints, partitions))
    costs = np.zeros((len(partitions), len(distances) + 1, len(fingerprints)))
    for partition_index, partition in enumerate(partitions):
        distance_probs = np.eye(len(distances), 1)
        for _ in _split_partition(partition):
            table, values = next(segments)
            segment_probs, previous_probs = table[:, values], distance_probs
            distance_probs = [
                sum(previous_probs[d - e] * segment_probs[e] for e in range(d + 1))
                for d in distances
            ]
        probe_counts = np.array(
            [float(_probe_count(len(partition), d)) for d in distances]
        )
        costs[partition_index, 1:] = (
            num_indexed * np.cumsum(distance_probs, axis=0)
            + PROBE_COST * probe_counts[:, None]
        )
    return costs


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the cheapest valid thresholds by dynamic programming, as `[partition, fingerprint]`.

    A threshold of t uses t + 1 units, and the full budget of `max_distance + 1` must be used.
    """
    num_partitions, num_choices, num_fingerprints = costs.shape
    min_costs, backpointers = costs[0], [
        np.repeat(np.arange(num_choices)[:, None], num_fingerprints, axis=1)
    ]
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(num_choices)
        ]
        min_costs = np.stack([option.min(axis=0) for option in options])
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
    units = np.empty((num_partitions, num_fingerprints), np.int64)
    remaining = np.full(num_fingerprints, num_choices - 1)
    for partition_index in reversed(range(num_partitions)):
        units[partition_index] = backpointers[partition_index][
            remaining, np.arange(num_fingerprints)
        ]
        remaining -= units[partition_index]
    return units - 1


def generate_bucket_entries(
    fingerprints: np.ndarray, partitions: list[BitPartition], thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, bool, np.ndarray]]:
    """Yield batches of (bucket, fingerprint index, indexed flag, probe flag).

    A fingerprint is indexed under its own value in every partition, and probes all values
    within that partition's threshold.
    """
    for partition_index, (partition, partition_thresholds) in enumerate(
        zip(partitions, thresholds)
    ):
        masks = [1 << bit for bit in partition]
        values = fingerprints & np.uint64(sum(masks))
        for distance in range(partition_thresholds.max(initial=0) + 1):
            flip_masks = np.array(
                [sum(bits) for bits in combinations(masks, distance)], np.uint64
            )
            row_indices = np.flatnonzero(
                (partition_thresholds >= distance) | (distance == 0)
            )
            probe_values = (values[row_indices, None] ^ flip_masks).ravel()
            row_indices = np.repeat(row_indices, len(flip_masks))
            buckets = hash_columns(
                np.full(len(probe_values), partition_index), probe_values
            ).view(np.int64)
            yield buckets, row_indices, distance == 0, partition_thresholds[
                row_indices
            ] >= distance
