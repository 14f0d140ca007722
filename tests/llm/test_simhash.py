"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tallywing.llm import pigeonhole
from tallywing.llm.queries import near_duplicate_groups
from tallywing.llm.simhash import cluster_fingerprints
from tests.llm.support import (
    index_by_doc_id,
    lower,
    find_connected_components,
    read_document_texts,
    split_words,
)


def fingerprint(text):
    words = split_words(lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_groups_match_brute_force(result_of, folder):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in read_document_texts(folder).items()
    }
    assert index_by_doc_id(result_of(near_duplicate_groups, folder)) == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_id,
        }
        for doc_id, component_id in groups(fingerprints, 3).items()
    }


@pytest.mark.parametrize(
    ("distance", "partitions"), [(3, None), (3, 2), (5, 3), (0, None)]
)
def test_finds_all_near_duplicates_in_dense_and_skewed_fingerprints(
    spark, distance, partitions
):
    rng = random.Random(distance)
    fingerprints = [
        rng.getrandbits(64) & rng.choice([-1, 0xFFFF_FF00_0000_00FF])
        for _ in range(200)
    ]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    signed_rows = list(
        enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    )
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    result_df = cluster_fingerprints(
        fingerprints_df, distance, partitions, tile_size=16
    )
    assert dict(result_df.drop("fingerprint").collect()) == groups(
        dict(enumerate(fingerprints)), distance
    )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    latent_factors = rng.integers(2, size=(2000, 4))
    bits = latent_factors[:, np.arange(64) % 4] ^ (rng.random((2000, 64)) < 0.2)
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(factor, 64, 4)) for factor in range(4)
    ]


def test_allocated_thresholds_are_valid_and_minimize_cost():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    valid_allocations = [
        alloc for alloc in product(range(5), repeat=3) if sum(alloc) == 4
    ]
    for query_costs, query_thresholds in zip(costs.transpose(2, 0, 1), thresholds.T):
        min_cost = min(
            query_costs[range(3), alloc].sum() for alloc in valid_allocations
        )
        assert query_costs[range(3), query_thresholds + 1].sum() == pytest.approx(
            min_cost
        )


def test_fingerprint_skips_partition_with_hot_bucket():
    fingerprints = np.random.default_rng(0).integers(
        1 << 63, size=30_000, dtype=np.uint64
    )
    fingerprints[:10_000] &= ~np.uint64(0xFFFF)
    partitions = [list(range(start, start + 16)) for start in range(0, 64, 16)]
    segments = pigeonhole.extract_segment_values(fingerprints, partitions)
    histograms = np.stack(
        [np.bincount(segment, minlength=1 << 16) for segment in segments]
    )
    fractions = pigeonhole.compute_distance_fractions(histograms, 3)
    costs = pigeonhole.estimate_costs(
        fingerprints[[0, -1]], partitions, fractions, len(fingerprints)
    )
    hot_thresholds, normal_thresholds = pigeonhole.allocate_thresholds(costs).T.tolist()
    assert hot_thresholds[0] == -1 and sorted(hot_thresholds) == [-1, 0, 0, 1]
    assert normal_thresholds == [0, 0, 0, 0]


def test_larger_corpora_get_wider_partitions():
    assert [
        pigeonhole.choose_partition_count(10**power, 3) for power in (5, 8, 11)
    ] == [4, 3, 2]
