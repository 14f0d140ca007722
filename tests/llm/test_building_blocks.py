"""Tests for document preparation, hashing, message exchange, connected components and bucket tiling."""

import logging
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit, rand

from tallywing.llm import corpus as shared
from tallywing.llm.arrays import hash_words, hash_columns
from tallywing.llm.buckets import link_tiles, tile_buckets
from tallywing.llm.components import connected_components
from tallywing.llm.parcels import MESSAGE_SCHEMA, Exchange, read_shards
from tallywing.storage import Scratch
from tests.llm.support import find_connected_components


def test_deduplicates_by_doc_id_and_logs_dropped_rows(spark, caplog):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    with caplog.at_level(logging.WARNING, "tallywing"):
        docs_df = shared.documents(
            spark.createDataFrame(rows, "doc_id int, text string")
        )
    assert sorted(docs_df.collect()) == [(1, "b"), (2, "")]
    assert (
        "1 rows have no doc_id" in caplog.text
        and "3 rows repeat a doc_id" in caplog.text
    )


@pytest.mark.parametrize(("chosen", "most_rows"), [(None, 42), ("1m", 11)])
def test_uses_small_arrow_batches_unless_overridden_by_session(
    spark, chosen, most_rows
):
    def get_batch_sizes(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    docs_df = session.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat('x', 100000) AS text"
    )
    assert max(
        shared.documents(docs_df).mapInArrow(get_batch_sizes, "rows long").collect()
    ) == (most_rows,)


@pytest.mark.parametrize(("chosen", "inside"), [(None, "true"), ("false", "false")])
def test_restores_shuffle_cleanup_config_on_failure(spark, chosen, inside):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if chosen:
        session.conf.set(config_key, chosen)
    with pytest.raises(LookupError), shared.releasing_shuffles(session):
        with shared.releasing_shuffles(session):
            pass
        assert session.conf.get(config_key) == inside
        raise LookupError
    assert session.conf.get(config_key, None) == chosen


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcasts_table_only_within_size_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(shared, "MAX_BROADCAST_BYTES", limit)
    joined_df = shared.attach(spark.range(10), spark.range(5), "id")
    assert join in joined_df._jdf.queryExecution().executedPlan().toString()
    assert joined_df.count() == 5


def test_hash_words_matches_xxh64_across_word_lengths():
    rng = random.Random(0)
    words = [
        rng.randbytes(length) for _ in range(5) for length in (*range(70), 256, 1000)
    ]
    for batch in (words, words[:2], [b"", b""], [b"x"]):
        expected = [xxhash.xxh64_intdigest(word, 42) for word in batch[1:]]
        assert hash_words(pa.array(batch)[1:]).tolist() == expected


def test_hash_columns_is_independent_of_row_position():
    ids = np.arange(-20_000, 20_000)
    assert (
        hash_columns(ids, ids * 7)[::999].tolist()
        == hash_columns(ids[::999], ids[::999] * 7).tolist()
    )
    assert hash_columns(ids)[20_000] == 0xE220A8397B1DCDAF


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_routes_every_record_to_its_shard_in_one_or_more_hops(spark, fan_out):
    exchange = Exchange(20, fan_out)

    def send_messages(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield exchange.send(1, ids, ids, ids / 7)
            yield exchange.send(0, ids[ids < 5], -ids[ids < 5])

    def read_shard(shard):
        [negated_ids], (ids, scaled_ids) = shard.take(0, 1), shard.take(1, 2)
        assert np.array_equal(ids / 7, scaled_ids.view(np.float64))
        yield pa.record_batch({"ids": [sorted(ids)], "few": [int(negated_ids.sum())]})

    messages_df = exchange.route(
        spark.range(5000, numPartitions=4).mapInArrow(send_messages, MESSAGE_SCHEMA)
    )
    assert sorted(
        read_shards(messages_df, read_shard, "ids array<long>, few long").collect()
    ) == [
        (list(range(shard, 5000, 20)), -shard if shard < 5 else 0)
        for shard in range(20)
    ]


def test_retried_task_sends_identical_messages_regardless_of_row_order(spark):
    def send_messages(exchange, batches):
        for batch in batches:
            yield exchange.send(0, *[batch["doc_id"].to_numpy()] * 2)

    docs_df = spark.range(3000, numPartitions=3).toDF("doc_id")
    first_run, second_run = (
        sorted(
            Exchange(20, 3)
            .dispatch(docs_df.sortWithinPartitions(rand(seed)), send_messages)
            .collect()
        )
        for seed in (1, 2)
    )
    assert first_run == second_run


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1000, 1400)]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(200)]
    with Scratch(spark) as scratch:
        edges_df = spark.createDataFrame(edges, "left long, right long")
        actual = dict(
            connected_components(edges_df, scratch, max_links_in_a_task=20).collect()
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert find_connected_components(actual, actual.items()) == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_oversized_bucket_is_tiled_and_yields_fewer_edges_than_entries(spark):
    role_exprs = ["id % 3 > 0 AS indexed", "id % 3 < 2 AS probing"]
    entries_df = spark.range(300).selectExpr(
        "0L AS bucket", "id AS node", "0L AS signature", *role_exprs
    )
    with Scratch(spark) as scratch:
        tiles_df = tile_buckets(entries_df, lit(1), scratch, tile_weight=40)
        rows = tiles_df.collect()
        edges = link_tiles(tiles_df, max_bits=0).collect()
    assert max(Counter(row.tile for row in rows).values()) < 120
    pair_counts = Counter(
        (probe.node, target.node)
        for probe in rows
        for target in rows
        if probe.tile == target.tile and probe.probing and target.indexed
    )
    assert len(pair_counts) == 200 * 200 and set(pair_counts.values()) == {1}
    assert len(edges) < len(rows)
