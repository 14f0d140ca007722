"""Test substring deduplication against a brute-force sliding window and the equivalent SQL."""

import random
from hashlib import sha256

import duckdb
import pytest

from tallywing.llm import corpus as shared
from tallywing.llm.queries import deduplicated_passages
from tallywing.llm.substring_dedup import remove_repeated_passages
from tallywing.sql_checks import equivalent_sql
from tests.llm.support import (
    index_by_doc_id,
    corpus,
    generate_text,
    read_document_texts,
    split_words,
)


def find_removed_positions(texts, window):
    first_doc_by_ngram, removed = {}, {}
    for doc_id, text in texts.items():
        words, removed[doc_id] = split_words(text), set()
        for i in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + window]), doc_id)
                < doc_id
            ):
                removed[doc_id].update(range(i, i + window))
    return removed


def kept_text(text, removed_positions):
    return " ".join(
        word for i, word in enumerate(split_words(text)) if i not in removed_positions
    )


def test_passages_match_brute_force(result_of, folder):
    texts = read_document_texts(folder)
    assert index_by_doc_id(result_of(deduplicated_passages, folder)) == {
        doc_id: {
            "doc_id": doc_id,
            "n_words": len(split_words(texts[doc_id])),
            "n_removed": len(positions),
            "kept_sha256": sha256(
                kept_text(texts[doc_id], positions).encode()
            ).hexdigest(),
        }
        for doc_id, positions in find_removed_positions(texts, 13).items()
    }


def test_passages_match_sql(result_of, tiny_data):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{tiny_data}/documents.parquet'"
        )
        expected = connection.sql(equivalent_sql(deduplicated_passages)).fetchall()
    actual = [
        tuple(row.values()) for row in result_of(deduplicated_passages, tiny_data)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("window", [1, 4, 13])
def test_deduplicates_spliced_texts_with_small_automata_and_no_broadcast(
    spark, monkeypatch, window
):
    monkeypatch.setattr(shared, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(window)
    texts = [generate_text(seed, 300) for seed in range(5)]
    for seed in range(120):
        spliced_words = []
        for _ in range(3):
            words = rng.choice(texts).split()
            start = rng.randrange(100)
            spliced_words += words[start : start + rng.choice([3, 12, 13, 64, 77, 200])]
            spliced_words += generate_text(rng.random(), rng.randrange(3)).split()
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(spliced_words * (1 + seed % 2))
        )
    rng.shuffle(texts)
    rows = index_by_doc_id(
        remove_repeated_passages(corpus(spark, texts, 6), window, automaton_bytes=2000)
    )
    for doc_id, positions in find_removed_positions(
        dict(enumerate(texts)), window
    ).items():
        spans = [range(span["start"], span["end"]) for span in rows[doc_id]["removed"]]
        assert [i for span in spans for i in span] == sorted(positions)
        assert rows[doc_id]["kept_text"] == kept_text(texts[doc_id], positions)
