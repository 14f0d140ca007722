"""Test the positional index against a brute-force scan of every position in every document."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tallywing.llm.decontamination import find_contamination
from tallywing.llm.positional_index import PositionalIndex
from tallywing.llm.queries import benchmark_contamination
from tests.llm.support import (
    index_by_doc_id,
    corpus,
    lower,
    generate_text,
    read,
    read_document_texts,
)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_hits_match_brute_force(result_of, folder):
    item_ids_by_ngram = defaultdict(set)
    for item in read(folder, "benchmark"):
        words = terms(item["text"])
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item["item_id"])
    texts = read_document_texts(folder)
    rows = index_by_doc_id(result_of(benchmark_contamination, folder))
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = terms(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= {str(item_id) for item_id in item_ids - {None}}
        expected = {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "n_items": len(matched_ids),
            "items_sha256": sha256(",".join(sorted(matched_ids)).encode()).hexdigest(),
            "contaminated": bool(hit_positions),
        }
        assert {name: rows[doc_id][name] for name in expected} == expected


@pytest.mark.parametrize(("slop", "rare_terms"), [(0, 1), (2, 2), (1, 3)])
def test_persisted_index_finds_phrase_and_proximity_matches(
    spark, tmp_path, slop, rare_terms
):
    rng = random.Random(slop)
    texts = [generate_text(seed, 300, 12) for seed in range(20)]
    phrases = [
        generate_text(100 + n, rng.randrange(1, 7), 14).split() for n in range(25)
    ]
    term_counts = Counter(" ".join(texts).split())
    expected = set()
    for doc_id, words in enumerate(map(str.split, texts)):
        for phrase_id, phrase in enumerate(phrases):
            anchor = phrase.index(min(phrase, key=term_counts.__getitem__))
            for start in [
                pos - anchor for pos, word in enumerate(words) if word == phrase[anchor]
            ]:
                term_positions = enumerate(phrase, start)
                if all(
                    w in words[max(pos - slop, 0) : max(pos + slop + 1, 0)]
                    for pos, w in term_positions
                ):
                    is_exact = (
                        start >= 0 and words[start : start + len(phrase)] == phrase
                    )
                    expected.add((doc_id, phrase_id, start, is_exact))

    docs_df = corpus(spark, texts)
    PositionalIndex.build(docs_df, str(tmp_path))
    index = PositionalIndex.load(docs_df, str(tmp_path))
    assert index.postings.count() == 20 * 301
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "phrase_id long, words array<string>"
    )
    assert sorted(index.search(phrases_df, slop, rare_terms).collect()) == sorted(
        expected
    )


def test_reworded_item_is_near_match_not_contamination(spark):
    item_text = "which bird sings first on a cold morning in early may"
    texts = [
        f"Quiz: {item_text.upper()}?",
        item_text.replace("cold", "very cold"),
        "a cold morning in may",
    ]
    benchmark_df = spark.createDataFrame([("q1", item_text)], ["item_id", "text"])
    result_df = find_contamination(corpus(spark, texts), benchmark_df).orderBy("doc_id")
    assert result_df.select(
        "n_hit", "items", "near_items", "contaminated"
    ).collect() == [
        (11, ["q1"], [], True),
        (0, [], ["q1"], False),
        (0, [], [], False),
    ]
