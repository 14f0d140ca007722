"""Test the Katz backoff model against a dictionary-based recursive reference implementation."""

import math
import random
import time
import zlib
from collections import Counter, defaultdict
from contextlib import suppress
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tallywing.llm.corpus import write_new
from tallywing.llm.katz import KatzModel, fit_katz, good_turing_counts
from tallywing.llm.lm_scoring import score_documents
from tallywing.llm.queries import language_model_scores
from tests.llm.support import (
    index_by_doc_id,
    corpus,
    lower,
    generate_text,
    read_document_texts,
    split_words,
    write_data_dir,
)

END_TOKEN = ""


def extract_ngrams(text):
    """Return each token with up to two preceding tokens, padding both ends with END_TOKEN."""
    tokens = [END_TOKEN, *split_words(lower(text)), END_TOKEN]
    return [tuple(tokens[max(i - 2, 0) : i + 1]) for i in range(1, len(tokens))]


class ReferenceKatzModel:
    def __init__(self, texts, min_count=1):
        ngrams = [gram for text in texts for gram in extract_ngrams(text)]
        self.counts = Counter(
            gram[start:] for gram in ngrams for start in range(len(gram) + 1)
        )
        count_of_counts = Counter(
            (len(gram), count) for gram, count in self.counts.items()
        )
        self.after = defaultdict(dict)
        for gram, count in self.counts.items():
            if len(gram) == 1 or gram and count >= min_count:
                n1 = count_of_counts[len(gram), 1]
                n6 = count_of_counts[len(gram), 6]
                adjusted_count = (
                    (count + 1)
                    * count_of_counts[len(gram), count + 1]
                    / count_of_counts[len(gram), count]
                )
                discount = 1
                if count <= 5 and 6 * n6 < n1:
                    discount = (adjusted_count / count - 6 * n6 / n1) / (
                        1 - 6 * n6 / n1
                    )
                self.after[gram[:-1]][gram[-1]] = count * (
                    discount if 0 < discount <= 1 else 1
                )
        self.total, self.backoff = cache(self._total), cache(self._backoff)

    def _total(self, context):
        context_count = self.counts[context]
        return context_count + (
            context_count - sum(self.after[context].values()) < 1e-6
        )

    def _backoff(self, context):
        leftover_mass = 1 - math.fsum(self.after[context].values()) / self.total(
            context
        )
        if not context:
            return leftover_mass
        return leftover_mass / (
            1 - math.fsum(self.p((*context[1:], w)) for w in self.after[context])
        )

    def p(self, gram):
        context, word = gram[:-1], gram[-1]
        if word in self.after[context]:
            return self.after[context][word] / self.total(context)
        return self.backoff(context) * (self.p(gram[1:]) if context else 1)

    def score(self, text):
        return math.fsum(math.log10(self.p(gram)) for gram in extract_ngrams(text))


def test_scores_match_reference_model(result_of, folder):
    texts = read_document_texts(folder)
    rows = index_by_doc_id(result_of(language_model_scores, folder))
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    reference = ReferenceKatzModel(
        [text for n, text in texts.items() if n not in held_out]
    )
    total = reference.counts[()] + len(reference.after[()]) + 1
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        counts = [reference.counts[gram[-1:]] for gram in extract_ngrams(text)]
        assert rows[doc_id] == {
            "doc_id": doc_id,
            "held_out": doc_id in held_out,
            "n_tokens": len(counts),
            "n_known": sum(map(bool, counts)),
            "train_tokens": reference.counts[()],
            "base_score": pytest.approx(
                sum(math.log10((c + 1) / total) for c in counts), rel=1e-9
            ),
            "score": pytest.approx(reference.score(text), rel=1e-8),
            "perplexity": pytest.approx(10 ** (-reference.score(text) / len(counts))),
        }


def test_singleton_ngrams_contribute_to_score(spark, tmp_path):
    train_doc_id = next(n for n in range(50) if zlib.crc32(str(n).encode()) % 7 != 2)
    data_dir = write_data_dir(
        tmp_path, documents=[{"doc_id": train_doc_id, "text": "one two three"}]
    )
    [row] = language_model_scores(spark, data_dir).collect()
    # Each of the four tokens is its context's only continuation, so backoff gets half the mass.
    assert row.perplexity == pytest.approx(2)


@pytest.fixture(scope="module")
def training():
    return [generate_text(seed, 60, 3000) for seed in range(150)] + [
        "tick tock " * 30
    ] * 20


@pytest.fixture(scope="module")
def stored(spark, training, tmp_path_factory):
    """Save and reload an unpruned model in which most words are too rare to get a short ID."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    fit_katz(corpus(spark, training), model_dir, min_count=1, common_words=25)
    return KatzModel.load(spark, model_dir)


def test_scores_match_reference_with_rare_words_and_skewed_bigrams(
    spark, training, stored
):
    texts = [
        *training[::9],
        generate_text(999, 500, 9000),
        "tock tock tick unheard of",
        "",
    ]
    rows = index_by_doc_id(
        score_documents(corpus(spark, texts, 5), stored, tokens_per_lane=100)
    )
    reference = ReferenceKatzModel(training, min_count=1)
    assert [rows[n]["score"] for n in range(len(texts))] == pytest.approx(
        [reference.score(text) for text in texts], rel=1e-9
    )


@pytest.mark.parametrize(("common_words", "passes"), [(25, 3), (1 << 20, 1)])
def test_pruned_model_matches_reference_for_any_pass_count(
    spark, training, common_words, passes
):
    pruned_model = fit_katz(
        corpus(spark, training), min_count=2, common_words=common_words
    )
    texts = [*training[::9], generate_text(999, 500, 9000), ""]
    rows = index_by_doc_id(
        score_documents(corpus(spark, texts), pruned_model, passes=passes)
    )
    reference = ReferenceKatzModel(training, min_count=2)
    assert [rows[n]["score"] for n in range(len(texts))] == pytest.approx(
        [reference.score(text) for text in texts], rel=1e-9
    )


def test_saved_model_has_about_one_row_per_trigram(spark, tmp_path):
    rng = random.Random(7)
    train_texts = [
        " ".join(f"w{rng.randrange(3000)}" for _ in range(400)) for _ in range(50)
    ]
    model = fit_katz(corpus(spark, train_texts), str(tmp_path))
    ngrams_per_order = Counter(
        len(gram) for gram in ReferenceKatzModel(train_texts).counts
    )
    assert (model.bigrams.count(), model.trigrams.count()) == (
        ngrams_per_order[2],
        ngrams_per_order[3],
    )
    row_count = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert (
        row_count < ngrams_per_order[1] + ngrams_per_order[3] + ngrams_per_order[2] / 2
    )


def test_counts_are_packed_into_rows_without_duplicates(spark):
    rng = random.Random(11)
    train_texts = [
        " ".join(f"w{rng.randrange(3000)}" for _ in range(400)) for _ in range(50)
    ]
    counts_df = fit_katz(corpus(spark, train_texts)).counts
    trigrams = {
        gram for text in train_texts for gram in extract_ngrams(text) if len(gram) == 3
    }
    assert counts_df.count() < len(trigrams) / 10
    batches = [row.ngrams for row in counts_df.collect() if row.ngrams]
    assert sum(count > 0 for batch in batches for count in batch["count"]) == len(
        trigrams
    )
    assert sum(len(batch["count"]) for batch in batches) < 1.1 * len(trigrams)


@pytest.mark.parametrize("min_count", [1, 2])
def test_backoff_weights_need_no_extra_join_for_bigrams_ending_in_rare_words(
    spark, training, monkeypatch, min_count
):
    plans = {}

    def capture_plan_and_write(df, path, **options):
        plans[Path(path).name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write_new(df, path, **options)

    monkeypatch.setattr("tallywing.llm.katz.write_new", capture_plan_and_write)
    unigrams_df = fit_katz(
        corpus(spark, training), min_count=min_count, common_words=25
    ).unigrams
    reference = ReferenceKatzModel(training, min_count)
    assert {
        row.word: 10**row.log_backoff for row in unigrams_df.collect()
    } == pytest.approx(
        {word: reference.backoff((word,)) for word in reference.after[()]}, rel=1e-9
    )
    # The only join attaches to each word the sums over its continuations.
    assert plans["unigrams"].count("Join ") == 1


def test_shuffle_files_are_cleaned_up_without_garbage_collection(spark, monkeypatch):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def get_remaining_bytes():
        total = 0
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                total += file.stat().st_size
        return total

    rng = random.Random(3)
    texts = [
        " ".join(f"w{rng.randrange(3000)}" for _ in range(4000)) for _ in range(50)
    ]
    docs_df = corpus(spark, texts)
    existing_files = list_shuffle_files()
    max_bytes = sum(map(len, texts)) / 20
    monkeypatch.setattr(spark._jvm, "System", SimpleNamespace(gc=lambda: None))
    assert len(score_documents(docs_df, fit_katz(docs_df)).collect()) == len(texts)
    deadline = time.monotonic() + 5
    while get_remaining_bytes() >= max_bytes and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_remaining_bytes() < max_bytes


def test_saved_distributions_sum_to_one(stored):
    entries = {(row.id,): row for row in stored.unigrams.collect()}
    words = [word for (word,) in entries] + ["unknown"]
    entries |= {(row.first, row.second): row for row in stored.bigrams.collect()}
    contexts = [(), *sorted(entries, key=lambda gram: -entries[gram]["count"])]
    entries |= {
        (row.first, row.second, row.third): row for row in stored.trigrams.collect()
    }
    unknown_log_prob = stored.summary.first().unknown_log_prob

    def log_prob(gram):
        if len(gram) == 1:
            return entries[gram].log_prob if gram in entries else unknown_log_prob
        if gram in entries:
            return math.log10(entries[gram].discounted / entries[gram[:-1]].total)
        return log_prob(gram[1:]) + (
            entries[gram[:-1]].log_backoff if gram[:-1] in entries else 0
        )

    for context in contexts[:60] + contexts[60::150]:
        assert math.fsum(10 ** log_prob((*context, w)) for w in words) == pytest.approx(
            1, abs=1e-10
        )


def test_total_discount_equals_singleton_mass():
    count_of_counts = {1: 1000, 2: 300, 3: 130, 4: 70, 5: 45, 6: 30}
    discounted = good_turing_counts(count_of_counts, 5)
    total_discount = sum(
        count_of_counts[count] * (count - value)
        for count, value in enumerate(discounted, 1)
    )
    assert total_discount == pytest.approx(count_of_counts[1])
    assert good_turing_counts({2: 3}, 3) == [1, 2, 3]
