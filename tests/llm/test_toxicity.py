"""Test the CNN toxicity classifier's gradients, held-out accuracy and threshold calibration."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallywing.llm import convnet, toxicity
from tallywing.llm.queries import toxicity_scores
from tests.llm.support import (
    index_by_doc_id,
    corpus,
    generate_text,
    read,
    read_document_texts,
)

SMALL_MODEL_CONFIG = convnet.NetworkConfig(buckets=1 << 14)


def examples(texts, buckets=SMALL_MODEL_CONFIG.buckets):
    words, hashes = convnet.hash_words(pa.array(texts), buckets)
    return np.split(hashes[words.codes], np.cumsum(words.counts)[:-1])


def test_every_document_gets_a_score(result_of, folder):
    rows = index_by_doc_id(result_of(toxicity_scores, folder))
    assert rows.keys() == read_document_texts(folder).keys()
    for doc_id, row in rows.items():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = convnet.Network(*[rng.normal(size=s) for s in ((50, 2), (4, 6), 4, 4, 1)])
    network.output[:] /= 5
    texts = [generate_text(seed, 8) for seed in range(3)] + ["", "one"]
    labels = np.array([0, 1, 1, 0, 1])
    row_indices, grads = convnet.gradients(
        network, examples(texts, 50), labels, np.ones(5)
    )
    dense_grads = np.zeros_like(network.embeddings)
    dense_grads[row_indices] = grads.embeddings

    def compute_loss():
        scores = convnet.predict(network, pa.array(texts))
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    for param, grad in zip(network, grads._replace(embeddings=dense_grads)):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-3
            )


def test_wide_filters_learn_word_order_anywhere_in_a_long_text():
    # Synthetic data: both classes contain the same two words, and only their order sets the label.
    def make_text(seed, is_toxic, n_prefix_words=20):
        phrase = "rotten egg" if is_toxic else "egg, rotten"
        return f"{generate_text(seed, n_prefix_words, 50)} {phrase} {generate_text(-seed, 5, 50)}"

    labels = np.arange(600) % 2
    train_examples = examples(
        [make_text(seed, is_toxic) for seed, is_toxic in enumerate(labels)]
    )
    network = convnet.train(
        train_examples, labels, np.ones(600), SMALL_MODEL_CONFIG._replace(min_steps=900)
    )
    test_texts = [
        make_text(1000 + seed, is_toxic, 2000)
        for seed, is_toxic in enumerate(labels[:60])
    ]
    assert (
        np.mean((convnet.predict(network, pa.array(test_texts)) >= 0.5) == labels[:60])
        >= 0.95
    )
    single_scores, batch_scores = (
        convnet.predict(network, pa.array(t)) for t in (test_texts[3:4], test_texts[:6])
    )
    assert single_scores[0] == pytest.approx(batch_scores[3], abs=1e-6)


def test_classifies_held_out_documents_accurately(spark, large_data):
    rows = index_by_doc_id(toxicity_scores(spark, large_data).filter("held_out"))
    rejected_by_label = {0: [], 1: []}
    for label in read(large_data, "labels"):
        if label["doc_id"] in rows:
            rejected_by_label[label["toxic"]].append(rows[label["doc_id"]]["rejected"])
    assert (
        np.mean(rejected_by_label[1]) >= 0.85 and np.mean(rejected_by_label[0]) <= 0.015
    )


def test_calibrates_threshold_per_language(spark):
    scores = {"en": (0.1, 0.9), "fr": (0.05, 0.305), "de": (0.705, 0.95)}
    rows = [
        (lang, label, pair[label]) for lang, pair in scores.items() for label in (0, 1)
    ] * 20
    rows.append(("es", 1, 0.2))
    labelled_df = spark.createDataFrame(rows, "lang string, label int, score double")
    thresholds = dict(toxicity.calibrate_thresholds(labelled_df).collect())
    assert thresholds == {"en": 0.5, "fr": 0.3, "de": 0.71}


def test_training_sample_is_capped_and_weighted_to_match_label_counts(
    spark, monkeypatch
):
    sample_stats = []

    def spy_train(texts, labels, weights, config):
        sample_stats.append((len(texts), round(weights @ labels), round(weights.sum())))
        return convnet.train(texts, labels, weights, config)

    monkeypatch.setattr(toxicity, "train", spy_train)
    texts = ["".join(random.Random(n).choices("ab ", k=100)) for n in range(200)]
    docs_df = corpus(spark, texts)
    labels_df = spark.range(300).selectExpr("id AS doc_id", "id % 4 = 0 AS toxic")
    for limits in ({"max_examples": 20}, {"max_example_bytes": 3000}):
        assert (
            toxicity.classify_toxicity(
                docs_df, labels_df, SMALL_MODEL_CONFIG, **limits
            ).count()
            == 200
        )
    assert sample_stats == [(20, 50, 200), (30, 50, 200)]
