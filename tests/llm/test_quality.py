"""Test the rule ensemble, per-document quality heuristics and per-host boilerplate removal."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallywing.llm.quality_rules import (
    BoilerplateThresholds,
    extract_host,
    remove_boilerplate,
)
from tallywing.llm.queries import quality_scores, quality_verdicts
from tallywing.llm.rule_ensemble import fit_rules, fit_lasso_logistic
from tests.llm.support import (
    index_by_doc_id,
    corpus,
    generate_text,
    read,
    read_document_texts,
    split_words,
)


def test_every_document_gets_a_score(result_of, folder):
    rows = index_by_doc_id(result_of(quality_scores, folder))
    assert rows.keys() == read_document_texts(folder).keys()
    for row in rows.values():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)


def test_scores_held_out_documents_accurately_without_arrow_udfs(spark, sample_data):
    scores_df = quality_scores(spark, sample_data)
    assert "Arrow" not in scores_df._jdf.queryExecution().executedPlan().toString()
    rows = index_by_doc_id(scores_df.where("held_out"))
    labels = [label for label in read(sample_data, "labels") if label["doc_id"] in rows]
    assert (
        np.mean([rows[x["doc_id"]]["predicted"] == x["quality"] for x in labels])
        >= 0.95
    )


def test_learns_sparse_rules_for_conjunction_and_spark_scores_match_numpy(spark):
    features = dict(zip("abcde", np.random.default_rng(0).random((5, 3000))))
    labels = ((features["a"] > 0.4) & (features["c"] <= 0.7)).astype(int)
    model = fit_rules(
        {name: values[:2000] for name, values in features.items()}, labels[:2000]
    )
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert [(c.feature, c.above, round(c.threshold, 1)) for c in top_rule] == [
        ("a", True, 0.4),
        ("c", False, 0.7),
    ]
    assert len(model.weights) <= 10 and " and c <= " in str(model)

    features_df = spark.createDataFrame(pd.DataFrame(features))
    scores = features_df.select(model.probability(features_df)).toArrow()[0].to_numpy()
    log_odds = model.intercept + sum(
        weight * np.all([condition.holds(features) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert np.mean((scores[2000:] >= 0.5) == labels[2000:]) >= 0.98


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    rule_matrix = rng.random((80, 1500)) < 0.3
    labels = (
        rng.random(1500) < 0.2 + 0.5 * rule_matrix[0] + 0.2 * rule_matrix[1]
    ).astype(int)
    intercept, weights = fit_lasso_logistic(rule_matrix, labels, penalty=0.01)
    errors = 1 / (1 + np.exp(-intercept - weights @ rule_matrix)) - labels
    gradients = rule_matrix @ errors / 1500
    is_active = weights != 0
    assert abs(errors.mean()) < 2e-4 and np.abs(gradients[~is_active]).max() <= 0.0102
    assert gradients[is_active] == pytest.approx(
        -0.01 * np.sign(weights[is_active]), abs=2e-4
    )
    assert is_active[:2].all() and is_active.sum() < 15


def plain_line(line):
    return " ".join(split_words(re.sub("[0-9]+", "0", line.lower())))


def test_quality_filter_matches_brute_force(result_of, folder):
    texts = read_document_texts(folder)
    thresholds = BoilerplateThresholds()
    hosts = {row["doc_id"]: row["source"] for row in read(folder, "documents")}
    docs_per_host = Counter(hosts[doc_id] for doc_id in texts)
    doc_frequencies = Counter(
        (hosts[doc_id], line)
        for doc_id, text in texts.items()
        for line in set(map(plain_line, text.split("\n")))
    )

    def is_boilerplate(host, line):
        n = doc_frequencies[host, line] if line else 0
        exceeds_host_share = (
            n >= thresholds.min_documents
            and n > thresholds.max_host_share * docs_per_host[host]
        )
        return n > thresholds.max_documents or exceeds_host_share

    expected = {}
    for doc_id, text in texts.items():
        words, lines = split_words(text), text.split("\n")
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            i + n
            for i, gram in enumerate(trigrams)
            if counts[gram] > 1
            for n in range(3)
        }
        nonblank_lines = [line for line in lines if split_words(line)]
        kept_lines = [
            line
            for line in lines
            if not is_boilerplate(hosts[doc_id], plain_line(line))
        ]
        min_chars = max(
            thresholds.min_kept_chars, thresholds.min_kept_share * len(text)
        )
        too_short = kept_lines != lines and len("\n".join(kept_lines)) < min_chars
        base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
        expected[doc_id] = {
            "doc_id": doc_id,
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall("[#*$%&|<>]", text)),
            "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
            "n_repeat_words": len(repeated_positions),
            "base_failed": base_failed,
            "kept": not base_failed and not too_short,
            "n_removed_lines": len(lines) - len(kept_lines),
            "depleted": too_short,
        }
    assert index_by_doc_id(result_of(quality_verdicts, folder)) == expected


def test_boilerplate_uses_document_frequency_per_host(spark):
    bodies = [generate_text(seed, 60) for seed in range(5)]
    texts = [f"Page {n} of  9\n{body}" for n, body in enumerate(bodies[:2])]
    texts += [
        " PAGE 77 of 100\nHi",
        f"Page 1 of 9\n{bodies[3]}",
        "refrain\n" * 5 + bodies[4],
    ]
    urls = [
        "http://A.example/x",
        "https://a.example/y",
        "http://a.example",
        "//b.example",
        "?",
    ]
    docs_df = corpus(spark, texts, url=urls)
    thresholds = BoilerplateThresholds(max_documents=2)
    cleaned_df = remove_boilerplate(
        docs_df, extract_host(col("url")), thresholds
    ).orderBy("doc_id")
    assert cleaned_df.select("kept_text", "depleted").collect() == [
        (bodies[0], False),
        (bodies[1], False),
        ("Hi", True),
        (texts[3], False),
        (texts[4], False),
    ]
