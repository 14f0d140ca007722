"""Score document quality with a small rule ensemble trained on text statistics."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tallywing.llm.corpus import documents
from tallywing.llm.labels import binary_labels, draw_sample
from tallywing.llm.rule_ensemble import RuleEnsemble, fit_rules
from tallywing.llm.text_counts import compute_text_counts
from tallywing.storage import materialize

log = logging.getLogger(__name__)

# Maps each ratio feature to its (numerator, denominator) count columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "closed_line_share": ("n_closed_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
}
STATISTICS = ["n_words", "n_lines", *RATIOS]


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `STATISTICS` of its full text. Zero-denominator ratios are 0."""

    def safe_divide(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    ratios = [safe_divide(*columns).alias(name) for name, columns in RATIOS.items()]
    return compute_text_counts(documents(docs)).select(
        "doc_id", "n_words", "n_lines", *ratios
    )


def fit_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Fit rules on at most `max_examples` documents with a `quality` label, sampled by ID hash."""
    labelled = statistics.join(binary_labels(labels, "quality"), "doc_id")
    sample = draw_sample(labelled, labelled.count(), max_examples).toArrow()
    features = {name: sample[name].to_numpy().astype(float) for name in STATISTICS}
    return fit_rules(features, sample["label"].to_numpy())


def score_quality(statistics: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Add a `score` column by evaluating `rules` as a column expression."""
    return statistics.withColumn("score", rules.probability(statistics))


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Return each document's `doc_id`, statistics and `score` from 0 (poor) to 1 (good).

    `labels` has `doc_id` and `quality`. Scores depend only on the text; null or empty text has 0
    for every statistic. Null labels and labels for unknown documents are ignored. Unless both
    classes are present, every score is the smoothed positive rate. The fitted rules are logged.
    """
    statistics = materialize(compute_document_statistics(docs))
    rules = fit_quality_rules(statistics, labels, max_examples)
    log.info("Log odds of good quality:\n%s", rules)
    return score_quality(statistics, rules)
