"""Remove per-host boilerplate by cross-document line frequency and flag low-quality documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    transform,
    trim,
    try_parse_url,
    when,
    xxhash64,
)

from tallywing.llm.corpus import attach, documents, join_by_document, remove_lines
from tallywing.llm.text_counts import compute_text_counts
from tallywing.storage import Scratch, materialize


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and documents left too short by their removal.

    A line is boilerplate for a host if it appears in more than `max_documents` of its documents,
    or in more than `max_host_share` of them and at least `min_documents`. A document is `depleted`
    if a line was removed and under `min_kept_chars` or `min_kept_share` of its characters remain.
    """

    max_documents: int = 10
    max_host_share: float = 0.05
    min_documents: int = 4
    min_kept_chars: int = 100
    min_kept_share: float = 0.25


def extract_host(url: Column) -> Column:
    """Return a URL's lowercased host, or null if absent. Useful for documents without a source."""
    return lower(try_parse_url(url, lit("HOST")))


def _hash_lines(text: Column, host: Column) -> Column:
    """Hash each normalised line together with its host. Blank lines map to null."""
    normalised = regexp_replace(lower(text), "[0-9]+", "0")
    normalised = regexp_replace(normalised, r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    lines = transform(split(normalised, "\n"), lambda line: trim(line))
    return transform(lines, lambda line: when(line != "", xxhash64(host, line)))


def _find_boilerplate_lines(
    docs: DataFrame, thresholds: BoilerplateThresholds, scratch: Scratch
) -> DataFrame:
    """Return `doc_id` and the line numbers in `removed_lines` for documents with boilerplate."""
    host_hash = xxhash64("host")
    line_hashes = _hash_lines(col("text"), host_hash).alias("keys")
    hashed = scratch.store(docs.select("doc_id", host_hash.alias("host"), line_hashes))
    host_counts = hashed.groupBy("host").agg(count("*").alias("host_documents"))
    line_counts = hashed.select(
        "host", explode(array_distinct("keys")).alias("key")
    ).dropna()
    line_counts = line_counts.groupBy("host", "key").agg(count("*").alias("documents"))
    doc_count = col("documents")
    exceeds_max_count = doc_count > thresholds.max_documents
    meets_min_count = doc_count >= thresholds.min_documents
    line_counts, host_counts = scratch.store_all(
        line_counts.filter(exceeds_max_count | meets_min_count), host_counts
    )
    exceeds_host_share = meets_min_count & (
        doc_count > thresholds.max_host_share * col("host_documents")
    )
    boilerplate_keys = (
        attach(line_counts, host_counts, "host")
        .filter(exceeds_max_count | exceeds_host_share)
        .select("key")
    )
    lines = hashed.select("doc_id", posexplode("keys").alias("line_no", "key")).dropna()
    removed = attach(
        lines, scratch.store(boilerplate_keys), "key", "left_semi"
    ).groupBy("doc_id")
    return removed.agg(sort_array(collect_list("line_no")).alias("removed_lines"))


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove boilerplate, returning `doc_id`, `text`, `kept_text`, `removed_lines` and `depleted`.

    Lines are compared after lowercasing, trimming and collapsing runs of whitespace and digits.
    Each distinct line counts once per document. Blank lines are preserved, so null or empty text
    has no lines removed and is not `depleted`. Documents with a null host are grouped as one host.
    The result has one row per document.
    """
    docs = documents(docs, host=host)
    with Scratch(docs.sparkSession) as scratch:
        removed = materialize(_find_boilerplate_lines(docs, thresholds, scratch))
    cleaned = join_by_document(docs.drop("host"), removed).withColumn(
        "kept_text", remove_lines(col("text"), col("removed_lines"))
    )
    min_length = greatest(
        lit(thresholds.min_kept_chars), thresholds.min_kept_share * length("text")
    )
    return cleaned.select(
        *["doc_id", "text", "kept_text"],
        coalesce("removed_lines", array().cast("array<int>")).alias("removed_lines"),
        (col("removed_lines").isNotNull() & (length("kept_text") < min_length)).alias(
            "depleted"
        ),
    )


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Run `remove_boilerplate`, replace `text` with its counts, and add `base_failed` and `kept`.

    `base_failed` is true if the original text has fewer than `min_words` words (including null or
    empty text), or if more than `max_repeat_percent` of its words are in repeated n-grams.
    A document is `kept` if it is neither `base_failed` nor `depleted`.
    """
    word_count = col("n_words")
    failed = (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )
    with_counts = compute_text_counts(remove_boilerplate(docs, host, thresholds))
    return with_counts.withColumns(
        {"base_failed": failed, "kept": ~failed & ~col("depleted")}
    )
