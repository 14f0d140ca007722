"""Detect training documents that are contaminated with benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallywing.llm.corpus import attach, bind, documents
from tallywing.llm.positional_index import (
    PositionalIndex,
    tokenize_for_index,
    build_postings,
)
from tallywing.storage import Scratch, materialize


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct sliding windows as `item_id` (string), `words`, `phrase_id`."""

    def build_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return when(
            size(words) > 0,
            transform(starts, lambda start: F.slice(words, start, window)),
        )

    windows = benchmark.select(
        col("item_id").cast("string"),
        explode(bind(tokenize_for_index(col("text")), build_windows)).alias("words"),
    )
    return windows.distinct().withColumn(
        "phrase_id", xxhash64(array_join("words", " "))
    )


def benchmark_matches(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Return every window match as `doc_id`, `item_id`, `start`, `length` and `exact`.

    `benchmark` has `item_id` and `text`. A window is `window` consecutive words of an item, or
    the whole item if it is shorter. In a proximity match, each word is within `slop` positions.
    """
    windows = materialize(benchmark_windows(benchmark, window))
    matches = index.search(windows.select("phrase_id", "words").distinct(), slop)
    phrase_items = windows.select("phrase_id", "item_id", size("words").alias("length"))
    matches = attach(matches, phrase_items, "phrase_id")
    return matches.select("doc_id", "item_id", "start", "length", "exact")


def search_benchmark(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `items`, `near_items` and `contaminated` per document.

    `n_hit` counts the words covered by exact matches; a document is contaminated if it has any.
    `items` lists the ids of the items matched exactly and `near_items` those matched only by
    proximity, both sorted as strings. A null or empty text or item has no words. Duplicate items
    count once, and an item with a null id contributes to `n_hit` but is not listed.
    """
    is_exact = col("exact")
    spans = collect_set(when(is_exact, struct("start", "length")))
    hit_positions = transform(
        spans, lambda span: sequence(span["start"], span["start"] + span["length"] - 1)
    )
    exact_items = collect_set(when(is_exact, col("item_id")))
    doc_matches = benchmark_matches(index, benchmark, window, slop).groupBy("doc_id")
    doc_matches = doc_matches.agg(
        size(array_distinct(flatten(hit_positions))).cast("long").alias("n_hit"),
        sort_array(exact_items).alias("items"),
        sort_array(array_except(collect_set("item_id"), exact_items)).alias(
            "near_items"
        ),
    )
    empty_array = array().cast("array<string>")
    doc_stats = (
        index.document_lengths()
        .join(doc_matches, "doc_id", "left")
        .fillna(0, ["n_hit"])
    )
    return doc_stats.withColumns(
        {
            "items": coalesce("items", empty_array),
            "near_items": coalesce("near_items", empty_array),
            "contaminated": col("n_hit") > 0,
        }
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Build a temporary index of `docs` and run `search_benchmark` against it."""
    docs = documents(docs)
    with Scratch(docs.sparkSession) as scratch:
        index = PositionalIndex(docs, scratch.store(build_postings(docs)))
        return materialize(search_benchmark(index, benchmark, window, slop))
