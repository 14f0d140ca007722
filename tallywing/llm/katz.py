"""Fit a trigram language model with Good-Turing discounting and backoff (Katz, 1987).

    P(w | h) = discounted count(h, w) / count(h)    if the n-gram is stored
             = backoff(h) * P(w | h without its first word)    otherwise

`backoff(h)` is the probability mass left over after discounting in context `h`, divided by the
mass that the lower-order model assigns to the words not stored after `h`. Every distribution
therefore sums to exactly 1 over the training vocabulary plus one unknown word.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    element_at,
    lit,
    log10,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tallywing.llm.corpus import attach, documents, releasing_shuffles, write_new
from tallywing.llm.ngram_counts import (
    BOUNDARY_TOKEN,
    BOUNDARY_ID,
    RARE_WORD_FLAG,
    compute_ngram_counts,
    count_words,
    extract_bigrams,
    extract_trigrams,
    explode_entries,
    is_hot_bigram,
)
from tallywing.storage import Scratch, new_temp_path, subfolder

TABLES = ("summary", "unigrams", "counts", "busy_bigrams")

# Word ids have high cardinality, so plain encoding compresses better than dictionary encoding.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
}

# Backoff mass below this threshold, measured in counts, is treated as rounding error.
MIN_BACKOFF_MASS = 1e-6

# Words with the same count are salted into this many groups, which are ranked independently.
_RANK_GROUPS = 256


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored as four Parquet tables, each in as many files as it needs.

    `summary` has `tokens`, `words`, `unknown_log_prob`, `min_count` and the discounted values of
    small counts, as `bigram_discounts` and `trigram_discounts`. `unigrams` has `word`, `id` and
    `log_prob`. There are nearly as many higher-order n-grams as tokens, so only their integer
    `counts` are stored, as returned by `compute_ngram_counts`. `busy_bigrams` has precomputed sums
    over the continuations of the few hot contexts that are too large for one shard.

    `bigrams` and `trigrams` are derived from these, with word ids in `first`, `second` and `third`.
    Every n-gram has its `count` and `discounted` count. As contexts, unigrams and bigrams also have
    a `total`, which normalizes their continuations' counts, and a `log_backoff`. Columns prefixed
    `suffix_` hold the same values for the n-gram without its first word. Logarithms are base 10.
    """

    summary: DataFrame
    unigrams: DataFrame
    counts: DataFrame
    busy_bigrams: DataFrame

    def discounts(self) -> dict[int, list[float]]:
        """Return the discounted values of small counts, starting at 1, by n-gram order (2, 3)."""
        summary = self.summary.first()
        return {2: summary.bigram_discounts, 3: summary.trigram_discounts}

    @property
    def bigrams(self) -> DataFrame:
        """All bigrams. `gain` is a bigram's log probability minus its backoff log probability."""
        bigram_counts = extract_bigrams(self.counts)
        return _build_bigrams(
            bigram_counts, self.trigrams, self.unigrams, self.discounts()
        )

    @property
    def trigrams(self) -> DataFrame:
        """All trigrams."""
        return _build_trigrams(
            extract_trigrams(self.counts, self.busy_bigrams), self.discounts()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load the model that `fit_katz` saved in `folder`."""
        return cls(*[spark.read.parquet(subfolder(folder, name)) for name in TABLES])


def broadcast_common_words(unigrams: DataFrame, **values: Column) -> Broadcast:
    """Broadcast the bounded set of common words: sorted `hash` with `id`, and `values` by id."""
    columns = [value.alias(name) for name, value in values.items()]
    table = unigrams.filter("id > 0").select(
        xxhash64("word").alias("hash"), "id", *columns
    )
    table = table.toArrow().sort_by("hash")
    lookup = {
        "hash": table["hash"].to_numpy(),
        "id": table["id"].to_numpy().astype(np.int32),
    }
    for name in values:
        lookup[name] = np.zeros(len(table) + 1)
        lookup[name][lookup["id"]] = table[name].to_numpy()
    return unigrams.sparkSession.sparkContext.broadcast(lookup)


def good_turing_counts(
    count_of_counts: Mapping[int, int], max_discounted: int
) -> list[float]:
    """Return the Good-Turing discounted value of each count from 1 to `max_discounted`.

    `count_of_counts[r]` is the number of n-grams seen r times. A count is left unchanged if the
    data is too sparse to give a discount between 0 and 1.
    """
    frequencies = [count_of_counts.get(count, 0) for count in range(max_discounted + 2)]
    correction = (
        (max_discounted + 1) * frequencies[-1] / frequencies[1] if frequencies[1] else 1
    )

    def apply_discount(count: int) -> float:
        if correction >= 1 or not frequencies[count]:
            return float(count)
        estimate = (count + 1) * frequencies[count + 1] / frequencies[count]
        discounted = (estimate - count * correction) / (1 - correction)
        return discounted if 0 < discounted <= count else float(count)

    return [apply_discount(count) for count in range(1, max_discounted + 1)]


def _discounted_count(
    count_col: str, discounts: list[float], n_grams: Column | int = 1
) -> Column:
    """Discount `count_col`, which may be the sum of `n_grams` equal or undiscounted counts."""
    lookup = lit(discounts).cast("array<double>")
    count_per_ngram = col(count_col) / n_grams
    discounted = n_grams * element_at(lookup, count_per_ngram.cast("int"))
    return when(count_per_ngram <= len(discounts), discounted).otherwise(col(count_col))


def _context_total() -> Column:
    """Return the context count, plus 1 if it has no backoff mass, to avoid zero probabilities."""
    return col("count") + when(
        col("count") - col("kept") < MIN_BACKOFF_MASS, 1
    ).otherwise(0)


def _log_backoff(lower_order_total: Column | float) -> Column:
    backoff_mass = (col("total") - col("kept")) / col("total")
    unseen_mass = (lower_order_total - col("kept_shorter")) / lower_order_total
    return coalesce(log10(backoff_mass / unseen_mass), lit(0.0)).alias("log_backoff")


def _with_word_ids(words: DataFrame, common_words: int) -> DataFrame:
    """Assign rank ids to the most frequent words and hashed ids to the rest.

    At most `common_words` words get a rank id, including the boundary token.
    """
    is_boundary = col("word") == BOUNDARY_TOKEN
    boundary = words.filter(is_boundary).select(
        "word", lit(BOUNDARY_ID).cast("long"), "count"
    )
    words = words.filter(~is_boundary)
    words = words.withColumn("group", pmod(xxhash64("word"), lit(_RANK_GROUPS)))
    # N tokens have fewer than sqrt(2 N) distinct counts, so these groups fit in one task.
    groups = words.groupBy("count", "group").agg(F.count("*").alias("size"))
    last_rank = BOUNDARY_ID + F.sum("size").over(Window.orderBy(desc("count"), "group"))
    groups = groups.withColumn("last_rank", last_rank).filter(
        col("last_rank") <= common_words
    )
    words = words.join(broadcast(groups), ["count", "group"], "left")
    rank_in_group = row_number().over(Window.partitionBy("last_rank").orderBy("word"))
    is_common = col("last_rank").isNotNull()
    ranked = words.filter(is_common).withColumn(
        "id", col("last_rank") + 1 - rank_in_group
    )
    hashed = words.filter(~is_common).withColumn(
        "id", xxhash64("word").bitwiseOR(int(RARE_WORD_FLAG))
    )
    return ranked.union(hashed).select("word", "id", "count").union(boundary)


def _count_of_counts(
    counts: DataFrame, weight: Column, max_discounted: int
) -> dict[int, int]:
    small_counts = counts.filter(col("count") <= max_discounted + 1)
    return dict(small_counts.groupBy("count").agg(F.sum(weight)).collect())


def _build_unigrams(
    words: DataFrame,
    continuations: DataFrame,
    discounts: dict[int, list[float]],
    total: float,
) -> DataFrame:
    continuations = continuations.groupBy(col("first").alias("id")).agg(
        F.sum(_discounted_count("count", discounts[2], col("n_grams"))).alias("kept"),
        F.sum(_discounted_count("suffix_count", discounts[1], col("n_grams"))).alias(
            "kept_shorter"
        ),
    )
    discounted = _discounted_count("count", discounts[1]).alias("discounted")
    log_prob = log10(discounted / total).alias("log_prob")
    contexts = words.join(continuations, "id", "left").withColumn(
        "total", _context_total()
    )
    return contexts.select(
        *words.columns, discounted, "total", log_prob, _log_backoff(total)
    )


def _aggregate_contexts(bigram_counts: DataFrame, trigrams: DataFrame) -> DataFrame:
    """Sum the discounted trigram and suffix-bigram counts of each bigram's continuations."""
    continuations = trigrams.groupBy("first", "second").agg(
        F.sum("discounted").alias("kept"),
        F.sum("suffix_discounted").alias("kept_shorter"),
    )
    return bigram_counts.select("first", "second", "count").join(
        continuations, ["first", "second"], "left"
    )


def _build_bigrams(
    bigram_counts: DataFrame,
    trigrams: DataFrame,
    unigrams: DataFrame,
    discounts: dict[int, list[float]],
) -> DataFrame:
    prefixes = unigrams.select("id", "total", "log_backoff").toDF(
        "first", "seen", "backed_off"
    )
    suffixes = unigrams.select("id", "total", "log_prob").toDF(
        "second", "suffix_total", "shorter"
    )
    contexts = attach(
        attach(_aggregate_contexts(bigram_counts, trigrams), prefixes, "first"),
        suffixes,
        "second",
    )
    log_prob = log10(_discounted_count("count", discounts[2]) / col("seen"))
    return contexts.withColumn("total", _context_total()).select(
        *["first", "second", "count", "total", "suffix_total"],
        _discounted_count("count", discounts[2]).alias("discounted"),
        _log_backoff(col("suffix_total")),
        (log_prob - col("backed_off") - col("shorter")).alias("gain"),
    )


def _build_trigrams(
    trigram_counts: DataFrame, discounts: dict[int, list[float]]
) -> DataFrame:
    return trigram_counts.select(
        *["first", "second", "third", "count"],
        _discounted_count("count", discounts[3]).alias("discounted"),
        _discounted_count("suffix_count", discounts[2]).alias("suffix_discounted"),
    )


def fit_katz(
    docs: DataFrame,
    folder: str | None = None,
    max_discounted: int = 5,
    min_count: int = 1,
    common_words: int = 1 << 20,
) -> KatzModel:
    """Fit a model on all of `docs` and save it in a new `folder`, by default under the shared one.

    Counts up to `max_discounted` are discounted. By default every bigram and trigram is stored;
    a higher `min_count` prunes the rarer ones and moves their mass to the backoff. The vocabulary
    is never pruned: `common_words` only limits how many words get compact ids. All n-grams around
    any other word are co-located, so keep the limit high for a large corpus.

    A null or empty text counts as one boundary token. If there are no documents, every token is
    the unknown word and has probability 1.
    """
    docs, spark = documents(docs), docs.sparkSession
    folder = folder or new_temp_path(spark, "katz")

    def save_table(name: str, df: DataFrame) -> DataFrame:
        with releasing_shuffles(spark):
            return write_new(df, subfolder(folder, name), **_PARQUET_WRITE_OPTIONS)

    with Scratch(spark) as scratch:
        with releasing_shuffles(spark), Scratch(spark) as count_scratch:
            words = scratch.store(
                _with_word_ids(count_scratch.store(count_words(docs)), common_words)
            )
        n_tokens, n_words = words.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()
        word_lookup = broadcast_common_words(words, count=col("count"))
        counts = save_table(
            "counts",
            compute_ngram_counts(
                docs, word_lookup, n_tokens, min_count, max_discounted
            ),
        )

        histograms = explode_entries(counts, "spectra")
        count_of_counts = {1: _count_of_counts(words, lit(1), max_discounted)} | {
            n: _count_of_counts(
                histograms.filter(col("length") == n), col("n_grams"), max_discounted
            )
            for n in (2, 3)
        }
        discounts = {
            n: good_turing_counts(count_of_counts[n], max_discounted)
            for n in count_of_counts
        }
        unknown_mass = sum(
            count_of_counts[1].get(c, 0) * (c - value)
            for c, value in enumerate(discounts[1], 1)
        )
        total, unknown_mass = (
            (n_tokens, unknown_mass)
            if unknown_mass >= MIN_BACKOFF_MASS
            else (n_tokens + 1, 1)
        )

        unigrams = save_table(
            "unigrams",
            _build_unigrams(
                words, explode_entries(counts, "followers"), discounts, total
            ),
        )
        hot_bigrams, has_hot_prefix = explode_entries(
            counts, "busy_pairs"
        ), is_hot_bigram(col("first"), col("second"))
        continuations = extract_trigrams(
            counts.filter("starts_busy"), hot_bigrams
        ).filter(has_hot_prefix)
        hot_bigrams = save_table(
            "busy_bigrams",
            _aggregate_contexts(
                hot_bigrams, _build_trigrams(continuations, discounts)
            ).fillna(0.0),
        )
    summary = spark.range(1, numPartitions=1).select(
        lit(n_tokens).cast("long").alias("tokens"),
        lit(n_words).cast("long").alias("words"),
        lit(math.log10(unknown_mass / total)).alias("unknown_log_prob"),
        lit(min_count).cast("long").alias("min_count"),
        lit(discounts[2]).cast("array<double>").alias("bigram_discounts"),
        lit(discounts[3]).cast("array<double>").alias("trigram_discounts"),
    )
    return KatzModel(save_table("summary", summary), unigrams, counts, hot_bigrams)
