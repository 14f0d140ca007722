"""Score documents with a stored Katz model, sharded so that it need not fit on one machine.

Each token's log probability follows the backoff recursion, with one table per n-gram order:

    log P(w)        = log_prob(w)
    log P(w | v)    = log P(w) + log_backoff(v) + (gain(v, w) if the bigram is stored)
    log P(w | u, v) = log P(w | v) + (log of the ratio of the two discounted frequencies
                                      if the trigram is stored, else log_backoff(u, v))

The log backoff of an unseen context is 0. Each order only adds a term to the lower order, so it is
evaluated in the shard that holds its table partition, and only per-document sums are returned.
Terms are quantized to multiples of 2^-38, which compress better and make sums order-independent.

The model is shuffled as integer counts. A shard holds all continuations of its contexts, so it
computes their discounts and backoff weights locally. Tokens are scored in passes, each of which
shuffles only the tokens and n-grams needed for a subset of the vocabulary.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from tallywing.llm.arrays import (
    blocks,
    group_by_hash,
    hash_columns,
    find_runs,
    with_memory_release,
)
from tallywing.llm.corpus import documents, releasing_shuffles
from tallywing.llm.katz import MIN_BACKOFF_MASS, KatzModel, broadcast_common_words
from tallywing.llm.ngram_counts import (
    BOUNDARY_ID,
    NUM_HOT_WORDS,
    NO_WORD,
    extract_bigrams,
    extract_trigrams,
    is_hot_bigram,
    select_packed_table,
    split_tokens,
    lookup_word_ids,
)
from tallywing.llm.parcels import (
    MESSAGE_SCHEMA,
    RECORDS_PER_CHUNK,
    RECORDS_PER_SHARD,
    Exchange,
    Shard,
    read_shards,
)
from tallywing.operators.combine import union_by_name
from tallywing.storage import Scratch, materialize

# Message kinds, in the order that a shard reads them: model tables, tokens, then partial sums.
_UNIGRAMS, _BIGRAMS, _TRIGRAMS, _AFTER_RARE, _PAIRS, _WORD_SUMS, _PAIR_SUMS = range(7)

_SUM_COLUMNS = ["doc_id", "n_tokens", "n_known", "log_counts", "score"]

_WORD_VALUE_COLUMNS = ["count", "total", "log_prob", "log_backoff"]

# Maps each table's columns to their source columns in the n-gram counts.
_COUNT_COLUMN_MAPPINGS = {
    _BIGRAMS: {"first": "second", "second": "third", "count": "suffix_count"},
    _TRIGRAMS: {
        name: name for name in ("first", "second", "third", "count", "suffix_count")
    },
    _AFTER_RARE: {"second": "second", "third": "third"},
}

_FIXED_POINT_SCALE = float(1 << 38)

# Rough estimate used to size the shards that hold partial sums.
_SUMS_PER_DOCUMENT = 16

# No n-gram outside the top 1,000 can account for more than 0.1% of the tokens.
_NUM_TOP_NGRAMS = 1000


def _quantize(value: np.ndarray | float) -> np.ndarray:
    return np.rint(value * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE


def _word_terms(word_stats: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Return each word's add-one log count and unigram score term.

    The score term includes the backoff weight because, within a text, each token is predicted
    once and ends a context once.
    """
    return [
        _quantize(np.log10(word_stats["count"] + 1)),
        _quantize(word_stats["log_prob"] + word_stats["log_backoff"]),
    ]


def _lookup_common_values(
    common: Broadcast, word_ids: np.ndarray, *names: str
) -> dict[str, np.ndarray]:
    """Look up the named values in the common-word broadcast, returning 0 for rare words."""
    indices = word_ids.clip(0)
    return {name: common.value[name][indices] for name in names}


def _context_cost(word_stats: dict[str, np.ndarray]) -> np.ndarray:
    """Return the term subtracted from the gain of every stored bigram starting with each word."""
    return np.log10(word_stats["total"].clip(1)) + word_stats["log_backoff"]


def _apply_discounts(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    discounted = np.array([0.0, *discounts]).take(counts.astype(np.int64), mode="clip")
    return np.where(counts <= len(discounts), discounted, counts)


def _shard_key(
    first: np.ndarray | int, second: np.ndarray, third: np.ndarray | int = NO_WORD
) -> np.ndarray:
    """Return a shard key that co-locates a trigram with its prefix bigram, unless that is hot.

    If the middle word is rare, key on it alone to co-locate it with all n-grams around it.
    """
    first = np.where(second < 0, NO_WORD, first)
    return hash_columns(
        first, second, np.where(is_hot_bigram(first, second), third, NO_WORD)
    )


def _send_sums(
    exchange: Exchange, kind: int, doc_ids: np.ndarray, *terms: np.ndarray
) -> pa.RecordBatch:
    starts, _ = find_runs(doc_ids)
    sums = [np.add.reduceat(term, starts, dtype=np.float64) for term in terms]
    return exchange.send(kind, hash_columns(doc_ids[starts]), doc_ids[starts], *sums)


def _send_tokens(
    common: Broadcast,
    pass_index: int,
    passes: int,
    exchange: Exchange,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score common words map-side, then send each token and its two neighbours to its shard."""
    for block in blocks(batches):
        tokens = split_tokens(block["text"])
        vocab_ids = lookup_word_ids(tokens.vocabulary, common.value)
        word_ids = vocab_ids[tokens.codes]
        indices = np.flatnonzero((vocab_ids % passes == pass_index)[tokens.codes])
        next_ids = np.where(
            tokens.is_boundary[indices],
            NO_WORD,
            word_ids.take(indices + 1, mode="clip"),
        )
        ids, doc_ids = (word_ids[indices - 1], word_ids[indices], next_ids), block[
            "doc_id"
        ].to_numpy()[tokens.rows[indices]]
        word_stats = _lookup_common_values(
            common, vocab_ids, "count", "log_prob", "log_backoff"
        )
        terms = [term[tokens.codes[indices]] for term in _word_terms(word_stats)]
        yield _send_sums(
            exchange, _WORD_SUMS, doc_ids, np.ones(len(indices)), ids[1] > 0, *terms
        )
        # Hashed rare-word ids compress better when grouped than when mixed with small ids.
        order = np.lexsort([column < 0 for column in ids])
        ids = [column[order] for column in ids]
        yield exchange.send(_PAIRS, _shard_key(*ids), *ids, doc_ids[order])


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    def to_numpy_columns(buffer: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
        table = pa.Table.from_batches(buffer)
        return {name: table[name].to_numpy() for name in table.column_names}

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= RECORDS_PER_CHUNK:
            chunk, buffer = to_numpy_columns(buffer), []
            yield chunk
    if buffer:
        yield to_numpy_columns(buffer)


def _send_table(
    exchange: Exchange, kind: int, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    ids = [columns.get(name, NO_WORD) for name in ("first", "second", "third")]
    return exchange.send(kind, _shard_key(*ids), *columns.values())


def _send_words(
    exchange: Exchange, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        yield _send_table(exchange, _UNIGRAMS, chunk)


def _table_masks_for_pass(
    counts: dict[str, np.ndarray], is_pruned: bool, pass_index: int, passes: int
) -> dict[int, np.ndarray]:
    """Return a mask per table selecting the count entries that it needs in this pass.

    Without pruning, every bigram can be derived from the trigrams except those that end a text.
    A bigram may be sent several times, once for each entry that has it as a suffix.
    """
    first = counts["first"]
    second = counts["second"]
    third = counts["third"]
    has_bigram = counts["suffix_count"] > 0
    in_pass = second % passes == pass_index
    is_context = has_bigram & (is_pruned | (third == BOUNDARY_ID))
    indices = np.flatnonzero(is_context)
    is_context[indices] = (third[indices] % passes == pass_index) & ~is_hot_bigram(
        second[indices], third[indices]
    )
    masks = {_BIGRAMS: is_context, _TRIGRAMS: in_pass & (first != NO_WORD)}
    if is_pruned:
        masks[_AFTER_RARE] = has_bigram & (second < 0) & in_pass
    return masks


def _send_counts(
    is_pruned: bool,
    pass_index: int,
    passes: int,
    exchange: Exchange,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def filter_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = {name: batch[name].flatten().to_numpy() for name in batch.schema.names}
        indices = np.flatnonzero(
            reduce(
                or_,
                _table_masks_for_pass(counts, is_pruned, pass_index, passes).values(),
            )
        )
        return pa.record_batch(
            {name: column[indices] for name, column in counts.items()}
        )

    for chunk in _iter_chunks(map(filter_entries, batches)):
        for kind, mask in _table_masks_for_pass(
            chunk, is_pruned, pass_index, passes
        ).items():
            if mask.any():
                columns = {
                    name: chunk[source][mask]
                    for name, source in _COUNT_COLUMN_MAPPINGS[kind].items()
                }
                yield _send_table(exchange, kind, columns)


def _broadcast_hot_bigrams(model: KatzModel) -> Broadcast:
    """Broadcast the hot bigrams, which every shard needs and whose number is bounded."""
    hot_df = model.busy_bigrams.select(
        "first", "second", "count", "kept", "kept_shorter"
    )
    columns = [column.to_numpy() for column in hot_df.toArrow().columns]
    return hot_df.sparkSession.sparkContext.broadcast(
        (np.stack(columns[:2]), np.stack(columns[2:]))
    )


def _build_table_messages(
    model: KatzModel, is_pruned: bool, pass_index: int, passes: int, exchange: Exchange
) -> DataFrame:
    """Build messages with the rare words, bigrams and trigrams that each shard's tokens may need.

    The counts are scanned once for all tables.
    """
    values = [col(name).cast("double") for name in _WORD_VALUE_COLUMNS]
    rare_words_df = model.unigrams.where("id < 0").select(
        col("id").alias("second"), *values
    )
    tables = {
        _send_words: rare_words_df.where(pmod("second", lit(passes)) == pass_index),
        partial(_send_counts, is_pruned, pass_index, passes): select_packed_table(
            model.counts, "ngrams"
        ),
    }
    return union_by_name(
        table.mapInArrow(
            with_memory_release(partial(send_fn, exchange)), MESSAGE_SCHEMA
        )
        for send_fn, table in tables.items()
    )


class _ShardTable:
    """One shard's partition of a lookup table, indexed by unique hashed keys."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        self._index = pd.Index(keys)
        self._values = [np.r_[column, 0] for column in values]

    def look_up(self, *ids: np.ndarray) -> list[np.ndarray]:
        """Return a mask of the n-grams found, followed by their values (0 where missing)."""
        indices = self._index.get_indexer(hash_columns(*ids))
        return [indices >= 0, *[values[indices] for values in self._values]]


def _context_sums(
    trigrams: np.ndarray,
    weights: list[np.ndarray],
    bigrams: np.ndarray,
    busy: Broadcast,
) -> list[np.ndarray]:
    """Return a shard's bigram contexts, with each one's count and summed trigram `weights`."""
    ids = np.hstack([trigrams[:2], bigrams[:2]])
    num_trigrams = trigrams.shape[1]
    codes, keys = pd.factorize(hash_columns(*ids))
    sums = np.zeros((1 + len(weights), len(keys)))
    sums[:] = [
        np.bincount(codes[:num_trigrams], column, len(keys))
        for column in (trigrams[3], *weights)
    ]
    sums[0, codes[num_trigrams:]] = bigrams[2]
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    contexts = ids.take(unique_indices, axis=1)
    non_hot = [
        part.compress(~is_hot_bigram(*contexts), axis=1) for part in (contexts, sums)
    ]
    return [np.hstack(parts) for parts in zip(non_hot, busy.value)]


def _build_bigram_table(
    contexts: np.ndarray,
    sums: np.ndarray,
    discounts: list[float],
    common: Broadcast,
    rare_words: _ShardTable,
) -> _ShardTable:
    """Build a table of each bigram's score terms for a backed-off and for a stored trigram.

    Both terms include the bigram's own gain. The context cost of a rare first word is applied
    in that word's shard instead.
    """
    (first, second), (count, discounted_sum, lower_order_sum) = contexts, sums
    word_stats = _lookup_common_values(common, second, "total", "log_prob")
    is_rare = second < 0
    _, _, word_stats["total"][is_rare], word_stats["log_prob"][is_rare], _ = (
        rare_words.look_up(second[is_rare])
    )
    cost = _context_cost(_lookup_common_values(common, first, "total", "log_backoff"))
    gain = np.log10(_apply_discounts(count, discounts)) - cost - word_stats["log_prob"]
    total = count + (count - discounted_sum < MIN_BACKOFF_MASS)
    stored_score = gain + np.log10(word_stats["total"] / total)
    backoff_score = stored_score + np.log10(
        (total - discounted_sum) / (word_stats["total"] - lower_order_sum)
    )
    return _ShardTable(
        hash_columns(first, second), _quantize(backoff_score), _quantize(stored_score)
    )


def _fill_hot_suffix_counts(trigrams: np.ndarray, busy: Broadcast) -> None:
    """Fill the suffix counts of trigrams ending in a hot bigram in place, as they arrive unset."""
    (first, second), (count, _, _) = busy.value
    hot_counts = np.zeros((NUM_HOT_WORDS + 1, NUM_HOT_WORDS + 1), np.int64)
    hot_counts[first, second] = count
    indices = np.flatnonzero(is_hot_bigram(trigrams[1], trigrams[2]))
    trigrams[4, indices] = hot_counts[trigrams[1, indices], trigrams[2, indices]]


def _load_shard_tables(
    shard: Shard, discounts: dict[int, list[float]], common: Broadcast, busy: Broadcast
) -> list[_ShardTable]:
    """Load a shard's rare words, bigrams, trigrams, and bigrams starting with a rare word."""
    unigrams = shard.take(_UNIGRAMS, 1 + len(_WORD_VALUE_COLUMNS))
    rare_words = _ShardTable(hash_columns(unigrams[0]), *unigrams[1:].view(np.float64))
    bigrams = shard.take(_BIGRAMS, 3)
    trigrams = shard.take(_TRIGRAMS, 5)
    _fill_hot_suffix_counts(trigrams, busy)
    weights = [
        _apply_discounts(trigrams[3], discounts[3]),
        _apply_discounts(trigrams[4], discounts[2]),
    ]
    rare_prefix_bigrams = np.hstack(
        [trigrams[1:3, trigrams[1] < 0], shard.take(_AFTER_RARE, 2)]
    )
    return [
        rare_words,
        _build_bigram_table(
            *_context_sums(trigrams, weights, bigrams, busy),
            discounts[2],
            common,
            rare_words,
        ),
        _ShardTable(
            hash_columns(*trigrams[:3]), _quantize(np.log10(weights[0] / weights[1]))
        ),
        _ShardTable(pd.unique(hash_columns(*rare_prefix_bigrams))),
    ]


def _score_shard(
    result_exchange: Exchange,
    unknown: float,
    tables: Callable[[Shard], list[_ShardTable]],
    shard: Shard,
) -> Iterator[pa.RecordBatch]:
    rare_words, bigrams, trigrams, rare_prefix_bigrams = tables(shard)
    for first, second, third, doc_ids in shard.stream(_PAIRS):
        _, backoff_score, stored_score = bigrams.look_up(first, second)
        is_stored, log_count_ratio = trigrams.look_up(first, second, third)
        score_deltas = np.where(
            is_stored, stored_score + log_count_ratio, backoff_score
        )

        rare_indices = np.flatnonzero(second < 0)
        is_known, *values = rare_words.look_up(second[rare_indices])
        word_stats = dict(zip(_WORD_VALUE_COLUMNS, values))
        log_count, word_score = _word_terms(word_stats)
        [starts_bigram] = rare_prefix_bigrams.look_up(
            second[rare_indices], third[rare_indices]
        )
        word_score = np.where(
            is_known,
            word_score - starts_bigram * _quantize(_context_cost(word_stats)),
            unknown,
        )
        terms = (
            np.zeros(len(rare_indices)),
            is_known,
            log_count,
            word_score + score_deltas[rare_indices],
        )
        yield _send_sums(result_exchange, _WORD_SUMS, doc_ids[rare_indices], *terms)
        score_deltas[rare_indices] = 0
        yield _send_sums(
            result_exchange,
            _PAIR_SUMS,
            doc_ids[score_deltas != 0],
            score_deltas[score_deltas != 0],
        )
    for sums in shard.stream(_WORD_SUMS):
        yield result_exchange.send(_WORD_SUMS, hash_columns(sums[0]), *sums)


def _sum_by_document(shard: Shard) -> Iterator[pa.RecordBatch]:
    doc_ids, *partial_sums = shard.take(_WORD_SUMS, len(_SUM_COLUMNS))
    order, starts, _ = group_by_hash(hash_columns(doc_ids))
    doc_ids = pd.Index(doc_ids[order[starts]])
    sums = [
        np.add.reduceat(column.view(np.float64)[order], starts)
        for column in partial_sums
    ]
    for chunk_doc_ids, score_deltas in shard.stream(_PAIR_SUMS):
        np.add.at(
            sums[-1], doc_ids.get_indexer(chunk_doc_ids), score_deltas.view(np.float64)
        )
    yield pa.record_batch([doc_ids.to_numpy(), *sums], _SUM_COLUMNS)


def _salt_bucket_count(
    model: KatzModel, exchange: Exchange, tokens_per_lane: int
) -> Column:
    """Return the salt bucket count for a message's shard: over 1 if a frequent n-gram skews it."""
    frequent_df = model.counts.where(col("max_count") >= tokens_per_lane)
    bigrams_df = extract_bigrams(frequent_df).where(
        ~is_hot_bigram(col("first"), col("second"))
    )
    trigrams_df = extract_trigrams(frequent_df, model.busy_bigrams)
    ngrams_df = union_by_name(
        [trigrams_df, bigrams_df.withColumn("third", lit(NO_WORD))]
    )
    ngrams_df = ngrams_df.select("first", "second", "third", "count")
    top_ngrams_df = ngrams_df.where(col("count") >= tokens_per_lane).orderBy(
        desc("count")
    )
    *ids, counts = (
        column.to_numpy()
        for column in top_ngrams_df.limit(_NUM_TOP_NGRAMS).toArrow().columns
    )
    extra_buckets = Counter()
    for shard, count in zip(
        exchange.shard_of(_shard_key(*ids)).tolist(), counts.tolist()
    ):
        extra_buckets[shard] += count // tokens_per_lane
    extra_by_shard = create_map(
        *[lit(value) for entry in extra_buckets.items() for value in entry]
    )
    return 1 + coalesce(
        try_element_at(extra_by_shard.cast("map<long,long>"), "shard"), lit(0)
    )


def score_documents(
    docs: DataFrame,
    model: KatzModel,
    tokens_per_lane: int = RECORDS_PER_SHARD,
    passes: int = 2,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `score`, `perplexity` and `base_score` per document.

    `score` is the model's log10 probability of the whole text including its closing boundary, so a
    null or empty text has one token. `n_known` counts the tokens seen in training. `base_score`
    is a baseline: the log10 probability under a unigram model with add-one smoothing.

    Tokens are streamed against their shard's lookup tables. To limit skew, a shard with an n-gram
    counted over `tokens_per_lane` times is salted, and its tables are replicated to each bucket.
    More `passes` give the same scores with less shuffle data on disk at once, but each pass
    rereads the texts. The scores are computed eagerly and materialized in the shared directory.
    """
    if passes < 1:
        raise ValueError("Scoring takes at least one pass.")
    docs, summary, spark = documents(docs), model.summary.first(), docs.sparkSession
    # A shard holds up to one trigram per training token; the tokens being scored are only streamed.
    exchange = Exchange.sized_for(spark, summary.tokens // passes)
    result_exchange = Exchange.sized_for(spark, _SUMS_PER_DOCUMENT * docs.count())
    common = broadcast_common_words(
        model.unigrams, **{name: col(name) for name in _WORD_VALUE_COLUMNS}
    )
    hot_bigrams = _broadcast_hot_bigrams(model)
    num_salt_buckets = _salt_bucket_count(model, exchange, tokens_per_lane)
    load_tables = partial(
        _load_shard_tables, discounts=model.discounts(), common=common, busy=hot_bigrams
    )
    score_fn = partial(
        _score_shard, result_exchange, _quantize(summary.unknown_log_prob), load_tables
    )
    schema = ", ".join(
        ["doc_id long", *[f"{name} double" for name in _SUM_COLUMNS[1:]]]
    )

    def compute_pass_sums(pass_index: int) -> DataFrame:
        is_pruned = summary.min_count > 1
        tables_df = exchange.route(
            _build_table_messages(model, is_pruned, pass_index, passes, exchange)
        )
        tokens_df = exchange.dispatch(
            docs, partial(_send_tokens, common, pass_index, passes)
        )
        tables_df = tables_df.withColumn(
            "lane", explode(sequence(lit(0), num_salt_buckets - 1))
        )
        tokens_df = tokens_df.withColumn(
            "lane", pmod(xxhash64("records"), num_salt_buckets)
        )
        salted_shard = col("shard") + col("lane") * exchange.shards
        messages_df = (
            tables_df.union(tokens_df).withColumn("shard", salted_shard).drop("lane")
        )
        return read_shards(
            result_exchange.route(read_shards(messages_df, score_fn, MESSAGE_SCHEMA)),
            _sum_by_document,
            schema,
        )

    with Scratch(spark) as scratch:
        pass_dfs = []
        for pass_index in range(passes):
            with releasing_shuffles(spark):
                pass_dfs.append(scratch.store(compute_pass_sums(pass_index)))
        sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS[1:]]
        sums_df = materialize(union_by_name(pass_dfs).groupBy("doc_id").agg(*sum_exprs))
    score = col("score")
    log_total = math.log10(summary.tokens + summary.words + 1)
    return sums_df.select(
        *[col(name).cast("long") for name in ("doc_id", "n_tokens", "n_known")],
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
    )
