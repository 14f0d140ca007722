"""Counting every word, bigram and trigram of a corpus.

Tokens are the words of a text, with A-Z lower-cased, and then one boundary token. The boundary is
also the context of a text's first word.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, broadcast, coalesce, col, inline
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tallywing.llm.arrays import (
    blocks,
    group_by_hash,
    hash_words,
    hash_columns,
    find_runs,
    split_words,
    with_memory_release,
)
from tallywing.llm.parcels import RECORDS_PER_SHARD, Exchange, Shard, read_shards

# The boundary is the empty word, which no text contains.
BOUNDARY_TOKEN = ""

# A common word's id is its rank after the boundary, which compresses well. Any other word's id is
# its hash with the sign bit set. Id 0 stands where a text has no further word.
NO_WORD, BOUNDARY_ID = 0, 1
RARE_WORD_FLAG = np.int64(-1 << 63)

# A pair of words that both rank this high is *busy*: its trigrams are spread over all shards. Any
# other pair holds less than a 256th of the tokens, and its trigrams stay together.
NUM_HOT_WORDS = 256

_Ids = TypeVar("_Ids", np.ndarray, Column)

# The pairs that start with a word this infrequent share a shard, so the word is stored in one run.
_TOKENS_TOGETHER = RECORDS_PER_SHARD // 16

_BY_PAIR, _SPREAD = range(2)

_TABLE_COLUMNS = {
    "ngrams": ["first", "second", "third", "count", "suffix_count"],
    "followers": ["first", "n_grams", "count", "suffix_count"],
    "busy_pairs": ["first", "second", "count"],
    "spectra": ["length", "count", "n_grams"],
}

# Handing Python a row costs far more than its few numbers do, so a row holds a run of entries.
# Runs stay short because Parquet is read thousands of rows at a time.
_ENTRIES_PER_ROW = 64


class Tokens(NamedTuple):
    """A block's tokens: the distinct ones, and for each token its place among them and its text."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    @property
    def is_boundary(self) -> np.ndarray:
        return self.codes == len(self.vocabulary) - 1


def split_tokens(texts: pa.Array) -> Tokens:
    """The tokens of a block of texts, in reading order."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([BOUNDARY_TOKEN], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, np.cumsum(words.counts), len(words.vocabulary))
    return Tokens(vocabulary, codes, np.repeat(np.arange(len(texts)), words.counts + 1))


def lookup_word_ids(vocabulary: pa.Array, common: dict[str, np.ndarray]) -> np.ndarray:
    """Each word's id, given the common words' sorted `hash` and their `id`."""
    hashes = hash_words(vocabulary).view(np.int64)
    ids = hashes | RARE_WORD_FLAG
    order = np.argsort(hashes)
    places = np.searchsorted(common["hash"], hashes[order])
    inside = places < len(common["hash"])
    order, places = order[inside], places[inside]
    found = common["hash"][places] == hashes[order]
    ids[order[found]] = common["id"][places[found]]
    return ids


def is_hot_bigram(one: _Ids, other: _Ids) -> _Ids:
    """Whether pairs of word ids, as arrays or as columns, are busy."""
    return (one > 0) & (one <= NUM_HOT_WORDS) & (other > 0) & (other <= NUM_HOT_WORDS)


def count_words(docs: DataFrame) -> DataFrame:
    """`word` and `count` of every distinct token."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            tokens = split_tokens(block["text"])
            yield pa.record_batch(
                {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}
            )

    counts = docs.select("text").mapInArrow(
        with_memory_release(count), "word string, count long"
    )
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def _sum_by_key(records: np.ndarray) -> np.ndarray:
    """Merge records that agree in all but the last column, which is summed."""
    order, starts, _ = group_by_hash(hash_columns(*records[:-1]))
    sums = np.add.reduceat(records[-1][order], starts)
    return np.vstack([records[:-1].take(order[starts], axis=1), sums])


def _send_trigrams(
    common: Broadcast, exchange: Exchange, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        tokens = split_tokens(block["text"])
        third = lookup_word_ids(tokens.vocabulary, common.value)[tokens.codes]
        first = np.where(np.roll(tokens.is_boundary, 1), NO_WORD, np.roll(third, 2))
        trigrams = _sum_by_key(
            np.stack([first, np.roll(third, 1), third, np.ones_like(third)])
        )
        is_spread = is_hot_bigram(trigrams[1], trigrams[2]) & (trigrams[0] != NO_WORD)
        spread = trigrams.compress(is_spread, axis=1)
        yield exchange.send(_SPREAD, hash_columns(*spread[:3]), *spread)
        # A busy pair's own shard gets only its total.
        spread[0] = NO_WORD
        by_pair = np.hstack(
            [trigrams.compress(~is_spread, axis=1), _sum_by_key(spread)]
        )
        is_split = common.value["count"][by_pair[1].clip(0)] > _TOKENS_TOGETHER
        ends_rare = by_pair[2] < 0
        addresses = hash_columns(
            by_pair[1] * ~ends_rare, by_pair[2] * (is_split | ends_rare)
        )
        yield exchange.send(_BY_PAIR, addresses, *by_pair)


def _sum_chunks_by_key(chunks: Iterable[np.ndarray]) -> np.ndarray:
    held, merged_size = [np.empty((4, 0), np.int64)], 0
    for chunk in chunks:
        held.append(chunk)
        if sum(part.shape[1] for part in held) > 2 * max(
            merged_size, RECORDS_PER_SHARD
        ):
            held = [_sum_by_key(np.hstack(held))]
            merged_size = held[0].shape[1]
    return _sum_by_key(np.hstack(held))


def _pack_rows(table: str, *columns: np.ndarray, **marks: np.ndarray) -> pa.RecordBatch:
    """Runs of one table's entries, each with the highest of their `marks`. All else is null."""
    size = len(columns[0])
    starts = np.arange(0, size, _ENTRIES_PER_ROW)
    types = {
        other: pa.struct([(name, pa.list_(pa.int64())) for name in names])
        for other, names in _TABLE_COLUMNS.items()
    }
    types |= {"max_count": pa.int64(), "starts_busy": pa.bool_()}
    rows = {name: pa.nulls(len(starts), data_type) for name, data_type in types.items()}
    arrays = [
        pa.ListArray.from_arrays(np.r_[starts, size], column) for column in columns
    ]
    rows[table] = pa.StructArray.from_arrays(arrays, _TABLE_COLUMNS[table])
    rows |= {name: np.maximum.reduceat(mark, starts) for name, mark in marks.items()}
    return pa.record_batch(rows)


def _ngram_rows(kept: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Trigrams that start with a busy pair go last, so that they fill few runs."""
    busy = is_hot_bigram(columns[0], columns[1])
    order = np.r_[np.flatnonzero(kept & ~busy), np.flatnonzero(kept & busy)]
    ngrams = [column[order] for column in columns]
    return _pack_rows(
        "ngrams", *ngrams, max_count=np.maximum(*ngrams[3:]), starts_busy=busy[order]
    )


def _last_word_counts(
    common: Broadcast, words: np.ndarray, pair_count: np.ndarray
) -> np.ndarray:
    """How often each pair's last word occurs. A shard has all pairs that end in its rare words."""
    counts = common.value["count"][words.clip(0)].astype(np.int64)
    rare = np.flatnonzero(words < 0)
    order, starts, sizes = group_by_hash(hash_columns(words[rare]))
    counts[rare[order]] = np.repeat(
        np.add.reduceat(pair_count[rare[order]], starts), sizes
    )
    return counts


def _follower_rows(
    max_discounted: int, first: np.ndarray, *counts: np.ndarray
) -> pa.RecordBatch:
    """Add up those of a word's bigrams that will be discounted alike."""
    classes = [column.clip(max=max_discounted + 1) for column in counts]
    order, starts, sizes = group_by_hash(hash_columns(first, *classes))
    sums = [np.add.reduceat(column[order], starts) for column in counts]
    return _pack_rows("followers", first[order[starts]], sizes, *sums)


def _spectrum_rows(length: int, counts: np.ndarray) -> pa.RecordBatch:
    count, n_grams = np.unique(counts, return_counts=True)
    return _pack_rows("spectra", np.full(len(count), length), count, n_grams)


def _count_shard(
    common: Broadcast, min_count: int, max_discounted: int, shard: Shard
) -> Iterator[pa.RecordBatch]:
    records = _sum_chunks_by_key(shard.stream(_BY_PAIR))
    order, _, _ = group_by_hash(hash_columns(records[1], records[2]))
    order = order[group_by_hash(hash_columns(records[1][order]))[0]]
    first, second, third, count = records.take(order, axis=1)
    starts, sizes = find_runs(hash_columns(second, third))
    pair_count = np.add.reduceat(count, starts)
    is_bigram = np.zeros(len(count), bool)
    is_bigram[starts] = pair_count >= min_count
    is_trigram = (first != NO_WORD) & (count >= min_count)
    ngrams = [np.where(is_trigram, first, NO_WORD), second, third, count * is_trigram]
    yield _ngram_rows(is_trigram | is_bigram, *ngrams, np.repeat(pair_count, sizes))

    word_count = _last_word_counts(common, third[starts], pair_count)
    pairs = np.stack([second[starts], third[starts], pair_count, word_count])
    pairs = pairs.compress(is_bigram[starts], axis=1)
    yield _follower_rows(max_discounted, pairs[0], *pairs[2:])
    yield _pack_rows(
        "busy_pairs", *pairs[:3].compress(is_hot_bigram(*pairs[:2]), axis=1)
    )
    yield _spectrum_rows(2, pair_count)
    yield _spectrum_rows(3, count[first != NO_WORD])

    first, second, third, count = _sum_chunks_by_key(shard.stream(_SPREAD))
    yield _ngram_rows(
        count >= min_count, first, second, third, count, np.zeros_like(count)
    )
    yield _spectrum_rows(3, count)


def compute_ngram_counts(
    docs: DataFrame, common: Broadcast, tokens: int, min_count: int, max_discounted: int
) -> DataFrame:
    """Exact counts of the bigrams and trigrams seen `min_count` times or more in so many `tokens`.

    A row has a run of entries of one of four tables, as a struct of arrays. `entries` gives a
    table with one row per entry.

    - `ngrams`: a trigram's word ids and `count`, and the `suffix_count` of its last two words. If
      `first` is no word, the entry stands for that bigram alone. So that runs can be skipped, their
      rows tell their `max_count` and whether a trigram `starts_busy`.
    - `followers`: for `n_grams` of the bigrams that start with the word `first`, the sums of their
      own `count` and of their last word's, as `suffix_count`. The counts in a sum are either
      equal or all above `max_discounted`.
    - `busy_pairs`: their word ids and `count`.
    - `spectra`: how many `n_grams` of a `length` in one shard have a `count`, kept or not.

    Trigrams are added up in each block and sharded by their last two words, or by the last alone
    if it is rare, so one shuffle yields the counts of all orders. `suffix_count` is left at 0 for
    a trigram that ends in a busy pair.
    """
    exchange = Exchange.sized_for(docs.sparkSession, 2 * tokens)
    sent = exchange.dispatch(docs, partial(_send_trigrams, common))
    schema = StructType()
    numbers = ArrayType(LongType(), containsNull=False)
    for table, names in _TABLE_COLUMNS.items():
        schema.add(table, StructType([StructField(name, numbers) for name in names]))
    schema.add("max_count", "long").add("starts_busy", "boolean")
    return read_shards(
        sent, partial(_count_shard, common, min_count, max_discounted), schema
    )


def select_packed_table(counts: DataFrame, table: str) -> DataFrame:
    """One table in the result of `count_ngrams` as it is stored, with an array in each column."""
    return counts.select(f"{table}.*").filter(col("count").isNotNull())


def explode_entries(counts: DataFrame, table: str) -> DataFrame:
    """The same table with one row per entry."""
    return select_packed_table(counts, table).select(
        inline(arrays_zip(*_TABLE_COLUMNS[table]))
    )


def extract_bigrams(counts: DataFrame) -> DataFrame:
    """The bigrams in the result of `count_ngrams`."""
    suffixes = explode_entries(counts, "ngrams").select(
        "second", "third", "suffix_count"
    )
    return (
        suffixes.filter("suffix_count > 0").toDF("first", "second", "count").distinct()
    )


def extract_trigrams(counts: DataFrame, busy_bigrams: DataFrame) -> DataFrame:
    """The trigrams likewise, all with their `suffix_count`. There are few busy pairs to look up."""
    busy = busy_bigrams.select("first", "second", "count").toDF(
        "second", "third", "busy_count"
    )
    suffix_count = coalesce("busy_count", "suffix_count").alias("suffix_count")
    trigrams = explode_entries(counts, "ngrams").filter(col("first") != NO_WORD)
    trigrams = trigrams.join(broadcast(busy), ["second", "third"], "left")
    return trigrams.select("first", "second", "third", "count", suffix_count)
