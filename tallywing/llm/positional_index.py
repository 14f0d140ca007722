"""A positional inverted index with phrase and proximity search, in built-in Spark expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    asc_nulls_first,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallywing.llm.corpus import attach, bind, documents, join_by_document, write_new
from tallywing.storage import Scratch, materialize, subfolder

# A word is a run of ASCII letters, digits and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Every document ends with an empty sentinel word, whose position equals the document's word count.
_END_MARKER = ""

# Posting lists are intersected within buckets of this many positions, to avoid a quadratic join
# when a word is repeated throughout a document.
_POSITION_BUCKET_SIZE = 64


def _ascii_lower(word: Column) -> Column:
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, _UPPER, _UPPER.lower())
    )


def tokenize_for_index(text: Column) -> Column:
    """Split text into the words used by the index, lowercasing only A-Z."""
    return transform(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0), lambda word: _ascii_lower(word)
    )


def build_postings(docs: DataFrame) -> DataFrame:
    """Return `term`, `doc_id` and `position` for every word, sorted by term within partitions."""
    words = array_append(regexp_extract_all("text", lit(_WORD_PATTERN), 0), _END_MARKER)
    word_positions = docs.select("doc_id", posexplode(words).alias("position", "word"))
    term = xxhash64(_ascii_lower(col("word"))).alias("term")
    return word_positions.select(term, "doc_id", "position").sortWithinPartitions(
        "term"
    )


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted `postings` (`term`, `doc_id`, `position`) for every word in `docs`.

    A term is the 64-bit hash of a word. The index is partitioned by document and sorted by term
    within each file, so building it needs no shuffle and a common word's postings span all files.
    """

    docs: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, index_dir: str) -> "PositionalIndex":
        """Index `docs` and write the postings to `index_dir`, which must not contain an index."""
        docs = documents(docs)
        return cls(
            docs, write_new(build_postings(docs), subfolder(index_dir, "postings"))
        )

    @classmethod
    def load(cls, docs: DataFrame, index_dir: str) -> "PositionalIndex":
        """Load the index in `index_dir`, which must have been built from the same `docs`."""
        return cls(
            documents(docs),
            docs.sparkSession.read.parquet(subfolder(index_dir, "postings")),
        )

    def document_lengths(self) -> DataFrame:
        """Return `doc_id` and `n_words` for every document."""
        end_markers = self.postings.filter(col("term") == xxhash64(lit(_END_MARKER)))
        return end_markers.select(
            "doc_id", col("position").cast("long").alias("n_words")
        )

    def _rarest_terms(
        self, phrases: DataFrame, num_terms: int, scratch: Scratch
    ) -> DataFrame:
        """Return each phrase's `num_terms` rarest terms, with `offset` and 1-based `rarity`."""
        terms = phrases.select("phrase_id", posexplode("words").alias("offset", "word"))
        terms = terms.select("phrase_id", "offset", xxhash64("word").alias("term"))
        query_terms = scratch.store(terms.select("term").distinct())
        term_counts = attach(
            self.postings.groupBy("term").count(), query_terms, "term", "left_semi"
        )
        terms = attach(terms, scratch.store(term_counts), "term", "left")
        phrase_window = Window.partitionBy("phrase_id")
        ranked = terms.withColumns(
            {
                "rank": row_number().over(
                    phrase_window.orderBy(asc_nulls_first("count"), "offset")
                ),
                "terms": count("*").over(phrase_window),
                "indexed": count("count").over(phrase_window),
            }
        ).filter((col("rank") <= num_terms) & (col("indexed") == col("terms")))
        # Pad short phrases by repeating their last-ranked term.
        max_rarity = when(col("rank") == col("terms"), num_terms).otherwise(col("rank"))
        rarity = explode(sequence("rank", max_rarity)).alias("rarity")
        return ranked.select("phrase_id", "term", "offset", rarity)

    def _candidates(
        self, rarest_terms: DataFrame, num_terms: int, slop: int
    ) -> DataFrame:
        """Intersect the rarest terms' posting lists, aligned on the implied phrase `start`."""

        def align_postings(rarity: int, column_name: str) -> DataFrame:
            terms = rarest_terms.filter(col("rarity") == rarity).drop("rarity")
            start = (col("position") - col("offset")).alias(column_name)
            return attach(self.postings, terms, "term").select(
                "phrase_id", "doc_id", start
            )

        starts = align_postings(1, "start").withColumn(
            "cell", floor(col("start") / _POSITION_BUCKET_SIZE)
        )
        join_keys = ("phrase_id", "doc_id", "cell")
        for rarity in range(2, num_terms + 1):
            buckets = sequence(
                *[
                    floor((col("near") + delta) / _POSITION_BUCKET_SIZE)
                    for delta in (-slop, slop)
                ]
            )
            other_starts = align_postings(rarity, "near").withColumn(
                "cell", explode(buckets)
            )
            key_conditions = [col(f"a.{key}") == col(f"b.{key}") for key in join_keys]
            within_slop = F.abs(col("start") - col("near")) <= slop
            starts = starts.alias("a").join(
                other_starts.alias("b"), [*key_conditions, within_slop], "left_semi"
            )
        return starts.drop("cell")

    def search(
        self, phrases: DataFrame, slop: int = 0, rare_terms: int = 2
    ) -> DataFrame:
        """Find `phrases` (`phrase_id`, `words`), returning `doc_id`, `phrase_id`, `start`, `exact`.

        A phrase matches at `start` if its rarest word is at its expected position and every other
        word is within `slop` of its own. The match is `exact` if no word is displaced. Candidates
        come from the posting lists of the `rare_terms` rarest words and are verified against the
        text of the few candidate documents, so common words' posting lists are never shuffled.
        """
        with Scratch(phrases.sparkSession) as scratch:
            phrases = scratch.store(phrases.select("phrase_id", "words"))
            rarest_terms = scratch.store(
                self._rarest_terms(phrases, rare_terms, scratch)
            )
            candidates = attach(
                self._candidates(rarest_terms, rare_terms, slop), phrases, "phrase_id"
            )
            candidate_list = collect_list(struct("phrase_id", "start", "words")).alias(
                "candidates"
            )
            candidates = scratch.store(candidates.groupBy("doc_id").agg(candidate_list))
            matches = bind(
                tokenize_for_index(col("text")),
                lambda words: _verify_matches(words, slop),
            )
            candidate_docs = join_by_document(self.docs, candidates, "inner")
            return materialize(candidate_docs.select("doc_id", inline(matches)))


def _verify_matches(words: Column, slop: int) -> Column:
    def all_words_within(candidate: Column, max_distance: int) -> Column:
        def is_within_distance(word: Column, offset: Column) -> Column:
            expected_position = candidate["start"] + offset
            positions = sequence(
                expected_position - max_distance, expected_position + max_distance
            )
            return exists(
                positions, lambda position: get(words, position).eqNullSafe(word)
            )

        return array_min(transform(candidate["words"], is_within_distance))

    def to_match(candidate: Column) -> Column:
        return candidate.withField("exact", all_words_within(candidate, 0)).dropFields(
            "words"
        )

    verified = F.filter(
        "candidates", lambda candidate: all_words_within(candidate, slop)
    )
    return transform(verified, to_match)
