"""Corpus queries with production settings, each taking a Spark session and a data directory.

The directory contains `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels`
(`doc_id`, `quality`, `toxic`) and `benchmark` (`item_id`, `text`).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallywing.llm.decontamination import find_contamination
from tallywing.llm.katz import fit_katz
from tallywing.llm.labels import assign_fold
from tallywing.llm.line_dedup import deduplicate_lines
from tallywing.llm.lm_scoring import score_documents
from tallywing.llm.packing import pack_documents
from tallywing.llm.personal_data import PII_FORMATS, find_personal_data
from tallywing.llm.quality_classifier import classify_quality
from tallywing.llm.quality_rules import apply_quality_rules
from tallywing.llm.simhash import find_near_duplicates
from tallywing.llm.substring_dedup import remove_repeated_passages
from tallywing.llm.toxicity import classify_toxicity
from tallywing.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 4096

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
BENCHMARK_WINDOW = 10


def _is_held_out() -> Column:
    return assign_fold(5) == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier training labels, holding out one fifth for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into training sequences, with a checksum of each chunk's token IDs.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to $TOKENIZER_DIR.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_TOKENS).select(
        *["doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"],
        *["sequence_id", "offset", "source", "ids"],
    )


def _select_predictions(
    scores: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with predictions at 0.5 and at its language's threshold."""
    docs = read_table(spark, data_dir, "documents")
    scores = classify_toxicity(docs, training_labels(spark, data_dir))
    return _select_predictions(scores, 0.5, "threshold", "rejected")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in sequences that preserve the corpus's source mix."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(7) == 2
    model = fit_katz(docs.filter(~held_out))
    train_tokens = lit(model.summary.first().tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        *["doc_id", held_out.alias("held_out"), "n_tokens", "n_known", train_tokens],
        *["base_score", "score", "perplexity"],
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the seeds.

    Spans discovered from context are listed after the seeds, with kinds such as `likely_phone`.
    """
    docs = read_table(spark, data_dir, "documents")
    is_seed = ~col("discovered")
    kind = when(is_seed, col("kind")).otherwise(concat(lit("likely_"), "kind"))
    rank = array_position(lit(list(PII_FORMATS)), col("kind"))
    text = concat_ws(":", kind, "start", "end").alias("text")
    span = struct("discovered", rank, "start", text)

    def format_spans(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, span)))["text"], ",")

    doc_ids = docs.select("doc_id").dropna().distinct()
    spans = doc_ids.join(find_personal_data(docs), "doc_id", "left")
    return spans.groupBy("doc_id").agg(
        *[
            count_if(is_seed & (col("kind") == name)).alias(f"n_{name}")
            for name in PII_FORMATS
        ],
        sha2(format_spans(is_seed), 256).alias("base_sha256"),
        format_spans(col("kind").isNotNull()).alias("spans"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a text digest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW).select(
        *["doc_id", "n_words", "n_hit"],
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with learned rules, with a prediction at threshold 0.3."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        classify_quality(docs, training_labels(spark, data_dir)), 0.3
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 3 of an earlier line's cluster.

    `removed` lists each removed line and the first line in its cluster, as `line:doc_id:line`.
    """
    deduplicated = deduplicate_lines(read_table(spark, data_dir, "documents"))
    fields = ("line_no", "first_doc_id", "first_line_no")
    removed = transform(
        "removed", lambda line: concat_ws(":", *[line[f] for f in fields])
    )
    return deduplicated.withColumn("removed", array_join(removed, ","))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's results for the length, repetition and source boilerplate checks."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *[
            "base_failed",
            "kept",
            size("removed_lines").cast("long").alias("n_removed_lines"),
        ],
        "depleted",
    )
