"""Document toxicity scoring with rejection thresholds calibrated per language."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tallywing.llm.arrays import blocks, with_memory_release
from tallywing.llm.convnet import (
    HASHES_PER_WORD,
    NetworkConfig,
    Network,
    hash_words,
    predict,
    train,
)
from tallywing.llm.corpus import attach, documents
from tallywing.llm.labels import binary_labels, draw_sample
from tallywing.storage import Scratch, materialize

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100

_BLOCK_BYTES = 1 << 20


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, label_counts: dict[int, int], max_examples: int
) -> DataFrame:
    """Sample up to `max_examples // 2` texts per label, with a deterministic shuffle key `draw`."""
    clean, toxic = (
        draw_sample(
            labels.filter(f"label = {label}"),
            label_counts.get(label, 0),
            max_examples // 2,
        )
        for label in (0, 1)
    )
    sampled_labels = clean.union(toxic).withColumn("draw", xxhash64("doc_id", "label"))
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def _fit_network(
    docs: DataFrame,
    labels: DataFrame,
    config: NetworkConfig,
    max_examples: int,
    max_example_bytes: int,
) -> Network:
    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, hashes = hash_words(block["text"], config.buckets)
            doc_hashes = np.split(hashes[words.codes], np.cumsum(words.counts)[:-1])
            serialized = pa.array(
                [example.tobytes() for example in doc_hashes], pa.binary()
            )
            yield block.select(["draw", "label"]).append_column("hashes", serialized)

    with Scratch(docs.sparkSession) as scratch:
        labels = scratch.store(labels.join(docs, "doc_id", "left_semi"))
        label_counts = dict(labels.groupBy("label").count().collect())
        sample = scratch.store(
            _sample_by_label(docs, labels, label_counts, max_examples)
        )
        sizes = sample.select("draw", octet_length("text")).toArrow().sort_by("draw")
        cutoff = np.searchsorted(
            np.cumsum(sizes[1].to_numpy()), max_example_bytes, "right"
        )
        if cutoff < len(sizes):
            sample = sample.filter(col("draw") < sizes["draw"][cutoff].as_py())
        hashed = sample.mapInArrow(
            with_memory_release(hash_texts), "draw long, label int, hashes binary"
        )
        hashed = hashed.toArrow()
    order = np.argsort(hashed["draw"].to_numpy())
    examples = [
        np.frombuffer(hashed["hashes"][row].as_buffer(), np.int32).reshape(
            -1, HASHES_PER_WORD
        )
        for row in order.tolist()
    ]
    targets = hashed["label"].to_numpy()[order]
    # Weight each example by its class's inverse sampling rate to restore the class distribution.
    weights = (
        np.array([label_counts[y] for y in targets])
        / np.bincount(targets, minlength=2)[targets]
    )
    return train(examples, targets, weights, config)


def _score_documents(docs: DataFrame, network: Network) -> DataFrame:
    weights = docs.sparkSession.sparkContext.broadcast(tuple(network))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes=_BLOCK_BYTES):
            scores = predict(Network(*weights.value), block["text"])
            yield block.select(["doc_id", "lang"]).append_column(
                "score", pa.array(scores)
            )

    return docs.mapInArrow(
        with_memory_release(score_batches), "doc_id long, lang string, score double"
    )


def calibrate_thresholds(
    labelled_scores: DataFrame, false_negative_cost: float = 1.0, min_examples: int = 20
) -> DataFrame:
    """Return the lowest-cost `threshold` per `lang`, given rows of `lang`, `score` and `label`.

    A false positive (rejecting a clean document) costs 1 and a false negative (keeping a toxic
    one) costs `false_negative_cost`. Ties go to the threshold closest to the default. Languages
    with fewer than `min_examples` of either label are omitted.
    """
    score_bin = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    histogram = labelled_scores.groupBy("lang", "label", score_bin.alias("step")).agg(
        count("*").alias("n")
    )
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    toxic = col("label") == 1
    rejected = col("step") >= col("cut")

    def count_where(condition):
        return F.sum(when(condition, col("n")).otherwise(0))

    costs = candidates.groupBy(
        "lang", (col("cut") / THRESHOLD_STEPS).alias("threshold")
    ).agg(
        (
            false_negative_cost * count_where(toxic & ~rejected)
            + count_where(~toxic & rejected)
        ).alias("cost"),
        least(count_where(toxic), count_where(~toxic)).alias("examples"),
    )
    distance = F.abs(col("threshold") - DEFAULT_THRESHOLD)
    rank = row_number().over(
        Window.partitionBy("lang").orderBy("cost", distance, "threshold")
    )
    ranked = costs.filter(col("examples") >= min_examples).withColumn("place", rank)
    return ranked.filter("place = 1").select("lang", "threshold")


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    max_examples: int = 10_000,
    max_example_bytes: int = 24 << 20,
    false_negative_cost: float = 1.0,
) -> DataFrame:
    """Return each document's `doc_id`, `score` (0 to 1), language `threshold` and `rejected` flag.

    `labels` has columns `doc_id` and `toxic`. The network is trained on a sample of untruncated
    labelled documents, capped at `max_examples` documents and `max_example_bytes` of text.
    Scores depend only on the text. Thresholds are calibrated per `lang` on all labelled
    documents, treating a null or missing `lang` as a separate language.

    Null or empty text is scored as having no words. Null labels and labels for unknown documents
    are ignored. If either class is absent, every score is the smoothed fraction of toxic labels.
    """
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    docs = documents(docs, lang=coalesce(lang, lit("")))
    labels = binary_labels(labels, "toxic")
    network = _fit_network(docs, labels, config, max_examples, max_example_bytes)
    scores = materialize(_score_documents(docs, network))
    thresholds = materialize(
        calibrate_thresholds(scores.join(labels, "doc_id"), false_negative_cost)
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return attach(scores, thresholds, "lang", "left").select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )
