"""DataFrame helpers shared by the corpus operators: document preparation, line removal, joins."""

import gc
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from tallywing.operators.combine import estimate_table_bytes

log = logging.getLogger(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_BYTES = 16 << 20

ARROW_BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the maximum Arrow batch size in bytes, unless the session already configures it.

    By default a batch is 10,000 documents, and an executor holds several copies of it in
    off-heap memory. The setting does not affect query plans or results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, ARROW_BATCH_BYTES)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, keeping all columns of `docs`.

    The ids are checked first, so texts are only shuffled if there are duplicates.
    """
    has_id = col("doc_id").isNotNull()
    rows_per_id = docs.groupBy("doc_id").agg(count("*").alias("rows"))
    duplicate_count, null_id_count = rows_per_id.agg(
        F.sum(when(has_id, col("rows") - 1)), F.sum(when(~has_id, col("rows")))
    ).first()
    if null_id_count:
        log.warning("%d rows have no doc_id and are left out.", null_id_count)
    if not duplicate_count:
        return docs.filter(has_id)
    log.warning("%d rows repeat a doc_id and are left out.", duplicate_count)
    max_row = max_by("row", struct("row.text", to_json("row")))
    rows = docs.filter(has_id).select("doc_id", struct("*").alias("row"))
    return rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def documents(docs: DataFrame, **attributes: Column | str) -> DataFrame:
    """Normalize operator input to a unique `doc_id`, a non-null `text` and string `attributes`."""
    limit_arrow_batch_size(docs.sparkSession)
    return deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *[
            (col(value) if isinstance(value, str) else value).cast("string").alias(name)
            for name, value in attributes.items()
        ],
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based `line_numbers` from `text`. A null array is a no-op."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        bind(split(text, "\n"), join_remaining_lines)
    )


def attach(
    rows: DataFrame,
    stored_table: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a stored table to `rows`, handling skewed join keys.

    The table is broadcast if its estimated size is small. Otherwise it is shuffled directly from
    its files for a sort-merge join, the only plan shape in which AQE can split a skewed key.
    """
    can_broadcast = estimate_table_bytes(stored_table) <= MAX_BROADCAST_BYTES
    return rows.join(
        broadcast(stored_table) if can_broadcast else stored_table.hint("merge"),
        keys,
        how,
    )


def join_by_document(
    docs: DataFrame, stored_table: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a stored table with at most one row per document to `docs` on `doc_id`.

    The table grows with the corpus, so it is never broadcast. An inner join first filters the
    documents with a semi join on the id, to avoid shuffling every text when only a few match.
    """
    if how == "inner":
        docs = attach(docs, stored_table.select("doc_id"), "doc_id", "left_semi")
    return docs.join(stored_table.hint("merge"), "doc_id", how)


def write_new(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist yet, and read them back."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as its result is written.

    Otherwise they remain until their plans are garbage collected, and even a forced collection can
    miss the most recent plan. An existing session setting is not overridden. The garbage
    collection on exit covers that case, and also releases broadcasts.
    """
    is_unset = spark.conf.get(_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_CLEANUP_SETTING)
    gc.collect()
    spark._jvm.System.gc()
