"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output documents, and the data directory
containing `labels` and `benchmark`. All stages except the last preserve their input columns.

Every stage follows the `tallywing.llm` conventions: null text is treated as empty, rows are
deduplicated by `doc_id`, rows with a null `doc_id` are dropped, and empty input gives empty
output. Other columns pass through unchanged, regardless of their names or null values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from tallywing.llm.corpus import (
    attach,
    join_by_document,
    deduplicate_by_doc_id,
    releasing_shuffles,
    remove_lines,
    write_new,
)
from tallywing.llm.decontamination import find_contamination
from tallywing.llm.line_dedup import deduplicate_lines
from tallywing.llm.queries import (
    BENCHMARK_WINDOW,
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    training_labels,
    training_pieces,
)
from tallywing.llm.simhash import find_near_duplicates
from tallywing.llm.toxicity import classify_toxicity
from tallywing.sources.tables import read_table
from tallywing.storage import materialize, new_temp_path, subfolder


def _remove_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = materialize(rejected.select("doc_id"))
    return attach(deduplicate_by_doc_id(docs), rejected_ids, "doc_id", "left_anti").to(
        docs.schema
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return _remove_rejected(
        docs, classify_toxicity(docs, training_labels(spark, sf_dir)).filter("rejected")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no lines left.

    `n_chars` is recomputed for documents whose text changes.
    """
    changed_docs = deduplicate_lines(docs).filter("n_removed > 0")
    all_lines_removed = (col("n_removed") == col("n_lines")).alias("emptied")
    edits = materialize(
        changed_docs.select(
            "doc_id", col("removed.line_no").alias("lines"), all_lines_removed
        )
    )
    rows = deduplicate_by_doc_id(docs).select("doc_id", struct("*").alias("row"))
    rows = join_by_document(rows, edits).filter(~col("emptied").eqNullSafe(True))
    deduped_text = remove_lines(col("row.text"), col("lines"))
    updated_row = col("row").withField("text", deduped_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(deduped_text).cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(col("lines").isNull(), col("row")).otherwise(updated_row)
    return rows.select(inline(array(output_row)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest `doc_id` in each SimHash cluster."""
    clusters = find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return _remove_rejected(docs, clusters.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    contamination = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW
    )
    return _remove_rejected(docs, contamination.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of packed training sequences, including token IDs."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments.

    Each stage writes Parquet to `<output>/<stage name>`, which the next stage reads. `output`
    defaults to a new directory in shared storage. Existing data is never overwritten.
    """
    output = output or new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with releasing_shuffles(spark):
            docs = write_new(stage(spark, docs, sf_dir), subfolder(output, name))
    return docs
