"""Remove lines that are exact or near duplicates of an earlier line in the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallywing.llm.buckets import TILE_WEIGHT
from tallywing.llm.components import connected_components
from tallywing.llm.corpus import (
    attach,
    documents,
    join_by_document,
    releasing_shuffles,
    remove_lines,
)
from tallywing.llm.edit_join import extract_line_positions, find_similar_lines
from tallywing.storage import Scratch, materialize

_REMOVED_LINES_TYPE = "array<struct<line_no:int,first_doc_id:bigint,first_line_no:int>>"


def _find_duplicate_lines(
    line_positions: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each document's line count and its lines that are not the first in their cluster."""
    clustered_lines = attach(line_positions, components, "node", "left").select(
        "doc_id", "line_no", coalesce("component", "node").alias("class")
    )
    position = struct("doc_id", "line_no")
    first_occurrences = clustered_lines.groupBy("class").agg(
        F.min(position).alias("first"), count("*").alias("lines")
    )
    first_occurrences = scratch.store(
        first_occurrences.filter("lines > 1").drop("lines")
    )
    removed_line = struct(
        "line_no", "first.doc_id", col("first.line_no").alias("first_line_no")
    )
    duplicates = sort_array(collect_list(when(position != col("first"), removed_line)))
    lines_by_doc = attach(clustered_lines, first_occurrences, "class", "left").groupBy(
        "doc_id"
    )
    return lines_by_doc.agg(
        count("*").alias("n_lines"),
        duplicates.cast(_REMOVED_LINES_TYPE).alias("removed"),
    )


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 3,
    min_chars: int = 20,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Deduplicate lines across the corpus.

    Returns one row per document: `doc_id`, `kept_text`, `n_lines`, `n_removed` and `removed`.

    Lines are split on line feeds and trimmed before comparison. Two lines match if they are equal,
    or if both have at least `min_chars` characters and are within `max_edits` edits. Matches are
    clustered into connected components, and the first line of each is kept, ordered by `doc_id`
    and then line number. `removed` lists each dropped `line_no` with the position of the line
    that was kept: `first_doc_id`, `first_line_no`.

    Blank lines are always kept and are not counted, so a null or empty text has no lines.
    """
    docs = documents(docs)
    with releasing_shuffles(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        line_positions = scratch.store(extract_line_positions(docs))
        edges = find_similar_lines(
            docs, line_positions, scratch, max_edits, min_chars, tile_weight
        )
        duplicates = materialize(
            _find_duplicate_lines(
                line_positions, connected_components(edges, scratch), scratch
            )
        )
    removed = coalesce("removed", array().cast(_REMOVED_LINES_TYPE))
    return join_by_document(docs, duplicates).select(
        "doc_id",
        remove_lines(col("text"), col("removed.line_no")).alias("kept_text"),
        coalesce("n_lines", lit(0)).alias("n_lines"),
        size(removed).cast("long").alias("n_removed"),
        removed.alias("removed"),
    )
