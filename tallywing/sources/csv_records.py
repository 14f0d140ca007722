"""Split CSV files of any size into blocks of complete records, using a single grammar.

The grammar is a lenient form of RFC 4180. A quote opens a quoted field only at the start of a
field, so an inch mark is literal text. An unterminated quoted field extends to the end of the file.
Blank lines are skipped, and the first record is the header. A record is *broken* if it has an
unterminated quote or exceeds `max_record_bytes`; it is counted and does not affect other files.

Each block contains `file_id`, `file_name`, the file's `header` and a bounded array of `records`.
Every file produces at least one block.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    get,
    greatest,
    inline,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tallywing.functions.text import evaluate_once
from tallywing.operators.combine import Lookup
from tallywing.sources.folders import FileListing, input_file_path
from tallywing.storage import Scratch

# Possessive quantifiers prevent backtracking, so matching stays linear on long text fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BALANCED_QUOTES_PATTERN = rf'\A(?:(?:{_QUOTED_PATTERN}"|(?!"))[^,\r\n]*+[,\r\n])*+\z'

_CHUNK_KEY = ["file_id", "split", "piece"]


@dataclass(frozen=True)
class BlockLimits:
    """Maximum number of records or lines per block, and maximum record size in bytes."""

    records: int = 2000
    max_record_bytes: int = 64 << 20


def _split_records(text: Column) -> Column:
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def fields(record: Column) -> Column:
    """Parse a record into an array of field values, or null if the record is broken."""

    def unquote(field: Column) -> Column:
        quoted_text = substr(regexp_extract(field, rf"\A{_QUOTED_PATTERN}", 0), lit(2))
        suffix = regexp_replace(field, rf'\A{_QUOTED_PATTERN}"?+', "")
        value = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), value).otherwise(field)

    def unquote_if_terminated(values: Column) -> Column:
        is_unterminated = element_at(values, -1).rlike(rf"\A{_QUOTED_PATTERN}\z")
        return when(~is_unterminated, transform(values, unquote))

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})")
    )
    return evaluate_once(raw_fields, unquote_if_terminated)


def _nullify_oversized_records(records: Column, limits: BlockLimits) -> Column:
    return transform(
        records,
        lambda record: when(octet_length(record) <= limits.max_record_bytes, record),
    )


def _parse_header(first_record: Column) -> Column:
    return coalesce(fields(first_record), array()).alias("header")


def read_packed_blocks(files: DataFrame, limits: BlockLimits) -> DataFrame:
    """Split files stored one per row into blocks, repartitioning before any fields are parsed.

    A file's text is a single value, so the task that reads it also finds its record boundaries.
    """
    text = regexp_replace("file_text", r"\A\uFEFF", "")

    def split_into_blocks(records: Column) -> Column:
        starts = sequence(lit(2), greatest(size(records), lit(2)), lit(limits.records))
        header = get(records, 0).alias("top")
        return transform(
            starts,
            lambda i: struct(
                header, F.slice(records, i, limits.records).alias("records")
            ),
        )

    blocks = posexplode(
        evaluate_once(
            _nullify_oversized_records(_split_records(text), limits), split_into_blocks
        )
    ).alias("number", "block")
    return (
        files.select("file_id", "file_name", blocks)
        .repartition("file_id", "number")
        .select(
            "file_id", "file_name", _parse_header(col("block.top")), "block.records"
        )
    )


def _read_line_chunks(listing: FileListing, limits: BlockLimits) -> DataFrame:
    """Read chunks of consecutive lines and compute each chunk's quote state transitions."""
    lines = listing.scan("text", "value string", lineSep="\n").select(
        input_file_path().alias("scanned"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        "value",
    )
    sorted_lines = sort_array(collect_list(struct("line", "value")))["value"]
    text = col("text")
    quote_prefixed_text = concat(lit('"'), "text")
    return (
        lines.join(listing.table("file_id"), "scanned")
        .withColumn("piece", col("line") - col("line") % limits.records)
        .repartition(*_CHUNK_KEY)
        .groupBy(*_CHUNK_KEY)
        .agg(concat(array_join(sorted_lines, "\n"), lit("\n")).alias("text"))
        .withColumns(
            {
                "bytes": octet_length(text),
                "opens": ~text.rlike(_BALANCED_QUOTES_PATTERN),
                "stays_open": ~quote_prefixed_text.rlike(_BALANCED_QUOTES_PATTERN),
                "ends_nothing": quote_prefixed_text.rlike(rf"\A{_RECORD_PATTERN}\z"),
            }
        )
    )


def _resolve_quote_states(chunks: DataFrame, limits: BlockLimits) -> DataFrame:
    """Return the quote state and record index of chunks that start or end inside a quoted field.

    A chunk either sets the state to a fixed value, preserves it or toggles it. The state after a
    chunk is therefore the last value set, inverted once for each toggling chunk since then.
    """
    file_window = Window.partitionBy("file_id").orderBy("split", "piece")
    opens = col("opens")
    stays_open = col("stays_open")
    flipped = col("flipped")
    base_state = last(
        when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(file_window)
    is_middle = col("starts_inside") & col("ends_nothing")
    record_window = Window.partitionBy("file_id", "begun")
    return (
        chunks.withColumn(
            "flipped", count_if(opens & ~stays_open).over(file_window) % 2 == 1
        )
        .withColumn("ends_inside", coalesce(base_state, lit(False)) != flipped)
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(file_window))
        .withColumn("begun", count_if(~is_middle).over(file_window))
        .withColumn(
            "middle_bytes", F.sum(when(is_middle, col("bytes"))).over(record_window)
        )
        .filter("starts_inside OR ends_inside")
        .select(
            *[*_CHUNK_KEY, "starts_inside", "ends_inside", "begun"],
            is_middle.alias("is_middle"),
            (is_middle & (col("middle_bytes") > limits.max_record_bytes)).alias(
                "too_long"
            ),
        )
    )


def _reassemble_records(chunks: DataFrame) -> DataFrame:
    """Return one row of complete records per chunk, plus one row per record that spans chunks."""
    starts_inside = col("starts_inside")
    ends_inside = col("ends_inside")
    text = when(starts_inside, concat(lit('"'), "text")).otherwise(col("text"))
    matches = col("found")
    offset = starts_inside.cast("int")
    chunks = chunks.withColumn("found", _split_records(text))

    def build_sort_key(is_spanning: bool) -> Column:
        return struct("split", "piece", lit(is_spanning).alias("after_own")).alias(
            "place"
        )

    num_complete = greatest(size(matches) - offset - ends_inside.cast("int"), lit(0))
    complete_records = chunks.select(
        "file_id",
        build_sort_key(False),
        F.slice(matches, 1 + offset, num_complete).alias("records"),
    )

    def build_fragment(
        condition: Column, record_index: Column, value: Column
    ) -> Column:
        return when(condition, struct(record_index.alias("begun"), value.alias("part")))

    has_boundary = ~col("is_middle")
    continuation = when(~col("too_long"), substr(get(matches, 0), lit(2)))
    head = build_fragment(
        starts_inside, col("begun") - has_boundary.cast("int"), continuation
    )
    tail = build_fragment(
        ends_inside & has_boundary, col("begun"), try_element_at(matches, lit(-1))
    )
    record_text = array_join(
        sort_array(collect_list(struct("place", "part")))["part"], ""
    )
    record = when(count("part") == count("*"), record_text)
    spanning_records = (
        chunks.filter(starts_inside | ends_inside)
        .select(
            "file_id", build_sort_key(True), inline(array_compact(array(head, tail)))
        )
        .groupBy("file_id", "begun")
        .agg(F.min("place").alias("place"), array(record).alias("records"))
    )
    return complete_records.unionByName(spanning_records.drop("begun"))


def read_file_blocks(
    listing: FileListing, limits: BlockLimits, scratch: Scratch
) -> DataFrame:
    """Read the listed files as record blocks, splitting large files across multiple tasks."""
    chunks = scratch.store(_read_line_chunks(listing, limits))
    resolved_chunks = (
        Lookup(_resolve_quote_states(chunks, limits), _CHUNK_KEY)
        .attach(chunks)
        .fillna(False)
    )
    blocks = scratch.store(
        _reassemble_records(resolved_chunks).withColumn(
            "records", _nullify_oversized_records(col("records"), limits)
        )
    )
    records, first = col("records"), col("first")
    headers = blocks.filter(size(records) > 0).groupBy("file_id")
    headers = headers.agg(
        F.min(struct("place", records[0].alias("record"))).alias("first")
    )
    files = (
        listing.table("file_id")
        .select("file_id", "file_name")
        .join(headers, "file_id", "left")
    )
    files = scratch.store(
        files.select(
            "file_id",
            "file_name",
            _parse_header(first["record"]),
            first["place"].alias("top"),
        )
    )
    without_header = when(
        col("place") == col("top"), F.slice(records, 2, size(records))
    )
    data_blocks = Lookup(files, ["file_id"]).attach(blocks)
    data_blocks = data_blocks.withColumn("records", without_header.otherwise(records))
    placeholder_blocks = files.withColumn("records", array().cast("array<string>"))
    return data_blocks.drop("place").unionByName(placeholder_blocks).drop("top")
