"""Detect personal data (PII) by bootstrapping from seeds (Agichtein and Gravano, DL 2000).

Values in a well-known format are the seeds, and their surrounding words form context patterns.
A pattern's confidence for a PII kind is the smoothed mean confidence of the distinct values it
occurs with, and a value takes the confidence of its best trusted pattern. A few rounds over this
graph find identifiers in formats that no rule describes. The trusted patterns are then applied to
every token in every document, regardless of format. Only built-in Spark expressions are used.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_union,
    arrays_zip,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tallywing.functions.text import first_match
from tallywing.llm.corpus import attach, bind, documents, join_by_document
from tallywing.storage import Scratch, materialize

CONTEXT_CHARS = 48

# Pseudocount of unlabelled values added to the denominator of a pattern's confidence.
CONFIDENCE_SMOOTHING = 2


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    checksum = aggregate(
        transform(reversed_digits, luhn_term), lit(0), lambda acc, x: acc + x
    )
    return when(F.length(_extract_digits(value)).between(16, 19), checksum % 10 == 0)


class PiiFormat(NamedTuple):
    """A PII format: a regex and the validator that its matches must pass."""

    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long
# runs of letters or digits. They do not change the matches.
PII_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": PiiFormat(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: ~value.rlike(
            r"(?<![0-9])0*+(?:[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"
        ),
    ),
    "card": PiiFormat(r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}

_TOKEN_PART_PATTERN = r"[\p{L}\p{N}]++"

# Digit groups may be separated by a space or enclosed in parentheses.
_SEPARATOR_PATTERN = r"[._+/@-]|(?<=[0-9])\)? ?\(?(?=[0-9])"

# A candidate identifier regardless of context: a long token containing a digit or an at sign.
_CANDIDATE_FORMAT = PiiFormat(
    r"(?<![\p{L}\p{N}._+/(-])(?=[\p{L}._+/(-]*+[0-9@])"
    + f"[+(]?{_TOKEN_PART_PATTERN}(?:(?:{_SEPARATOR_PATTERN}){_TOKEN_PART_PATTERN})*+",
    lambda value: F.length(value) >= 6,
)

# Matches any token. A spelled-out address, such as "ann at example dot org", is one token.
_TOKEN_PATTERN = (
    r"(?:\+(?=[0-9])|\((?=[0-9]++\) ?[0-9]))?"
    f"{_TOKEN_PART_PATTERN}(?:(?:{_SEPARATOR_PATTERN}| dot | at (?={_TOKEN_PART_PATTERN} dot )){_TOKEN_PART_PATTERN})*+"
)

_UNKNOWN, _KNOWN = "unknown", "known"


def _extract_matches(kind: Column, pattern: Column) -> Column:
    """Return a struct of `kind` and the regex `matches` in `text`, each with its adjacent text."""

    def add_context(values: Column) -> Column:
        def zip_with_gaps(gaps: Column) -> Column:
            before, after = (F.slice(gaps, start, size(values)) for start in (1, 2))
            schema = "array<struct<value:string,before:string,after:string>>"
            return arrays_zip(values, before, after).cast(schema)

        return when(size(values) > 0, bind(split("text", pattern), zip_with_gaps))

    matches = bind(regexp_extract_all("text", pattern, 0), add_context)
    return struct(kind.alias("kind"), matches.alias("matches"))


def _locate_matches(docs: DataFrame, searches: Column) -> DataFrame:
    """Explode an array of `_extract_matches` results into matches with offsets and context."""
    matches = (
        docs.select("doc_id", inline(searches))
        .select("doc_id", "kind", posexplode("matches").alias("number", "match"))
        .select(
            *["doc_id", "kind", "number", "match.value"],
            (F.length("match.before") + F.length("match.value")).alias("advance"),
            F.right("match.before", lit(CONTEXT_CHARS)).alias("before"),
            F.left("match.after", lit(CONTEXT_CHARS)).alias("after"),
        )
        .repartition("doc_id")
    )
    match_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    with_offsets = matches.withColumn("end", F.sum("advance").over(match_window))
    return with_offsets.withColumn("start", col("end") - F.length("value")).drop(
        "number", "advance"
    )


def _find_format_matches(docs: DataFrame) -> DataFrame:
    """Return the valid matches of each format. Every format requires a digit or an at sign."""
    formats = PII_FORMATS | {_UNKNOWN: _CANDIDATE_FORMAT}
    searches = [
        _extract_matches(lit(kind), lit(rule.pattern)) for kind, rule in formats.items()
    ]
    is_valid = first_match(
        (col("kind") == kind, rule.is_valid(col("value")))
        for kind, rule in formats.items()
    )
    return _locate_matches(
        docs.filter(col("text").rlike("[0-9@]")), array(*searches)
    ).filter(is_valid)


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns, such as "call me _", "me _" and "me _ today"."""
    left, right = (
        regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)
        for context in (before, after)
    )
    second_last = try_element_at(left, lit(-2))
    last = try_element_at(left, lit(-1))
    first, second = get(right, 0), get(right, 1)
    slot, space = lit("_"), lit(" ")
    return array_compact(
        array(
            concat(last, space, slot),
            concat(second_last, space, last, space, slot),
            concat(last, space, slot, space, first),
            concat(slot, space, first, space, second),
        )
    )


def _drop_uncertain_overlaps(spans: DataFrame, is_confirmed: Column) -> DataFrame:
    """Drop unconfirmed spans that overlap a confirmed span."""

    def cumulative_window(order: Column):
        window = Window.partitionBy("doc_id").orderBy(order)
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    max_confirmed_end = F.max(when(is_confirmed, col("end"))).over(
        cumulative_window(asc("start"))
    )
    next_confirmed_start = F.min(when(is_confirmed, col("start"))).over(
        cumulative_window(desc("start"))
    )
    overlaps = (max_confirmed_end > col("start")) | (next_confirmed_start < col("end"))
    spans = spans.withColumn("overlaps", coalesce(overlaps, lit(False)))
    return spans.filter(is_confirmed | ~col("overlaps")).drop("overlaps")


def _with_context_patterns(matches: DataFrame) -> DataFrame:
    patterns = _context_patterns(col("before"), col("after"))
    return matches.withColumn("patterns", patterns).drop("before", "after")


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Return the seeds and the candidates that overlap no seed, with their context patterns."""
    return _with_context_patterns(
        _drop_uncertain_overlaps(_find_format_matches(docs), col("kind") != _UNKNOWN)
    )


def _add_known_mentions(
    mentions: DataFrame, docs: DataFrame, known_values: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add mentions of known values, using each value's least shared token part as the join key."""

    def explode_parts(column_name: str) -> Column:
        # Every text gets an empty part, the fallback key for values without letters or digits.
        parts = regexp_extract_all(column_name, lit(_TOKEN_PART_PATTERN), 0)
        return explode(array_union(parts, array(lit("")))).alias("part")

    def match_literal(value: Column) -> Column:
        left_boundary = lit(r"(?<![\p{L}\p{N}][._+/@-]?)")
        right_boundary = lit(r"(?![._+/@-]?[\p{L}\p{N}])")
        escaped = regexp_replace(value, r"\p{Punct}", r"\\$0")
        return _extract_matches(value, concat(left_boundary, escaped, right_boundary))

    keys = (
        known_values.select("value").distinct().select("value", explode_parts("value"))
    )
    keys = attach(keys, scratch.store(keys.groupBy("part").count()), "part")
    rarest_part = min_by("part", struct("count", -F.length("part"), "part")).alias(
        "part"
    )
    keys = scratch.store(keys.groupBy("value").agg(rarest_part))
    values_by_doc = attach(
        docs.select("doc_id", explode_parts("text")), keys, "part"
    ).groupBy("doc_id")
    values_by_doc = scratch.store(
        values_by_doc.agg(collect_list("value").alias("wanted"))
    )
    matches = _locate_matches(
        join_by_document(docs, values_by_doc, "inner"),
        transform("wanted", match_literal),
    )
    new_mentions = _with_context_patterns(matches).join(
        mentions, ["doc_id", "start", "end"], "left_anti"
    )
    combined = _drop_uncertain_overlaps(
        mentions.unionByName(new_mentions), col("kind").isin(*PII_FORMATS)
    )
    return _drop_uncertain_overlaps(combined, col("kind") != _UNKNOWN)


def _extract_token_patterns(docs: DataFrame) -> DataFrame:
    """Return one row per token and context `pattern`, with its index (`number`) and `value`."""

    def add_context(tokens: Column) -> Column:
        def zip_with_neighbours(words: Column) -> Column:
            shifted = [F.slice(words, start, size(tokens)) for start in (1, 2, 4, 5)]
            fields = (
                "value:string,far_left:string,left:string,right:string,far_right:string"
            )
            return arrays_zip(tokens, *shifted).cast(f"array<struct<{fields}>>")

        # One line per token. "#" marks a context boundary: a number or either end of the text.
        lines = lower(array_join(tokens, "\n"))
        lines = regexp_replace(lines, r"(?m)^[^\n\p{N}@]*+[\p{N}@].*+", "#")
        lines = regexp_replace(lines, r"[^\p{L}\n#]++", " ")
        return bind(
            split(concat(lit("#\n#\n"), lines, lit("\n#\n#")), "\n"),
            zip_with_neighbours,
        )

    def take_words(count: int, *columns: str) -> Column:
        return substring_index(concat_ws(" ", *columns), " ", count)

    tokens = bind(regexp_extract_all("text", lit(_TOKEN_PATTERN), 0), add_context)
    token_rows = docs.select("doc_id", posexplode(tokens).alias("number", "token"))
    patterns = array(
        concat(take_words(-1, "left"), lit(" _")),
        concat(take_words(-2, "far_left", "left"), lit(" _")),
        concat(take_words(-1, "left"), lit(" _ "), take_words(1, "right")),
        concat(lit("_ "), take_words(2, "right", "far_right")),
    )
    token_rows = token_rows.select("doc_id", "number", "token.*")
    return token_rows.select(
        "doc_id", "number", "value", explode(patterns).alias("pattern")
    )


def _find_pattern_fillers(
    docs: DataFrame, patterns: DataFrame, confirmed_spans: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return tokens outside `confirmed_spans` that match `patterns`, with pattern and offsets."""
    patterns = scratch.store(patterns.select("pattern").distinct())
    matches = scratch.store(attach(_extract_token_patterns(docs), patterns, "pattern"))
    indices_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_set("number")).alias("numbers")
    )

    def compute_offset_deltas(segments: Column) -> Column:
        def compute_delta(token_index: Column, match_index: Column) -> Column:
            previous_index = coalesce(get("numbers", match_index - 1), lit(-1))
            consumed_text = array_join(
                F.slice(segments, previous_index + 2, token_index - previous_index), ""
            )
            return struct(
                token_index.alias("number"), F.length(consumed_text).alias("advance")
            )

        return transform("numbers", compute_delta)

    segments = regexp_extract_all("text", lit(rf"(?s)\G.*?{_TOKEN_PATTERN}"), 0)
    matched_docs = join_by_document(docs, scratch.store(indices_by_doc), "inner")
    end = F.sum("advance").over(Window.partitionBy("doc_id").orderBy("number"))
    end_offsets = matched_docs.select(
        "doc_id", inline(bind(segments, compute_offset_deltas))
    ).withColumn("end", end)
    match_spans = matches.join(end_offsets.hint("merge"), ["doc_id", "number"]).select(
        "doc_id",
        "value",
        "pattern",
        (col("end") - F.length("value")).alias("start"),
        "end",
    )
    spans = match_spans.unionByName(
        confirmed_spans.select("doc_id", "start", "end"), allowMissingColumns=True
    )
    is_confirmed = col("pattern").isNull()
    return scratch.store(
        _drop_uncertain_overlaps(spans, is_confirmed).filter(~is_confirmed)
    )


def _select_trusted_patterns(
    edges: DataFrame, value_scores: DataFrame, min_confidence: float
) -> DataFrame:
    """Return each `pattern` and `kind` whose smoothed mean `confidence` meets `min_confidence`."""
    pattern_stats = attach(edges, value_scores, "value", "left").groupBy(
        "pattern", "kind"
    )
    pattern_stats = pattern_stats.agg(
        F.sum("confidence").alias("belief"), F.count("*").alias("values")
    )
    value_count = F.sum("values").over(Window.partitionBy("pattern"))
    confidence = F.round(col("belief") / (value_count + CONFIDENCE_SMOOTHING), 9).alias(
        "confidence"
    )
    scored = pattern_stats.select("pattern", "kind", confidence)
    return scored.filter(col("confidence") >= min_confidence)


def _select_most_confident(value_scores: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return (
        value_scores.groupBy("value")
        .agg(best)
        .select("value", "best.kind", "best.confidence")
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Trim overlapping spans, preferring the earlier, then longer, then more confident span."""
    order = ["start", desc("end"), desc("confidence"), desc("kind")]
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "start", greatest("start", F.max("end").over(preceding_window))
    )
    length = (col("end") - col("start")).cast("int")
    return spans.filter(length > 0).withColumn("value", F.right("value", length))


def find_personal_data(
    docs: DataFrame,
    known_values: DataFrame | None = None,
    rounds: int = 3,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return PII spans: `doc_id`, `kind`, `start`, `end`, `value`, `confidence`, `discovered`.

    Offsets are in code points and `end` is exclusive. Spans matching `PII_FORMATS` have confidence
    1 and are the leftmost non-overlapping matches within their kind. Discovered spans never overlap
    another span. `known_values` (`kind`, `value`) adds seeds of any kind or format, such as names
    or a few customer numbers. Their whole-token matches are reported as discovered.

    A discovered value of at least six characters containing a digit or an at sign is flagged
    wherever it occurs. Any other token may be an ordinary word or number elsewhere, so it is only
    flagged where it matches a pattern that stays trusted after all matching tokens are counted.

    Each distinct value counts once per pattern, so duplicate documents do not inflate a pattern's
    confidence. Null or empty text produces no spans.
    """
    docs = documents(docs)
    with Scratch(docs.sparkSession) as scratch:
        mentions = scratch.store(_find_mentions(docs))
        format_matches = mentions.filter(col("kind") != _UNKNOWN).withColumn(
            "confidence", lit(1.0)
        )
        seeds = format_matches.select("value", "kind", "confidence")
        if known_values is not None:
            known_seeds = known_values.select(
                col("value").cast("string"), "kind"
            ).dropna()
            known_seeds = known_seeds.filter(col("value") != "")
            seeds = seeds.union(known_seeds.withColumn("confidence", lit(1.0)))
            mentions = scratch.store(
                _add_known_mentions(mentions, docs, known_seeds, scratch)
            )
        confirmed_spans = mentions.filter(col("kind") != _UNKNOWN)
        pattern = explode("patterns")
        edges = mentions.select("value", pattern.alias("pattern"))
        if known_values is not None:
            # A known value may resemble an ordinary word, so count those words in its patterns too.
            known_patterns = mentions.filter(col("kind") == _KNOWN).select(
                pattern.alias("pattern")
            )
            edges = edges.union(
                _find_pattern_fillers(
                    docs, known_patterns, confirmed_spans, scratch
                ).select(*edges.columns)
            )
        edges, seeds = scratch.store_all(
            edges.distinct(), _select_most_confident(seeds)
        )

        value_scores, trusted_patterns = seeds, None
        for _ in range(rounds):
            trusted_patterns = scratch.store(
                _select_trusted_patterns(edges, value_scores, min_confidence)
            )
            propagated_scores = attach(edges, trusted_patterns, "pattern").select(
                *seeds.columns
            )
            previous_scores, value_scores = value_scores, scratch.store(
                _select_most_confident(seeds.union(propagated_scores))
            )
            if value_scores.count() == previous_scores.count():
                break

        candidates = mentions.filter(~col("kind").isin(*PII_FORMATS)).drop("kind")
        columns = ["doc_id", "kind", "start", "end", "value", "confidence"]
        discovered = attach(candidates, value_scores, "value").select(*columns)
        if trusted_patterns is not None and not trusted_patterns.isEmpty():
            fillers = _find_pattern_fillers(
                docs, trusted_patterns, confirmed_spans, scratch
            )
            edges = scratch.store(
                edges.union(fillers.select(*edges.columns)).distinct()
            )
            trusted_patterns = scratch.store(
                _select_trusted_patterns(edges, previous_scores, min_confidence)
            )
            discovered = discovered.union(
                attach(fillers, trusted_patterns, "pattern").select(*columns)
            )
        discovered = _resolve_overlaps(discovered).select(*columns, lit(True))
        spans = format_matches.select(*columns, lit(False).alias("discovered")).union(
            discovered
        )
        return materialize(spans)
