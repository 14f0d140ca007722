"""String cleaning and label mapping expressions."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    create_map,
    expr,
    get,
    lit,
    lower,
    nullif,
    sort_array,
    transform,
    trim,
    try_element_at,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(col_name: str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    # Trimming by character set is slow, so skip it when both ends are non-whitespace ASCII.
    last_byte = f"string(substr(binary(`{col_name}`), -1))"
    is_trimmed = expr(
        f"`{col_name}` BETWEEN '!' AND '~' AND {last_byte} BETWEEN '!' AND '~'"
    )
    return when(is_trimmed, col(col_name)).otherwise(btrim(col_name, lit(WHITE_SPACE)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is referenced several times.

    The lambda also excludes the projection from whole-stage code generation. This is intentional
    when parsing dozens of columns: fused into one method, they exceed the JVM's JIT compilation
    size limit and run several times slower.
    """
    return get(transform(array(value), lambda x: func(x)), 0)


def apply_to_stripped(col_name: str, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to a column after trimming whitespace."""
    return evaluate_once(strip(col_name), func)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim spaces, but no other whitespace, and convert empty results to null."""
    return empty_to_null(trim(text))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first (condition, value) pair whose condition is true."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def lookup(key: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up `key` in a small literal map, returning `default` for null or unmapped keys."""
    map_expr = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    value = try_element_at(map_expr, key)
    return value if default is None else coalesce(value, lit(default))


def keyword_label(
    col_name: str, keywords: Mapping[str, str], blank_label: str, default: str
) -> Column:
    """Label a free-text column by the first entry of `keywords` it contains, ignoring case."""

    def match_keyword(text: Column) -> Column:
        return first_match(
            (text.contains(keyword), label) for keyword, label in keywords.items()
        )

    fallback = when(strip(col_name) != "", default).otherwise(blank_label)
    return coalesce(evaluate_once(lower(col_name), match_keyword), fallback)


def ordinal_encode(label: Column, levels: Sequence[str], start: int = 1) -> Column:
    """Encode a label as its position in `levels`, counting from `start`, or null if not listed."""
    return lookup(label, {level: rank for rank, level in enumerate(levels, start)})


def concat_distinct(value: Column | str, separator: str) -> Column:
    """Aggregate a categorical column's distinct non-null values into a sorted, delimited string."""
    return array_join(sort_array(collect_set(value)).cast("array<string>"), separator)
