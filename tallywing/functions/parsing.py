"""Parse typed values from manually entered text. Invalid values become null instead of raising.

Spark's casts are too lenient for field data ("2018" as a date, "yes" as a boolean, "21d" as a
number), so each value is validated against a strict pattern before casting. Callers must trim
whitespace first.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, substring_index, when

from tallywing.functions.numeric import finite
from tallywing.functions.text import lookup, evaluate_once
from tallywing.vocabulary import EXPORT_BOOLEAN_VALUES

DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

# Regex for each date format token.
_DATE_PART_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
_PADDED_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_INTEGER_PATTERN = r"[+-]?\d+(?:\.0+)?"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_SCIENTIFIC_PATTERN = rf"{_DECIMAL_PATTERN}(?:[eE][+-]?\d+)?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_date_with_format(text: Column, date_format: str) -> Column:
    """Parse a date that strictly matches `date_format`, such as d.M.yyyy.

    The format must contain yyyy, M or MM, and d or dd, in any order, with optional punctuation.
    """
    tokens = re.findall(r"y+|M+|d+|.", date_format, re.DOTALL)
    part_order = [token[0] for token in tokens if token in _DATE_PART_PATTERNS]
    separators = "".join(token for token in tokens if token not in _DATE_PART_PATTERNS)
    if sorted(part_order) != sorted("yMd") or re.search(r"[\sA-Za-z0-9]", separators):
        raise ValueError(
            f"{date_format!r} is not yyyy, M or MM and d or dd with punctuation."
        )
    pattern = "".join(
        f"({_DATE_PART_PATTERNS[t]})" if t in _DATE_PART_PATTERNS else re.escape(t)
        for t in tokens
    )
    replacement = "-".join(f"${part_order.index(part) + 1}" for part in "yMd")
    is_iso = re.fullmatch("y+-M+-d+", date_format)
    iso_text = text if is_iso else regexp_replace(text, rf"\A{pattern}\z", replacement)
    return when(_is_full_match(text, pattern), iso_text).try_cast("date")


def plain_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse with the first of `formats` that yields a valid date, rejecting trailing text."""
    return coalesce(
        *[parse_date_with_format(text, date_format) for date_format in formats]
    )


def strip_time(text: Column) -> Column:
    """Remove any time component by truncating at the first space or T."""
    return substring_index(substring_index(text, " ", 1), "T", 1)


def leading_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse like `plain_date`, but ignore anything after a space or T, such as a time of day."""
    return evaluate_once(
        strip_time(text), lambda date_text: plain_date(date_text, formats)
    )


def is_clock_time(text: Column) -> Column:
    """Return whether text is a valid HH:mm:ss time. This format sorts correctly as a string."""
    return _is_full_match(text, _PADDED_TIME_PATTERN)


def clock_time(text: Column) -> Column:
    """Normalize an H:m:s time to an HH:mm:ss string, without time zone conversion."""
    return when(is_clock_time(text), text).when(
        _is_full_match(text, _TIME_PATTERN), regexp_replace(text, r"\b(\d)\b", "0$1")
    )


def whole_number(text: Column, kind: str = "int") -> Column:
    """Parse an integer that fits type `kind`, accepting spreadsheet-style values such as 2018.0."""
    return when(
        _is_full_match(text, _INTEGER_PATTERN), substring_index(text, ".", 1)
    ).try_cast(kind)


def plain_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal without an exponent, rounding half away from zero to the given scale."""
    return when(_is_full_match(text, _DECIMAL_PATTERN), text).try_cast(
        f"decimal({precision},{scale})"
    )


def finite_number(text: Column) -> Column:
    """Parse a finite double. NaN, infinities and values with decimal commas or units give null."""
    return evaluate_once(
        when(_is_full_match(text, _SCIENTIFIC_PATTERN), text).cast("double"), finite
    )


def flag(
    text: Column, boolean_values: Mapping[str, bool] = EXPORT_BOOLEAN_VALUES
) -> Column:
    """Parse a boolean by exact match against the keys of `boolean_values`."""
    return lookup(text, boolean_values)
