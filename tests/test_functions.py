"""Tests for column expressions using hand-picked inputs."""

import math
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import explode, lit

from tallywing.functions import numeric, parsing, text
from tallywing.functions.statistics import correlation_p_value


def apply(spark, column_fn, cases, kind="string"):
    """Apply `column_fn` to each input in `cases` and return an {input: result} mapping."""
    input_col = explode(lit(list(cases)).cast(f"array<{kind}>"))
    df = spark.range(1).select(input_col.alias("given"))
    return dict(
        zip(cases, (row[0] for row in df.select(column_fn(df.given)).collect()))
    )


TEXT_CASES = {
    "strip": (
        lambda _: text.strip("given"),
        {" a b\t": "a b", "\xa0a\r\n": "a", " ": "", None: None},
    ),
    "trim_to_null": (
        text.trim_to_null,
        {" a ": "a", "\ta ": "\ta", "  ": None, None: None},
    ),
    "leading_date": (
        parsing.leading_date,
        {
            "2018-05-22": date(2018, 5, 22),
            "12/1/2018": date(2018, 12, 1),
            "2020-02-29T06:00": date(2020, 2, 29),
            "5/3/2018 at dawn": date(2018, 5, 3),
            **dict.fromkeys(
                ["2019-02-29", "2018-5-22", "2018", "0000-01-01", "5/3/18", "", None]
            ),
        },
    ),
    "plain_date": (
        parsing.plain_date,
        dict.fromkeys(["2018-05-22 06:00", "2018-05-22\n"]),
    ),
    "clock_time": (
        parsing.clock_time,
        {
            "6:10:00": "06:10:00",
            "0:0:0": "00:00:00",
            "23:59:59": "23:59:59",
            **dict.fromkeys(["24:00:00", "06:10", "6:60:00", "dawn", None]),
        },
    ),
    "whole_number": (
        parsing.whole_number,
        {
            "2018.0": 2018,
            "+3": 3,
            "-07": -7,
            **dict.fromkeys(["2.5", "1e3", "2147483648", "2\t"]),
        },
    ),
    "plain_decimal": (
        partial(parsing.plain_decimal, precision=5, scale=1),
        {
            "22.45": Decimal("22.5"),
            "-2.25": Decimal("-2.3"),
            "9999.95": None,
            "1e1": None,
        },
    ),
    "finite_number": (
        parsing.finite_number,
        {
            "-.5": -0.5,
            "2.1e1": 21.0,
            **dict.fromkeys(["NaN", "1e999", "21,4", "21d", "inf", ""]),
        },
    ),
    "flag": (
        parsing.flag,
        {"True": True, "False": False, **dict.fromkeys(["TRUE", "1", "yes"])},
    ),
}


@pytest.mark.parametrize("name", TEXT_CASES)
def test_text_is_parsed_as_documented(spark, name):
    column_fn, cases = TEXT_CASES[name]
    assert apply(spark, column_fn, cases) == cases


def test_round_tenth_rounds_half_to_even(spark):
    cases = {0.25: 0.2, 0.75: 0.8, -0.25: -0.2, 21.29999924: 21.3, None: None}
    assert apply(spark, numeric.round_tenth, cases, "double") == cases


def test_tenths_returns_null_for_non_finite_values(spark):
    cases = {2.5: 25.0, math.nan: None, math.inf: None, -math.inf: None}
    assert apply(spark, numeric.tenths, cases, "double") == cases


def closed_form_p_value(r, num_pairs):
    """Compute the p-value from the finite series for Student's t. Requires an even `num_pairs`."""
    term = series = 1.0
    for k in range(1, (num_pairs - 2) // 2):
        term *= (1 - r * r) * (2 * k - 1) / (2 * k)
        series += term
    return 1 - abs(r) * series


@pytest.mark.parametrize("pairs", [4, 6, 30, 1000, 200_000])
def test_p_value_matches_closed_form(spark, pairs):
    expected = {
        r: closed_form_p_value(r, pairs) for r in (0.0, 0.004, -0.06, 0.36, 0.8, -1.0)
    }
    actual = apply(
        spark, lambda r: correlation_p_value(r, lit(pairs)), expected, "double"
    )
    assert actual == pytest.approx(expected, abs=1e-8)


def test_p_value_handles_extreme_sample_sizes(spark):
    small_sample = apply(
        spark, lambda r: correlation_p_value(r, lit(3)), [0.5], "double"
    )
    large_sample = apply(
        spark, lambda r: correlation_p_value(r, lit(10**12)), [1.96e-6], "double"
    )
    assert small_sample[0.5] == pytest.approx(2 / 3)
    assert large_sample[1.96e-6] == pytest.approx(
        math.erfc(1.96 / math.sqrt(2)), abs=1e-8
    )
