"""Helpers for comparing results regardless of row and column order."""

import math

import duckdb

from tests.support.tables import TABLE_SCHEMAS


def collect_rows(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns in row order, as scalars for one column or tuples for several."""
    rows = df.select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def run_sql(data_dir, sql, **overrides):
    """Run DuckDB SQL over a data directory, optionally overriding tables with Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS.keys() - overrides.keys():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, arrow_table in overrides.items():
            connection.register(name, arrow_table)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts contain the same rows, including duplicates, in any order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    columns = sorted(actual[0])
    assert columns == sorted(
        expected[0]
    ), f"columns differ: {set(columns) ^ set(expected[0])}"
    sorted_actual, sorted_expected = (
        sorted(([row[column] for column in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected):
        mismatches = {
            c: (a, e)
            for c, a, e in zip(columns, actual_row, expected_row)
            if not _values_match(a, e)
        }
        assert (
            not mismatches
        ), f"(got, wanted) {mismatches} in {dict(zip(columns, actual_row))}"
