"""Tests for `assert_same_rows`, which most other tests rely on to detect mismatches."""

import pytest

from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1, 1, 2], [1, 2, 2]),
        ([None], [""]),
        ([1], [True]),
        ([0.1], [0.1000001]),
        ([1], []),
    ],
)
def test_detects_mismatched_rows(left, right):
    with pytest.raises(AssertionError):
        assert_same_rows(
            [{"x": value} for value in left], [{"x": value} for value in right]
        )


def test_ignores_order_and_floating_point_error():
    rows = [{"a": 1, "b": 0.1 + 0.2}, {"a": None, "b": None}]
    assert_same_rows(rows, [{"b": None, "a": None}, {"b": 0.3, "a": 1}])
