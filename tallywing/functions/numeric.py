"""Rounding and ratio expressions.

Instruments have a resolution of 0.1. Working in integer tenths keeps sums and bin edges exact, so
results do not depend on the order in which partitions are aggregated.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def round_tenth(value: Column) -> Column:
    """Round to one decimal place by scaling by ten, rounding half to even and scaling back."""
    return rint(value * 10) / 10


def tenths(reading: Column) -> Column:
    """Convert a reading to a whole number of tenths, or null if it is not finite."""
    return finite(rint(reading * 10))


def mean_of_tenths(sum_of_tenths: Column, count: Column) -> Column:
    """Return the mean reading, rounded half to even to one decimal, or null if `count` is zero."""
    return rint(try_divide(sum_of_tenths, count)) / 10


def percent(numerator: Column, denominator: Column) -> Column:
    """Return an unrounded percentage, or null if the denominator is zero."""
    return try_divide(numerator * 100.0, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half to even to one decimal."""
    return rint(try_divide(numerator * 1000.0, denominator)) / 10
