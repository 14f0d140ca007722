"""Correlation and significance testing as Spark expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    exp,
    isnan,
    least,
    lit,
    log1p,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    signum,
    sqrt,
    tan,
    try_divide,
    when,
)

# Relative differences below this are floating-point noise, not variation in the data.
_RELATIVE_TOLERANCE = 1e-13

_SIMPSON_STEPS = 400


def pearson(x: Column, y: Column) -> Column:
    """Aggregate Pearson's r over non-null pairs, returning null if either column is constant."""
    denominator = sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))
    r = try_divide(regr_sxy(y, x), denominator)
    both_have_variance = _has_variance(when(y.isNotNull(), x)) & _has_variance(
        when(x.isNotNull(), y)
    )
    return when(
        both_have_variance & ~isnan(r),
        when(F.abs(r) > 1 - _RELATIVE_TOLERANCE, signum(r)).otherwise(r),
    )


def _has_variance(value: Column) -> Column:
    return F.max(value) - F.min(value) > F.abs(F.max(value)) * _RELATIVE_TOLERANCE


def t_statistic(r: Column, sample_size: Column) -> Column:
    """Return Student's t-statistic for a correlation, or null if the correlation is perfect."""
    return r * sqrt(try_divide(sample_size - 2, 1 - r * r))


def correlation_p_value(r: Column, sample_size: Column) -> Column:
    """Return the two-sided p-value for `r` under the null hypothesis of no correlation.

    Under Student's t with n - 2 degrees of freedom, the angle asin(r) has a density
    proportional to cos^(n-3), so the p-value is the normalized tail area beyond that angle.
    """
    power = (sample_size - 3).cast("double")
    return _integrate_cosine_tail(asin(F.abs(r)), power) / _integrate_cosine_tail(
        lit(0.0), power
    )


def _integrate_cosine_tail(start: Column, power: Column) -> Column:
    """Integrate cos^power from `start` to pi/2 using Simpson's rule."""
    # The integrand is negligible more than ten standard deviations past `start`.
    step = least(math.pi / 2 - start, 10 / sqrt(power + 1)) / _SIMPSON_STEPS

    def add_term(acc: Column, index: Column) -> Column:
        # log1p preserves precision when the angle is tiny and the power is in the billions.
        integrand = exp(-power / 2 * log1p(F.pow(tan(start + index * step), 2)))
        weight = when(index.isin(0, _SIMPSON_STEPS), 1).otherwise(2 + 2 * (index % 2))
        return acc + weight * integrand

    indices = sequence(lit(0), lit(_SIMPSON_STEPS))
    return aggregate(indices, lit(0.0), add_term) * step / 3
