"""Exact quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory, and here a
group can be half of the data. Instead, values are counted and assigned to narrow range buckets.
The bucket counts identify which buckets contain the target ranks, and only those are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exists,
    floor,
    isnotnull,
    lit,
    log,
    struct,
    when,
)

from tallywing.operators.tallies import WEIGHT, count_by_keys, total, ensure_weight

# Each bucket spans about 0.1% of its values' magnitude. Regardless of distribution, doubles
# occupy at most three million buckets, and real readings occupy a few hundred.
BUCKETS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame, value_col: str, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has non-null values, with a column for each named quantile.

    Quantile q of n values is interpolated linearly at the zero-based position (n - 1) * q.
    `df` may be pre-aggregated with a `WEIGHT` column. Nulls are skipped; all other values must
    be finite.
    """
    # Drop nulls via their zero count: filtering on a computed column would evaluate it twice.
    value_counts = (
        ensure_weight(df)
        .groupBy(*by, value_col)
        .agg(total(isnotnull(value_col)).alias(WEIGHT))
        .filter(col(WEIGHT) > 0)
        .select(struct(*by).alias("group"), col(value_col).alias("value"), WEIGHT)
        .withColumn("range", _bucket_index(col("value")))
    )
    positions = {name: (col("size") - 1) * q for name, q in quantiles.items()}

    bucket_window = Window.partitionBy("group", "range").orderBy("value")
    ranked = value_counts.join(
        _find_quantile_buckets(value_counts, list(positions.values())),
        ["group", "range"],
    )
    ranked = ranked.withColumn(
        "up_to", col("below") + F.sum(WEIGHT).over(bucket_window)
    )
    return (
        ranked.groupBy("group", "size")
        .agg(
            *[
                _interpolate_at(position).alias(name)
                for name, position in positions.items()
            ]
        )
        .select("group.*", *quantiles)
    )


def _bucket_index(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in `value`."""
    # The log of any positive double exceeds -745, so this offset separates positive and negative values.
    magnitude = floor((log(F.abs(value)) + 745) * BUCKETS_PER_LOG_UNIT)
    return coalesce(when(value > 0, magnitude).otherwise(-magnitude), lit(0))


def _find_quantile_buckets(
    value_counts: DataFrame, positions: Sequence[Column]
) -> DataFrame:
    """Return the buckets bracketing `positions`, with the group `size` and the count `below` each."""
    group_window = Window.partitionBy("group")
    cumulative_count = F.sum(WEIGHT).over(group_window.orderBy("range"))
    buckets = count_by_keys(value_counts, "group", "range").select(
        "group",
        "range",
        F.sum(WEIGHT).over(group_window).alias("size"),
        (cumulative_count - col(WEIGHT)).alias("below"),
        cumulative_count.alias("end"),
    )
    has_target_rank = exists(
        array(*positions), lambda pos: (pos > buckets.below - 1) & (pos < buckets.end)
    )
    return buckets.filter(has_target_rank).drop("end")


def _interpolate_at(position: Column) -> Column:
    """Build an aggregate that interpolates between the two values around a fractional position."""
    low = F.min(when(col("up_to") > floor(position), col("value")))
    high = F.min(when(col("up_to") > ceil(position), col("value")))
    fraction = position - floor(position)
    return when(fraction == 0.5, low / 2 + high / 2).otherwise(
        low + (high - low) * fraction
    )
