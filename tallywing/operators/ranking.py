"""Top-k, argmax and row numbering. Ties go to the lowest key, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallywing.functions.text import ordinal_encode

BUCKET_BITS = 12


def _ranking_order(metric: str, keys: Sequence[str]) -> list[Column]:
    return [desc(metric), *[asc_nulls_last(key) for key in keys]]


def with_rank(summary: DataFrame, metric: str, keys: Sequence[str]) -> DataFrame:
    """Sort a small summary, such as one row per park, and add a one-based rank as `place`."""
    order = _ranking_order(metric, keys)
    return summary.withColumn(
        "place", row_number().over(Window.orderBy(*order))
    ).orderBy(*order)


def top_k(df: DataFrame, metric: str, keys: Sequence[str], k: int) -> DataFrame:
    """Return the top k rows by `metric`, with `place` first. Each task emits at most k rows."""
    top_rows = df.orderBy(*_ranking_order(metric, keys)).limit(k)
    return with_rank(top_rows, metric, keys).select("place", *df.columns)


def leader(key: Column, metric: Column) -> Column:
    """Build an argmax aggregate: the non-null key with the highest metric, or null if none."""
    candidate = struct((-metric).alias("shortfall"), key.alias("key"))
    return F.min(when(key.isNotNull(), candidate))["key"]


def order_by_levels(
    summary: DataFrame, column: str, levels: Sequence[str], position_col: str
) -> DataFrame:
    """Sort in `levels` order, adding a one-based `position_col` and dropping unlisted labels."""
    return (
        summary.filter(col(column).isin(*levels))
        .withColumn(position_col, ordinal_encode(col(column), levels))
        .orderBy(position_col)
    )


def number_rows(df: DataFrame, key: str, output_col: str, start: int = 1) -> DataFrame:
    """Assign consecutive numbers to uniquely keyed rows without a single-partition shuffle.

    Rows are numbered within 4,096 hash buckets and offset by the total size of the preceding
    buckets; only the bucket sizes are collected and broadcast. The numbering depends only on the
    set of keys, so it is deterministic across retries and reruns.
    """
    bucketed = df.withColumn(
        "_bucket", shiftrightunsigned(xxhash64(key), 64 - BUCKET_BITS)
    )
    bucket_offset = F.sum("count").over(Window.orderBy("_bucket")) - col("count")
    offsets = (
        bucketed.groupBy("_bucket")
        .count()
        .select("_bucket", bucket_offset.alias("_offset"))
    )
    bucket_rank = row_number().over(Window.partitionBy("_bucket").orderBy(key))
    return bucketed.join(broadcast(offsets), "_bucket").select(
        (col("_offset") + bucket_rank + (start - 1)).cast("int").alias(output_col),
        *df.columns
    )
