"""Deduplication that keeps the first row per key.

Key comparison is null-safe. Each task reduces its input to one row per key before the shuffle,
so heavily duplicated keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by `order`. `dropDuplicates` would keep an arbitrary one."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def drop_exact_duplicates(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns except the `order` columns, keeping the first row."""
    return keep_first(rows, [name for name in rows.columns if name not in order], order)


def count_copies(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's row count as `copies`, along with the `order` values of its first row.

    An existing `copies` column is used as the row weight, so earlier results can be merged by
    unioning them and counting again.
    """
    copies = col("copies") if "copies" in rows.columns else lit(1)
    return (
        rows.groupBy(*keys)
        .agg(F.min(struct(*order)).alias("_first"), F.sum(copies).alias("copies"))
        .select("_first.*", *keys, "copies")
    )
