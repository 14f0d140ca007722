"""Helpers for counting observations using pre-aggregated counts.

A count aggregate is a table in which each row represents `WEIGHT` observations. It is built with
a plain hash aggregation, so partial aggregation reduces the data within each task regardless of
key skew. Analyses pre-aggregate first and compute distinct counts on the small result, because
Spark would otherwise expand every input row. An analysis that counts only through `total` accepts
either observations or a count aggregate, so a report can build many tables from a single scan.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

WEIGHT = "tally_weight"


def ensure_weight(df: DataFrame) -> DataFrame:
    """Add a `WEIGHT` column with the value 1 unless the DataFrame already has one."""
    return df if WEIGHT in df.columns else df.withColumn(WEIGHT, lit(1))


def count_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count observations grouped by `keys`, including null keys."""
    return ensure_weight(df).groupBy(*keys).agg(F.sum(WEIGHT).alias(WEIGHT))


def total(condition: Column | None = None) -> Column:
    """Return an expression that sums observation counts, optionally filtered by `condition`."""
    weight = col(WEIGHT) if condition is None else when(condition, col(WEIGHT))
    return coalesce(F.sum(weight), lit(0))


def count_distinct(col_name: str, condition: Column | None = None) -> Column:
    """Return a distinct count of non-null values, optionally filtered by `condition`."""
    return F.count_distinct(
        col(col_name) if condition is None else when(condition, col(col_name))
    )


def all_not_null(*col_names: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(operator.and_, [isnotnull(col_name) for col_name in col_names])


def filter_not_null(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, supports predicate pushdown."""
    return df.filter(all_not_null(*col_names))
