"""Data profiling: schemas, missing values and value distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    isnan,
    isnotnull,
    isnull,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from tallywing.functions.numeric import mean_of_tenths, percent, tenths
from tallywing.operators.combine import union_by_name
from tallywing.operators.quantiles import exact_quantiles
from tallywing.operators.tallies import WEIGHT, count_by_keys, total, filter_not_null


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def describe_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, type and whether it is numeric."""
    numeric_cols = numeric_columns(df)
    return df.sparkSession.createDataFrame(
        [
            (position, name, dtype, name in numeric_cols)
            for position, (name, dtype) in enumerate(df.dtypes, 1)
        ],
        "place int, column_name string, column_type string, is_numeric boolean",
    )


def preview(df: DataFrame, k: int, where: Column | str | None = None) -> DataFrame:
    """Return up to k arbitrary rows for manual inspection, optionally filtered by `where`."""
    return (df if where is None else df.filter(where)).limit(k)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each named table."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _is_missing(field: StructField) -> Column:
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return isnull(field.name) | isnan(field.name)
    return isnull(field.name)


def null_profile(df: DataFrame) -> DataFrame:
    """Count nulls and NaNs per column, highest count first, omitting columns with none."""
    return (
        df.agg(*[count_if(_is_missing(field)).alias(field.name) for field in df.schema])
        .unpivot([], None, "column_name", "null_count")
        .filter(col("null_count") > 0)
        .orderBy(desc("null_count"), "column_name")
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of each non-null value within each given string column."""
    counts = (
        count_by_keys(df, *columns)
        .unpivot(WEIGHT, list(columns), "column_name", "category")
        .filter(isnotnull("category"))
        .groupBy("column_name", "category")
        .agg(total().alias("observations"))
    )
    column_total = F.sum("observations").over(Window.partitionBy("column_name"))
    return counts.withColumn("pct", percent(col("observations"), column_total))


def describe_readings(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group, to one decimal.

    Groups with no readings are kept, with null statistics.
    """
    readings = count_by_keys(
        filter_not_null(df, *by), *by, tenths(col(measure)).alias("tenths")
    )
    value, weight = col("tenths"), col(WEIGHT)
    count = total(value.isNotNull())
    # Centre on the mean, rounded so that the squares stay exact. Squaring the raw readings would
    # cause catastrophic cancellation when they are large and close together.
    group_window = Window.partitionBy(*by)
    group_count = F.sum(when(value.isNotNull(), weight)).over(group_window)
    rounded_mean = rint(F.sum(weight * value).over(group_window) / group_count)
    n, offset = count.cast("double"), col("offset")
    sum_offsets = F.sum(weight * offset)
    sum_squares = F.sum(weight * offset * offset)
    variance_numerator = greatest(n * sum_squares - sum_offsets * sum_offsets, lit(0.0))
    centred = readings.withColumn("offset", value - rounded_mean)
    moments = centred.groupBy(*by).agg(
        count.alias("readings"),
        mean_of_tenths(F.sum(weight * value), count).alias("mean"),
        sqrt(try_divide(variance_numerator, n * (n - 1))).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quartiles = exact_quantiles(
        readings, "tenths", by, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    tenths_cols = ("std", "min", "q1", "median", "q3", "max")
    return moments.join(quartiles, list(by), "left").select(
        *by,
        "readings",
        "mean",
        *[(rint(name) / 10).alias(name) for name in tenths_cols]
    )
