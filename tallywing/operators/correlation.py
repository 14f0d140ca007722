"""Pearson correlations and correlation matrices, each computed in a single pass."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    regr_count,
    struct,
    when,
)

from tallywing.functions.numeric import finite
from tallywing.functions.statistics import correlation_p_value, pearson, t_statistic
from tallywing.operators.combine import union_by_name


def correlate(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the number of non-null, finite `pairs` and their `pearson_r`."""
    pairs = df.select(finite(col(x)).alias("x"), finite(col(y)).alias("y")).dropna()
    return pairs.agg(
        count("*").alias("pairs"), pearson(pairs.x, pairs.y).alias("pearson_r")
    )


def with_significance(correlation: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add a two-sided t-test to `correlate` output. Requires 3+ pairs with non-zero variance."""
    pair_count = col("pairs")
    r = col("pearson_r")
    p = col("p")
    return (
        correlation.withColumn("pearson_r", when(pair_count >= 3, r))
        .withColumn("p", when(r.isNotNull(), correlation_p_value(r, pair_count)))
        .select(
            pair_count,
            r,
            t_statistic(r, pair_count).alias("t_statistic"),
            F.round(p, 4).alias("p_value"),
            (p < alpha).alias("significant"),
        )
    )


def pearson_test(df: DataFrame, x: str, y: str, alpha: float = 0.05) -> DataFrame:
    """Return one row with the Pearson correlation of two columns and its significance."""
    return with_significance(correlate(df, x, y), alpha)


def correlation_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Correlate each alphabetically ordered variable pair, using rows where both are non-null."""
    numeric_df = df.select(*[col(name).cast("double") for name in variables])
    # An all-null row ensures that every pair appears in the output, even for empty input.
    placeholder_df = df.sparkSession.range(1, numPartitions=1)
    pair_structs = [
        struct(
            lit(a).alias("variable_a"),
            lit(b).alias("variable_b"),
            col(a).alias("x"),
            col(b).alias("y"),
        )
        for a, b in combinations(sorted(variables), 2)
    ]
    x, y = col("x"), col("y")
    return (
        union_by_name([numeric_df, placeholder_df])
        .select(inline(array(*pair_structs)))
        .groupBy("variable_a", "variable_b")
        .agg(regr_count(x, y).alias("pairs"), pearson(x, y).alias("pearson_r"))
    )
