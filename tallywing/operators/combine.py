"""Union and join helpers that combine DataFrames without row fan-out."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallywing.operators.tallies import (
    WEIGHT,
    all_not_null,
    count_by_keys,
    filter_not_null,
)

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20

# Any key outside the 1,000 most frequent holds at most 0.1% of the rows, as does each salt
# bucket of a hot key.
MAX_HOT_KEYS = 1000
SALT_BUCKETS = 1000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge summaries with disjoint columns and at most one row each into exactly one row."""
    unioned = union_by_name(summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row summary to every row using a scalar subquery."""
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def _value_bytes(value: Column, kind: DataType) -> Column:
    size = lit(0)
    if isinstance(kind, StringType | BinaryType):
        size = octet_length(value)
    elif isinstance(kind, StructType):
        size = sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind), size
        )
    elif isinstance(kind, ArrayType):
        sizes = transform(value, lambda item: _value_bytes(item, kind.elementType))
        size = aggregate(sizes, lit(0).cast("long"), lambda acc, x: acc + x)
    return coalesce(size, lit(0)).cast("long") + 8


def _row_bytes(df: DataFrame) -> Column:
    return sum(_value_bytes(df[field.name], field.dataType) for field in df.schema)


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size in bytes, computed on the executors."""
    return df.agg(F.sum(_row_bytes(df))).first()[0] or 0


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Eagerly evaluate `lookup` and return it with a broadcast hint, or None if it is too large.

    Rows and bytes are counted on an executor, so an oversized lookup sends the driver only one row.
    """
    limited = lookup.limit(max_rows + 1)
    global_window = Window.partitionBy()
    row_count = count("*").over(global_window)
    total_bytes = F.sum(_row_bytes(limited)).over(global_window)
    flagged = limited.withColumns(
        {
            "_fits": (row_count <= max_rows) & (total_bytes <= MAX_BROADCAST_BYTES),
            "_place": row_number().over(global_window.orderBy(lit(0))),
        }
    )
    collected = flagged.filter("_fits OR _place = 1").drop("_place").toArrow()
    if collected.num_rows and not collected["_fits"][0].as_py():
        return None
    arrow_table = collected.drop_columns("_fits")
    return broadcast(lookup.sparkSession.createDataFrame(arrow_table, lookup.schema))


class Lookup:
    """A lookup table with one row per key, for joining to a large DataFrame with skewed keys.

    Spark cannot know the size of an aggregate in advance, so it would shuffle the large side on
    a handful of keys before finding out that the lookup is small. The lookup's size is therefore
    checked on construction. A small lookup is broadcast to avoid the shuffle; otherwise, hot
    keys are salted to spread each one across multiple tasks.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], max_rows: int = MAX_BROADCAST_ROWS
    ):
        self._table, self._keys = table, list(keys)
        self._small = broadcast_if_small(table, max_rows)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup's columns onto `df`."""
        if self._small is not None:
            return df.join(self._small, self._keys, "left")
        return self._salted_join(df)

    def _salted_join(self, df: DataFrame) -> DataFrame:
        keys = self._keys
        key_counts = count_by_keys(filter_not_null(df, *keys), *keys)
        top_keys = key_counts.orderBy(desc(WEIGHT), *keys).limit(MAX_HOT_KEYS)
        hot_keys = broadcast(top_keys.select(*keys, lit(True).alias("_busy")))
        # Salting by input partition ID spreads even identical rows and is stable across retries.
        salt = when(
            col("_busy") | ~all_not_null(*keys), spark_partition_id() % SALT_BUCKETS
        )
        max_salt = when(col("_busy"), SALT_BUCKETS - 1).otherwise(0)
        salted = df.join(hot_keys, keys, "left").withColumn("_salt", salt.otherwise(0))
        replicated_lookup = self._table.join(hot_keys, keys, "left").withColumn(
            "_salt", explode(sequence(lit(0), max_salt))
        )
        return salted.join(replicated_lookup, [*keys, "_salt"], "left").drop(
            "_busy", "_salt"
        )
