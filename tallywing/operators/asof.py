"""As-of join: match each row to the latest record at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, last, struct

from tallywing.operators.combine import union_by_name
from tallywing.operators.tallies import filter_not_null


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    newest: Sequence[str] = (),
) -> DataFrame:
    """Join each `left` row to the latest `right` record with the same keys at or before its time.

    Ties on `time_col` go to the record with the highest values in the `newest` columns.
    Unmatched rows are kept, with nulls in the added columns.

    To avoid a range join, both sides are unioned and aggregated to one entry per key and
    timestamp, and records are then forward-filled. A task therefore processes at most one entry
    per distinct timestamp for each key.
    """
    join_keys = [*keys, time_col]
    value_cols = [name for name in right.columns if name not in join_keys]
    record = struct(*newest, *[name for name in value_cols if name not in newest])
    # Hash every column to prevent pruning, so both uses of `left` can reuse the same shuffles.
    left_keys = left.select(*join_keys, F.hash(*left.columns).alias("_asked"))
    timeline = (
        union_by_name(
            [
                filter_not_null(right, *join_keys).select(
                    *join_keys, record.alias("_record")
                ),
                left_keys,
            ]
        )
        .groupBy(*join_keys)
        .agg(
            F.max("_record").alias("_record"),
            F.max("_asked").isNotNull().alias("_asked"),
        )
    )
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = timeline.withColumn(
        "_record", last("_record", ignorenulls=True).over(fill_window)
    )
    matches = filled.filter(col("_asked") & isnotnull("_record"))
    return left.join(matches, join_keys, "left").select(
        *left.columns, *[col("_record")[name].alias(name) for name in value_cols]
    )
