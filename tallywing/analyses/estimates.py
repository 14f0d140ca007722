"""Approximate distinct counts for datasets where exact counts are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tallywing.operators.combine import union_by_name
from tallywing.operators.tallies import all_not_null
from tallywing.schema import SURVEY_KEY

_DISTINCT_COUNT_KEYS = {
    "species": ["scientific_name"],
    "plots": ["plot_name"],
    "observers": ["observer"],
    "surveys": SURVEY_KEY,
}


def approx_key_metrics(observations: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct species, plots, observers and surveys, per park and overall.

    One scan builds HyperLogLog sketches per park, and only the sketches are shuffled; their union
    gives the overall estimates. The standard error is 1.04 / sqrt(2 ** precision), 0.8% by default.
    """
    sketches = observations.groupBy("admin_unit_code").agg(
        count("*").alias("observations"),
        *[
            hll_sketch_agg(
                when(all_not_null(*key_cols), xxhash64(*key_cols)), precision
            ).alias(name)
            for name, key_cols in _DISTINCT_COUNT_KEYS.items()
        ],
    )
    # A rollup emits no grand total for empty input, so add a placeholder row to guarantee one.
    placeholder_row = observations.sparkSession.range(1).select(
        lit(0).alias("observations")
    )
    estimates = [
        coalesce(hll_sketch_estimate(hll_union_agg(name)), lit(0)).alias(name)
        for name in _DISTINCT_COUNT_KEYS
    ]
    row_kind = when(grouping("admin_unit_code") == 1, "all").otherwise("unit")
    return (
        union_by_name([sketches, placeholder_row])
        .rollup("admin_unit_code")
        .agg(
            row_kind.alias("row_kind"),
            F.sum("observations").alias("observations"),
            *estimates,
        )
        .filter((col("row_kind") == "all") | isnotnull("admin_unit_code"))
        .select("row_kind", "admin_unit_code", "observations", *_DISTINCT_COUNT_KEYS)
    )
