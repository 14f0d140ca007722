"""Post-load completeness and referential integrity checks, since Parquet does not enforce keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallywing.operators.combine import union_by_name
from tallywing.operators.profiling import row_counts
from tallywing.operators.tallies import count_by_keys, total
from tallywing.warehouse.star import (
    CALENDAR_TABLE,
    DIMENSION_KEYS,
    FACT_TABLE,
    PLOT_TABLE,
    SPECIES_TABLE,
    Star,
)

STAGING_TABLE = "staging"

ORPHAN_CHECKS = {
    "orphaned_aou": SPECIES_TABLE,
    "orphaned_plot": PLOT_TABLE,
    "orphaned_date": CALENDAR_TABLE,
}


def count_orphaned_facts(star: Star) -> DataFrame:
    """Return one row with counts of facts whose species, plot or date has no dimension row.

    Facts are counted per foreign key value in a single scan, so only distinct values are joined.
    """
    join_keys = {
        check: col(star.keys[name]).cast("string")
        for check, name in ORPHAN_CHECKS.items()
    }
    fact_keys = star.facts.unpivot(
        [], [key.alias(check) for check, key in join_keys.items()], "check", "key"
    )
    dimension_keys = union_by_name(
        star.table(dimension).select(
            lit(check).alias("check"), join_keys[check].alias("key")
        )
        for check, dimension in ORPHAN_CHECKS.items()
    )
    orphans = count_by_keys(fact_keys, "check", "key").join(
        dimension_keys, ["check", "key"], "left_anti"
    )
    return orphans.agg(
        *[total(col("check") == check).alias(check) for check in join_keys]
    )


def count_table_rows(
    staging: DataFrame, star: Star, known_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Count rows in the staging and star schema tables, without scanning those in `known_counts`."""
    tables = {STAGING_TABLE: staging} | {
        name: star.table(name) for name in (*DIMENSION_KEYS, FACT_TABLE)
    }
    known_counts, single_row_df = known_counts or {}, staging.sparkSession.range(
        1, numPartitions=1
    )
    return union_by_name(
        (
            single_row_df.select(
                lit(name).alias("table_name"),
                lit(known_counts[name]).alias("row_count"),
            )
            if name in known_counts
            else row_counts({name: df})
        )
        for name, df in tables.items()
    )
