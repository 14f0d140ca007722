"""Read Parquet tables stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallywing.storage import subfolder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return subfolder(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw forest and grassland tables from a data directory."""
    forest = read_table(spark, data_dir, "forest_sheets")
    return forest, read_table(spark, data_dir, "grassland_sheets")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive per-row processing.

    The input is shuffled only if its partition count is at most half the default parallelism.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )
