"""Persist the star schema as Parquet tables in a database."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywing.storage import (
    check_replaceable,
    qualify_path,
    new_temp_path,
    run_concurrently,
    subfolder,
)
from tallywing.warehouse.facts import add_fact_keys_and_load_time
from tallywing.warehouse.star import (
    DIMENSION_KEYS,
    FACT_TABLE,
    OBSERVER_TABLE,
    Star,
    quote_qualified_name,
)
from tallywing.warehouse.views import create_persistent_views

# Partition by year and cluster rows within each file so Parquet statistics allow data skipping
# by habitat, park and date. Both happen inside the write task, without a shuffle.
FACT_PARTITION_COLUMNS = ["survey_year"]
FACT_CLUSTERING_COLUMNS = ["habitat_source", "admin_unit_code", "date_key"]


def _validate_default_warehouse_dir(spark: SparkSession) -> None:
    warehouse_dir = qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"The default warehouse folder {warehouse_dir} is on one machine. Give a location that all "
            "executors share."
        )


class Warehouse:
    """A database for the star schema, created at `location` if it does not exist yet.

    The location defaults to the session's warehouse directory, which must not be local on a cluster.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark, self.database = spark, database
        create_sql = f"CREATE DATABASE IF NOT EXISTS {quote_qualified_name(database)}"
        if location:
            spark.sql(
                f"{create_sql} LOCATION :location", args={"location": str(location)}
            )
        elif not spark.catalog.databaseExists(quote_qualified_name(database)):
            _validate_default_warehouse_dir(spark)
            spark.sql(create_sql)
        metadata_df = spark.sql(f"DESCRIBE DATABASE {quote_qualified_name(database)}")
        self.location = metadata_df.filter("info_name = 'Location'").first().info_value

    @classmethod
    def private(cls, spark: SparkSession) -> "Warehouse":
        """Create a uniquely named database on shared storage to isolate a load from all others."""
        return cls(
            spark, f"tallywing_{uuid.uuid4().hex}", new_temp_path(spark, "warehouse")
        )

    def star(self) -> Star:
        """Return the star schema as currently stored."""
        return Star.from_database(self.spark, self.database)

    def table(self, name: str) -> DataFrame:
        """Read a table or view from this database."""
        return self.spark.table(quote_qualified_name(self.database, name))

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table and read it back.

        The explicit path lets a rerun overwrite files left by an interrupted run, even when the
        table is not registered in the catalog.
        """
        path = subfolder(self.location, name)
        check_replaceable(self.spark, path)
        df.write.saveAsTable(
            quote_qualified_name(self.database, name),
            format="parquet",
            mode="overwrite",
            partitionBy=list(partition_by),
            partitionOverwriteMode="static",
            path=path,
        )
        return self.table(name)

    def replace_facts(self, staged_star: Star) -> None:
        """Overwrite the fact table and the observer dimension whose surrogate keys it references."""
        observers_df = self.replace(OBSERVER_TABLE, staged_star.table(OBSERVER_TABLE))
        facts_df = add_fact_keys_and_load_time(staged_star.facts, observers_df)
        clustered_df = facts_df.sortWithinPartitions(
            *FACT_PARTITION_COLUMNS, *FACT_CLUSTERING_COLUMNS
        )
        self.replace(FACT_TABLE, clustered_df, FACT_PARTITION_COLUMNS)

    def replace_star(self, staged_star: Star) -> None:
        """Overwrite all six tables and create or replace the views over them."""

        def replace_dimension(name: str) -> None:
            self.replace(name, staged_star.table(name))

        dimension_jobs = [
            partial(replace_dimension, name)
            for name in DIMENSION_KEYS
            if name != OBSERVER_TABLE
        ]
        run_concurrently(
            self.spark, [partial(self.replace_facts, staged_star), *dimension_jobs]
        )
        create_persistent_views(self.spark, self.database)
