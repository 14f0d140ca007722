"""The star schema as a set of DataFrames, read from storage or derived on the fly from staging."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallywing.operators.combine import Lookup
from tallywing.sources.parks import default_parks
from tallywing.storage import subfolder
from tallywing.warehouse import dimensions
from tallywing.warehouse.facts import get_valid_facts

FACT_TABLE = "fact_observations"
SPECIES_TABLE = "dim_species"
PLOT_TABLE = "dim_plot"
OBSERVER_TABLE = "dim_observer"
ADMIN_UNIT_TABLE = "dim_admin_unit"
CALENDAR_TABLE = "dim_date"

DIMENSION_KEYS = {
    SPECIES_TABLE: "aou_code",
    PLOT_TABLE: "plot_name",
    OBSERVER_TABLE: "observer_id",
    ADMIN_UNIT_TABLE: "admin_unit_code",
    CALENDAR_TABLE: "date_key",
}


class Star:
    """The fact table and its dimensions, each loaded lazily on first access."""

    def __init__(
        self, load_table: Callable[[str], DataFrame], observer_key: str = "observer_id"
    ):
        self.table = cache(load_table)
        self.keys = DIMENSION_KEYS | {OBSERVER_TABLE: observer_key}

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> "Star":
        """Read the star schema from the catalog tables written by a warehouse load."""
        return cls(lambda name: spark.table(quote_qualified_name(database, name)))

    @classmethod
    def from_folder(cls, spark: SparkSession, location: str) -> "Star":
        """Read the star schema from the database directory, for sessions with no shared catalog."""
        return cls(lambda name: spark.read.parquet(subfolder(location, name)))

    @classmethod
    def from_staging(
        cls, staging_df: DataFrame, parks_df: DataFrame | None = None
    ) -> "Star":
        """Derive the star schema from `staging_df` so it can be queried without writing tables.

        Surrogate keys are only assigned on write, so these facts reference observers by name.
        """
        spark = staging_df.sparkSession
        builders = {
            FACT_TABLE: lambda: get_valid_facts(staging_df),
            SPECIES_TABLE: lambda: dimensions.dim_species(staging_df),
            PLOT_TABLE: lambda: dimensions.dim_plot(staging_df),
            OBSERVER_TABLE: lambda: dimensions.dim_observer(staging_df),
            ADMIN_UNIT_TABLE: lambda: dimensions.dim_admin_unit(
                default_parks(spark) if parks_df is None else parks_df
            ),
            CALENDAR_TABLE: lambda: dimensions.dim_date(spark),
        }
        return cls(lambda name: builders[name](), observer_key="observer_name")

    @property
    def facts(self) -> DataFrame:
        """The fact table."""
        return self.table(FACT_TABLE)

    def join(self, df: DataFrame, *dimension_names: str) -> DataFrame:
        """Inner join `df` to the named dimensions, dropping unmatched rows.

        Pre-aggregate the facts by the join keys where possible to avoid skew: one plot or species
        can account for a large share of all facts, but only one aggregated row. If `df` and a
        dimension share a column name, the column from `df` is kept.
        """
        for name in dimension_names:
            df = df.join(self._attributes(name, df), self.keys[name])
        return df

    def facts_with(self, name: str) -> DataFrame:
        """Add one dimension's attributes to every fact row using a skew-tolerant lookup."""
        return Lookup(self._attributes(name, self.facts), [self.keys[name]]).attach(
            self.facts
        )

    def _attributes(self, name: str, df: DataFrame) -> DataFrame:
        dimension_df = self.table(name)
        new_columns = [
            column for column in dimension_df.columns if column not in df.columns
        ]
        return dimension_df.select(self.keys[name], *new_columns)


def quote_qualified_name(*parts: str) -> str:
    """Return a quoted SQL identifier such as `database`.`table`."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
