"""The four analytical views of the warehouse.

They are written in Spark SQL so that one definition serves both as a catalog view for SQL
users and as a DataFrame. Each aggregates the facts to its own grain before joining a dimension.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywing.operators.ranking import top_k
from tallywing.warehouse.star import (
    CALENDAR_TABLE,
    FACT_TABLE,
    SPECIES_TABLE,
    Star,
    quote_qualified_name,
)

DIVERSITY_BY_UNIT = "vw_diversity_by_unit"
TEMPORAL_HEATMAP = "vw_temporal_heatmap"
TOP_SPECIES = "vw_top_species"
ENVIRONMENTAL_IMPACT = "vw_environmental_impact"

VIEW_DEFINITIONS = {
    DIVERSITY_BY_UNIT: """
        WITH per_species AS (
            SELECT admin_unit_code, habitat_source, survey_year, aou_code,
                   count(*) AS facts,
                   count_if(at_risk) AS at_risk_facts,
                   double(sum(temperature) * 10) AS temperature_tenths,
                   count(temperature) AS temperatures,
                   double(sum(humidity) * 10) AS humidity_tenths,
                   count(humidity) AS humidities
            FROM {fact_observations}
            GROUP BY ALL
        )
        SELECT admin_unit_code, habitat_source, survey_year,
               sum(facts) AS total_observations,
               count(*) AS unique_species,
               sum(at_risk_facts) AS at_risk_observations,
               count_if(at_risk_facts > 0) AS at_risk_species,
               try_divide(sum(temperature_tenths), sum(temperatures) * 10) AS avg_temperature,
               try_divide(sum(humidity_tenths), sum(humidities) * 10) AS avg_humidity
        FROM per_species
        GROUP BY ALL
    """,
    TEMPORAL_HEATMAP: """
        WITH per_day AS (
            SELECT survey_year, date_key, admin_unit_code, habitat_source, aou_code,
                   count(*) AS facts
            FROM {fact_observations}
            GROUP BY ALL
        )
        SELECT survey_year, calendar_month, month_name, season, admin_unit_code, habitat_source,
               sum(facts) AS observations,
               count(DISTINCT aou_code) AS unique_species
        FROM per_day JOIN {dim_date} USING (date_key)
        GROUP BY ALL
    """,
    TOP_SPECIES: """
        WITH per_species AS (
            SELECT admin_unit_code, habitat_source, aou_code,
                   count(*) AS observations,
                   count(DISTINCT date_key) AS survey_days
            FROM {fact_observations}
            GROUP BY ALL
        )
        SELECT admin_unit_code, habitat_source, aou_code, common_name, scientific_name,
               pif_watchlist_status, regional_stewardship_status, observations, survey_days
        FROM per_species JOIN {dim_species} USING (aou_code)
    """,
    ENVIRONMENTAL_IMPACT: """
        SELECT admin_unit_code, habitat_source, sky_clean, wind_category, disturbance_level,
               int(round(temperature)) AS temp_rounded,
               count(*) AS observations,
               count(DISTINCT aou_code) AS unique_species
        FROM {fact_observations}
        GROUP BY ALL
    """,
}


def _get_referenced_tables(definition: str) -> list[str]:
    return [
        name
        for name in (FACT_TABLE, SPECIES_TABLE, CALENDAR_TABLE)
        if f"{{{name}}}" in definition
    ]


def view(star: Star, name: str) -> DataFrame:
    """Return the named view as a DataFrame."""
    tables = {
        table: star.table(table)
        for table in _get_referenced_tables(VIEW_DEFINITIONS[name])
    }
    return star.facts.sparkSession.sql(VIEW_DEFINITIONS[name], **tables)


def create_persistent_views(spark: SparkSession, database: str) -> None:
    """Create or replace the four views in the database that holds the star schema."""
    for name, definition in VIEW_DEFINITIONS.items():
        tables = {
            table: quote_qualified_name(database, table)
            for table in _get_referenced_tables(definition)
        }
        query = definition.format(**tables)
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_qualified_name(database, name)} AS {query}"
        )


def register_temp_views(star: Star) -> None:
    """Register the four views as session temp views, without changing the persistent catalog."""
    for name in VIEW_DEFINITIONS:
        view(star, name).createOrReplaceTempView(name)


def top_diverse_units(diversity_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k rows of the diversity view by species count, to spot-check a new load."""
    keys = ["admin_unit_code", "habitat_source", "survey_year"]
    return top_k(diversity_df, "unique_species", keys, k).select(
        "place",
        *keys,
        "total_observations",
        "unique_species",
        "at_risk_species",
        col("avg_temperature").cast("decimal(5,1)").alias("avg_temp_c"),
    )
