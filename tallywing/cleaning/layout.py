"""Align the forest and grassland sheets to a common schema of 32 string columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallywing.schema import RAW_COLUMNS
from tallywing.vocabulary import FOREST, GRASSLAND

# Source order of extracted sheet rows; determines which duplicate sighting is kept.
SHEET_ORDER = ["habitat_source", "row_id"]

# Differences between each habitat's source schema and the common schema.
RENAMED_COLUMNS = {"nps_taxon_code": "taxon_code"}
OMITTED_COLUMNS = {FOREST: {"previously_obs"}, GRASSLAND: {"site_name"}}


def drop_forest_resightings(raw: DataFrame) -> DataFrame:
    """Set `previously_obs` to null in forest rows, as only the grassland protocol records it."""
    is_not_forest = col("habitat_source") != FOREST
    return raw.withColumn("previously_obs", when(is_not_forest, col("previously_obs")))


def align_layout(sheets: DataFrame, habitat: str) -> DataFrame:
    """Align one habitat's sheets to `row_id` and the 32 raw columns, dropping extra columns.

    Raises ValueError if a column required for this habitat is missing, because cleaning would
    otherwise silently turn a misnamed column into nulls.
    """
    renamed = sheets.withColumnsRenamed(RENAMED_COLUMNS).withColumn(
        "habitat_source", lit(habitat)
    )
    missing = {"row_id", *RAW_COLUMNS} - set(renamed.columns)
    if missing_required := missing - OMITTED_COLUMNS.get(habitat, set()):
        raise ValueError(
            f"The {habitat} sheets do not align: they lack {sorted(missing_required)}"
        )
    cast_exprs = [
        f"string({'NULL' if name in missing else name}) AS {name}"
        for name in RAW_COLUMNS
    ]
    return drop_forest_resightings(renamed.selectExpr("row_id", *cast_exprs))


def combine_habitats(forest: DataFrame, grassland: DataFrame) -> DataFrame:
    """Align and union the forest and grassland sheets, keeping duplicates."""
    return align_layout(forest, FOREST).unionByName(align_layout(grassland, GRASSLAND))
