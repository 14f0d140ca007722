"""Datasets for the park maps. Parks missing either coordinate are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    percentile,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallywing.analyses.measures import (
    SPECIES_NAME_COLUMNS,
    at_risk_observations,
    count_named_observations,
    aggregate_with_weather,
    unique_species,
    weather_means,
)
from tallywing.functions.numeric import finite, rounded_percent
from tallywing.functions.text import empty_to_null
from tallywing.operators.combine import with_summary
from tallywing.operators.ranking import leader
from tallywing.operators.tallies import (
    WEIGHT,
    count_by_keys,
    ensure_weight,
    filter_not_null,
)
from tallywing.schema import UNIT_HABITAT
from tallywing.vocabulary import HABITATS

_UNIT_COLUMN = "admin_unit_code"
_MARKER_COLUMNS = ["park_name", "lat", "lon"]


def _select_valid_locations(locations: DataFrame) -> DataFrame:
    has_coordinates = finite(col("lat")).isNotNull() & finite(col("lon")).isNotNull()
    return locations.filter(has_coordinates).select(
        _UNIT_COLUMN, *_MARKER_COLUMNS, "state_code"
    )


def attach_locations(summary: DataFrame, locations: DataFrame) -> DataFrame:
    """Join each park's name, state and coordinates, dropping parks without valid coordinates."""
    return summary.join(_select_valid_locations(locations), _UNIT_COLUMN)


def _share_of_max(metric_col: str) -> Column:
    return try_divide(metric_col, F.max(metric_col).over(Window.partitionBy()))


def map_layer(
    markers: DataFrame, metric_col: str, share_col: str = "share_of_max"
) -> DataFrame:
    """Add each marker's metric as a fraction of the maximum, and the map centre coordinates."""
    global_window = Window.partitionBy()
    return markers.withColumns(
        {
            share_col: _share_of_max(metric_col),
            "center_lat": avg("lat").over(global_window),
            "center_lon": avg("lon").over(global_window),
        }
    )


def park_geo_summary(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarise richness, risk, weather and top species per mapped park, by descending richness."""
    name_total = F.sum(WEIGHT).over(Window.partitionBy(_UNIT_COLUMN, "common_name"))
    park_metrics = (
        aggregate_with_weather(
            observations, _UNIT_COLUMN, *SPECIES_NAME_COLUMNS, "at_risk"
        )
        .withColumn("name_total", name_total)
        .groupBy(_UNIT_COLUMN)
        .agg(
            count_named_observations(),
            unique_species(),
            at_risk_observations(),
            rounded_percent(at_risk_observations(), count_named_observations()).alias(
                "at_risk_pct"
            ),
            *weather_means(),
            leader(col("common_name"), col("name_total")).alias("top_species"),
        )
    )
    return (
        attach_locations(park_metrics, locations)
        .select(
            _UNIT_COLUMN,
            "park_name",
            "state_code",
            "lat",
            "lon",
            *park_metrics.columns[1:],
        )
        .orderBy(desc("unique_species"), _UNIT_COLUMN)
    )


def conservation_hotspots(
    observations: DataFrame, locations: DataFrame, quantile: float = 0.6
) -> DataFrame:
    """Return parks whose at-risk detection count is at or above `quantile` among mapped parks."""
    park_metrics = (
        ensure_weight(observations)
        .groupBy(_UNIT_COLUMN)
        .agg(at_risk_observations(), unique_species())
    )
    threshold = percentile("at_risk_observations", quantile).over(Window.partitionBy())
    return (
        map_layer(
            attach_locations(park_metrics, locations),
            "unique_species",
            "richness_share",
        )
        .withColumn("threshold", threshold)
        .filter(col("at_risk_observations") >= col("threshold"))
        .select(
            _UNIT_COLUMN,
            "lat",
            "lon",
            "at_risk_observations",
            "threshold",
            "richness_share",
            "center_lat",
            "center_lon",
        )
    )


def habitat_footprint(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Compare forest and grassland metrics within each mapped park."""
    habitat_metrics = (
        ensure_weight(filter_not_null(observations, *UNIT_HABITAT))
        .groupBy(*UNIT_HABITAT)
        .agg(count_named_observations(), unique_species(), at_risk_observations())
    )
    return attach_locations(habitat_metrics, locations).select(
        *UNIT_HABITAT,
        *_MARKER_COLUMNS,
        *habitat_metrics.columns[2:],
        _share_of_max("unique_species").alias("richness_share"),
    )


def _build_range_markers(
    observations: DataFrame, locations: DataFrame, common_name: str | None
) -> DataFrame:
    """Build one row per species and surveyed, mapped park, with per-habitat counts in `seen`.

    Parks where a species was not recorded are included. The collected park list is bounded by the
    size of the location lookup and derived from the same counts, so the input is scanned once.
    """
    selected_name = col("common_name")
    selected_name = (
        selected_name
        if common_name is None
        else when(selected_name == common_name, selected_name)
    )
    counts = count_by_keys(
        observations, selected_name.alias("common_name"), *UNIT_HABITAT
    )
    counts = counts.filter(col(WEIGHT) > 0).join(
        _select_valid_locations(locations), _UNIT_COLUMN, "left"
    )
    has_coordinates = isnotnull("lat")
    parks = collect_set(
        when(has_coordinates, struct(_UNIT_COLUMN, *_MARKER_COLUMNS))
    ).alias("parks")
    records = collect_list(when(has_coordinates, struct(*UNIT_HABITAT, WEIGHT))).alias(
        "records"
    )
    # Filter on an aggregate to prevent predicate pushdown, so both branches can share one scan.
    species_records = counts.groupBy("common_name").agg(
        records, count("common_name").alias("lines")
    )
    return (
        with_summary(species_records.filter("lines > 0"), counts.agg(parks))
        .select("common_name", "records", inline("parks"))
        .withColumn(
            "seen",
            F.filter(
                "records", lambda record: record[_UNIT_COLUMN] == col(_UNIT_COLUMN)
            ),
        )
        .drop("records")
    )


def _scale_range_markers(
    markers: DataFrame, habitat_counts: Column, *partition_cols: str
) -> DataFrame:
    detection_count = aggregate(
        habitat_counts[WEIGHT], lit(0).cast("long"), lambda acc, x: acc + x
    )
    max_count = F.max("observations").over(Window.partitionBy(*partition_cols))
    marker_counts = markers.withColumn("observations", detection_count).drop("seen")
    return marker_counts.withColumn(
        "share_of_max", try_divide("observations", max_count)
    )


def species_range(
    observations: DataFrame, locations: DataFrame, common_name: str | None = None
) -> DataFrame:
    """Build range map markers with recorded habitats, for all species or only `common_name`."""
    habitats = array_join(sort_array(col("seen.habitat_source")), " + ")
    markers = _build_range_markers(observations, locations, common_name)
    markers = markers.withColumn("habitats", empty_to_null(habitats))
    return _scale_range_markers(markers, col("seen"), "common_name").select(
        "common_name",
        _UNIT_COLUMN,
        *_MARKER_COLUMNS,
        "observations",
        "habitats",
        "share_of_max",
    )


def species_range_by_habitat(
    observations: DataFrame,
    locations: DataFrame,
    common_name: str | None = None,
    habitat: str | None = None,
) -> DataFrame:
    """Build range maps per species and habitat, optionally filtered by `common_name` or `habitat`.

    Every map includes all surveyed parks with coordinates, even those that lack the habitat.
    """
    habitats = explode(lit(list(HABITATS) if habitat is None else [habitat]))
    markers = _build_range_markers(observations, locations, common_name)
    markers = markers.select(
        "common_name", habitats.alias("habitat_source"), *markers.columns[1:]
    )
    habitat_counts = F.filter(
        "seen", lambda record: record["habitat_source"] == col("habitat_source")
    )
    return _scale_range_markers(
        markers, habitat_counts, "common_name", "habitat_source"
    )
