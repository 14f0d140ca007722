"""End-to-end tests for job outputs, reports and overwrite behavior."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, udf

from tallywing.analyses import queries as analyses
from tallywing.analyses.selection import Selection
from tallywing.cleaning.layout import combine_habitats
from tallywing.cleaning.observations import clean_observations, aggregate_raw_rows
from tallywing.plans import dashboard, exploration, load, prepare, workspace
from tallywing.schema import CLEAN_COLUMNS, get_clean_types
from tallywing.sources.clean_csv import read_export
from tallywing.sources.tables import read_table
from tallywing.sql_checks import equivalent_sql
from tallywing.storage import get_shared_folder, write_and_count, write_table
from tallywing.warehouse import queries as warehouse_queries
from tallywing.warehouse import views
from tallywing.warehouse.facts import STORED_FACT_TYPES
from tallywing.warehouse.questions import ANALYSIS_QUERIES
from tallywing.warehouse.star import FACT_TABLE, ADMIN_UNIT_TABLE, Star
from tallywing.warehouse.store import Warehouse
from tests.support.compare import assert_same_rows, collect_rows, run_sql, values
from tests.support.tables import table


def assert_matches_query(df, query, data_dir):
    assert_same_rows(collect_rows(df), run_sql(data_dir, equivalent_sql(query)))


def test_prepare_writes_reports_and_overwrites_only_its_own_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    # Simulate partial output from an interrupted run.
    (tmp_path / "export" / "_temporary").mkdir(parents=True)
    (tmp_path / "export" / "part-0.csv").write_text("half a hea")
    forest = table(spark, "forest_sheets", {}, {"visit": "2"}, {"sex": "Male"})
    grassland = table(spark, "grassland_sheets", {})

    with_duplicates = prepare.prepare_sheets(
        forest, grassland, str(tmp_path), dedup=False
    )
    assert read_export(spark, with_duplicates.export_folder).count() == 4
    prepared = prepare.prepare_sheets(forest, grassland, str(tmp_path))

    assert (prepared.clean.rows_before, prepared.clean.rows_after) == (4, 2)
    assert read_export(spark, prepared.export_folder).count() == 2
    stored_types = dict(spark.read.parquet(str(tmp_path / "clean")).dtypes)
    assert stored_types == {"row_id": "bigint"} | get_clean_types(CLEAN_COLUMNS)
    report = prepared.report
    metrics = ("total_observations", "column_count", "peak_month", "peak_hour")
    assert values(report["quality"], *metrics) == [(2, 43, "May", 6)]
    assert sorted(values(report["rows_per_sheet"], "row_count")) == [1, 3]
    assert sorted(report["rows_per_habitat"].collect()) == [
        ("Forest", 3, 2),
        ("Grassland", 1, 0),
    ]
    assert ("visit", 2) in values(
        report["remaining_nulls"], "column_name", "null_count"
    )
    assert (tmp_path / "notes.txt").exists()


def test_sheets_with_misnamed_column_are_rejected(spark, tmp_path):
    forest = table(spark, "forest_sheets", {}).withColumnRenamed("humidity", "rh")
    with pytest.raises(ValueError, match=r"Forest sheets do not align.*humidity"):
        prepare.prepare_sheets(forest, table(spark, "grassland_sheets"), str(tmp_path))


def test_pipeline_scans_sheets_twice_and_reports_row_counts(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read():
        rows_read.add(1)
        return True

    rows = [{}, {}, {"sex": "Male", "source_sheet": None}, {"admin_unit_code": None}]
    count_read_udf = udf(count_read, "boolean").asNondeterministic()
    forest = table(spark, "forest_sheets", *rows).filter(count_read_udf())
    warehouse = Warehouse(spark, "chained", str(tmp_path / "star"))
    result = load.load_sheets(
        forest, table(spark, "grassland_sheets"), str(tmp_path), warehouse
    )

    assert rows_read.value == 2 * len(rows)
    assert [result.row_counts[name] for name in ("clean", "staging", FACT_TABLE)] == [
        3,
        3,
        2,
    ]
    assert dict(result.report["row_counts"].dtypes)["row_count"] == "bigint"
    sheet_counts = spark.read.parquet(str(tmp_path / "report" / "rows_per_sheet"))
    assert dict(values(sheet_counts, "source_sheet", "row_count")) == {
        "OAKS": 3,
        None: 1,
    }
    diversity = result.report[load.DIVERSITY]
    assert_same_rows(
        collect_rows(diversity), collect_rows(warehouse.table(views.DIVERSITY_BY_UNIT))
    )
    assert not any(FACT_TABLE in path for path in diversity.inputFiles())


def test_preaggregation_preserves_outlier_fences_and_medians(spark):
    readings = [("A", "20", "60")] * 5 + [
        ("A", "40", "90"),
        ("A", None, None),
        (None, "hot", None),
    ]
    columns = ("admin_unit_code", "temperature", "humidity")
    forest = table(
        spark, "forest_sheets", *[dict(zip(columns, row)) for row in readings]
    )
    raw_df = combine_habitats(forest, table(spark, "grassland_sheets"))
    clean_df = clean_observations(
        raw_df, dedup=False, raw_tally=aggregate_raw_rows(raw_df)
    ).orderBy("row_id")
    assert values(clean_df, "temperature", "humidity")[5:] == [
        (20, 90),
        (None, 60),
        (None, None),
    ]


@pytest.mark.parametrize("size", [0, 3])
def test_write_and_count_returns_written_row_count(spark, tmp_path, size):
    keys = spark.range(10).filter(col("id") < size).distinct()
    stored_df, count = write_and_count(
        keys, lambda df: write_table(df, str(tmp_path / "keys"))
    )
    assert count == stored_df.count() == size


@pytest.fixture(scope="module")
def loaded(spark, awkward_data, tmp_path_factory):
    """Load a warehouse twice, dropping the fact and admin unit catalog entries between loads."""
    location = str(tmp_path_factory.mktemp("star"))
    staging = read_table(spark, awkward_data, "staging_rows").repartition(3)
    first_load = load.rebuild_warehouse(staging, Warehouse(spark, "surveys", location))
    for name in (FACT_TABLE, ADMIN_UNIT_TABLE):
        spark.sql(f"DROP TABLE surveys.{name}")
    warehouse = Warehouse(spark, "surveys")
    return warehouse, first_load, load.rebuild_warehouse(staging, warehouse)


def test_warehouse_rebuild_is_idempotent(loaded):
    _, first_load, second_load = loaded
    assert (second_load.row_counts, second_load.orphans) == (
        first_load.row_counts,
        first_load.orphans,
    )
    assert (
        second_load.row_counts["dim_date"],
        second_load.row_counts[ADMIN_UNIT_TABLE],
    ) == (5844, 11)
    assert second_load.report["richest_units"].count() == 10


def test_missing_staging_column_fails_without_overwriting_facts(spark, loaded):
    warehouse, first_load, _ = loaded
    with pytest.raises(ValueError, match="lacks.*at_risk"):
        load.rebuild_warehouse(
            table(spark, "staging_rows", {}).drop("at_risk"), warehouse
        )
    assert warehouse.table(FACT_TABLE).count() == first_load.row_counts[FACT_TABLE]


def test_local_default_warehouse_dir_is_rejected_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="on one machine"):
        Warehouse(spark, "unplaced")
    assert not spark.catalog.databaseExists("unplaced")
    assert Warehouse(spark, "placed", str(tmp_path)).location.endswith(str(tmp_path))


def test_stored_facts_have_ids_and_load_timestamps(loaded):
    warehouse, first_load, _ = loaded
    facts = Star.from_folder(warehouse.spark, warehouse.location).facts
    assert dict(facts.dtypes) == STORED_FACT_TYPES
    rows = values(facts, "observation_id", "observer_id", "loaded_at")
    assert len({row[0] for row in rows}) == first_load.row_counts[FACT_TABLE] > 100
    assert not any(None in row for row in rows)


@pytest.mark.parametrize("name", views.VIEW_DEFINITIONS)
def test_published_views_are_queryable_with_sql(spark, loaded, awkward_data, name):
    df = spark.sql(f"SELECT * FROM surveys.{name}")
    assert_matches_query(df, getattr(warehouse_queries, name), awkward_data)


def test_temp_views_work_without_persisted_tables(spark):
    views.register_temp_views(
        Star.from_staging(table(spark, "staging_rows", {"temperature": "22.45"}))
    )
    assert values(spark.table(views.ENVIRONMENTAL_IMPACT), "temp_rounded") == [23]


def test_analysis_queries_on_stored_star_schema_match_sql(
    spark, loaded, awkward_data, tmp_path
):
    load.run_analysis_queries(loaded[0].star(), str(tmp_path))
    for query in ANALYSIS_QUERIES:
        stored_df = spark.read.parquet(str(tmp_path / query.__name__))
        assert_matches_query(
            stored_df, getattr(warehouse_queries, query.__name__), awkward_data
        )


def test_preaggregated_report_tables_match_row_level_queries(
    spark, awkward_data, tmp_path
):
    report = exploration.explore(
        read_table(spark, awkward_data, "observations"), str(tmp_path)
    )
    assert {path.name for path in tmp_path.iterdir()} == report.keys()
    for name in (
        "null_profile",
        "monthly_counts",
        "year_month_pivot",
        "unit_richness",
        "shannon_diversity",
        "top_species",
        "habitat_preference",
        "sex_distribution",
        "temperature_summary",
        "temperature_histogram",
        "temperature_humidity_hexbin",
        "wind_by_habitat",
        "at_risk_by_unit",
    ):
        assert_matches_query(report[name], getattr(analyses, name), awkward_data)
    assert_matches_query(report["top_plots"], analyses.richest_plots, awkward_data)


def test_preaggregated_dashboard_tables_match_row_level_queries(
    spark, awkward_data, tmp_path
):
    observations = read_table(spark, awkward_data, "observations")
    locations = read_table(spark, awkward_data, "park_locations")
    tables = dashboard.refresh_dashboard(
        observations, str(tmp_path), locations=locations
    )
    for name in (
        "filter_options",
        "yearly_trend",
        "unit_summary",
        "richness_hierarchy",
        "top_plots",
        "unit_temperature_richness",
        "temperature_humidity_density",
        "flyover_rate",
        "at_risk_registry",
        "conservation_status",
        "top_at_risk_codes",
        "at_risk_by_observer",
        "park_geo_summary",
        "conservation_hotspots",
        "species_range",
        "habitat_footprint",
    ):
        assert_matches_query(tables[name], getattr(analyses, name), awkward_data)
    assert_matches_query(
        tables["top_species"], analyses.top_species_flagged, awkward_data
    )
    assert_matches_query(tables["risk_split"], analyses.risk_split_long, awkward_data)


def test_empty_selection_populates_only_filter_options(spark, tmp_path):
    observations = table(spark, "observations", {})
    tables = dashboard.refresh_dashboard(
        observations, str(tmp_path), Selection(years=[1999])
    )
    assert tuple(tables.pop(dashboard.HEADLINE).first()) == (0, None, None, 0, 0, 0, 0)
    assert tables.pop("filter_options").count() == 4
    assert all(df.isEmpty() for df in tables.values())


def test_workspace_runs_sql_on_filtered_rows(spark):
    observations = table(spark, "observations", {}, {}, {"admin_unit_code": "PINE"})
    query = "SELECT Observation_Date, count(*) AS n, count(*) AS n FROM bird_data GROUP BY 1"
    result = workspace.run_sql(observations, query, Selection(units=["OAKS"]))
    assert tuple(result.rows.first()) == (date(2018, 5, 22), 2, 2)
    assert (result.row_count, result.column_count, result.numeric_columns) == (
        1,
        3,
        ["n", "n"],
    )
    assert len(result.available_columns) == 44


def test_workspace_previews_on_blank_sql_and_propagates_errors(spark):
    observations = table(spark, "observations", *[{}] * 60)
    assert workspace.run_sql(observations, " ").row_count == 50
    with pytest.raises(AnalysisException):
        workspace.run_sql(observations, "SELECT wingspan FROM bird_data")


def test_query_result_is_lazy_and_leaves_no_files(spark, tiny_data):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.rglob("*"))
    observations = read_table(spark, tiny_data, "observations")
    result = workspace.run_sql(observations, "SELECT * FROM bird_data")
    assert result.row_count == result.rows.count() > 0
    assert result.rows.inputFiles() == observations.inputFiles()
    assert set(shared_dir.rglob("*")) <= paths_before


def test_concurrent_queries_have_isolated_selections(spark):
    units = [f"P{i}" for i in range(12)]
    observations = table(
        spark, "observations", *[{"admin_unit_code": unit} for unit in units]
    )

    def query_unit(unit):
        return workspace.run_sql(
            observations, "SELECT * FROM bird_data", Selection(units=[unit])
        )

    with ThreadPoolExecutor(len(units)) as pool:
        results = list(pool.map(query_unit, units))
    assert [values(result.rows, "admin_unit_code") for result in results] == [
        [u] for u in units
    ]
