"""Entry points for running the end-to-end jobs on a data directory.

Each writes to a new directory in the cluster's shared storage and returns its main result, read
back from there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywing.cleaning.layout import combine_habitats
from tallywing.operators.combine import union_by_name
from tallywing.operators.profiling import row_counts
from tallywing.plans import dashboard, exploration, ingest, load, prepare, workspace
from tallywing.schema import CONSERVATION_FLAGS
from tallywing.sources.clean_csv import read_export, write_export
from tallywing.sources.tables import (
    read_sheets,
    read_table,
    repartition_if_small,
    table_path,
)
from tallywing.storage import new_temp_path
from tallywing.warehouse.star import CALENDAR_TABLE
from tallywing.warehouse.store import Warehouse


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the workbooks into one schema-aligned table of strings with provenance columns."""
    source = table_path(data_dir, "workbooks")
    return ingest.ingest_workbooks(spark, source, new_temp_path(spark, "ingest")).rows


def workbooks_to_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean, deduplicate, report on and export the workbooks; return the export."""
    source = table_path(data_dir, "workbooks")
    prepared = prepare.prepare_workbooks(spark, source, new_temp_path(spark, "prepare"))
    return read_export(spark, prepared.export_folder)


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both habitats' sheet rows as the typed, deduplicated clean table."""
    raw_df = combine_habitats(*read_sheets(spark, data_dir))
    return prepare.write_clean_table(raw_df, new_temp_path(spark, "prepare")).rows


def sheets_to_full_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, report on and export every sheet row, including duplicates; return the export."""
    output_dir = new_temp_path(spark, "prepare")
    prepared = prepare.prepare_sheets(
        *read_sheets(spark, data_dir), output_dir, dedup=False
    )
    return read_export(spark, prepared.export_folder)


def export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all observations as gzipped CSV and read them back."""
    export_dir = new_temp_path(spark, "export")
    write_export(
        repartition_if_small(read_table(spark, data_dir, "observations")),
        export_dir,
        compress=True,
    )
    return read_export(spark, export_dir)


def read_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the delivered exports with their declared types, regardless of column order."""
    source = table_path(data_dir, "export_files")
    return ingest.reload_exports(spark, source, new_temp_path(spark, "ingest")).rows


def read_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered exports that have all 43 columns, as strings."""
    source = table_path(data_dir, "export_files")
    return ingest.stage_exports(spark, source, new_temp_path(spark, "ingest")).rows


def dashboard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports with schema drift; return the identifying and recomputed columns."""
    source = table_path(data_dir, "export_files")
    return ingest.load_dashboard_exports(
        spark, source, new_temp_path(spark, "ingest")
    ).rows.select(
        "file_id",
        "admin_unit_code",
        "plot_name",
        "habitat_source",
        "start_time",
        "observer",
        "common_name",
        "scientific_name",
        "season",
        "observation_date",
        "survey_year",
        "survey_month",
        "month_name",
        *CONSERVATION_FLAGS,
        "at_risk",
    )


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema from delivered exports; return row, orphan and rejected file counts."""
    source = table_path(data_dir, "export_files")
    parks_df = read_table(spark, data_dir, "parks")
    report = load.load_exports(source, Warehouse.private(spark), parks_df).report
    count_dfs = [
        report["row_counts"],
        report["orphans"].unpivot([], None, "item", "total"),
        row_counts({"refused_files": report["files"].filter(~col("accepted"))}),
    ]
    return union_by_name(df.toDF("item", "total") for df in count_dfs)


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from staging; return row counts, excluding the calendar table."""
    staging_df, parks_df = (
        read_table(spark, data_dir, name) for name in ("staging_rows", "parks")
    )
    counts_df = load.rebuild_warehouse(
        staging_df, Warehouse.private(spark), parks_df
    ).report["row_counts"]
    return counts_df.filter(col("table_name") != CALENDAR_TABLE)


def sheets_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, export and load the sheet rows; return the published diversity view's rows."""
    warehouse = Warehouse.private(spark)
    parks_df = read_table(spark, data_dir, "parks")
    sheet_dfs = read_sheets(spark, data_dir)
    output_dir = new_temp_path(spark, "prepare")
    return load.load_sheets(*sheet_dfs, output_dir, warehouse, parks_df).report[
        load.DIVERSITY
    ]


def warehouse_analysis_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results of all analysis queries; return each result's row count."""
    staging_df = read_table(spark, data_dir, "staging_rows")
    return load.run_analysis_from_staging(staging_df, new_temp_path(spark, "answers"))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploratory report for all observations; return its key findings."""
    observations = read_table(spark, data_dir, "observations")
    return exploration.explore(observations, new_temp_path(spark, "report"))[
        exploration.KEY_FINDINGS
    ]


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables for the default selection; return the headline metrics."""
    tables = dashboard.refresh_dashboard(
        read_table(spark, data_dir, "observations"),
        new_temp_path(spark, "dashboard"),
        locations=read_table(spark, data_dir, "park_locations"),
    )
    return tables[dashboard.HEADLINE]


def dashboard_sex_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's counts by sex for the top 12 species, in long format."""
    return dashboard.build_sex_chart(read_table(spark, data_dir, "observations"))


def dashboard_habitat_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's counts by habitat for the top 15 species and each wind category."""
    return dashboard.build_habitat_charts(read_table(spark, data_dir, "observations"))


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL workspace's sample query; return the 10 most frequent species names."""
    observations = read_table(spark, data_dir, "observations")
    return workspace.run_sql(observations, workspace.SAMPLE_QUERY).rows
