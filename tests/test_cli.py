"""End-to-end CLI tests, from workbook ingestion to reports."""

from datetime import date

import pytest

from tallywing.cli import main
from tallywing.plans.queries import workbooks_to_clean_csv
from tallywing.sources.clean_csv import read_export
from tallywing.streaming.workbooks import read_raw_rows
from tests.support.compare import assert_same_rows, collect_rows, values
from tests.support.files import xlsx
from tests.support.tables import read_rows, table


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def home(spark, sample_data, tmp_path_factory):
    """Return a directory with sample XLSX files in `inbox` and `prepare` output in `prepared`."""
    base_dir = tmp_path_factory.mktemp("cli")
    (base_dir / "inbox").mkdir()
    for workbook in read_rows(sample_data, "workbooks"):
        file_name = f"{workbook['workbook_id']:05} {workbook['habitat_source']}.XLSX"
        (base_dir / "inbox" / file_name).write_bytes(workbook["file_bytes"])
    run("prepare", base_dir / "inbox", base_dir / "prepared")
    return base_dir


def test_xlsx_files_and_workbooks_table_produce_same_export(spark, sample_data, home):
    export_df = read_export(spark, str(home / "prepared" / "export"))
    assert_same_rows(
        collect_rows(export_df),
        collect_rows(workbooks_to_clean_csv(spark, sample_data)),
    )


def test_load_and_answer_commands_run_on_export(spark, home, capsys):
    run(
        "load", home / "prepared" / "export", "cli_surveys", "--location", home / "star"
    )
    run("answer", home / "star", home / "answers")
    row_counts = dict(
        spark.read.parquet(str(home / "star" / "report" / "row_counts")).collect()
    )
    assert (
        row_counts["staging"]
        == spark.read.parquet(str(home / "prepared" / "clean")).count()
    )
    assert "watchlist_ranking" in capsys.readouterr().out


def test_reports_accept_clean_table_or_csv_export(home, capsys):
    run("explore", home / "prepared" / "clean", home / "report")
    assert "richest_unit" in capsys.readouterr().out
    run(
        "dashboard",
        home / "prepared" / "export",
        home / "tabs",
        "--csv",
        "--at-risk-only",
    )
    assert "admin_units" in capsys.readouterr().out


def test_sql_command_applies_selection_filters(home, capsys):
    query = "SELECT DISTINCT habitat_source FROM bird_data"
    run(
        "sql",
        home / "prepared" / "clean",
        query,
        "--describe",
        "--habitats",
        "Grassland",
    )
    stdout = capsys.readouterr().out
    assert "Grassland" in stdout and "Forest" not in stdout
    assert "column_type" in stdout


def test_watch_workbooks_processes_available_files_and_exits(spark, home):
    run("watch-workbooks", home / "inbox", home / "stream")
    sheets_df = spark.read.parquet(str(home / "prepared" / "report" / "sheets"))
    assert read_raw_rows(spark, home / "stream").count() == sum(
        values(sheets_df, "data_rows")
    )


@pytest.mark.parametrize(
    ("command", "inputs", "written"),
    [
        ("prepare-sheets", ["forest_sheets", "grassland_sheets"], "clean"),
        ("watch-sheets", ["forest_sheets", "grassland_sheets"], "sightings"),
        ("watch-staging", ["staging_rows"], "fact_observations"),
        ("watch-activity", ["observations"], "daily_activity"),
    ],
)
def test_jobs_process_parquet_directories(spark, tmp_path, command, inputs, written):
    for name in inputs:
        table(spark, name, {}).write.parquet(str(tmp_path / name))
    run(command, *[tmp_path / name for name in inputs], tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out" / written / "*")).count() == 1


def test_habitat_and_date_format_options_override_defaults(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    clean_dir = tmp_path / "out" / "clean"
    input_dir.mkdir()
    (input_dir / "Old Forest Park.xlsx").write_bytes(
        xlsx({"OAKS": [["Date"], ["22.5.2018"]]})
    )
    for command in ("prepare", "deliver"):
        run(
            command,
            input_dir,
            tmp_path / "out",
            "--grassland",
            input_dir,
            "--date-formats",
            "d.M.yyyy",
        )
        output_rows = values(
            spark.read.parquet(str(clean_dir)), "habitat_source", "survey_date"
        )
        assert output_rows == [("Grassland", date(2018, 5, 22))]


def test_query_command_writes_parquet_output(spark, tiny_data, tmp_path):
    run("query", "top_species", tiny_data, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 20
