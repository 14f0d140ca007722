"""Tests for workbook ingestion, using a reference reader and hand-built XLSX files."""

import logging
from collections import Counter
from datetime import date, time
from operator import itemgetter

import pytest

from tallywing.plans import queries as jobs
from tallywing.plans.delivery import audit_delivery
from tallywing.plans.ingest import ingest_workbooks
from tallywing.schema import CLEAN_COLUMNS, RECORDED_FIELDS
from tallywing.sources import queries as checks
from tallywing.sources import workbooks
from tallywing.sources.xlsx import ROWS_PER_BLOCK
from tallywing.sql_checks import equivalent_sql
from tallywing.streaming.queries import stream_workbook_inbox
from tests.support.compare import assert_same_rows, collect_rows, run_sql, values
from tests.support.files import read_xlsx, xlsx, xlsx_from_xml
from tests.support.tables import TABLE_SCHEMAS, make_arrow_table, read_rows, table


def get_expected_rows(data_dir):
    for file in read_rows(data_dir, "workbooks"):
        for sheet_no, (sheet_name, rows) in enumerate(
            read_xlsx(file["file_bytes"]) or [], 1
        ):
            header = rows.pop(1, {})
            for row_no, cells in rows.items():
                record = {
                    header.get(col, "").removeprefix("NPS"): text
                    for col, text in cells.items()
                }
                if file["habitat_source"] == "Forest":
                    record.pop("Previously_Obs", None)
                yield {
                    field.name: record.get(field.header) for field in RECORDED_FIELDS
                } | {
                    "workbook_id": file["workbook_id"],
                    "sheet_no": sheet_no,
                    "row_no": row_no,
                    "habitat_source": file["habitat_source"],
                    "source_sheet": sheet_name,
                }


def test_rows_match_reference_reader(spark, any_data):
    assert_same_rows(
        collect_rows(jobs.read_workbooks(spark, any_data)),
        list(get_expected_rows(any_data)),
    )


def test_streamed_row_counts_match_reference_reader(spark, any_data):
    key_columns = ("workbook_id", "source_sheet", "habitat_source")
    counts = Counter(
        tuple(row[name] for name in key_columns) for row in get_expected_rows(any_data)
    )
    expected = [
        dict(zip(key_columns, key), data_rows=count) for key, count in counts.items()
    ]
    assert_same_rows(collect_rows(stream_workbook_inbox(spark, any_data)), expected)


def test_inventory_matches_reference_reader(spark, any_data):
    expected = []
    for file in read_rows(any_data, "workbooks"):
        sheets = read_xlsx(file["file_bytes"])
        inventory = [(0, None, 0, "unreadable")] if sheets is None else []
        for sheet_no, (sheet_name, rows) in enumerate(sheets or [], 1):
            num_rows = len(rows.keys() - {1})
            inventory.append(
                (sheet_no, sheet_name, num_rows, "loaded" if num_rows else "empty")
            )
        file_metadata = {name: file[name] for name in ("workbook_id", "habitat_source")}
        columns = ("sheet_no", "source_sheet", "data_rows", "status")
        expected += [file_metadata | dict(zip(columns, sheet)) for sheet in inventory]
    assert_same_rows(collect_rows(checks.sheet_inventory(spark, any_data)), expected)


def test_csv_export_matches_reference_rows_cleaned_in_sql(spark, any_data):
    raw_rows = sorted(
        get_expected_rows(any_data), key=itemgetter(*workbooks.WORKBOOK_ORDER)
    )
    rows_by_table = {"forest_sheets": [], "grassland_sheets": []}
    for row_id, row in enumerate(raw_rows):
        name = f"{row['habitat_source'].lower()}_sheets"
        record = row | {"row_id": row_id, "nps_taxon_code": row["taxon_code"]}
        rows_by_table[name].append(
            {column: record[column] for column in TABLE_SCHEMAS[name]}
        )
    tables = {
        name: make_arrow_table(name, rows) for name, rows in rows_by_table.items()
    }
    expected = []
    for row in run_sql(any_data, equivalent_sql(jobs.clean_observations), **tables):
        row["site_name"] = raw_rows[row.pop("row_id")]["site_name"]
        expected.append(
            {name: None if value == "" else value for name, value in row.items()}
        )
    assert_same_rows(
        collect_rows(jobs.workbooks_to_clean_csv(spark, any_data)), expected
    )


def test_ingest_matches_file_extensions_case_insensitively(spark, tmp_path, caplog):
    input_dir = tmp_path / "inbox"
    (input_dir / "grassland" / "2018 season").mkdir(parents=True)
    forest_rows = [["Date", "Start_Time", "NPSTaxonCode", "Previously_Obs"]]
    forest_rows.append([date(2018, 5, 22), time(6, 10), 7, True])
    (input_dir / "Counts_FOREST.XLSX").write_bytes(
        xlsx({"Empty": [], "OAKS": forest_rows})
    )
    grassland_bytes = xlsx(
        {"PINE": [["Previously_Obs", "TaxonCode"], [], [False, " 8 "]]}
    )
    (input_dir / "grassland" / "2018 season" / "a.xlsx").write_bytes(grassland_bytes)
    # Simulate an interrupted transfer with a truncated file.
    (input_dir / "grassland" / "cut.Xlsx").write_bytes(grassland_bytes[:200])
    (input_dir / "nameless.xlsx").write_bytes(grassland_bytes)
    (input_dir / "forest notes.txt").write_text("not a workbook")

    with caplog.at_level(logging.INFO, "tallywing"):
        result = ingest_workbooks(spark, str(input_dir), str(tmp_path / "out"))

    raw_df = result.rows.orderBy("workbook_id")
    assert values(
        raw_df, "habitat_source", "sheet_no", "row_no", "taxon_code", "previously_obs"
    ) == [
        ("Forest", 2, 2, "7", None),
        ("Grassland", 1, 3, " 8 ", "False"),
    ]
    assert values(raw_df, "survey_date", "start_time")[0] == ("2018-05-22", "06:10:00")
    statuses = values(result.account.orderBy("workbook_id", "sheet_no"), "status")
    assert statuses == ["empty", "loaded", "loaded", "unreadable", "unreadable"]
    assert "2 sheets loaded, 1 empty, 2 files unreadable" in caplog.text


def test_habitat_is_explicit_or_inferred_from_unambiguous_relative_path(
    spark, tmp_path
):
    input_dir = tmp_path / "forest service"
    file_names = [
        "Forest.xlsx",
        "grassland/Old Forest Park.xlsx",
        "grassland/a.xlsx",
        "plain.xlsx",
    ]
    (input_dir / "grassland").mkdir(parents=True)
    for path in [
        *[input_dir / name for name in file_names],
        tmp_path / "_grassland.dat",
    ]:
        path.write_bytes(xlsx({"OAKS": [["Sex"], ["Male"]]}))

    def read_habitats(sources):
        files_df = workbooks.read_workbook_files(spark, sources)
        return values(files_df.orderBy("workbook_id"), "habitat_source")

    assert read_habitats(input_dir) == ["Forest", None, "Grassland", None]
    explicit_sources = [(input_dir, None), (input_dir / "grassland", "Grassland")]
    explicit_sources.append((tmp_path / "_grassland.dat", "Forest"))
    assert read_habitats(explicit_sources) == [
        "Forest",
        "Grassland",
        "Grassland",
        None,
        "Forest",
    ]
    with pytest.raises(ValueError, match="Meadow"):
        read_habitats([(input_dir, "Meadow")])
    with pytest.raises(ValueError, match="cannot be mixed"):
        read_habitats([(input_dir, None), ("more.parquet", None)])


def test_xlsx_and_parquet_sources_produce_same_rows_and_inventory(
    spark, awkward_data, tmp_path
):
    files = [
        *read_rows(awkward_data, "workbooks"),
        {"habitat_source": "Forest", "file_bytes": b""},
    ]
    sources = []
    file_names = ["_late.xlsx", ".grassland.XLSX", "forest [1].xlsx"]
    for workbook_id, file in enumerate(files, 1):
        folder = tmp_path / f"{'_' * (workbook_id % 2)}{workbook_id}"
        (folder / "_sub").mkdir(parents=True)
        path = (
            folder
            / ("_sub" if workbook_id % 4 == 0 else "")
            / file_names[workbook_id % 3]
        )
        path.write_bytes(file["file_bytes"])
        sources.append(
            (path if workbook_id % 5 == 0 else folder, file["habitat_source"])
        )
        file["workbook_id"] = workbook_id
    table(spark, "workbooks", *files).write.parquet(str(tmp_path / "packed.parquet"))

    xlsx_result = ingest_workbooks(spark, sources, str(tmp_path / "a"))
    parquet_result = ingest_workbooks(
        spark, tmp_path / "packed.parquet", str(tmp_path / "b")
    )
    assert_same_rows(collect_rows(xlsx_result.rows), collect_rows(parquet_result.rows))
    assert_same_rows(
        *[
            collect_rows(result.account.drop("file_name"))
            for result in (xlsx_result, parquet_result)
        ]
    )
    assert len(set(values(xlsx_result.account, "workbook_id"))) == len(files)


def test_delivery_audit_reports_status_and_row_counts_per_file(spark, tmp_path):
    header = [
        "Admin_Unit_Code",
        "Plot_Name",
        "Temperature",
        "Humidity",
        "Previously_Obs",
    ]
    readings = [
        ("a", 10, 50),
        ("b", 11, None),
        ("c", 12, 70),
        ("d", 13, 60),
        ("d", 99, "wet"),
    ]
    workbook_bytes = xlsx(
        {"OAKS": [header, *[["OAKS", *row, True] for row in readings]]}
    )
    files = [
        ("forest.xlsx", "Grassland", workbook_bytes),
        ("copy.xlsx", "Grassland", workbook_bytes),
        (
            "_first.xlsx",
            "Forest",
            xlsx({"OAKS": [header, ["OAKS", "a", 5, None, True]]}),
        ),
        ("header.xlsx", "Forest", xlsx({"OAKS": [header]})),
        ("no tabs.xlsx", "Forest", xlsx({})),
        ("zero.xlsx", "Forest", b""),
    ]
    for name, _, content in files:
        (tmp_path / name).write_bytes(content)
    sources = [(tmp_path / name, habitat) for name, habitat, _ in files]

    audit_delivery(spark, sources[2:], str(tmp_path / "out"))
    audit = audit_delivery(spark, sources, str(tmp_path / "out"))

    assert (audit.rows.columns, audit.rows.count()) == (CLEAN_COLUMNS, 4)
    summary_df = audit.account.orderBy("workbook_id").drop("file_name", "problem")
    assert summary_df.collect() == [
        (1, "Grassland", "loaded", 5, 5, 1, 2, 3),
        (2, "Grassland", "loaded", 5, 5, 1, 2, 0),
        (3, "Forest", "loaded", 1, 0, 0, 0, 1),
        (4, "Forest", "empty", 0, 0, 0, 0, 0),
        (5, "Forest", "unreadable", 0, 0, 0, 0, 0),
        (6, "Forest", "unreadable", 0, 0, 0, 0, 0),
    ]


def decode(spark, content, bytes_per_split=workbooks.BYTES_PER_SPLIT):
    file = {"workbook_id": 1, "habitat_source": "Forest", "file_bytes": content}
    return workbooks.decode_workbooks(table(spark, "workbooks", file), bytes_per_split)


def test_sheet_spanning_multiple_blocks_keeps_all_rows(spark):
    num_rows = 2 * ROWS_PER_BLOCK + 1
    decoded_df = decode(
        spark, xlsx({"OAKS": [["Visit"], *[[n] for n in range(num_rows)]]})
    )
    assert values(workbooks.build_sheet_inventory(decoded_df), "data_rows") == [
        num_rows
    ]
    visits = values(workbooks.extract_raw_rows(decoded_df).orderBy("row_no"), "visit")
    assert visits == [str(n) for n in range(num_rows)]


def test_splitting_workbooks_across_tasks_preserves_rows(spark, awkward_data):
    files_df = workbooks.read_workbook_files(spark, f"{awkward_data}/workbooks.parquet")
    decoded_df = workbooks.decode_workbooks(files_df, bytes_per_share=400)
    assert_same_rows(
        collect_rows(workbooks.extract_raw_rows(decoded_df)),
        list(get_expected_rows(awkward_data)),
    )


@pytest.mark.parametrize("bytes_per_share", [400, 1_000_000])
def test_corrupt_sheet_marks_entire_workbook_unreadable(spark, bytes_per_share):
    # Simulate truncated XML in two sheets.
    sheets = {
        "OAKS": '<row r="2"><c r="A2"><v>1</v></c></row>',
        "PINE": "<row><c>",
        "ELMS": "<",
    }
    decoded_df = decode(spark, xlsx_from_xml(sheets), bytes_per_share)
    assert workbooks.extract_raw_rows(decoded_df).count() == 0
    assert values(
        workbooks.build_sheet_inventory(decoded_df), "sheet_no", "status"
    ) == [(0, "unreadable")]


def test_corrupt_workbooks_do_not_fail_the_job(spark):
    # Simulate corruption: overwrite each byte in turn, then add out-of-range cell references.
    valid_bytes = xlsx({"OAKS": [["Sex", "Date"], ["Male", date(2018, 5, 22)]]})
    contents = [
        valid_bytes[:offset] + bytes([byte]) + valid_bytes[offset + 1 :]
        for offset in range(len(valid_bytes))
        for byte in (0, 1, 12, 14, 255)
    ]
    for row, cell in (("99999999999", "A2"), ("2", "ZZZZZZZZZZZZ2")):
        contents.append(
            xlsx_from_xml({"A": f'<row r="{row}"><c r="{cell}"><v>1</v></c></row>'})
        )
    files = [
        {"workbook_id": workbook_id, "habitat_source": "Forest", "file_bytes": content}
        for workbook_id, content in enumerate(contents)
    ]
    decoded_df = workbooks.decode_workbooks(table(spark, "workbooks", *files))
    statuses = values(
        workbooks.build_sheet_inventory(decoded_df).sort("workbook_id"), "status"
    )
    assert len(statuses) == len(files)
    assert statuses[-2:] == ["unreadable"] * 2
    assert set(statuses) == {"loaded", "unreadable"}


CUSTOM_STYLES = """
    <numFmts>
        <numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
        <numFmt numFmtId="165" formatCode="[$-409]h:mm AM/PM"/>
        <numFmt numFmtId="166" formatCode="[Red]0.0 &quot;degrees&quot;"/>
    </numFmts>
    <cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs>
"""


@pytest.mark.parametrize(
    ("settings", "day"),
    [("", "2018-05-22"), ('<workbookPr date1904="1"/>', "2022-05-23")],
)
def test_decodes_spreadsheet_cell_types_and_number_formats(spark, settings, day):
    expected_by_cell = {
        '<c s="1"><v>43242.75</v></c>': day,
        '<c s="1"><v>1e12</v></c>': "1e12",
        '<c s="2"><v>0.25694</v></c>': "06:10:00",
        '<c s="3"><v>21.299999237060547</v></c>': "21.299999237060547",
        '<c t="s"><v>0</v></c>': "two runs",
        '<c t="str"><f>A1</f><v>formula</v></c>': "formula",
        '<c t="e"><v>#N/A</v></c><c><v>1</v></c>': None,
    }
    header = '<row><c t="inlineStr"><is><t>Sky</t></is></c></row>'
    content = xlsx_from_xml(
        {"OAKS": header + "".join(f"<row>{cell}</row>" for cell in expected_by_cell)},
        "<si><r><t>two </t></r><r><t>runs</t></r><rPh><t>reading aid</t></rPh></si>",
        CUSTOM_STYLES,
        settings,
    )
    raw_df = workbooks.extract_raw_rows(decode(spark, content)).orderBy("row_no")
    assert values(raw_df, "sky") == list(expected_by_cell.values())
