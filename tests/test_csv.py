"""Tests for CSV export and ingestion under schema drift, using Python's CSV reader as a reference."""

import gzip
import logging
import math
import random
import re
from datetime import date, datetime
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallywing.plans import ingest, prepare
from tallywing.plans import queries as jobs
from tallywing.schema import CLEAN_FIELDS, EXPORT_HEADER
from tallywing.sources import delivered_csv
from tallywing.sources.clean_csv import read_export, verify_header, write_export
from tallywing.sources.csv_records import BlockLimits
from tallywing.sources.queries import check_export_columns
from tallywing.sql_checks import equivalent_sql
from tallywing.storage import Scratch
from tallywing.warehouse.queries import orphan_counts
from tests.support.compare import assert_same_rows, collect_rows, run_sql, values
from tests.support.files import format_csv, read_csv
from tests.support.tables import make_arrow_table, read_rows, table, write_data_dir


def read_well_formed_records(data_dir):
    """Yield (file ID, {column name: value}) for each record with as many fields as its header."""
    for file in read_rows(data_dir, "export_files"):
        header, records = read_csv(file["file_text"])
        for record in records:
            if len(record) == len(header):
                yield file["file_id"], dict(zip(header, record))


def parse_date(text):
    date_part = re.split("[ T]", text)[0]
    for pattern, date_format in (
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
        (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    ):
        if re.fullmatch(pattern, date_part, re.ASCII):
            try:
                return datetime.strptime(date_part, date_format).date()
            except ValueError:
                return None
    return None


def cast_value(text, kind):
    if not text or kind == "string":
        return text or None
    if kind == "boolean":
        return {"True": True, "False": False}.get(text)
    text = text.strip()
    if kind == "date":
        return parse_date(text)
    if kind == "double":
        is_number = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text, re.ASCII | re.I
        )
        return float(text) if is_number and math.isfinite(float(text)) else None
    int_match = re.fullmatch(r"([+-]?\d+)(\.0+)?", text, re.ASCII)
    limit = 2**31 if kind == "int" else 2**63
    return (
        int(int_match[1]) if int_match and -limit <= int(int_match[1]) < limit else None
    )


def cast_record(record):
    return {
        field.name: cast_value(record.get(field.header), field.type)
        for field in CLEAN_FIELDS
    }


def staged(data_dir):
    return [
        {field.name: record[field.header] or None for field in CLEAN_FIELDS}
        for _, record in read_well_formed_records(data_dir)
        if record.keys() >= set(EXPORT_HEADER)
    ]


def test_reloaded_rows_match_reference_reader(spark, any_data):
    expected = [
        cast_record(record) | {"file_id": file_id}
        for file_id, record in read_well_formed_records(any_data)
    ]
    assert_same_rows(collect_rows(jobs.read_clean_csv(spark, any_data)), expected)


def test_staging_rows_match_reference_reader(spark, any_data):
    assert_same_rows(
        collect_rows(jobs.read_staging_csv(spark, any_data)), staged(any_data)
    )


def test_dashboard_rows_match_reference_reader(spark, any_data):
    actual_df = jobs.dashboard_load(spark, any_data)
    expected = []
    default_flags = {
        "PIF_Watchlist_Status": "False",
        "Regional_Stewardship_Status": "False",
    }
    for file_id, record in read_well_formed_records(any_data):
        dates = [
            record[n]
            for n in ("Observation_Date", "Date", "date", "OBS_DATE")
            if n in record
        ]
        if dates:
            row, obs_date = cast_record(default_flags | record), cast_value(
                dates[0], "date"
            )
            row |= {
                "file_id": file_id,
                "observation_date": obs_date,
                "survey_year": obs_date and obs_date.year,
                "survey_month": obs_date and obs_date.month,
                "month_name": obs_date and f"{obs_date:%b}",
                "at_risk": bool(
                    row["pif_watchlist_status"] or row["regional_stewardship_status"]
                ),
            }
            expected.append({name: row[name] for name in actual_df.columns})
    assert_same_rows(collect_rows(actual_df), expected)


def test_column_checks_match_reference_reader(spark, any_data):
    expected = []
    for file in read_rows(any_data, "export_files"):
        header, records = read_csv(file["file_text"])
        valid_count = sum(len(record) == len(header) for record in records)
        expected.append(
            {
                "file_id": file["file_id"],
                "column_count": len(header),
                "missing_columns": ",".join(
                    name for name in EXPORT_HEADER if name not in header
                ),
                "extra_columns": ",".join(
                    name for name in header if name not in EXPORT_HEADER
                ),
                "in_order": header == EXPORT_HEADER,
                "good_records": valid_count,
                "bad_records": len(records) - valid_count,
            }
        )
    assert_same_rows(collect_rows(check_export_columns(spark, any_data)), expected)


def test_warehouse_totals_match_sql_on_reference_rows(spark, any_data):
    staging = make_arrow_table("staging_rows", staged(any_data))
    counts = run_sql(
        any_data, equivalent_sql(jobs.warehouse_rebuild), staging_rows=staging
    )
    [orphans] = run_sql(any_data, equivalent_sql(orphan_counts), staging_rows=staging)
    headers = [
        read_csv(file["file_text"])[0] for file in read_rows(any_data, "export_files")
    ]
    assert dict(jobs.csv_to_warehouse(spark, any_data).collect()) == {
        **{row["table_name"]: row["row_count"] for row in counts},
        **orphans,
        "dim_date": 5844,
        "refused_files": sum(
            not set(header) >= set(EXPORT_HEADER) for header in headers
        ),
    }


def test_columns_are_resolved_by_name_across_mixed_schemas(spark, tmp_path, caplog):
    input_dir = tmp_path / "inbox"
    (input_dir / "late").mkdir(parents=True)
    (input_dir / "a.csv").write_text(
        'Date,Wind\n2018-05-22,"calm, ""still"""\nshort\n', "utf-8-sig"
    )
    (input_dir / "late" / "b.CSV").write_bytes(
        'Wind,OBS_DATE\r\nÉ 5" branch,6/1/2019\r\n'.encode()
    )
    (input_dir / "undated.csv").write_text("When,Wind\n2018-05-22,gale\n")

    with caplog.at_level(logging.INFO, "tallywing"):
        result = ingest.load_dashboard_exports(
            spark, str(input_dir), str(tmp_path / "out")
        )

    assert values(
        result.rows.orderBy("file_id"), "observation_date", "wind", "at_risk"
    ) == [
        (date(2018, 5, 22), 'calm, "still"', False),
        (date(2019, 6, 1), 'É 5" branch', False),
    ]
    assert set(result.rows.columns) >= {field.name for field in CLEAN_FIELDS}
    assert values(result.account.filter("NOT accepted"), "header") == [["When", "Wind"]]
    assert "2 records read, 1 skipped, 1 files refused" in caplog.text


def test_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = 'a ,"\r\n\\#\N{BYTE ORDER MARK}'
    notes = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [
        {"visit": n, "admin_unit_code": note, "wind": note}
        for n, note in enumerate(notes)
    ]
    observations = table(spark, "observations", *rows)
    export_dir = str(tmp_path / "export")
    write_export(observations, export_dir)

    reloaded_df = ingest.reload_exports(spark, export_dir, str(tmp_path / "out")).rows
    for actual_df in (read_export(spark, export_dir), reloaded_df.drop("file_id")):
        assert_same_rows(collect_rows(actual_df), collect_rows(observations))


@pytest.fixture
def small_splits(spark):
    """Return a session whose input splits hold a few records and often end inside a quoted field."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    return session


def deliver(base_dir, file_contents):
    """Write the contents as individual files and as a Parquet table, with matching file IDs."""
    for name, text in file_contents.items():
        (base_dir / "loose" / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / "loose" / name).write_bytes(text.encode())
    files = [
        {"file_id": file_id, "file_name": name, "file_text": file_contents[name]}
        for file_id, name in enumerate(sorted(file_contents), 1)
    ]
    pq.write_table(make_arrow_table("export_files", files), base_dir / "packed.parquet")
    return {
        "loose": str(base_dir / "loose"),
        "packed": str(base_dir / "packed.parquet"),
    }


def make_edge_case_files():
    """Build synthetic CSVs covering manual edits, failed transfers and random special characters."""
    notes = ["plain", 'two "quoted",\r\nlines', "many\n\nlines\n" * 300, '"\n"', ""]
    records = [
        ["Sky", "Wind"],
        *[[visit, notes[visit % 5]] for visit in range(40)],
        ["short"],
    ]
    valid_lines = "".join(f"{i},calm\n" for i in range(500))
    rng = random.Random(0)
    return {
        "a [1]+%20é.csv": "\N{BYTE ORDER MARK}" + format_csv(records),
        "swapped.CSV": format_csv([record[::-1] for record in records], "\r\n"),
        "blank first.csv": "\n" * 9 + "\r\nSky,Wind\n" + valid_lines,
        "inch.csv": f'Sky,Wind\n{valid_lines}a,5" branch\n{valid_lines}',
        "inches.csv": f'Sky,Wind\na,5" branch\n{valid_lines}b,6" branch\nc,last',
        "long header.csv": 'Sky,"a\nb\nc",Wind\n1,2,3\n',
        "unclosed.csv": f'Sky,Wind\n1,gale\n2,"calm\n{valid_lines}',
        "_late.csv": "Sky\nlate\n",
        ".drafts/b.csv": "Wind\ndraft\n",
        "zero.csv": "",
        "mark only.csv": "\N{BYTE ORDER MARK}",
    } | {
        f"mix/{i}.csv": "Sky,Wind\n"
        + "".join(rng.choices('ab,,""\r\n\n', k=400))
        + 'x"\n'
        for i in range(12)
    }


@pytest.mark.parametrize(
    ("form", "size"),
    [("loose", 1), ("loose", 3), ("loose", 2000), ("packed", 3), ("packed", 2000)],
)
def test_rows_and_file_stats_are_independent_of_block_size(
    small_splits, tmp_path, form, size
):
    file_contents = make_edge_case_files()
    expected_rows = []
    expected_stats = []
    for file_id, name in enumerate(sorted(file_contents), 1):
        header, records = read_csv(file_contents[name])
        corrupt_count = int(name == "unclosed.csv")
        complete_records = records[: len(records) - corrupt_count]
        valid_rows = [
            dict(zip(header, record))
            for record in complete_records
            if len(record) == len(header)
        ]
        expected_rows += [
            (file_id, row.get("Sky", ""), row.get("Wind", "")) for row in valid_rows
        ]
        expected_stats.append(
            (
                file_id,
                header,
                len(valid_rows),
                len(records) - len(valid_rows),
                corrupt_count,
            )
        )

    source = deliver(tmp_path, file_contents)[form]
    result = ingest.reload_exports(
        small_splits, source, str(tmp_path / "out"), BlockLimits(size)
    )

    assert sorted(values(result.rows.fillna(""), "file_id", "sky", "wind")) == sorted(
        expected_rows
    )
    count_columns = ["good_records", "bad_records", "broken_records"]
    assert (
        sorted(values(result.account, "file_id", "header", *count_columns))
        == expected_stats
    )


@pytest.mark.parametrize(
    ("form", "size"), [("loose", 2), ("loose", 2000), ("packed", 2000)]
)
def test_oversized_record_from_stray_quotes_is_reported_and_skipped(
    spark, tmp_path, form, size
):
    # Synthetic input with two stray quotes many lines apart.
    text = 'Sky,Wind\n1,"calm\n' + "2,gale\n" * 100 + '3,still"\n4,last\n'
    source = deliver(tmp_path, {"a.csv": text})[form]
    limits = BlockLimits(size, max_record_bytes=200)
    result = ingest.reload_exports(spark, source, str(tmp_path / "out"), limits)
    assert values(result.rows, "wind") == ["last"]
    assert values(result.account, "good_records", "bad_records", "broken_records") == [
        (1, 1, 1)
    ]


@pytest.mark.parametrize("form", ["loose", "packed"])
def test_large_file_is_parsed_across_partitions(spark, tmp_path, form):
    rng = random.Random(0)
    text = "Sky\n" + "".join(f"{rng.getrandbits(600):x}\n" for _ in range(40_000))
    source = deliver(tmp_path, {"a.csv": text})[form]
    with Scratch(spark) as scratch:
        by_partition = delivered_csv.read_export_blocks(spark, source, scratch).groupBy(
            spark_partition_id()
        )
        record_counts = values(
            by_partition.agg(F.sum(F.size("records")).alias("records")), "records"
        )
    assert sum(record_counts) == 40_000 and max(record_counts) <= 20_000


def test_export_writes_plain_csv_and_overwrites_on_rerun(spark, tmp_path):
    note = ' a "loud",\r\nroad\t'
    row = {
        "disturbance": note,
        "flyover_observed": True,
        "temperature": math.nan,
        "sex": "",
    }
    write_export(table(spark, "observations", {}, {}, {}), str(tmp_path / "export"))
    write_export(table(spark, "observations", row), str(tmp_path / "export"))

    [file] = (tmp_path / "export").glob("*.csv")
    header, [record] = read_csv(file.read_bytes().decode("utf-8"))
    assert header == EXPORT_HEADER
    expected = {"Disturbance": note, "Date": "2018-05-22", "Temperature": "", "Sex": ""}
    expected |= {
        "Flyover_Observed": "True",
        "At_Risk": "False",
        "Disturbance_Level": "None",
    }
    assert dict(zip(header, record)).items() >= expected.items()


def test_export_round_trip_uses_gzipped_csv(spark, tmp_path):
    rows = [{"visit": n, "disturbance": ' a "loud",\r\nroad\t'} for n in range(2000)]
    data_dir = write_data_dir(tmp_path, observations=rows)
    reloaded_df = jobs.export_round_trip(spark, data_dir)
    assert_same_rows(
        collect_rows(reloaded_df), collect_rows(table(spark, "observations", *rows))
    )

    compressed = [
        Path(urlparse(uri).path).read_bytes() for uri in reloaded_df.inputFiles()
    ]
    decompressed = [gzip.decompress(content).decode("utf-8") for content in compressed]
    assert all(read_csv(text)[0] == EXPORT_HEADER for text in decompressed)
    assert sum(map(len, compressed)) * 4 < sum(map(len, decompressed))


@pytest.mark.parametrize(("compress", "suffix"), [(True, ".csv.gz"), (False, ".csv")])
def test_prepared_export_reloads_with_or_without_compression(
    spark, tmp_path, compress, suffix
):
    sheets = table(spark, "forest_sheets", {}), table(spark, "grassland_sheets")
    prepare.prepare_sheets(*sheets, str(tmp_path), compress=compress)
    [file] = (tmp_path / "export").glob(f"part-*{suffix}")
    for name in (f"_hidden{suffix}", f"loud{suffix}".upper()):
        file.with_name(name).write_bytes(file.read_bytes())
    reloaded_df = ingest.reload_exports(
        spark, str(file.parent), str(tmp_path / "out")
    ).rows
    assert values(reloaded_df, "habitat_source") == ["Forest"] * 3


def test_export_with_reordered_columns_is_rejected(spark, tmp_path):
    (tmp_path / "part.csv").write_text(format_csv([EXPORT_HEADER[::-1], [""] * 43]))
    with pytest.raises(ValueError, match="43 clean columns in order"):
        verify_header(spark, str(tmp_path))
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path)).collect()
