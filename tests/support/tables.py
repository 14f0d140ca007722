"""Builders for small test tables. Each row is a dict; omitted columns take default values."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from tallywing.schema import CLEAN_COLUMNS, CLEAN_FIELDS, RECORDED_FIELDS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}


def _text(*columns):
    return dict.fromkeys(columns, pa.string())


def _get_sheet_schema(excluded_column, taxon_column):
    columns = [
        taxon_column if f.name == "taxon_code" else f.name for f in RECORDED_FIELDS
    ]
    return {"row_id": pa.int64()} | _text(
        "source_sheet", *[c for c in columns if c != excluded_column]
    )


TABLE_SCHEMAS = {
    "observations": {field.name: _ARROW_TYPES[field.type] for field in CLEAN_FIELDS},
    "staging_rows": _text(*sorted(CLEAN_COLUMNS)),
    "forest_sheets": _get_sheet_schema("previously_obs", "nps_taxon_code"),
    "grassland_sheets": _get_sheet_schema("site_name", "taxon_code"),
    "workbooks": {
        "workbook_id": pa.int64(),
        **_text("file_name", "habitat_source"),
        "file_bytes": pa.binary(),
    },
    "export_files": {"file_id": pa.int64(), **_text("file_name", "file_text")},
    "weather_readings": {
        "reading_id": pa.int64(),
        "plot_name": pa.string(),
        **dict.fromkeys(["read_at", "fetched_at"], pa.timestamp("us")),
        **dict.fromkeys(
            ["air_temperature", "relative_humidity", "wind_mph"], pa.float64()
        ),
        "rain_mm": pa.float64(),
    },
    "parks": _text("admin_unit_code", "admin_unit_name", "region_name"),
    "park_locations": {
        **_text("admin_unit_code", "park_name", "state_code"),
        **dict.fromkeys(["lat", "lon"], pa.float64()),
    },
}

# Parks, people and species in these tests are all fictional.
_DETECTION_DEFAULTS = {
    "admin_unit_code": "OAKS",
    "plot_name": "OAKS-1",
    "start_time": "06:10:00",
    "observer": "Ada",
    "common_name": "Wren",
    "scientific_name": "Avis prima",
    "aou_code": "WREN",
    "source_sheet": "OAKS",
}
_RAW_ROW_DEFAULTS = _DETECTION_DEFAULTS | {
    "survey_year": "2018",
    "survey_date": "2018-05-22",
}
_TABLE_DEFAULTS = {
    "forest_sheets": _RAW_ROW_DEFAULTS,
    "grassland_sheets": _RAW_ROW_DEFAULTS,
    "staging_rows": _RAW_ROW_DEFAULTS | {"habitat_source": "Forest"},
    "observations": _DETECTION_DEFAULTS
    | {
        "survey_year": 2018,
        "survey_date": date(2018, 5, 22),
        "habitat_source": "Forest",
        "sky_clean": "Clear",
        "wind_category": "Calm",
        "disturbance_level": "None",
        "at_risk": False,
    },
}


def make_arrow_table(name, rows):
    """Build the named Arrow table from `rows`. Sheet row IDs default to the input order."""
    assert all(row.keys() <= TABLE_SCHEMAS[name].keys() for row in rows)
    rows_with_defaults = [
        {"row_id": n} | _TABLE_DEFAULTS.get(name, {}) | row
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, pa.schema(TABLE_SCHEMAS[name]))


def table(spark, name, *rows):
    """Build a DataFrame from `rows` using the named table's schema and defaults."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_data_dir(data_dir, **rows):
    """Write every table as Parquet, empty unless rows are given, and return the directory path."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, name):
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
