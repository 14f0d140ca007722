"""Edge-case test data. All of it, including the corrupt files, is synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta

from tallywing import vocabulary as words
from tallywing.schema import CLEAN_FIELDS, EXPORT_HEADER, RECORDED_FIELDS
from tests.support.files import format_csv, xlsx
from tests.support.tables import TABLE_SCHEMAS

_NBSP = "\N{NO-BREAK SPACE}"
_WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

_NAME_VALUES = ["Wren", "wren", " Wren", "", "Émeu, d'Or"]
# These two sort in opposite orders by code point and by UTF-16 code unit.
_NAME_VALUES += ["\N{FULLWIDTH LATIN SMALL LETTER A}", "\N{BIRD}"]

_TEXT_VALUES = {
    "admin_unit_code": [
        "OAKS",
        "PINE",
        "oaks",
        " OAKS",
        "OAKS\t",
        "",
        "ELMS",
        "LOST",
        "NANS",
    ],
    "plot_name": ["P-1", "P-2", "p-1", "P-1 ", " ", *[f"P-{n}" for n in range(3, 30)]],
    "location_type": ["Forest", "Grassland", "forest", " "],
    "observer": ["Ada", "Bo", "ada", " Ada ", "Ada\t", ""],
    "common_name": [*_NAME_VALUES, *[f"Bird {n}" for n in range(30)]],
    "scientific_name": [
        "Avis prima",
        "Avis altera",
        "avis prima",
        "",
        "Avis rara ",
        *_NAME_VALUES,
    ],
    "aou_code": ["WREN", "EMEU", "wren", " WREN", "", *[f"B{n:03}" for n in range(20)]],
    "sex": [
        "Male",
        "Female",
        "Undetermined",
        f"{_NBSP}Male\t",
        "male",
        " ",
        "",
        "Female ",
    ],
    "start_time": [
        "06:10:00",
        "6:10:00",
        "7:5:9",
        " 07:05:09",
        "06:10",
        "24:00:00",
        "00:00:00",
    ],
    "end_time": [
        "23:59:59",
        "6:60:00",
        "06:20:00\n",
        "006:20:00",
        "6:20:60",
        "dawn",
        "",
    ],
    "interval_length": [
        *words.INTERVAL_MIDPOINTS,
        "2.5-5 min",
        f"0-2.5 min{_WIDE_SPACE}",
    ],
    "id_method": ["Singing", "Calling", "Visualization", "", " Calling"],
    "distance": [*words.DISTANCE_RANKS, " <= 50 Meters ", "\t", "nan"],
    "sky": [*words.SKY_LABELS, " Fog\n", "fog", ""],
    "wind": [
        "CALM",
        "calm 1-3",
        "21-30 mph",
        "8-12, or 4-7",
        "(8-12 mph), leaves",
        "Gale",
        _NBSP,
    ],
    "disturbance": [
        "No effect",
        "slightly high",
        "HIGH",
        'a "major"\r\nroad,\nand\rmore',
        "moderate " * 900,
        '"',
        "back\\slash\\",
        " ",
    ],
    "habitat_source": ["Forest", "Grassland", "Grassland", " Forest", "Marsh"],
    "month_name": ["May", "Jun", "may", ""],
    "season": [*words.SEASONS, "spring", " Summer"],
    "sky_clean": ["Clear", "Fog", "Other", " Clear"],
    "distance_clean": [*words.DISTANCE_RANKS, ""],
    "wind_category": [*words.WIND_LEVELS, "Unknown"],
    "disturbance_level": [*words.DISTURBANCE_LEVELS, "Other", "Unknown"],
}
_DEFAULT_TEXT_VALUES = ["A", "B", "#b", " A", ""]

_RAW_VALUES = {
    "date": [
        *[
            "2018-05-22",
            "5/22/2018",
            "05/22/2018",
            "2016-05-03",
            "12/1/2019",
            "2020-02-29",
        ],
        *[
            "2018-05-22 06:00:00",
            "2018-05-22T06",
            "5/22/2018 dawn",
            " 2018-11-04 ",
            "\t2018-06-01",
        ],
        *[
            "2019-02-29",
            "13/1/2018",
            "2018-5-22",
            "2018-05-222",
            "0000-01-01",
            "5/22/18",
            "2018",
        ],
        *["2014-12-31", "2031-01-01", "1500-03-01", "9999-12-31", "٢٠١٨-05-22"],
        *["2018-05-22\nx", ""],
    ],
    "int": [
        *[
            "2018",
            "2",
            "2019.0",
            "+3",
            "-1",
            "1.00",
            " 2018 ",
            "2\t",
            "255",
            "256",
            "0007",
            "-0",
        ],
        *["32767", "32768", "2147483648", "2.5", "2.", "1e3", "two", ""],
    ],
    "bigint": [
        "7",
        "5200000826",
        "8.0",
        " 9 ",
        "9223372036854775807",
        "9223372036854775808",
        "x",
    ],
    "double": [
        *[
            "21.3",
            "19.95",
            "22.45",
            "-2.5",
            "-0.04",
            "21.29999924",
            f"{_NBSP}18.25 ",
            ".5",
            "20.",
        ],
        *["+17", "2.1e1", "70.1", "70.2", "-99", "9999.94", "9999.95", "1e999"],
        *["NaN", "Infinity", "21,4", "70%", "21d", "0x1p3", ""],
    ],
    "boolean": [
        "False",
        "True",
        "True",
        "1",
        "0",
        "1.0",
        "0.0",
        "TRUE",
        "yes",
        " True",
        "",
    ],
}

_TYPED_VALUES = {
    "survey_date": [
        *[date(2018, 5, 22), date(2018, 11, 4), date(2016, 5, 3), date(2022, 12, 31)],
        *[date(2023, 1, 1), date(2024, 6, 2), date(987, 6, 5), date(2031, 1, 1)],
    ],
    "survey_year": [2018, 2016, 987, -1],
    "survey_month": [5, 6, 12, 1, 13],
    "int": [1, 2, 3, 6, 0],
    "bigint": [7, 5200000826],
    "double": [
        21.3,
        0.25,
        0.75,
        -2.5,
        19.95,
        35.0,
        1e-7,
        18.4,
        math.nan,
        math.inf,
        -math.inf,
    ],
    "boolean": [False, True],
}

_NON_NULLABLE_COLUMNS = {
    "at_risk",
    "disturbance_level",
    "habitat_source",
    "sky_clean",
    "source_sheet",
    "wind_category",
}


def _sample_skewed_value(rng, choices, nullable=True):
    """Sample a value, favoring the first choice to produce duplicate and hot keys."""
    if nullable and rng.random() < 0.08:
        return None
    return choices[0] if rng.random() < 0.35 else rng.choice(choices)


def _make_raw_row(rng):
    return {
        f.name: _sample_skewed_value(
            rng,
            _RAW_VALUES.get(f.type) or _TEXT_VALUES.get(f.name, _DEFAULT_TEXT_VALUES),
        )
        for f in CLEAN_FIELDS
    }


def _make_typed_row(rng):
    return {
        f.name: _sample_skewed_value(
            rng,
            _TYPED_VALUES.get(f.name)
            or _TYPED_VALUES.get(f.type)
            or _TEXT_VALUES.get(f.name, _DEFAULT_TEXT_VALUES),
            nullable=f.name not in _NON_NULLABLE_COLUMNS,
        )
        for f in CLEAN_FIELDS
    }


def _add_duplicates(rng, rows):
    near_duplicates = [
        row | {"interval_length": "5 - 7.5 min"} for row in rng.sample(rows, 30)
    ]
    return rows + rng.sample(rows, 30) + near_duplicates + [rows[0]] * 40


def _to_sheet_rows(rows, table_name):
    renamed = (
        row | {"nps_taxon_code": row["taxon_code"], "source_sheet": "Tab"}
        for row in rows
    )
    return [
        {key: value for key, value in row.items() if key in TABLE_SCHEMAS[table_name]}
        for row in renamed
    ]


def _make_workbooks(rng):
    typed_cells = {
        "date": [date(2018, 5, 22)],
        "double": [21.5, 70],
        "boolean": [True, False],
    }

    def make_sheet(fields, num_rows):
        header = [
            "NPSTaxonCode" if f.name == "taxon_code" else f.header for f in fields
        ]
        data_rows = [
            [
                (
                    _sample_skewed_value(
                        rng, [raw_row[f.name], *typed_cells.get(f.type, [])]
                    )
                    if f.name != "end_time"
                    else time(6, 20, 59)
                )
                for f in fields
            ]
            for raw_row in (_make_raw_row(rng) for _ in range(num_rows))
        ]
        return [
            [*header, "Notes"],
            *data_rows,
            [],
            [""],
            [None] * len(fields) + ["only a note"],
        ]

    fields = list(RECORDED_FIELDS)
    standard_xlsx = xlsx(
        {
            "OAKS": make_sheet(fields, 60),
            "Bare": [],
            " Header & only": make_sheet(fields, 0)[:1],
        }
    )
    drifted_xlsx = xlsx(
        {"PINE": make_sheet(rng.sample(fields, 24), 60), "Headless": [[], ["lost"]]}
    )
    files = [
        standard_xlsx,
        drifted_xlsx,
        standard_xlsx,
        standard_xlsx[:900],
        b"",
        b"not a workbook",
    ]
    return [
        {
            "workbook_id": workbook_id,
            "file_name": "counts.xlsx",
            "habitat_source": words.HABITATS[workbook_id in (2, 3)],
            "file_bytes": content,
        }
        for workbook_id, content in enumerate(files, 1)
    ]


def _make_csv_exports(rng):
    column_by_header = {f.header: f.name for f in CLEAN_FIELDS}
    column_by_header |= dict.fromkeys(words.DATE_HEADERS, "survey_date")

    def make_csv(header, line_end="\n"):
        rows = [_make_raw_row(rng) for _ in range(40)]
        records = [
            [row.get(column_by_header.get(name), "extra") for name in header]
            for row in rows
        ]
        return format_csv(
            [header, *records, [], records[0][:-1], [*records[0], ""], [""]], line_end
        )

    def rename_date_header(name):
        return [name if header == "Date" else header for header in EXPORT_HEADER]

    standard_csv = make_csv(EXPORT_HEADER)
    texts = [
        standard_csv,
        standard_csv,
        "\N{BYTE ORDER MARK}" + make_csv(EXPORT_HEADER[::-1], "\r\n"),
        make_csv(['Notes, "free"', *EXPORT_HEADER, "Observation_Date", "z"]).rstrip(
            "\n"
        ),
        make_csv(
            [
                header
                for header in rename_date_header("OBS_DATE")
                if not header.startswith("PIF")
            ]
        ),
        make_csv(rename_date_header("date")),
        make_csv(rename_date_header("When")),
        format_csv([EXPORT_HEADER]),
        "\N{BYTE ORDER MARK}",
        "",
    ]
    return [
        {"file_id": n, "file_name": "a.csv", "file_text": text}
        for n, text in enumerate(texts)
    ]


def _make_weather_readings(rng):
    reading_times = [
        time(0),
        time(5),
        time(6, 10),
        time(6, 10, 0, 1),
        time(7),
        time(23, 59, 59),
    ]
    readings = [
        {
            "reading_id": reading_id,
            "plot_name": _sample_skewed_value(
                rng, _TEXT_VALUES["plot_name"][:6], nullable=False
            ),
            "read_at": datetime.combine(
                _sample_skewed_value(rng, _TYPED_VALUES["survey_date"], nullable=False),
                rng.choice(reading_times),
            ),
            "fetched_at": datetime(2024, 1, 1) + timedelta(days=rng.randrange(2)),
            "air_temperature": _sample_skewed_value(rng, [float(reading_id)]),
            "rain_mm": _sample_skewed_value(rng, _TYPED_VALUES["double"]),
        }
        for reading_id in range(200)
    ]
    return readings + readings[:20]


def make_edge_case_tables(seed=7):
    """Generate edge-case rows for every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    forest_rows, grassland_rows, staging_rows = (
        _add_duplicates(rng, [_make_raw_row(rng) for _ in range(num_rows)])
        for num_rows in (500, 400, 1500)
    )
    return {
        "observations": _add_duplicates(
            rng, [_make_typed_row(rng) for _ in range(1200)]
        ),
        "staging_rows": staging_rows,
        "forest_sheets": _to_sheet_rows(forest_rows, "forest_sheets"),
        "grassland_sheets": _to_sheet_rows(
            forest_rows[100:120] + grassland_rows, "grassland_sheets"
        ),
        "workbooks": _make_workbooks(rng),
        "export_files": _make_csv_exports(rng),
        "weather_readings": _make_weather_readings(rng),
        "parks": [
            {
                "admin_unit_code": "OAKS",
                "admin_unit_name": "Oak Hill",
                "region_name": "North",
            },
            {"admin_unit_code": "PINE", "region_name": "North"},
            {"admin_unit_code": "ELMS"},
            {"admin_unit_code": "IDLE"},
        ],
        "park_locations": [
            {
                "admin_unit_code": "OAKS",
                "lat": 40.5,
                "lon": -30.25,
                "park_name": "Oak Hill",
            },
            {"admin_unit_code": "PINE", "lat": 41.0, "lon": -31.0, "state_code": "XA"},
            {"admin_unit_code": "oaks", "lat": 42.0, "lon": -32.0},
            {"admin_unit_code": "ELMS", "lat": 43.0},
            {"admin_unit_code": "NANS", "lat": math.nan, "lon": -33.0},
            {"admin_unit_code": "IDLE", "lat": 44.0, "lon": -34.0},
        ],
    }
