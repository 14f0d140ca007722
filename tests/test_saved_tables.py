"""Check every exploration and dashboard output table against hand-calculated values.

The test data has three wrens in an Antietam forest in May 2018, two at-risk larks in a Catoctin
grassland in June 2019, and one observation each of thirty more species in 2016. The dashboard
filter excludes 2016, except when testing the top-N limits.
"""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tallywing.analyses.selection import Selection
from tallywing.plans import dashboard, exploration
from tests.support.tables import table

MAY = date(2018, 5, 22)
JUNE = date(2019, 6, 1)
JANUARY = date(2016, 1, 5)

_COLUMNS = {
    "admin_unit_code": ("ANTI", "CATO", "ANTI"),
    "plot_name": ("A1", "C1", None),
    "habitat_source": ("Forest", "Grassland", "Forest"),
    "survey_date": (MAY, JUNE, JANUARY),
    "survey_year": (2018, 2019, 2016),
    "survey_month": (5, 6, 1),
    "month_name": ("May", "Jun", "Jan"),
    "season": ("Spring", "Summer", "Winter"),
    "start_hour": (6, 7, None),
    "observer": ("Ada", "Bo", "Ada"),
    "common_name": ("Wren", "Lark", None),
    "scientific_name": ("Avis prima", "Avis rara", None),
    "aou_code": ("WREN", "LARK", None),
    "sex": ("Male", "Female", "Undetermined"),
    "pif_watchlist_status": (False, True, None),
    "at_risk": (False, True, False),
    "id_method": ("Singing", "Calling", None),
    "interval_length": ("0-2.5 min", "5 - 7.5 min", None),
    "distance": (" near", "far ", None),
    "distance_clean": ("near", "far", None),
    "flyover_observed": (False, True, None),
    "temperature": (10.0, 20.0, None),
    "humidity": (80.0, 40.0, None),
    "sky_clean": ("Clear", "Fog", "Rain"),
    "wind_category": ("Calm", "Unknown", "Strong"),
    "disturbance_level": ("Other", "Unknown", "None"),
}
WREN, LARK, OLD = (dict(zip(_COLUMNS, row)) for row in zip(*_COLUMNS.values()))
RARE_SPECIES_CODES = [f"R{i:02}" for i in range(30)]
ARCHIVE_ROWS = [WREN, WREN | {"sex": None}, WREN | {"sex": "young"}]
ARCHIVE_ROWS += [LARK, LARK | {"scientific_name": "Avis nova"}]
ARCHIVE_ROWS += [
    OLD | {"common_name": n, "scientific_name": n, "plot_name": n}
    for n in RARE_SPECIES_CODES
]


def make_monthly_counts_row(year, month, count):
    return (year, *[count * (month_no == month) for month_no in range(1, 13)])


def make_histogram_rows(habitat, temperature, count):
    bin_edges = [temperature - 0.5 + i / 30 for i in range(31)]
    return [
        (habitat, n, bin_edges[n], bin_edges[n + 1], count * (n == 15))
        for n in range(30)
    ]


ALL_NULL_COLUMNS = (
    """sub_unit_code site_name location_type end_time visit accepted_tsn taxon_code sky
    regional_stewardship_status wind disturbance previously_obs initial_three_min_cnt distance_rank
    interval_mid_min""".split()
)
COLUMNS_MISSING_IN_2016 = (
    """start_hour aou_code pif_watchlist_status id_method interval_length distance
    distance_clean flyover_observed temperature humidity""".split()
)

EXPECTED_EXPLORATION_TABLES = {
    "overview": [
        (35, 43, JANUARY, JUNE, "ANTI|CATO", "Forest|Grassland", "2016|2018|2019")
        + (32, 33, 2, 32, 1, 1, "Jan", 6)
    ],
    "null_profile": [(name, 35) for name in ALL_NULL_COLUMNS]
    + [(name, 30) for name in COLUMNS_MISSING_IN_2016]
    + [("sex", 1)],
    "habitat_counts": [("Forest", 33, 3300 / 35), ("Grassland", 2, 200 / 35)],
    "monthly_counts": [(1, "Jan", 30), (5, "May", 3), (6, "Jun", 2)],
    "year_month_pivot": [
        make_monthly_counts_row(2016, 1, 30),
        make_monthly_counts_row(2018, 5, 3),
        make_monthly_counts_row(2019, 6, 2),
    ],
    "season_by_habitat": [
        ("Spring", 1, 3, 0),
        ("Summer", 2, 0, 2),
        ("Winter", 4, 30, 0),
    ],
    "hourly_counts": [(6, 3), (7, 2)],
    "unit_richness": [("ANTI", "Forest", 31, 1), ("CATO", "Grassland", 2, 2)],
    "shannon_diversity": [
        ("ANTI", "Forest", 31, 3.396634),
        ("CATO", "Grassland", 2, 0.693147),
    ],
    "top_plots": [
        (1, "C1", 2),
        (2, "A1", 1),
        *[(n + 3, RARE_SPECIES_CODES[n], 1) for n in range(13)],
    ],
    "top_species": [
        (1, "Wren", 3),
        (2, "Lark", 2),
        *[(n + 3, RARE_SPECIES_CODES[n], 1) for n in range(18)],
    ],
    "habitat_preference": [(1, "Wren", 3, 0), (2, "Lark", 0, 2)]
    + [(n + 3, RARE_SPECIES_CODES[n], 1, 0) for n in range(10)],
    "sex_distribution": [
        (1, "Lark", 0, 2, 0),
        *[(n + 2, RARE_SPECIES_CODES[n], 0, 0, 1) for n in range(9)],
    ],
    "id_methods": [("Singing", 3, 60), ("Calling", 2, 40)],
    "distances": [("near", 3, 60), ("far", 2, 40)],
    "temperature_summary": [
        ("Forest", 3, 10, 0, 10, 10, 10, 10, 10),
        ("Grassland", 2, 20, 0, 20, 20, 20, 20, 20),
    ],
    "temperature_histogram": make_histogram_rows("Forest", 10, 3)
    + make_histogram_rows("Grassland", 20, 2),
    "temperature_humidity_hexbin": [(0, 34, 10, 80, 3), (60, 0, 20, 40, 2)],
    "temperature_humidity_correlation": [(5, -1, None, 0, True)],
    "sky_summary": [("Rain", 30, 30, 1), ("Fog", 2, 2, 2), ("Clear", 3, 1, 3)],
    "wind_by_habitat": [("Calm", 1, 3, 0), ("Strong", 5, 30, 0)],
    "disturbance_summary": [("None", 30, 30, 1), ("Other", 3, 1, 5)],
    "watchlist_split": [("Not Watchlisted", 3, 60), ("Watchlisted", 2, 40)],
    "at_risk_by_unit": [("CATO", 2, 0, 1, 1), ("ANTI", 0, 33, 0, 2)],
    "key_findings": [
        (
            35,
            32,
            1,
            1,
            "ANTI",
            "Forest",
            31,
            "Jan",
            6,
            "Wren",
            "Strong",
            "CATO",
            "Rain",
            -1,
        )
    ],
}

ANTI = ("ANTI", "Antietam", 39, -77)
CATO = ("CATO", "Catoctin", 40, -78)

EXPECTED_DASHBOARD_TABLES = {
    "filter_options": [
        (name, value, position)
        for name, options in {
            "unit": ["ANTI", "CATO"],
            "habitat": ["Forest", "Grassland"],
            "year": ["2016", "2018", "2019"],
            "species": ["Lark", *RARE_SPECIES_CODES, "Wren"],
        }.items()
        for position, value in enumerate(options, 1)
    ],
    "headline": [(5, MAY, JUNE, 3, 1, 1, 2)],
    "yearly_trend": [(2018, "Forest", 3, 1), (2019, "Grassland", 2, 2)],
    "top_plots": [(1, "C1", "CATO", "Grassland", 2), (2, "A1", "ANTI", "Forest", 1)],
    "unit_temperature_richness": [("ANTI", 10, 1, 3), ("CATO", 20, 2, 2)],
    "at_risk_by_observer": [("Bo", 1)],
    "year_month_pivot": [
        make_monthly_counts_row(2018, 5, 3),
        make_monthly_counts_row(2019, 6, 2),
    ],
    "season_by_habitat": [("Spring", 1, "Forest", 3), ("Summer", 2, "Grassland", 2)],
    "hourly_counts": [(6, 3), (7, 2)],
    "unit_summary": [
        ("CATO", "Grassland", 2, 2, 1, 20, 40, 1),
        ("ANTI", "Forest", 3, 1, 0, 10, 80, 2),
    ],
    "richness_hierarchy": [
        ("habitat", "Forest", None, 1),
        ("habitat", "Grassland", None, 2),
        ("unit", "Forest", "ANTI", 1),
        ("unit", "Grassland", "CATO", 2),
    ],
    "top_species": [(1, "Wren", 3, False), (2, "Lark", 2, True)],
    "habitat_preference": [(1, "Wren", "Forest", 3), (2, "Lark", "Grassland", 2)],
    "sex_distribution": [(1, "Wren", "Male", 1), (2, "Lark", "Female", 2)],
    "id_methods": [("Singing", 3, 60), ("Calling", 2, 40)],
    "intervals": [("0-2.5 min", 3, 60), ("5 - 7.5 min", 2, 40)],
    "distances": [(" near", 3, 60), ("far ", 2, 40)],
    "sky_summary": [("Clear", 3, 1, 1), ("Fog", 2, 2, 2)],
    "wind_by_habitat": [("Calm", "Forest", 3), ("Unknown", "Grassland", 2)],
    "disturbance_summary": [("Unknown", 2, 2, 1), ("Other", 3, 1, 2)],
    "temperature_humidity_density": [("Forest", 0, 24, 3), ("Grassland", 24, 0, 2)],
    "flyover_rate": [("CATO", "Grassland", 2, 2, 100), ("ANTI", "Forest", 3, 0, 0)],
    "risk_split": [
        ("ANTI", "Forest", "At_Risk_Obs", 0, 0),
        ("ANTI", "Forest", "Safe_Obs", 3, 0),
        ("CATO", "Grassland", "At_Risk_Obs", 2, 1),
        ("CATO", "Grassland", "Safe_Obs", 0, 1),
    ],
    "at_risk_registry": [
        ("Lark", name, "Grassland", 1, 1, True, False)
        for name in ("Avis nova", "Avis rara")
    ],
    "conservation_status": [("Not At-Risk", 1), ("PIF Watchlist", 1)],
    "top_at_risk_codes": [(1, "LARK", 2)],
    "park_geo_summary": [
        ("CATO", "Catoctin", "MD", 40, -78, 2, 2, 2, 100, 20, 40, "Lark"),
        ("ANTI", "Antietam", "MD", 39, -77, 3, 1, 0, 0, 10, 80, "Wren"),
    ],
    "conservation_hotspots": [("CATO", 40, -78, 2, 1.2, 1, 39.5, -77.5)],
    "species_range": [
        ("Wren", *ANTI, 3, "Forest", 1),
        ("Wren", *CATO, 0, None, 0),
        ("Lark", *ANTI, 0, None, 0),
        ("Lark", *CATO, 2, "Grassland", 1),
    ],
    "species_range_by_habitat": [
        *[("Wren", "Forest", *ANTI, 3, 1), ("Wren", "Forest", *CATO, 0, 0)],
        *[("Wren", "Grassland", *park, 0, None) for park in (ANTI, CATO)],
        *[("Lark", "Forest", *park, 0, None) for park in (ANTI, CATO)],
        *[("Lark", "Grassland", *ANTI, 0, 0), ("Lark", "Grassland", *CATO, 2, 1)],
    ],
    "habitat_footprint": [
        ("ANTI", "Forest", "Antietam", 39, -77, 3, 1, 0, 0.5),
        ("CATO", "Grassland", "Catoctin", 40, -78, 2, 2, 2, 1),
    ],
}


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reports")
    observations_df = table(spark, "observations", *ARCHIVE_ROWS)
    columns = ("admin_unit_code", "park_name", "lat", "lon", "state_code")
    locations_df = table(
        spark, "park_locations", *[dict(zip(columns, (*p, "MD"))) for p in (ANTI, CATO)]
    )
    exploration.explore(observations_df, str(output_dir / "exploration"))
    for name, years in (("dashboard", [2018, 2019]), ("2016", [2016])):
        dashboard.refresh_dashboard(
            observations_df,
            str(output_dir / name),
            Selection(years=years),
            locations_df,
        )
    return output_dir


def normalize_rows(rows):
    def normalize_value(value):
        return round(float(value), 6) + 0.0 if isinstance(value, int | float) else value

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.mark.parametrize(
    ("report", "tables"),
    [
        ("exploration", EXPECTED_EXPLORATION_TABLES),
        ("dashboard", EXPECTED_DASHBOARD_TABLES),
    ],
)
def test_saved_tables_match_expected_values(saved, report, tables):
    assert {path.name for path in (saved / report).iterdir()} == tables.keys()
    for name, expected in tables.items():
        actual = pq.read_table(saved / report / name).to_pylist()
        assert normalize_rows(row.values() for row in actual) == normalize_rows(
            expected
        ), name


def test_dashboard_applies_per_table_top_n_limits(saved):
    limits = {
        "top_species": 25,
        "top_plots": 20,
        "habitat_preference": 15,
        "sex_distribution": 12,
    }
    assert {
        name: pq.read_table(saved / "2016" / name).num_rows for name in limits
    } == limits
    assert pq.read_table(saved / "2016" / "year_month_pivot")["Jan"].to_pylist() == [30]
