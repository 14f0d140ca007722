"""Example-based tests for the cleaning rules."""

from datetime import date

import pytest

from tallywing.cleaning import queries
from tallywing.cleaning.audit import cleaning_audit, date_format_audit, dedup_audit
from tallywing.cleaning.layout import combine_habitats
from tallywing.cleaning.observations import clean_observations
from tallywing.cleaning.rules import condition_labels
from tallywing.schema import DERIVED_FIELDS
from tests.support.compare import values
from tests.support.tables import table, write_data_dir


def raw(spark, forest_rows, grassland_rows=()):
    return combine_habitats(
        table(spark, "forest_sheets", *forest_rows),
        table(spark, "grassland_sheets", *grassland_rows),
    )


def run_cleaning(raw_df, *columns, dedup=False):
    clean_df = clean_observations(raw_df, dedup=dedup).orderBy(
        "habitat_source", "row_id"
    )
    return values(clean_df, *columns)


def test_caps_temperature_outliers_per_habitat(spark):
    forest_rows = [
        {"temperature": text} for text in "10 18 19 20 21 22 23 40 warm".split()
    ]
    raw_df = raw(spark, forest_rows, [{"temperature": "40"}])
    assert run_cleaning(raw_df, "temperature") == [
        13.5,
        18,
        19,
        20,
        21,
        22,
        23,
        27.5,
        None,
        40,
    ]
    audit_df = cleaning_audit(raw_df).orderBy("habitat_source")
    assert values(
        audit_df, "lower_fence", "upper_fence", "capped_rows", "missing_temperature"
    ) == [
        (13.5, 27.5, 2, 1),
        (40, 40, 0, 0),
    ]


def test_imputes_humidity_only_within_park_and_habitat(spark):
    readings = [
        ("A", "60"),
        ("A", "70"),
        ("A", None),
        ("B", "damp"),
        (None, "55"),
        (None, None),
    ]
    forest_rows = [
        {"admin_unit_code": unit, "humidity": text} for unit, text in readings
    ]
    raw_df = raw(spark, forest_rows, [{"admin_unit_code": "A"}])
    assert run_cleaning(raw_df, "humidity") == [60, 70, 65, None, 55, None, None]


def test_dedup_keeps_first_record_per_sighting_without_merging(spark):
    forest_rows = [
        {"row_id": 7, "interval_length": "0-2.5 min", "sex": " Undetermined"},
        {"row_id": 8, "interval_length": "0-2.5 min", "start_time": "6:10:00"},
        {"row_id": 5, "survey_date": "5/22/2018"},
        {"row_id": 6, "distance": ""},
    ]
    raw_df = raw(spark, forest_rows, [{"row_id": 1}])
    assert run_cleaning(raw_df, "row_id", "interval_mid_min", dedup=True) == [
        (5, None),
        (6, None),
    ]
    assert tuple(dedup_audit(clean_observations(raw_df, dedup=False)).first()) == (
        5,
        4,
        2,
        3,
    )


def test_dedup_audit_query_counts_exact_duplicates_without_derived_columns(
    spark, tmp_path
):
    sky_rows = [{"sky": text} for text in (None, None, "", "Fog", " Fog")]
    duplicate_row = {"row_id": 9, "observer": None, "common_name": None}
    forest_rows = [
        *sky_rows,
        {"survey_date": "5/22/2018"},
        duplicate_row,
        duplicate_row,
    ]
    data_dir = write_data_dir(
        tmp_path, forest_sheets=forest_rows, grassland_sheets=[{}]
    )
    audit_df = queries.dedup_audit(spark, data_dir)
    plan = (
        audit_df._jdf.queryExecution()
        .optimizedPlan()
        .treeString(False, False, 100, False, False)
    )
    assert not [field.name for field in DERIVED_FIELDS if f"{field.name}#" in plan]
    assert tuple(audit_df.first()) == (9, 6, 2, 7)


def test_dedup_audit_compares_all_columns_of_clean_table(spark):
    stale_df = table(spark, "observations", {}, {}, {"at_risk": True})
    assert tuple(dedup_audit(stale_df).first()) == (3, 2, 1, 2)


def test_previously_obs_is_null_for_forest_rows(spark):
    sheets_df = table(spark, "grassland_sheets", {"previously_obs": "True"})
    combined_df = combine_habitats(
        sheets_df.selectExpr("*", "'Stand 1' AS site_name"), sheets_df
    )
    assert values(combined_df, "habitat_source", "previously_obs") == [
        ("Forest", None),
        ("Grassland", "True"),
    ]


@pytest.mark.parametrize(
    ("written", "label", "cases"),
    [
        (
            "sky",
            "sky_clean",
            {" Cloudy/Overcast": "Overcast", "fog": "Other", None: "Other"},
        ),
        (
            "interval_length",
            "interval_mid_min",
            {"2.5 - 5 min": 3.75, "2.5-5 min": None},
        ),
        (
            "wind",
            "wind_category",
            {
                " ": "Unknown",
                "1-3, CALM": "Calm",
                "21-30 mph": "Light Air",
                "Gale": "Strong",
            },
        ),
        (
            "disturbance",
            "disturbance_level",
            {
                "No effect": "None",
                "high, slightly": "Slight",
                "Serious": "Other",
                None: "Unknown",
            },
        ),
    ],
)
def test_maps_conditions_to_standard_labels(spark, written, label, cases):
    raw_df = table(spark, "forest_sheets", *[{written: text} for text in cases])
    assert dict(values(raw_df.withColumns(condition_labels()), written, label)) == cases


def test_custom_date_formats_are_tried_in_order_and_audited(spark):
    raw_dates = [
        "5/4/2020",
        "5/5/2020 06:00",
        "13/4/2020",
        "\xa020200102",
        "2020/01/02",
        " ",
        None,
    ]
    raw_df = raw(spark, [{"survey_date": text} for text in raw_dates])
    formats = ["M/d/yyyy", "d/M/yyyy", "yyyyMMdd"]
    expected_dates = [
        date(2020, 5, 4),
        date(2020, 5, 5),
        date(2020, 4, 13),
        date(2020, 1, 2),
    ]
    clean_df = clean_observations(raw_df, dedup=False, date_formats=formats).orderBy(
        "row_id"
    )
    assert values(clean_df, "survey_date") == [*expected_dates, None, None, None]
    assert sorted(row[2:] for row in date_format_audit(raw_df, formats).collect()) == [
        ("M/d/yyyy", 2, 1, expected_dates[0], expected_dates[1]),
        ("d/M/yyyy", 1, 0, expected_dates[2], expected_dates[2]),
        ("missing", 2, 0, None, None),
        ("unreadable", 1, 0, None, None),
        ("yyyyMMdd", 1, 0, expected_dates[3], expected_dates[3]),
    ]
    for unsupported_format in ("d MMM yyyy", "M/d/yy", "yyyy-MM"):
        with pytest.raises(ValueError, match=unsupported_format):
            date_format_audit(raw_df, [unsupported_format])
