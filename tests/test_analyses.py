"""Example-based tests for the analyses, including options the built-in queries leave at default."""

import math
from datetime import date

import pytest

from tallywing.analyses import (
    conservation,
    diversity,
    environment,
    geography,
    observers,
    occurrence,
    overview,
    species,
    temporal,
)
from tallywing.analyses.selection import Selection, refresh_derived_columns
from tallywing.sources.parks import default_park_locations
from tallywing.vocabulary import DISTURBANCE_LEVELS, UNKNOWN, WIND_LEVELS
from tests.support.compare import values
from tests.support.tables import table

GRASSLAND = {"habitat_source": "Grassland"}


def detections(spark, *rows):
    return table(spark, "observations", *rows)


@pytest.mark.parametrize(
    ("selection", "visits"),
    [
        (Selection(), [1, 2, 3]),
        (Selection(units=[]), []),
        (Selection(habitats=[]), []),
        (Selection(years=[]), []),
        (Selection(units=["PINE"]), [2]),
        (Selection(habitats=["Forest"], species=[]), [1, 3]),
        (Selection(years=[2016, 2020]), [2, 3]),
        (Selection(species=["Wren"]), [1, 2]),
        (Selection(at_risk_only=True), [3]),
    ],
)
def test_selection_filters_rows(spark, selection, visits):
    stewardship_flag = {"regional_stewardship_status": True}
    df = detections(
        spark,
        {"visit": 1, "survey_year": 2016, "at_risk": True},
        {"visit": 2, "survey_date": date(2016, 1, 1), "admin_unit_code": "PINE"}
        | GRASSLAND,
        {"visit": 3, "survey_date": date(2020, 12, 31), "common_name": None}
        | stewardship_flag,
        {"visit": 4, "survey_date": None},
        {"visit": 5, "admin_unit_code": None},
    )
    assert sorted(values(selection.apply(df), "visit")) == visits


def test_refresh_derived_columns_handles_schema_drift(spark):
    df = spark.sql("SELECT ' 6/1/2019' AS OBS_DATE, true AS pif_watchlist_status")
    refreshed_df = refresh_derived_columns(df)
    assert values(refreshed_df, "survey_year", "month_name", "at_risk") == [
        (2019, "Jun", True)
    ]
    assert values(refreshed_df, "regional_stewardship_status") == [False]
    with pytest.raises(ValueError, match="No date column.*pif_watchlist_status"):
        refresh_derived_columns(df.drop("OBS_DATE"))


def test_shannon_diversity(spark):
    species_by_unit = {"one": "aaaaa", "two": "ab", "three": "aabc", "none": [None]}
    rows = [
        {"admin_unit_code": u, "scientific_name": n}
        for u, names in species_by_unit.items()
        for n in names
    ]
    diversity_df = diversity.shannon_diversity(detections(spark, *rows))
    assert dict(values(diversity_df, "admin_unit_code", "shannon_h")) == pytest.approx(
        {"three": 1.5 * math.log(2), "two": math.log(2), "none": 0, "one": 0}, abs=1e-11
    )


def test_temporal_pivots_and_hourly_counts(spark):
    may_row = {"season": "Spring", "survey_month": 5, "start_hour": 7}
    df = detections(
        spark, {"season": "Winter", "start_hour": 6}, may_row, may_row | GRASSLAND, {}
    )
    seasons_df = temporal.season_by_habitat(df, wide=True)
    assert values(seasons_df, "season", "forest", "grassland") == [
        ("Spring", 1, 1),
        ("Winter", 1, 0),
    ]
    assert values(temporal.year_month_pivot(df, named_months=True), "May", "Dec") == [
        (2, 0)
    ]
    assert values(temporal.hourly_counts(df), "start_hour", "observations") == [
        (6, 1),
        (7, 2),
    ]


def test_top_species_can_be_ranked_before_or_after_sex_filter(spark):
    wren_rows = [{"sex": "Male"}, {"sex": "juvenile"}, {"sex": None}]
    df = detections(
        spark, *wren_rows, *[{"common_name": "Lark", "sex": "Female"} | GRASSLAND] * 2
    )
    top_after_filter_df = species.sex_distribution(df, k=1)
    top_before_filter_df = species.sex_counts(df, k=1)
    assert values(top_after_filter_df, "common_name", "male", "female") == [
        ("Lark", 0, 2)
    ]
    assert values(top_before_filter_df, "common_name", "sex", "observations") == [
        ("Wren", "Male", 1)
    ]
    habitats_df = species.habitat_counts(df)
    assert values(habitats_df, "habitat_source", "observations") == [
        ("Forest", 3),
        ("Grassland", 2),
    ]


def test_unknown_conditions_can_be_included_or_excluded(spark):
    unknown_row = {
        "wind_category": UNKNOWN,
        "disturbance_level": UNKNOWN,
        "sky_clean": "Fog",
    }
    df = detections(
        spark, {}, {}, {}, unknown_row, unknown_row | {"scientific_name": "Avis rara"}
    )
    wind_df = environment.wind_by_habitat(df, [*WIND_LEVELS, UNKNOWN])
    assert values(wind_df, "wind_category", "forest") == [("Calm", 3), (UNKNOWN, 2)]
    assert values(environment.disturbance_summary(df), "disturbance_level") == [
        UNKNOWN,
        "None",
    ]
    known_levels_df = environment.disturbance_summary(df, DISTURBANCE_LEVELS)
    assert values(known_levels_df, "disturbance_level") == ["None"]
    assert values(environment.sky_summary(df), "sky_clean") == ["Fog", "Clear"]
    assert values(environment.sky_summary(df, "observations"), "sky_clean") == [
        "Clear",
        "Fog",
    ]


def test_watchlist_distribution_excludes_null_flags(spark):
    flag_column = "pif_watchlist_status"
    df = detections(
        spark, *[{flag_column: value} for value in (True, False, False, False, None)]
    )
    distribution = values(
        overview.distribution(df, flag_column), flag_column, "observations", "pct"
    )
    assert distribution == [("Not Watchlisted", 3, 75), ("Watchlisted", 1, 25)]


def test_species_with_inconsistent_flags_counts_under_each_status(spark):
    pif_row = {"pif_watchlist_status": True}
    df = detections(
        spark, pif_row, pif_row, pif_row | {"regional_stewardship_status": True}
    )
    status_counts = dict(conservation.conservation_status(df).collect())
    assert status_counts == {"PIF Watchlist": 1, "Both Watchlists": 1}


def test_hotspots_use_interpolated_percentile_threshold(spark):
    at_risk_counts = {
        "ANTI": 1,
        "CATO": 2,
        "CHOH": 3,
        "GWMP": 4,
        "HAFE": 10,
        "unplaced": 50,
    }
    rows = [
        {"admin_unit_code": u, "at_risk": True}
        for u, n in at_risk_counts.items()
        for _ in range(n)
    ]
    locations_df = default_park_locations(spark)
    hotspots_df = geography.conservation_hotspots(
        detections(spark, *rows), locations_df
    )
    assert dict(values(hotspots_df, "admin_unit_code", "threshold")) == pytest.approx(
        {"GWMP": 3.4, "HAFE": 3.4}
    )


def test_species_range_includes_parks_with_zero_counts(spark):
    anti_row = {"admin_unit_code": "ANTI"}
    cato_row = {"admin_unit_code": "CATO"}
    lark_row = {"admin_unit_code": "CHOH", "common_name": "Lark"}
    df = detections(spark, anti_row, anti_row | GRASSLAND, cato_row, lark_row)

    locations_df = default_park_locations(spark)
    range_df = geography.species_range(df, locations_df, "Wren").sort("admin_unit_code")
    assert values(range_df, "observations", "habitats", "share_of_max") == [
        (2, "Forest + Grassland", 1),
        (1, "Forest", 0.5),
        (0, None, 0),
    ]

    def get_grassland_range(common_name):
        grassland_df = geography.species_range_by_habitat(
            df, locations_df, common_name, "Grassland"
        )
        return values(
            grassland_df.sort("admin_unit_code"), "observations", "share_of_max"
        )

    assert get_grassland_range("Wren") == [(1, 1), (0, 0), (0, 0)]
    assert get_grassland_range("Lark") == [(0, None)] * 3


@pytest.mark.parametrize(
    ("readings", "deviation"),
    [([123456789.1] * 7, 0), ([1e8 + 0.1, 1e8 + 0.2, 1e8 + 0.3], 0.1)],
)
def test_stddev_is_numerically_stable_for_large_values(spark, readings, deviation):
    df = detections(spark, *[{"temperature": reading} for reading in readings])
    assert values(environment.temperature_summary(df), "std_temp") == [deviation]


def make_survey_detections(plot, species_codes, year=2018, **overrides):
    """Build the detection rows for a single survey, one per species code."""
    survey_key = {"plot_name": plot, "survey_date": date(year, 5, 22)}
    return [survey_key | overrides | {"aou_code": code} for code in species_codes]


def test_population_trends_are_normalized_by_survey_effort(spark):
    # One survey in 2018 and two in 2020: A stays at 1 detection per survey, B goes from 0 to 1.5.
    rows = [
        *make_survey_detections("1", "A"),
        *make_survey_detections("1", "ABB", 2020),
        *make_survey_detections("2", "AB", 2020),
    ]
    trends_df = temporal.population_trends(detections(spark, *rows)).orderBy("aou_code")
    assert values(trends_df, "detections", "years_seen", "mean_rate") == [
        (3, 2, 1),
        (3, 1, 1),
    ]
    assert values(trends_df, "trend") == pytest.approx([0, 0.75], abs=1e-9)


def test_observer_bias_baseline_uses_all_observers_in_same_locations(spark):
    # A accounts for 3 of 4 forest detections and none in grassland, where Ada is the only observer.
    rows = [
        *make_survey_detections("1", "AA"),
        *make_survey_detections("2", "B", **GRASSLAND),
        *make_survey_detections("1", "AB", observer="Bo"),
    ]
    bias_df = observers.observer_species_bias(detections(spark, *rows))
    assert sorted(bias_df.collect()) == [
        ("Ada", "A", 2, 1.5, 2 / 1.5),
        ("Ada", "B", 1, 1.5, 1 / 1.5),
        ("Bo", "A", 1, 1.5, 1 / 1.5),
        ("Bo", "B", 1, 0.5, 2),
    ]


def test_repeat_visit_gain_counts_new_species_within_each_year(spark):
    species_by_visit = {
        (2018, 1): "aab",
        (2018, 2): "bc",
        (2018, 3): [None],
        (2019, 1): "a",
    }
    rows = [
        {"survey_year": year, "visit": visit, "scientific_name": name}
        for (year, visit), names in species_by_visit.items()
        for name in names
    ]
    gains_df = diversity.repeat_visit_gain(detections(spark, *rows)).orderBy(
        "survey_year", "visit"
    )
    species_counts = values(
        gains_df, "visit_species", "new_species", "cumulative_species"
    )
    assert species_counts == [(2, 2, 2), (2, 1, 3), (0, 0, 3), (1, 1, 1)]


def test_scorecard_ranks_every_known_park_within_its_region(spark):
    region_by_unit = {"OAKS": "North", "ELMS": "North", "PINE": "South"}
    park_rows = [
        {"admin_unit_code": unit, "region_name": name}
        for unit, name in region_by_unit.items()
    ]
    parks_df = table(spark, "parks", *park_rows)
    at_risk_row = {
        "common_name": "Rail",
        "scientific_name": "Avis rara",
        "at_risk": True,
    }
    other_unit_rows = [{"admin_unit_code": unit} for unit in ("PINE", "unlisted")]
    df = detections(
        spark, {}, {}, at_risk_row, at_risk_row | {"observer": "Bo"}, *other_unit_rows
    )
    scorecard_df = diversity.park_scorecard(df, parks_df).drop(
        "admin_unit_name", "region_name"
    )
    assert sorted(scorecard_df.collect()) == [
        ("ELMS", 0, 0, 0, 0, None, 2),
        ("OAKS", 4, 2, 2, 1, pytest.approx(math.log(2)), 1),
        ("PINE", 1, 1, 1, 0, pytest.approx(0, abs=1e-9), 1),
    ]


def test_watchlist_trends_are_unaffected_by_status_changes(spark):
    watchlisted = {"pif_watchlist_status": True, "admin_unit_code": "PINE"}
    rows = [
        *make_survey_detections("1", "AAB", 2016),
        *make_survey_detections("2", "X", 2016),
        *make_survey_detections("1", "BC", 2019),
    ]
    trends_df = occurrence.watchlist_trends(
        detections(spark, *rows, *make_survey_detections("9", "ABC", **watchlisted))
    )
    assert sorted(
        trends_df.filter("admin_unit_code = 'OAKS'").drop("admin_unit_code").collect()
    ) == [
        (2016, "PIF Watchlist", 2, 1, 2, 0.5, None, None, None),
        (2016, "Regional Priority", 2, 0, 0, 0, None, None, None),
        (2019, "PIF Watchlist", 1, 1, 2, 1, 2016, 1, 1),
        (2019, "Regional Priority", 1, 0, 0, 0, 2016, 0, 0),
    ]


def test_habitat_affinity_is_stratified_by_park(spark):
    # OAKS has 2 + 2 surveys (weight 1), PINE has 1 + 1 (weight 1/2), and ELMS has no grassland.
    pine = {"admin_unit_code": "PINE"}
    elms = {"admin_unit_code": "ELMS"}
    rows = [
        *make_survey_detections("1", "AA"),
        *make_survey_detections("2", "A"),
        *make_survey_detections("3", "A", **GRASSLAND),
    ]
    rows += [
        *make_survey_detections("4", [None], **GRASSLAND),
        *make_survey_detections("5", [None], **pine),
    ]
    rows += [
        *make_survey_detections("6", "B", **pine, **GRASSLAND),
        *make_survey_detections("7", "AC", **elms),
    ]
    assert sorted(occurrence.habitat_affinity(detections(spark, *rows)).collect()) == [
        pytest.approx(("A", 3, 1, 2 / 3, 1 / 3, 2 / 3)),
        pytest.approx(("B", 0, 1, 0, 1 / 3, 0)),
        ("C", 1, 0, 0, 0, None),
    ]
