"""Tests for star schema loading rules and analytical queries, including ties and missing data."""

from datetime import date
from decimal import Decimal

from tallywing.warehouse import questions, views
from tallywing.warehouse.dimensions import dim_date
from tallywing.warehouse.integrity import count_orphaned_facts
from tallywing.warehouse.star import (
    CALENDAR_TABLE,
    SPECIES_TABLE,
    ADMIN_UNIT_TABLE,
    Star,
)
from tests.support.compare import values
from tests.support.tables import table


def star(spark, *rows):
    return Star.from_staging(table(spark, "staging_rows", *rows))


def test_species_dimension_takes_all_attributes_from_top_ranked_row(spark):
    species_df = star(
        spark,
        {"common_name": "Zebra Wren", "accepted_tsn": "1"},
        {"common_name": " Wren ", "accepted_tsn": "10"},
        {"common_name": "Wren", "accepted_tsn": "9.0", "observer": None},
        {"common_name": "Wren"},
    ).table(SPECIES_TABLE)
    assert values(species_df, "common_name", "accepted_tsn") == [("Wren", 9)]


def test_orphaned_facts_are_retained_and_counted(spark):
    star_schema = star(
        spark,
        {"location_type": "Forest"},
        {"aou_code": "OAKS-1", "common_name": " "},
        {"plot_name": "WREN", "survey_date": "2031-01-01"},
        {"survey_date": "12/31/2014"},
    )
    assert tuple(count_orphaned_facts(star_schema).first()) == (1, 1, 2)
    assert (
        star_schema.join(star_schema.facts, SPECIES_TABLE, CALENDAR_TABLE).count() == 1
    )


def test_admin_unit_names_come_from_default_park_list(spark):
    star_schema = star(spark, {"admin_unit_code": "ROCR"}, {})
    assert values(
        star_schema.join(star_schema.facts, ADMIN_UNIT_TABLE), "admin_unit_name"
    ) == ["Rock Creek Park"]


def test_date_dimension_includes_start_and_end_dates(spark):
    dates_df = dim_date(spark, date(2020, 2, 29), date(2020, 3, 1))
    assert values(dates_df, "date_key", "season", "day_of_week") == [
        (20200229, "Winter", "Saturday"),
        (20200301, "Spring", "Sunday"),
    ]


def test_seasonal_yoy_compares_to_latest_prior_year_with_data(spark):
    star_schema = star(spark, *[{"survey_date": "2016-05-01"}] * 3, *[{}] * 5)
    yoy_df = questions.seasonal_yoy(star_schema).orderBy("calendar_year")
    assert values(yoy_df, "calendar_year", "prev_year", "yoy_change") == [
        (2016, None, None),
        (2018, 3, 2),
    ]


def test_ties_share_a_rank(spark):
    watchlist_row = {"pif_watchlist_status": "True", "location_type": "Forest"}
    rows = [
        watchlist_row | {"aou_code": code, "scientific_name": code, "id_method": method}
        for code, method, count in (
            ("A", None, 5),
            ("B", "Singing", 5),
            ("C", "Calling", 2),
        )
        for _ in range(count)
    ]
    star_schema = star(spark, *rows)
    assert sorted(values(questions.watchlist_ranking(star_schema), "rnk")) == [1, 1, 3]
    assert set(values(questions.top_method_by_location(star_schema), "id_method")) == {
        None,
        "Singing",
    }


def test_average_count_per_observer_is_rounded_down(spark):
    star_schema = star(spark, *[{}] * 10, *[{"observer": "Bo"}] * 11)
    assert [tuple(row) for row in questions.busy_observers(star_schema).collect()] == [
        ("Bo", 11, 10)
    ]


def test_mean_temperatures_round_half_away_from_zero(spark):
    readings = [("A", "22.4"), ("A", "22.5"), ("B", "-0.1"), ("B", "-0.2")]
    star_schema = star(
        spark, *[{"admin_unit_code": unit, "temperature": t} for unit, t in readings]
    )
    top_units_df = views.top_diverse_units(
        views.view(star_schema, views.DIVERSITY_BY_UNIT)
    )
    assert values(top_units_df, "avg_temp_c") == [Decimal("22.5"), Decimal("-0.2")]
