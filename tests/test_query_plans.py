"""Tests for the physical plan properties that keep queries scalable."""

import re

import pytest
from pyspark.sql.functions import col

from tallywing.catalogue import discover_queries
from tallywing.cleaning.layout import combine_habitats
from tallywing.cleaning.observations import clean_observations
from tallywing.operators.dedup import count_copies, keep_first
from tests.support.compare import values
from tests.support.tables import table

QUERIES = discover_queries()
DECLARATIVE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("cleaning", "warehouse", "analyses")
]
_ROW_REDUCING_OPERATORS = ("Aggregate", "WindowGroupLimit", "TakeOrderedAndProject")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Run the query and return its final AQE plan, without initial query or subquery plans."""
    df.collect()
    return re.sub(
        r"^(.*)\+- == Initial Plan ==\n(\1   .*\n)*",
        "",
        get_executed_plan(df),
        flags=re.M,
    )


def get_scan_ancestors(plan):
    """Yield the ancestor operator names for each file scan, nearest first."""
    ancestors = []
    for indent, name in re.findall(
        r"^([ :+-]*)(?:\*\(\d+\) )?(\w+(?: Single)?)", plan, re.M
    ):
        ancestors = [
            (depth, operator) for depth, operator in ancestors if depth < len(indent)
        ]
        if name == "FileScan":
            yield [operator for _, operator in reversed(ancestors)]
        ancestors.append((len(indent), name))


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that does not truncate scan metadata in plan strings."""
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    verbose_session.conf.set("spark.sql.debug.maxToStringFields", "100")
    return verbose_session


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_query_stays_in_jvm_and_reduces_rows_before_windows(session, tiny_data, name):
    plan = get_executed_plan(QUERIES[name](session, tiny_data))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)
    masked_plan = re.sub(
        r"FileScan(?=.*/(parks|park_locations)\.parquet)", "Lookup", plan
    )
    for ancestors in get_scan_ancestors(masked_plan):
        ops_before_reduction = re.split(
            "|".join(_ROW_REDUCING_OPERATORS), " ".join(ancestors)
        )[0]
        assert not re.search("Window|Exchange Single", ops_before_reduction)


@pytest.mark.parametrize(
    "name",
    [
        "temperature_summary",
        "temperature_histogram",
        "observer_species_bias",
        "weather_enrichment",
        "peak_values",
        "species_range",
        "species_range_by_habitat",
        "habitat_affinity",
    ],
)
def test_queries_reusing_an_aggregate_scan_once(session, tiny_data, name):
    assert (
        get_final_plan(QUERIES[name](session, tiny_data)).count("observations.parquet")
        == 1
    )


def test_filters_are_pushed_down_to_file_scan(session, tiny_data):
    plan = get_executed_plan(QUERIES["filter_observations"](session, tiny_data))
    [pushed_filters] = re.findall("PushedFilters: .*", plan)
    assert "EqualTo(habitat_source,Forest)" in pushed_filters
    assert "GreaterThanOrEqual(survey_date,2018-01-01)" in pushed_filters
    assert "EqualTo(pif_watchlist_status,true)" in pushed_filters


def test_warehouse_query_prunes_unused_staging_columns(session, tiny_data):
    plan = get_executed_plan(QUERIES["flyover_pct"](session, tiny_data))
    [read_schema] = re.findall("ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 8


@pytest.mark.parametrize("deduplicate", [keep_first, count_copies])
def test_partial_deduplication_runs_before_shuffle(spark, deduplicate):
    df = spark.range(1000, numPartitions=4).withColumn("key", col("id") < 990)
    map_side_plan = get_executed_plan(deduplicate(df, ["key"], ["id"])).split(
        "Exchange"
    )[-1]
    assert re.search("WindowGroupLimit.*Partial|partial_min", map_side_plan)


def test_cleaning_sorts_by_numeric_key_and_adds_labels_after_shuffle(spark):
    forest_df = table(spark, "forest_sheets", {"visit": "10"}, {"visit": "9"})
    raw_df = combine_habitats(
        forest_df, table(spark, "grassland_sheets")
    ).localCheckpoint()
    clean_df = clean_observations(raw_df)
    map_side_plan = get_executed_plan(clean_df).split("Exchange hashpartitioning")[1]
    assert re.search(r"Sort \[_survey#\d+L", map_side_plan)
    assert not re.search(
        "Broadcast|sky_clean|wind_category", map_side_plan.split("Scan")[0]
    )
    assert values(clean_df, "visit") == [10]
    assert values(clean_observations(raw_df, order=["visit"]), "visit") == [9]


def test_cleaning_parses_numbers_and_flags_before_shuffle(session):
    first = {
        "observer": None,
        "visit": " 2.0",
        "accepted_tsn": "n/a",
        "flyover_observed": "1",
    }
    later = {"observer": None, "visit": "3", "accepted_tsn": "7", "humidity": "55"}
    duplicate = {
        "row_id": 9,
        "common_name": None,
        "visit": "",
        "flyover_observed": "yes",
    }
    forest_df = table(session, "forest_sheets", first, later, duplicate, duplicate)
    raw_df = combine_habitats(
        forest_df, table(session, "grassland_sheets")
    ).localCheckpoint()
    clean_df = clean_observations(raw_df)
    map_side_plan = (
        get_executed_plan(clean_df)
        .split("Exchange hashpartitioning")[1]
        .split("Scan")[0]
    )
    for name in (
        "survey_year",
        "visit",
        "flyover_observed",
        "accepted_tsn",
        "humidity",
    ):
        assert f" AS {name}#" in map_side_plan
    columns = ("row_id", "visit", "accepted_tsn", "flyover_observed", "humidity")
    assert values(clean_df.orderBy("row_id"), *columns) == [
        (1, 2, None, True, 55),
        (9, None, None, None, 55),
    ]
