"""Tests for the generic DataFrame operators against NumPy and small hand-computed examples."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallywing.operators import binning, combine, dedup, profiling, ranking
from tallywing.operators.asof import asof_join
from tallywing.operators.correlation import correlation_matrix, pearson_test
from tallywing.operators.quantiles import exact_quantiles
from tallywing.operators.tallies import count_by_keys
from tests.support.compare import assert_same_rows, collect_rows, values

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def make_dataframe(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


readings = st.one_of(
    st.floats(-1e12, 1e12),
    st.floats(20, 20.001),
    st.sampled_from([0.0, -0.0, 5e-324, 21.3]),
)


@few_examples
@given(
    groups=st.lists(st.lists(readings, min_size=1, max_size=30), min_size=4, max_size=8)
)
def test_quantiles_match_numpy(spark, groups):
    keys = [key for key, group in enumerate(groups) for _ in group]
    df = make_dataframe(spark, key=[*keys, 0], x=[*sum(groups, []), None])
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p60": 0.6, "high": 1.0}
    actual = values(
        exact_quantiles(df, "x", ["key"], probabilities).orderBy("key"), *probabilities
    )
    for group, quantiles in zip(groups, actual, strict=True):
        tolerance = 1e-14 * max(map(abs, group)) + 1e-300
        assert quantiles == pytest.approx(
            np.quantile(group, list(probabilities.values())), abs=tolerance
        )


def test_quantiles_handle_high_cardinality_group(spark):
    df = spark.range(200_001).selectExpr("string(NULL) AS key", "id / 8 AS x")
    actual_df = exact_quantiles(df, "x", ["key"], {"q1": 0.25, "median": 0.5})
    assert values(actual_df, "key", "q1", "median") == [(None, 6250.0, 12500.0)]


@few_examples
@given(numbers=st.lists(st.integers(-40, 90), min_size=1, max_size=50))
def test_histogram_matches_numpy(spark, numbers):
    samples = [number / 2 for number in numbers]
    df = make_dataframe(spark, key=["a"] * len(samples), x=samples)
    bins = binning.histogram(df, "x", ["key"], 8).orderBy("bin_no")
    actual = values(bins, "observations", "bin_low")
    counts, edges = np.histogram(samples, 8)
    assert actual == list(zip(counts.tolist(), edges.tolist()))


def test_constant_column_falls_in_first_bin(spark):
    df = make_dataframe(spark, key=["a", "a"], x=[5.0, 5.0], y=[0.0, 17.0])
    grid = binning.density_grid(df, "x", "y", ["key"], 25)
    assert sorted(values(grid, "x_bin", "y_bin")) == [(0, 0), (0, 24)]
    hexagons = binning.hexbin(df, "x", "y", 30)
    actual = sorted(values(hexagons, "cell_x", "cell_y", "center_x", "center_y"))
    assert actual == [(0, 0, 5.0, 0.0), (0, 34, 5.0, 17.0)]


def test_hexbin_assigns_boundary_point_to_odd_cell(spark):
    df = make_dataframe(spark, x=[0.0, 30.0, 0.4, 0.3], y=[0.0, 17.0, 0.2, 0.2])
    actual = sorted(
        values(binning.hexbin(df, "x", "y", 30), "cell_x", "cell_y", "observations")
    )
    assert actual == [(0, 0, 2), (1, 1, 1), (60, 34, 1)]


def test_summary_statistics_are_rounded_to_one_decimal(spark):
    df = make_dataframe(spark, key=list("aaaabc"), x=[1.0, 2.0, 3.0, 4.0, 7.0, None])
    summary_df = profiling.describe_readings(df, "x", ["key"]).orderBy("key")
    assert values(summary_df, "readings", "mean", "std", "q1", "median", "q3") == [
        (4, 2.5, 1.3, 1.8, 2.5, 3.2),
        (1, 7.0, None, 7.0, 7.0, 7.0),
        (0, None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("x", "y", "expected"),
    [
        ([1, 2, 3, 4, np.nan], [1, 3, 2, 4, 9], (4, 0.8, 1.885618083, 0.2, False)),
        ([0.1, 0.2, 0.7], [0.9, 0.8, 0.3], (3, -1.0, None, 0.0, True)),
        ([0.1, 0.1, 0.1], [1, 2, 3], (3, None, None, None, None)),
        ([1, 2], [3, 5], (2, None, None, None, None)),
        ([], [], (0, None, None, None, None)),
    ],
)
def test_pearson_test(spark, x, y, expected):
    df = make_dataframe(spark, x=np.array(x, float), y=np.array(y, float)).repartition(
        4
    )
    assert tuple(pearson_test(df, "x", "y").first()) == pytest.approx(expected)


def test_correlation_matrix_uses_pairwise_complete_observations(spark):
    df = make_dataframe(spark, b=[1, 3, 2, 4], a=[1, 2, 3, 4], c=[None, 5, 5, None])
    matrix = correlation_matrix(df, ["b", "a", "c"]).orderBy("variable_a", "variable_b")
    assert [tuple(row) for row in matrix.collect()] == [
        ("a", "b", 4, pytest.approx(0.8)),
        ("a", "c", 2, None),
        ("b", "c", 2, None),
    ]


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(5000).select(col("id").cast("string").alias("name"))
    numbered_rows = collect_rows(ranking.number_rows(df, "name", "number", start=11))
    assert sorted(row["number"] for row in numbered_rows) == list(range(11, 5011))
    repartitioned_df = ranking.number_rows(
        df.repartition(3), "name", "number", start=11
    )
    assert_same_rows(collect_rows(repartitioned_df), numbered_rows)


def test_ties_are_broken_by_lowest_key(spark):
    df = make_dataframe(spark, name=["b", None, "a", "c"], n=[5, 5, 5, 2])
    assert values(ranking.top_k(df, "n", ["name"], 2), "place", "name") == [
        (1, "a"),
        (2, "b"),
    ]
    assert df.agg(ranking.leader(df.name, df.n)).first()[0] == "a"


def test_order_by_levels_drops_unknown_values_without_adding_missing_levels(spark):
    df = make_dataframe(spark, wind=["Strong", "Unknown", "Calm"])
    ordered_df = ranking.order_by_levels(
        df, "wind", ["Calm", "Light Air", "Strong"], "at"
    )
    assert values(ordered_df, "wind", "at") == [("Calm", 1), ("Strong", 3)]


def test_salted_lookup_matches_plain_and_broadcast_joins(spark):
    rare_keys = [str(i) for i in range(combine.MAX_HOT_KEYS + 50)]
    df = make_dataframe(
        spark, key=["hot"] * 500 + rare_keys + ["unknown", None]
    ).repartition(5)
    lookup_df = make_dataframe(
        spark, key=["hot", "unused", *rare_keys], x=range(len(rare_keys) + 2)
    )
    assert combine.broadcast_if_small(lookup_df, max_rows=2) is None
    salted_df = combine.Lookup(lookup_df, ["key"], max_rows=2).attach(df)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(df.join(lookup_df, "key", "left"))
    )
    assert_same_rows(
        collect_rows(salted_df),
        collect_rows(combine.Lookup(lookup_df, ["key"]).attach(df)),
    )


def test_deduplication_keeps_first_row_intact_and_is_idempotent(spark):
    df = make_dataframe(
        spark, at=[3, 1, 2, 4], key=[None, None, "", ""], note=["x", None, "y", "y"]
    )
    deduped_df = dedup.keep_first(df, ["key"], ["at"])
    assert sorted(values(deduped_df, "at", "note")) == [(1, None), (2, "y")]
    assert_same_rows(
        collect_rows(dedup.keep_first(deduped_df, ["key"], ["at"])),
        collect_rows(deduped_df),
    )
    assert sorted(values(dedup.drop_exact_duplicates(df, ["at"]), "at")) == [1, 2, 3]


def test_partial_duplicate_counts_can_be_merged(spark):
    df = make_dataframe(spark, at=[3, 1, 2, 4], key=[None, None, None, "a"])
    partial_counts = [
        dedup.count_copies(df.filter(predicate), ["key"], ["at"])
        for predicate in ("at > 1", "at = 1")
    ]
    merged_df = dedup.count_copies(
        combine.union_by_name(partial_counts), ["key"], ["at"]
    )
    assert sorted(values(merged_df, "at", "copies")) == [(1, 3), (4, 1)]


def test_reaggregated_counts_match_direct_counts(spark):
    df = make_dataframe(spark, a=[1, 1, 1, None], b=[1, 1, 2, 2])
    assert_same_rows(
        collect_rows(count_by_keys(count_by_keys(df, "a", "b"), "a")),
        collect_rows(count_by_keys(df, "a")),
    )


def test_asof_join_takes_all_columns_from_the_same_record(spark):
    left_df = make_dataframe(spark, key=list("aaaaab"), at=[1, 2, 2, 9, None, 9])
    right_df = make_dataframe(
        spark,
        key=list("aaaa"),
        at=[2, 2, 5, 10],
        version=[2, 1, 1, 1],
        x=[20, 21, None, 9],
    )
    joined_df = asof_join(left_df, right_df, ["key"], "at", newest=["version"]).orderBy(
        "key", "at"
    )
    assert values(joined_df, "at", "version", "x") == [
        (None, None, None),
        (1, None, None),
        (2, 2, 20),
        (2, 2, 20),
        (9, 1, None),
        (9, None, None),
    ]


def test_describe_table_and_preview(spark):
    df = make_dataframe(
        spark, wind=["calm", "leaves, in motion", "leaves"], mph=[0, 9, 8]
    )
    column_info = values(
        profiling.describe_table(df), "column_name", "column_type", "is_numeric"
    )
    assert column_info == [("wind", "string", False), ("mph", "bigint", True)]
    assert values(profiling.preview(df, 3, "wind LIKE '%in motion%'"), "mph") == [9]
    assert profiling.preview(df, 2).count() == 2
