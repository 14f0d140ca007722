"""Tests that results with no exact SQL equivalent stay within their error bounds."""

import math

import numpy as np
import pytest

from tallywing.analyses import queries as analyses
from tallywing.cleaning import queries as cleaning
from tallywing.cleaning import rules
from tallywing.schema import SURVEY_KEY
from tallywing.warehouse.queries import dim_observer
from tests.support.compare import collect_rows, values
from tests.support.tables import read_rows


def test_approx_distinct_counts_are_within_five_percent(spark, any_data):
    groups = {("all", None): read_rows(any_data, "observations")}
    for row in groups["all", None]:
        if row["admin_unit_code"] is not None:
            groups.setdefault(("unit", row["admin_unit_code"]), []).append(row)
    estimates = collect_rows(analyses.approx_key_metrics(spark, any_data))
    assert len(estimates) == len(groups)

    metric_columns = {
        "species": ["scientific_name"],
        "plots": ["plot_name"],
        "observers": ["observer"],
    }
    for estimate in estimates:
        rows = groups[estimate["row_kind"], estimate["admin_unit_code"]]
        assert estimate["observations"] == len(rows)
        for metric, columns in (metric_columns | {"surveys": SURVEY_KEY}).items():
            exact_count = sum(
                None not in key
                for key in {tuple(row[c] for c in columns) for row in rows}
            )
            assert estimate[metric] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_quartiles_are_within_rank_error_bound(spark, any_data):
    df = cleaning.align_layouts(spark, any_data).withColumns(rules.readings())
    readings = {}
    for habitat, value in values(df, "habitat_source", "temperature"):
        if value is not None:
            readings.setdefault(habitat, []).append(value)
    estimates = collect_rows(cleaning.approx_temperature_fences(spark, any_data))
    assert len(estimates) == len(readings)

    for estimate in estimates:
        sorted_readings = sorted(readings[estimate["habitat_source"]])
        n = len(sorted_readings)
        q1 = estimate["q1_temp"]
        q3 = estimate["q3_temp"]
        assert estimate["readings"] == n
        for q, value in ((0.25, q1), (0.75, q3)):
            assert sorted_readings[math.floor((q - 0.001) * n) - 1] <= value
            assert value <= sorted_readings[math.ceil((q + 0.001) * n)]
        assert estimate["lower_fence"] == round((q1 - 1.5 * (q3 - q1)) * 10) / 10
        assert estimate["upper_fence"] == round((q3 + 1.5 * (q3 - q1)) * 10) / 10


def test_temperature_humidity_correlation_matches_numpy(spark, any_data):
    rows = read_rows(any_data, "observations")
    pairs = np.array(
        [(row["temperature"], row["humidity"]) for row in rows], float
    ).reshape(-1, 2)
    pairs = pairs[np.isfinite(pairs).all(axis=1)]
    [actual] = collect_rows(analyses.temperature_humidity_correlation(spark, any_data))
    assert actual.pop("pairs") == len(pairs)
    if len(pairs) < 3:
        assert set(actual.values()) == {None}
        return

    r = np.corrcoef(pairs.T)[0, 1]
    dof = len(pairs) - 2
    t = r * math.sqrt(dof / (1 - r * r))
    x = np.linspace(0, abs(t), 200_001)
    gamma_ratio = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
    density = (
        gamma_ratio / math.sqrt(dof * math.pi) * (1 + x * x / dof) ** (-(dof + 1) / 2)
    )
    p = 1 - 2 * np.trapezoid(density, x)
    assert actual.pop("significant") == (p < 0.05)
    assert actual == pytest.approx(
        {"pearson_r": r, "t_statistic": t, "p_value": round(p, 4)}
    )


def test_observer_ids_are_contiguous(spark, any_data):
    staging_rows = read_rows(any_data, "staging_rows")
    names = {(row["observer"] or "").strip(" ") for row in staging_rows} - {""}
    observers = collect_rows(dim_observer(spark, any_data))
    assert sorted(row["observer_name"] for row in observers) == sorted(names)
    assert sorted(row["observer_id"] for row in observers) == list(
        range(1, len(names) + 1)
    )
