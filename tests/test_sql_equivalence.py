"""Check that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallywing.catalogue import discover_queries
from tallywing.sql_checks import equivalent_sql
from tests.support.compare import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if equivalent_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark, any_data):
    """Yield a future per selected query. Running them concurrently saves minutes on small data."""
    tests = [item for item in request.session.items if item.module is request.module]
    selected_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, any_data).toArrow(), QUERIES[name])
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(results, any_data, name):
    expected = run_sql(any_data, equivalent_sql(QUERIES[name]))
    assert_same_rows(results[name].result().to_pylist(), expected)
