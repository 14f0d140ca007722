from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_tables,
    write_data_dir,
)


@pytest.fixture(scope="session")
def folders(tiny_data, tmp_path_factory):
    """Return data directories for the realistic, edge-case and empty corpora."""
    return {
        "realistic": tiny_data,
        "odd": write_data_dir(
            tmp_path_factory.mktemp("odd"),
            CONFLICTING_COLUMN_NAMES,
            **make_edge_case_tables()
        ),
        "empty": write_data_dir(tmp_path_factory.mktemp("nothing")),
    }


@pytest.fixture(params=["realistic", "odd", "empty"])
def folder(request, folders):
    return folders[request.param]


@pytest.fixture(scope="session")
def result_of(spark, folders):
    """Yield a function that returns a query's rows for one data directory.

    To save time, each query runs on all three directories concurrently and its results are cached.
    """

    @cache
    def submit_query(query):
        return {
            path: pool.submit(
                lambda path: query(spark, path).toArrow().to_pylist(), path
            )
            for path in folders.values()
        }

    with ThreadPoolExecutor(len(folders)) as pool:
        yield lambda query, path: submit_query(query)[path].result()
