import os

import pytest

from tallywing.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Xms2g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone; this one has DST transitions that skip midnight.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


def _get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def large_data():
    """Return a data directory with enough labelled rows to evaluate a classifier."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def sample_data():
    """Return a data directory with realistic tables."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_data():
    """Return a data directory with realistic tables, one tenth the size of `sample_data`."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Return a data directory in which most values are edge cases."""
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Return a data directory with empty tables."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_data", "awkward_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
