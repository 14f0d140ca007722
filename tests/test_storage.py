"""Tests for writing intermediate tables to shared storage and cleaning them up."""

from types import SimpleNamespace

import pytest

from tallywing import storage


def make_mock_cluster_session(**conf):
    """Return a mock session with a YARN master and the given configuration."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_temp_path_uses_configured_checkpoint_dir():
    session = make_mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.new_temp_path(session, "report").startswith(
        "hdfs:///shared/tallywing-report-"
    )


def test_cluster_temp_path_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_temp_path(make_mock_cluster_session(), "report")


def test_scratch_tables_are_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), storage.Scratch(spark) as scratch:
        file_path = scratch.store(spark.range(3)).inputFiles()[0]
        assert storage.exists(spark, file_path)
        raise ZeroDivisionError
    assert not storage.exists(spark, file_path)
    assert storage.exists(spark, storage.get_shared_folder(spark))


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    for num_rows in (3, 2):
        assert (
            storage.write_table(spark.range(num_rows), str(tmp_path / "empty")).count()
            == num_rows
        )
    (tmp_path / "notes.txt").write_text("not a table")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            storage.write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "not a table"


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        storage.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
