"""Check that streaming jobs match batch results regardless of arrival order or restarts."""

from contextlib import suppress
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallywing.operators.dedup import count_copies
from tallywing.streaming import activity, sightings, sinks, warehouse, workbooks
from tallywing.streaming.inbox import replay, watch_folder
from tallywing.streaming.sinks import MergedTable, StreamFolder
from tallywing.warehouse.integrity import count_orphaned_facts
from tallywing.warehouse.star import OBSERVER_TABLE, PLOT_TABLE, SPECIES_TABLE, Star
from tests.support.compare import assert_same_rows, collect_rows, values
from tests.support.files import xlsx
from tests.support.tables import make_arrow_table, table


class StreamingFileSource:
    """A test file source that reads each delivered file as one micro-batch."""

    def __init__(self, spark, parent_dir, name):
        self._name, self._folder = name, parent_dir / name
        self._folder.mkdir()
        schema = table(spark, name).schema
        self.stream = watch_folder(spark, self._folder, schema, files_per_batch=1)

    def deliver(self, *rows):
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(self._name, rows), self._folder / f"{file_index}.parquet"
        )


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a runner that fails a job between a batch's write and commit, then restarts it."""

    def run(start_job):
        original_start = StreamFolder.start

        def start_with_failure(folder, stream, write_batch, *args, **kwargs):
            def write_and_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise RuntimeError("stopped by the test")

            return original_start(folder, stream, write_and_fail, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(StreamFolder, "start", start_with_failure)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start_job().awaitTermination()
        start_job().awaitTermination()

    return run


def test_streamed_workbooks_are_ingested_exactly_once(spark, tmp_path, run_with_a_stop):
    input_dir = tmp_path / "grassland society"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    content = xlsx({"OAKS": [["Sex"], ["Male"], ["Female"]]})

    def start_job():
        habitat_overrides = [(input_dir / "Old Forest Park.xlsx", "Grassland")]
        return workbooks.watch_workbooks(
            spark, input_dir, output_dir, habitat_overrides
        )

    (input_dir / "z_FOREST.XLSX").write_bytes(content)
    start_job().awaitTermination()
    (input_dir / "Old Forest Park.xlsx").write_bytes(content)
    (input_dir / "_forest.xlsx").write_bytes(content)
    # Simulate two interrupted transfers: an empty file and a truncated file.
    (input_dir / "zero_forest.xlsx").write_bytes(b"")
    (input_dir / "cut_forest.xlsx").write_bytes(content[:100])
    run_with_a_stop(start_job)

    raw_df = workbooks.read_raw_rows(spark, output_dir).orderBy("workbook_id", "row_no")
    assert values(raw_df, "habitat_source", "sex") == [
        (habitat, sex)
        for habitat in ("Forest", "Grassland")
        for sex in ("Male", "Female")
    ]
    inventory_df = spark.read.parquet(f"{output_dir}/{workbooks.SHEETS}")
    [unreadable_file] = values(
        inventory_df.filter("status = 'unreadable'"), "file_name"
    )
    assert unreadable_file.endswith("cut_forest.xlsx")
    skipped_files = values(
        spark.read.parquet(f"{output_dir}/{workbooks.UNREAD}"), "file_name"
    )
    assert sorted(name.split("/")[-1] for name in skipped_files) == [
        "_forest.xlsx",
        "zero_forest.xlsx",
    ]


def test_upsert_keeps_first_occurrence_when_it_arrives_late(
    spark, tmp_path, run_with_a_stop
):
    forest, grassland = (
        StreamingFileSource(spark, tmp_path, f"{h}_sheets")
        for h in ("forest", "grassland")
    )
    output_dir = tmp_path / "out"

    def start_job():
        return sightings.upsert_sightings(
            forest.stream, grassland.stream, str(output_dir)
        )

    grassland.deliver({"row_id": 1}, {"row_id": 2, "survey_date": "2016-06-01"})
    forest.deliver({"row_id": 9}, {"row_id": 8, "survey_date": None})
    start_job().awaitTermination()
    forest.deliver(
        {"row_id": 5, "survey_date": "5/22/2018"}, {"row_id": 7, "survey_date": "?"}
    )
    run_with_a_stop(start_job)

    sightings_df = sightings.read_sightings(spark, str(output_dir))
    assert sorted(values(sightings_df, "habitat_source", "row_id", "copies")) == [
        ("Forest", 5, 3),
        ("Forest", 7, 2),
        ("Grassland", 2, 1),
    ]


def count_rows_written(folder, action):
    """Run the action and count the rows in new Parquet files anywhere under the folder."""
    existing_files = set(folder.rglob("*.parquet"))
    action()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(folder.rglob("*.parquet")) - existing_files
    )


def test_incremental_merges_write_only_changed_rows(spark, tmp_path):
    table_names = ("forest_sheets", "grassland_sheets", "staging_rows")
    forest, grassland, staging = (
        StreamingFileSource(spark, tmp_path, name) for name in table_names
    )
    plots = [{"plot_name": str(i), "location_type": "Forest"} for i in range(500)]

    def upsert():
        streams = forest.stream, grassland.stream
        sightings.upsert_sightings(*streams, tmp_path / "a").awaitTermination()

    def merge():
        warehouse.merge_into_star(staging.stream, tmp_path / "b").awaitTermination()

    def run_jobs_and_count_rows():
        return count_rows_written(tmp_path / "a", upsert), count_rows_written(
            tmp_path / "b" / PLOT_TABLE, merge
        )

    forest.deliver(*plots)
    staging.deliver(*plots[1:])
    assert run_jobs_and_count_rows() == (500, 499)
    forest.deliver(plots[7])
    staging.deliver(*plots[:50])
    assert run_jobs_and_count_rows() == (1, 1)
    assert sightings.read_sightings(spark, tmp_path / "a").count() == 500


def test_merged_table_compacts_in_tiers_and_recovers_from_failure_after_each_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "SEGMENTS_PER_TIER", 2)
    original_write_table = sinks.write_table
    failed_paths = set()

    def write_and_fail_once(df, path):
        original_write_table(df, path)
        if path not in failed_paths:
            failed_paths.add(path)
            raise RuntimeError("stopped by the test")

    def open_table():
        merge = partial(count_copies, keys=["key"], order=["first"])
        schema = dict.fromkeys(["key", "first", "copies"], "long")
        return MergedTable(
            StreamFolder(spark, tmp_path), "counts", schema, merge, "key"
        )

    monkeypatch.setattr(sinks, "write_table", write_and_fail_once)
    counts_table = open_table()
    for batch_id in range(6):
        updates_df = spark.range(batch_id + 1).selectExpr(
            "id AS key", f"{batch_id}L AS first"
        )
        for _ in range(4):
            with suppress(RuntimeError):
                counts_table.upsert(updates_df, batch_id)
        assert sorted(open_table().read().collect()) == [
            (key, key, batch_id + 1 - key) for key in range(batch_id + 1)
        ]
    active_segments = {file.split("/")[-2] for file in counts_table.read().inputFiles()}
    assert active_segments == {"batches-0-3-tier-2", "batches-4-5-tier-1"}
    assert len(list((tmp_path / "counts").iterdir())) == 4


def test_incremental_star_load_preserves_surrogate_keys(
    spark, tmp_path, run_with_a_stop
):
    staging = StreamingFileSource(spark, tmp_path, "staging_rows")
    output_dir = str(tmp_path / "out")

    def start_job():
        return warehouse.merge_into_star(staging.stream, output_dir)

    def read_observer_ids():
        observers_df = warehouse.read_star(spark, output_dir).table(OBSERVER_TABLE)
        return values(
            observers_df.orderBy("observer_id"), "observer_id", "observer_name"
        )

    staging.deliver({"observer": "Zed"}, {"observer": "Zed"}, {"observer": "Mia"})
    start_job().awaitTermination()
    initial_ids = read_observer_ids()
    assert (
        count_orphaned_facts(warehouse.read_star(spark, output_dir))
        .first()
        .orphaned_plot
        == 3
    )
    staging.deliver(
        {"common_name": "Early Wren", "location_type": "Forest"}, {"observer": "Zed"}
    )
    run_with_a_stop(start_job)

    star = warehouse.read_star(spark, output_dir)
    assert read_observer_ids() == [*initial_ids, (3, "Ada")]
    assert len(set(values(star.facts, "observation_id"))) == 5
    observer_names = values(star.join(star.facts, OBSERVER_TABLE), "observer_name")
    assert sorted(observer_names) == ["Ada", "Mia", "Zed", "Zed", "Zed"]
    assert values(star.table(SPECIES_TABLE), "common_name") == ["Early Wren"]
    assert values(star.table(PLOT_TABLE), "plot_name") == ["OAKS-1"]

    staging.deliver({"location_type": "Grassland"})
    start_job().awaitTermination()
    updated_star = warehouse.read_star(spark, output_dir)
    assert updated_star.facts.count() == 6
    for name in (SPECIES_TABLE, PLOT_TABLE):
        assert updated_star.table(name).inputFiles() == star.table(name).inputFiles()


def test_incremental_star_load_matches_full_load(spark, awkward_data, tmp_path):
    path = f"{awkward_data}/staging_rows.parquet"
    warehouse.merge_into_star(
        replay(spark, path, batches=4), str(tmp_path)
    ).awaitTermination()
    streamed_star = warehouse.read_star(spark, str(tmp_path))
    batch_star = Star.from_staging(spark.read.parquet(path))

    facts_df = streamed_star.facts_with(OBSERVER_TABLE)
    assert_same_rows(
        collect_rows(facts_df.select(batch_star.facts.columns)),
        collect_rows(batch_star.facts),
    )
    assert len(set(values(facts_df, "observation_id"))) == facts_df.count()
    for name in (SPECIES_TABLE, PLOT_TABLE):
        assert_same_rows(
            collect_rows(streamed_star.table(name)),
            collect_rows(batch_star.table(name)),
        )


def test_future_date_does_not_cause_rows_to_be_dropped_as_late(
    spark, tmp_path, run_with_a_stop
):
    source = StreamingFileSource(spark, tmp_path, "observations")
    output_dir = str(tmp_path / "out")

    def start_job():
        return activity.track_daily_activity(source.stream, output_dir)

    def read_daily_metrics():
        activity_df = activity.read_daily_activity(spark, output_dir).orderBy(
            "survey_date"
        )
        return values(
            activity_df, "observations", "at_risk_observations", "unique_species"
        )

    source.deliver({}, {"survey_date": date(2918, 5, 22)})
    start_job().awaitTermination()
    assert read_daily_metrics() == [(1, 0, 1), (1, 0, 1)]
    at_risk_row = {"scientific_name": "Avis rara", "at_risk": True}
    source.deliver({}, at_risk_row, {"scientific_name": None})
    run_with_a_stop(start_job)
    assert read_daily_metrics() == [(4, 1, 2), (1, 0, 1)]


def test_daily_activity_does_not_modify_caller_session_conf(
    spark, tmp_path, monkeypatch
):
    source = StreamingFileSource(spark, tmp_path, "observations")
    source.deliver({})
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        spark.conf, "set", lambda *setting: pytest.fail(f"{setting} was set")
    )
    query = activity.track_daily_activity(
        source.stream, tmp_path / "out", state_partitions=3
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("files", "partitions"), [(1, []), (6, []), (3, ["parity"])])
def test_replay_emits_each_row_once_across_batches(spark, tmp_path, files, partitions):
    source_path = str(tmp_path / "archive")
    batches = []
    source_df = spark.range(300, numPartitions=files).selectExpr(
        "id", "id % 2 AS parity"
    )
    source_df.write.parquet(source_path, partitionBy=partitions)

    def collect_batch(batch_df, _):
        batches.append(values(batch_df, "id", "parity"))

    StreamFolder(spark, tmp_path).start(
        replay(spark, source_path, 3), collect_batch
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == [(i, i % 2) for i in range(300)]
