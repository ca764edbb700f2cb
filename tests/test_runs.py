"""Tests for replays, resumed runs, work folders, session settings and the CLI."""

from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from sluiceway.__main__ import main
from sluiceway.jobs import discover_jobs
from sluiceway.session import session_settings
from sluiceway.sources.files import BATCH_BYTES_SETTING
from sluiceway.storage import SHARED_FOLDER_SETTING, Location, new_work_folder
from sluiceway.streaming.queries import start
from sluiceway.streaming.replay import Replay
from sluiceway.streaming.runs import StreamRun, resume
from tests.awkward_tables import EPOCH, write_tables
from tests.exact_jobs import EXACT_JOBS
from tests.support import to_multiset, query_rows
from tests.test_open_jobs import OPEN_JOBS


def test_sources_are_replayed_in_order_with_aligned_batches(spark, tmp_path):
    sources = {
        "even": spark.range(0, 600, 2).repartition(3),
        "odd": spark.range(1, 600, 2),
    }
    replay = Replay(
        sources, ["id"], Location(spark, tmp_path), batches=4, files_per_batch=3
    )
    batches = []
    writer = replay.stream("even").union(replay.stream("odd")).writeStream
    writer.foreachBatch(
        lambda batch_df, _: batches.append(sorted(row.id for row in batch_df.collect()))
    )
    for fraction, expected_batch_count in ((0.5, 2), (1.0, 4)):
        replay.land(fraction)
        start(writer, tmp_path / "checkpoint").awaitTermination()
        assert len(batches) == expected_batch_count
    assert sum(batches, []) == list(range(600))


def test_failed_run_cleans_up_streams_caches_settings_and_staged_data(
    spark, stored_dir
):
    def failing_transform(df, state):
        df.count()
        raise OSError("failing on purpose")

    original_conf = spark.conf.getAll
    with pytest.raises(StreamingQueryException), StreamRun(
        spark, stored_dir, "readings", order=["seq"]
    ) as run:
        run.output(run.stream("readings"), failing_transform)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert run.folder.names() == ["checkpoint"]


def split_tables_in_half(tables):
    """Split each table in two, ordered by its first column. Markers lag, so transactions are open at the split."""
    first, second = {}, {}
    for name in (
        "readings",
        "sensor_lines",
        "text_lines",
        "topic_records",
        "topic_markers",
    ):
        rows = sorted(tables[name], key=lambda row: row[0])
        split_index = 10 if name == "topic_markers" else len(rows) // 2
        first[name], second[name] = rows[:split_index], rows[split_index:]
    return first, second


def test_resumable_run_leaves_last_window_open(spark, tmp_path):
    emitted = []
    for seq, arrival_seconds in enumerate([1, 2, 10]):
        line = (seq, "s1,0,5", EPOCH + timedelta(seconds=arrival_seconds))
        data_dir = write_tables(tmp_path / "tables", {"sensor_lines": [line]})
        emitted.append(
            resume(
                discover_jobs()["arrival_window_sum"],
                spark,
                data_dir,
                tmp_path / "state",
            ).collect()
        )
    assert emitted == [[], [], [("s1", 0, 10_000, "10")]]


@pytest.mark.parametrize(
    "name",
    [
        "site_stream_join",
        "sql_sum_insert",
        "weighted_score_average_stream",
        "sql_stream_score_bands",
    ],
)
def test_in_place_read_supports_multiple_micro_batches(spark, awkward_dir, name):
    job = discover_jobs()[name]
    with session_settings(spark, {BATCH_BYTES_SETTING: 1}):
        assert to_multiset(job(spark, awkward_dir)) == Counter(
            query_rows(awkward_dir, EXACT_JOBS[job])
        )


def test_relay_recovers_from_failure_at_custom_batch(spark, awkward_dir):
    relay = discover_jobs()["topic_relay_exactly_once"]
    assert to_multiset(relay(spark, awkward_dir, fail_after_batch=1)) == Counter(
        query_rows(awkward_dir, EXACT_JOBS[relay])
    )


def mock_cluster_session(conf):
    """Return a stub SparkSession that appears to run on a cluster."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_work_folders_are_unique_and_under_shared_folder():
    session = mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared"})
    first = str(new_work_folder(session))
    second = str(new_work_folder(session))
    assert first != second and first.startswith("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        new_work_folder(mock_cluster_session({}))


def test_every_job_is_tested():
    assert set(discover_jobs().values()) == {*EXACT_JOBS, *OPEN_JOBS}


def test_cli_lists_and_runs_jobs(spark, stored_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(
            ["run", "top_two_numbers", stored_dir, "--output", str(tmp_path / "result")]
        )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
