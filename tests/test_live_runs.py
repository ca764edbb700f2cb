"""Test jobs on growing tables, covering out-of-order input and long-running queries. All rows are synthetic."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from sluiceway.jobs import joins, running, stream_windows, topics, words
from sluiceway.jobs.board import AlarmBoard
from sluiceway.session import session_settings
from sluiceway.sinks.tables import BatchTable
from sluiceway.sources.files import BATCH_BYTES_SETTING
from sluiceway.sources.tables import SCHEMAS
from sluiceway.streaming.queries import OutOfOrderError
from sluiceway.streaming.runs import resume
from tests.awkward_tables import EPOCH, write_tables
from tests.exact_jobs import EXACT_JOBS
from tests.support import to_multiset, query_rows, table


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def resume_with_rows(job, spark, folder, table_name, rows):
    return resume(
        job,
        spark,
        write_tables(folder / "tables", {table_name: rows}),
        folder / "state",
    )


def write_rows_atomically(spark, data_dir, table_name, rows):
    """Append rows atomically so that a running query never reads a partially written file."""
    table(spark, SCHEMAS[table_name], rows).coalesce(1).write.parquet(
        f"{data_dir}/{table_name}.parquet", "append"
    )


@contextmanager
def staying_up(job, spark, data_dir, folder):
    """Run a job in a background thread and yield a function that waits for it to catch up. Stop the query on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(resume, job, spark, data_dir, folder, "100 milliseconds")
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        query = future.result() if future.done() else spark.streams.active[0]
        try:
            yield lambda: (query.processAllAvailable(), query.processAllAvailable())
            assert query.isActive
        finally:
            query.stop()
        future.result()


def test_row_before_checkpointed_position_fails_batch(spark, tmp_path):
    job = running.running_level_total
    resume_with_rows(
        job,
        spark,
        tmp_path,
        "sensor_lines",
        [(seq, f"s1,0,{seq}", EPOCH) for seq in (30, 40)],
    )
    with pytest.raises(
        StreamingQueryException, match=r"OutOfOrderError.*\[1\].*\[40\]"
    ):
        resume_with_rows(
            job,
            spark,
            tmp_path,
            "sensor_lines",
            [(seq, f"s1,0,{seq}", EPOCH) for seq in (1, 50)],
        )
    assert (
        BatchTable(spark, tmp_path / "state" / job.__name__ / "output").read().count()
        == 2
    )


def test_unseen_offset_below_latest_offset_fails_batch(spark, tmp_path):
    def consume(*offsets):
        records = [(offset, 0, None, b"line", None, EPOCH) for offset in offsets]
        return resume_with_rows(
            topics.topic_consume, spark, tmp_path, "topic_records", records
        )

    consume(1, 9)
    assert sorted(row.log_offset for row in consume(1, 10).collect()) == [1, 9, 10]
    with pytest.raises(StreamingQueryException, match=r"OutOfOrderError.*\{0: 5\}"):
        consume(5, 11)


def test_window_relay_waits_for_slowest_shard_and_writes_late_readings_to_side_output(
    spark, tmp_path
):
    def run_relay(*records):
        rows = [
            (offset, shard, None, b"s1,0,5", None, EPOCH + timedelta(seconds=seconds))
            for shard, offset, seconds in records
        ]
        return resume_with_rows(
            topics.topic_window_relay, spark, tmp_path, "topic_records", rows
        ).collect()

    assert run_relay((0, 1, 1), (0, 2, 13), (1, 1, 12)) == []
    assert run_relay((0, 3, 2), (1, 2, 3), (1, 3, 13)) == [("s1", 10, 2, 10)]
    late_df = BatchTable(
        spark, tmp_path / "state" / "topic_window_relay" / "late"
    ).read()
    assert late_df.select("shard", "log_offset").collect() == [(0, 3)]


def test_row_dropped_by_watermark_raises_out_of_order_error(spark, tmp_path):
    job = stream_windows.arrival_window_sum
    resume_with_rows(
        job,
        spark,
        tmp_path,
        "sensor_lines",
        [(0, "s1,0,5", EPOCH + timedelta(seconds=60))],
    )
    with pytest.raises(OutOfOrderError):
        resume_with_rows(job, spark, tmp_path, "sensor_lines", [(1, "s1,0,5", EPOCH)])


@pytest.mark.parametrize(
    "name",
    [
        "running_level_histogram",
        "topic_consume_committed",
        "gate_window_join",
        "gate_interval_join_late",
        "dynamic_threshold_alerts",
        "idle_shard_windows",
        "ordered_stream_windows",
    ],
)
def test_backlog_of_unordered_files_matches_single_run(
    spark, awkward_dir, tmp_path, name
):
    [job] = [job for job in EXACT_JOBS if job.__name__ == name]
    with session_settings(spark, {BATCH_BYTES_SETTING: 1}):
        assert to_multiset(resume(job, spark, awkward_dir, tmp_path)) == Counter(
            query_rows(awkward_dir, EXACT_JOBS[job])
        )


def test_word_counts_are_emitted_while_query_is_running(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", {})
    output_table = BatchTable(spark, tmp_path / "word_count_running/output")
    with staying_up(words.word_count_running, spark, data_dir, tmp_path) as catch_up:
        for seq in (1, 2):
            write_rows_atomically(
                spark, data_dir, "text_lines", [(seq, "water", EPOCH)]
            )
            catch_up()
            assert (seq, 0, "water", seq) in to_multiset(output_table.read())


def test_join_match_is_emitted_while_query_is_running(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", {})
    job = joins.gate_interval_join_low_latency
    with staying_up(job, spark, data_dir, tmp_path) as catch_up:
        write_rows_atomically(spark, data_dir, "gate_moves", [(1, "s1", 10, EPOCH)])
        catch_up()
        write_rows_atomically(spark, data_dir, "readings", [(2, "s1", 12, 7, 1, EPOCH)])
        catch_up()
        assert spark.read.parquet(
            str(tmp_path / job.__name__ / "output")
        ).collect() == [(1, 2, "s1", 10, 12, 7)]


def test_running_alarm_board_applies_new_threshold_to_idle_sensor(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"sensor_lines": [(1, "s1,5,8", EPOCH), (2, "s1,4,30", EPOCH)]}
    )
    source_paths = (
        f"{data_dir}/sensor_lines.parquet",
        f"{data_dir}/threshold_lines.parquet",
    )
    with AlarmBoard(
        spark, *source_paths, tmp_path / "board", "100 milliseconds"
    ) as board:
        board.catch_up()
        assert board.read().collect() == [("s1", 1, 5, 8, 0, True)]
        write_rows_atomically(
            spark, data_dir, "threshold_lines", [(1, "8", EPOCH), (2, "high", EPOCH)]
        )
        board.catch_up()
        assert board.read().collect() == [("s1", 1, 5, 8, 8, False)]
    assert not board.query.isActive
