"""Tests for table, text archive, custom writer and Kafka sinks, including partial failures."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from sluiceway.functions.aggregates import register_aggregate
from sluiceway.jobs.tables import (
    WINDOW_KEY,
    WINDOW_TOTALS_SCHEMA,
    backfill_late_readings,
    newest_per_sensor,
)
from sluiceway.operators.sql import start_streaming_upsert
from sluiceway.sinks import tables
from sluiceway.sinks.files import (
    MAX_OPEN_FILES,
    read_text_archive,
    start_text_archive,
    write_lines,
)
from sluiceway.sinks.tables import BatchTable, MergedTable, UpsertTable
from sluiceway.sinks.topics import KafkaTopic, get_header, to_messages
from sluiceway.sinks.writers import FolderWriter, start_foreach_writer
from sluiceway.sources.files import read_lines
from sluiceway.storage import Location
from tests.awkward_tables import EPOCH
from tests.support import to_multiset, stream, table

LINES_SCHEMA = "line string, arrival_time timestamp"


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        BatchTable(spark, tmp_path).read()
    BatchTable(spark, tmp_path).append(spark.range(1), 0)
    with pytest.raises(PySparkException):
        BatchTable(spark, tmp_path).append(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) AS id"), 1
        )
    assert to_multiset(BatchTable(spark, tmp_path).read()) == Counter([(0,)])
    for _ in range(2):
        BatchTable(spark, tmp_path).append(spark.range(1, 2), 1)
    assert to_multiset(BatchTable(spark, tmp_path).read()) == Counter([(0,), (1,)])


def test_table_removes_only_its_own_superseded_snapshots(spark, tmp_path):
    BatchTable(spark, tmp_path).replace(spark.range(1), 0)
    resumed_table = BatchTable(spark, tmp_path)
    for batch_id in (1, 2, 9, 10):
        resumed_table.replace(spark.range(batch_id), batch_id)
    assert sorted(int(path.name.split("-")[0]) for path in tmp_path.glob("[0-9]*")) == [
        0,
        9,
        10,
    ]
    assert (resumed_table.read_before(10).count(), resumed_table.read().count()) == (
        9,
        10,
    )


def test_merge_keeps_latest_reading_across_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_BATCHES", 2)
    batches = [
        [("a", 1, 5), ("b", 2, 1)],
        [("a", 3, 4)],
        [("b", 4, 1)],
        [("a", 1, 5), ("c", 5, 0)],
    ]
    for batch_id in (0, 1, 2, 2, 3):
        batch_df = table(spark, "id string, seq bigint, ts bigint", batches[batch_id])
        MergedTable(spark, tmp_path, newest_per_sensor).merge(batch_df, batch_id)
    assert list(tmp_path.glob("2-all-*"))
    merged_df = MergedTable(spark, tmp_path, newest_per_sensor).read()
    assert to_multiset(merged_df) == Counter([("a", 1, 5), ("b", 4, 1), ("c", 5, 0)])


def test_dataframe_query_upsert_replaces_stale_sums(spark, tmp_path):
    stream_df = stream(
        spark,
        tmp_path / "in",
        "id int, vc int",
        [[(1, 5), (None, 1)], [(1, -7)], [(2, None)]],
    )
    target = UpsertTable(spark, tmp_path / "sums", "id int, total bigint", ["id"])
    assert target.read().isEmpty()
    start_streaming_upsert(
        spark,
        stream_df.groupBy("id").agg(F.sum("vc").alias("total")),
        target,
        tmp_path / "cp",
    ).awaitTermination()
    assert to_multiset(target.read()) == Counter([(1, -2), (None, 1), (2, None)])


def test_sql_text_is_passed_to_spark_unchanged(spark, tmp_path):
    register_aggregate(spark, "tallied", "count({0})")
    stream(spark, tmp_path / "in", "id int", [[(1,), (1,)]]).createOrReplaceTempView(
        "arrived_ids"
    )
    sql = "WITH tallied (id, n) AS (SELECT id, count(*) FROM arrived_ids GROUP BY id) SELECT * FROM tallied"
    target = UpsertTable(spark, tmp_path / "counts", "id int, n bigint", ["id"])
    start_streaming_upsert(spark, sql, target, tmp_path / "cp").awaitTermination()
    assert to_multiset(target.read()) == Counter([(1, 2)])


def test_aggregate_recovers_from_failure_between_write_and_checkpoint(spark, tmp_path):
    class FailingUpsertTable(UpsertTable):
        def upsert(self, df, batch_id):
            super().upsert(df, batch_id)
            raise OSError("failing on purpose")

    counts_df = (
        stream(spark, tmp_path / "in", "id int", [[(1,), (2,)], [(1,)]])
        .groupBy("id")
        .count()
    )
    table_args = spark, tmp_path / "counts", "id int, count bigint", ["id"]
    with pytest.raises(StreamingQueryException):
        start_streaming_upsert(
            spark, counts_df, FailingUpsertTable(*table_args), tmp_path / "cp"
        ).awaitTermination()
    start_streaming_upsert(
        spark, counts_df, UpsertTable(*table_args), tmp_path / "cp"
    ).awaitTermination()
    assert to_multiset(UpsertTable(*table_args).read()) == Counter([(1, 2), (2, 1)])


def test_late_reading_backfill_is_idempotent(spark, tmp_path):
    totals = UpsertTable(spark, tmp_path, WINDOW_TOTALS_SCHEMA, WINDOW_KEY)
    totals.upsert(
        table(
            spark, WINDOW_TOTALS_SCHEMA, [("a", 10, 2, 7, 0, 0), ("b", 10, 1, 1, 0, 0)]
        ),
        0,
    )
    late_df = table(
        spark, "id string, window_end bigint, vc int", [("a", 10, 5), ("a", 20, 1)]
    )
    for version in (1, 2):
        backfill_late_readings(totals, late_df, version)
        assert to_multiset(totals.read()) == Counter(
            [("a", 10, 3, 12, 1, 5), ("a", 20, 1, 1, 1, 1), ("b", 10, 1, 1, 0, 0)]
        )


def test_text_files_preserve_leading_byte_order_mark(spark, tmp_path):
    lines_df = table(
        spark, "line string", [("\ufeffa",), ("\ufeff",), ("",), (" b ",)]
    ).repartition(2)
    write_lines(lines_df, tmp_path / "text")
    assert to_multiset(read_lines(spark, tmp_path / "text")) == to_multiset(lines_df)


def test_text_archive_rolls_files_by_size(spark, tmp_path):
    texts = ["\ufeff", "", "水" * 50, *[f"line {number} é" for number in range(40)], ""]
    stream_df = stream(
        spark, tmp_path / "in", LINES_SCHEMA, [[(text, EPOCH) for text in texts]]
    )
    start_text_archive(
        stream_df, tmp_path / "out", tmp_path / "cp", None, max_file_bytes=64
    ).awaitTermination()

    lines_per_file = [
        path.read_bytes().splitlines(keepends=True)
        for path in tmp_path.glob("out/hour_bucket=*/part-*")
    ]
    assert all(sum(map(len, lines[:-1])) < 64 for lines in lines_per_file)
    assert sum(sum(map(len, lines)) < 64 for lines in lines_per_file) <= 1
    (tmp_path / "out" / "hour_bucket=1970-01-01 00" / "part-unfinished.txt").write_text(
        "never committed\n"
    )
    assert to_multiset(
        read_text_archive(spark, tmp_path / "out").select("line")
    ) == Counter((text,) for text in texts)


def test_text_archive_handles_more_partitions_than_max_open_files(spark, tmp_path):
    times = [EPOCH + timedelta(hours=hour) for hour in range(MAX_OPEN_FILES + 2)]
    stream_df = stream(
        spark,
        tmp_path / "in",
        LINES_SCHEMA,
        [[(f"{time:%Y-%m-%d %H}", time) for time in times]],
    )
    start_text_archive(
        stream_df, tmp_path / "out", tmp_path / "cp", None
    ).awaitTermination()
    assert read_text_archive(spark, tmp_path / "out").filter(
        "line = hour_bucket"
    ).count() == len(times)


def test_failed_writer_is_closed_and_delivers_exactly_once_after_restart(
    spark, tmp_path
):
    stream_df = stream(spark, tmp_path / "in", "n int", [[(1,), (2,)], [(3,), (4,)]])
    output_dir = Location(spark, tmp_path / "out")
    close_log = tmp_path / "closed"

    class FailingWriter(FolderWriter):
        def write(self, row):
            if row.n == 4:
                raise OSError("failing on purpose")
            super().write(row)

        def close(self, error):
            close_log.write_text(str(error))
            super().close(error)

    with pytest.raises(StreamingQueryException):
        start_foreach_writer(
            stream_df, FailingWriter(output_dir, stream_df.schema), tmp_path / "cp"
        ).awaitTermination()
    assert close_log.read_text() == "failing on purpose"
    start_foreach_writer(
        stream_df, FolderWriter(output_dir, stream_df.schema), tmp_path / "cp"
    ).awaitTermination()
    expected = [
        (1, "batch-0-task-0"),
        (2, "batch-0-task-0"),
        (3, "batch-1-task-0"),
        (4, "batch-1-task-0"),
    ]
    assert to_multiset(spark.read.parquet(str(output_dir))) == Counter(expected)


def test_kafka_read_deduplicates_resent_messages_but_keeps_equal_payloads(
    spark, tmp_path, monkeypatch
):
    # No broker is available, so stub the Kafka connector with one Parquet directory per topic.
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda self, topic: self.parquet(f"{tmp_path}/topic={topic}", "append"),
    )
    monkeypatch.setattr(
        DataFrameReader, "load", lambda self, **_: self.parquet(str(tmp_path))
    )
    topic = KafkaTopic(spark, "broker.invalid:9092", "t")
    lines_df = table(spark, "seq bigint, line string", [(1, "é"), (2, "é"), (3, "")])
    for _ in range(2):
        topic.publish(to_messages(lines_df, F.col("line"), {"seq": F.col("seq")}), 0)
    consumed_df = topic.read().select("topic", get_header("seq"), "key", F.hex("value"))
    assert to_multiset(consumed_df) == Counter(
        [("t", "1", None, "C3A9"), ("t", "2", None, "C3A9"), ("t", "3", None, "")]
    )
