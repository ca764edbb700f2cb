"""Tests for topic, generator and file sources."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sluiceway.jobs.words import WORD_COUNT_SQL, count_words_in_files, word_count_files
from sluiceway.sinks.tables import BatchTable
from sluiceway.sources.generators import SequenceField, UniformField, generate_rows
from sluiceway.sources.tables import SCHEMAS
from sluiceway.sources.topics import (
    FetchedLogSource,
    KafkaSource,
    Subscription,
    stream_watermarked_lines,
    from_kafka_columns,
    decode_record_lines,
    start_consumer,
)
from tests.awkward_tables import EPOCH
from tests.support import (
    to_multiset,
    run_available_now,
    collect_stream_rows,
    land,
    query_rows,
    table,
)

RECORDS_SCHEMA = SCHEMAS["topic_records"]


def make_record(offset, shard=0, txn=None, second=0, value=b"line"):
    return offset, shard, None, value, txn, EPOCH + timedelta(seconds=second)


def consume(source, subscription, work_dir):
    sink = BatchTable(source.spark, work_dir / "lines" / subscription.group)
    start_consumer(
        source, subscription, sink.append, work_dir / "groups"
    ).awaitTermination()
    return sorted(map(tuple, sink.read().select("shard", "log_offset").collect()))


def test_refetched_records_are_deduplicated_across_batches(spark, tmp_path):
    land(
        tmp_path / "t",
        RECORDS_SCHEMA,
        [
            [make_record(1), make_record(2), make_record(2)],
            [make_record(2), make_record(3), make_record(1, shard=1)],
        ],
    )
    source = FetchedLogSource(spark, {"t": tmp_path / "t"}, files_per_batch=1)
    assert consume(source, Subscription("t", "g"), tmp_path) == [
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 1),
    ]


def test_consumer_groups_honor_starting_offsets_and_resume_independently(
    spark, tmp_path
):
    source = FetchedLogSource(spark, {"t": tmp_path / "t"})
    latest_subscription = Subscription("t", "newcomer", start="latest")
    land(tmp_path / "t", RECORDS_SCHEMA, [[make_record(1)]])
    assert consume(source, latest_subscription, tmp_path) == []
    land(tmp_path / "t", RECORDS_SCHEMA, [[make_record(2), make_record(0, shard=1)]])
    assert consume(source, latest_subscription, tmp_path) == [(0, 2), (1, 0)]
    assert consume(source, Subscription("t", "historian"), tmp_path) == [
        (0, 1),
        (0, 2),
        (1, 0),
    ]


def test_open_transaction_blocks_its_shard_in_later_batches(spark, tmp_path):
    first_batch = [
        make_record(1, txn=10),
        make_record(2, txn=20),
        make_record(3, txn=30, value=None),
        make_record(1, shard=1),
    ]
    land(
        tmp_path / "t",
        RECORDS_SCHEMA,
        [
            first_batch,
            [make_record(4, txn=10), make_record(5), make_record(2, shard=1, txn=10)],
        ],
    )
    markers_df = table(
        spark,
        "txn_id bigint, outcome string",
        [(10, "commit"), (10, "commit"), (20, "abort")],
    )
    source = FetchedLogSource(
        spark, {"t": tmp_path / "t"}, markers_df, files_per_batch=1
    )
    assert consume(source, Subscription("t", "g", committed_only=True), tmp_path) == [
        (0, 1),
        (1, 1),
        (1, 2),
    ]


def test_downstream_operators_use_three_second_watermark(spark, tmp_path):
    land(
        tmp_path / "t",
        RECORDS_SCHEMA,
        [
            [
                make_record(1, second=1),
                make_record(1, second=1),
                make_record(2, second=12),
            ]
        ],
    )
    lines_df = stream_watermarked_lines(
        FetchedLogSource(spark, {"t": tmp_path / "t"}), Subscription("t", "g"), tmp_path
    )
    counts_df = (
        lines_df.groupBy(F.window("create_time", "10 seconds")).count().select("count")
    )
    assert not run_available_now(counts_df, tmp_path)[0]
    land(tmp_path / "t", RECORDS_SCHEMA, [[make_record(3, second=13)]])
    assert run_available_now(counts_df, tmp_path)[0] == Counter([(1,)])


def test_kafka_options_match_subscription(spark):
    # The broker address is a placeholder; no connection is made.
    options = KafkaSource(spark, "broker.invalid:9092").options(
        Subscription("t", "g", "latest", committed_only=True)
    )
    assert options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.group.id": "g",
        "kafka.isolation.level": "read_committed",
        "subscribe": "t",
        "startingOffsets": "latest",
    }
    with pytest.raises(ValueError):
        Subscription("t", "g", start="middle")


def test_kafka_records_are_decoded_to_lines(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = table(
        spark, schema, [(b"k", b"a", "t", 3, 7, EPOCH), (b"k", None, "t", 3, 8, EPOCH)]
    )
    assert to_multiset(
        decode_record_lines(from_kafka_columns(messages_df)).drop("create_time")
    ) == Counter([(3, 7, "a")])


def test_generated_rows_are_partitioned_evenly(spark):
    df = generate_rows(spark, 100, {"i": SequenceField(0)}, tasks=2).withColumn(
        "task", F.spark_partition_id()
    )
    assert to_multiset(df) == Counter((number, number // 50) for number in range(100))


def test_generated_stream_matches_batch_output(spark, tmp_path):
    fields = {"i": SequenceField(1), "die": UniformField(1, 6)}
    stream_df = generate_rows(spark, 30, fields, tasks=2, rows_per_second=20)
    assert collect_stream_rows(stream_df, 30, tmp_path) == to_multiset(
        generate_rows(spark, 30, fields)
    )


def test_streaming_file_word_count_matches_reference_sql(spark, awkward_dir):
    expected = Counter(query_rows(awkward_dir, WORD_COUNT_SQL))
    assert to_multiset(word_count_files(spark, awkward_dir, streaming=True)) == expected


@pytest.mark.parametrize("streaming", [False, True])
def test_word_count_reads_single_file_without_trailing_newline(
    spark, tmp_path, streaming
):
    (tmp_path / "words.txt").write_text("high water\nlow water")
    (tmp_path / "other.txt").write_text("ignored")
    counts_df = count_words_in_files(spark, tmp_path / "words.txt", streaming=streaming)
    assert dict(counts_df.collect()) == {"high": 1, "low": 1, "water": 2}
