"""Jobs that consume, publish to and relay message topics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluiceway.functions import folds
from sluiceway.functions.parsing import (
    OK,
    classify_readings,
    field,
    parse_valid_readings,
)
from sluiceway.functions.text import decode_utf8
from sluiceway.jobs.common import LATENESS_POLICY, TUMBLING
from sluiceway.jobs.common_sql import (
    COUNT_AND_SUM,
    PRECEDING_ROWS_FRAME,
    floor_sql,
    parse_readings_sql,
)
from sluiceway.operators.lateness import (
    LatenessPolicy,
    aggregate_closed_windows,
    get_dropped_late_rows,
)
from sluiceway.operators.windows import WINDOW_END
from sluiceway.sinks.tables import BatchTable, MergedTable
from sluiceway.sinks.topics import StoredTopic, get_header, to_messages
from sluiceway.sources.tables import read_table
from sluiceway.sources.topics import (
    RECORD_KEY,
    FetchedLogSource,
    Subscription,
    collect_shard_aggregates,
    start_consumer,
    track_record_progress,
)
from sluiceway.streaming.memory import Memory
from sluiceway.streaming.queries import start, start_stateful_query
from sluiceway.streaming.runs import ANY_ORDER, StreamRun

SOURCE_TOPIC = "sensor-lines"
TARGET_TOPIC = "ws"
TOTALS_TOPIC = "window-totals"
READ_UNCOMMITTED_SUBSCRIPTION = Subscription(
    SOURCE_TOPIC, group="sluiceway", start="earliest"
)
READ_COMMITTED_SUBSCRIPTION = replace(
    READ_UNCOMMITTED_SUBSCRIPTION, committed_only=True
)

_Sink = Callable[[Any, int], None]
_INJECTED_FAILURE_MESSAGE = (
    "recovery drill: failing on purpose between publishing and saving progress"
)

# Matches hex-encoded bytes: a complete UTF-8 sequence, the longest valid prefix of one, or else any single byte.
_UTF8_CONTINUATION_BYTE = "(?:[89AB].)"
_UTF8_SEQUENCE = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?"
    f"|(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}{{0,2}}|.."
)
_DECODED_LINE = f"""coalesce(try(decode(msg_value)), array_to_string(list_transform(
    regexp_extract_all(hex(msg_value), '{_UTF8_SEQUENCE}'), lambda unit: coalesce(try(decode(unhex(unit))), chr(65533))
), ''))"""
_DISTINCT_RECORDS = "(SELECT DISTINCT * FROM topic_records)"

TOPIC_LINES_SQL = f"""
    SELECT shard, log_offset, {_DECODED_LINE} AS line, {floor_sql("epoch_us(create_time)", 1000)} // 1000 AS event_ms
    FROM {_DISTINCT_RECORDS} WHERE msg_value IS NOT NULL
"""


def topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset as text lines with their record timestamps.

    Out-of-order records are never dropped. For event-time processing on the same subscription,
    ``sources.topics.stream_watermarked_lines`` returns a stream with a 3-second watermark delay.
    """
    lines = _consume_lines(spark, data_dir, READ_UNCOMMITTED_SUBSCRIPTION)
    return lines.select(
        *RECORD_KEY, "line", F.unix_millis("create_time").alias("event_ms")
    )


COMMITTED_LINES_SQL = f"""
    SELECT shard, log_offset, {_DECODED_LINE} AS line
    FROM (
        SELECT *, min(log_offset) FILTER (txn_id IS NOT NULL AND outcome IS NULL) OVER (PARTITION BY shard) AS blocked
        FROM {_DISTINCT_RECORDS} LEFT JOIN (SELECT DISTINCT txn_id, outcome FROM topic_markers) USING (txn_id)
    )
    WHERE (txn_id IS NULL OR outcome = 'commit') AND (blocked IS NULL OR log_offset < blocked)
      AND msg_value IS NOT NULL
"""


def topic_consume_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic, skipping aborted transactions and stopping at each shard's first open transaction."""
    return _consume_lines(spark, data_dir, READ_COMMITTED_SUBSCRIPTION).select(
        *RECORD_KEY, "line"
    )


COMMITTED_TOTALS_SQL = f"""
    SELECT id, count(*) AS n, sum(vc)::BIGINT AS vc_sum, max(vc) AS vc_max, max(ts) AS max_ts
    FROM {parse_readings_sql(f"({COMMITTED_LINES_SQL})")} GROUP BY id
"""


def topic_to_sensor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate committed records per sensor across a restart, quarantining malformed lines."""
    aggregates = {
        "n": folds.count(),
        "vc_sum": folds.total("vc"),
        "vc_max": folds.max_aggregate("vc"),
        "max_ts": folds.max_aggregate("ts"),
    }
    with _create_topic_run(spark, data_dir) as run:
        source = _create_source(spark, data_dir, run)
        totals = MergedTable(
            spark,
            run.folder / "totals",
            lambda df: folds.merge_partials(df, ["id"], aggregates),
        )
        quarantine = BatchTable(spark, run.folder / "quarantine")

        def write_batch(lines: DataFrame, batch_id: int) -> None:
            classified = classify_readings(lines)
            is_valid = F.col("status") == OK
            quarantine.append(
                classified.filter(~is_valid).select(*RECORD_KEY, "status", "line"),
                batch_id,
            )
            totals.merge(
                folds.with_partials(classified.filter(is_valid), aggregates), batch_id
            )

        run.play(
            lambda: start_consumer(
                source,
                READ_COMMITTED_SUBSCRIPTION,
                write_batch,
                run.checkpoint,
                run.every,
            ),
            restart=True,
        )
        return totals.read()


RELAYED_LINES_SQL = f"SELECT shard AS source_shard, log_offset AS source_offset, line FROM ({TOPIC_LINES_SQL})"


def topic_relay_exactly_once(
    spark: SparkSession, data_dir: str, fail_after_batch: int | None = None
) -> DataFrame:
    """Relay the source topic to the target topic exactly once and return the messages visible to consumers.

    Set ``fail_after_batch`` to test recovery: the query fails once, after publishing that micro-batch but before
    checkpointing it, and is then restarted.
    """
    headers = {"source_shard": F.col("shard"), "source_offset": F.col("log_offset")}
    with _create_topic_run(spark, data_dir) as run:
        source = _create_source(spark, data_dir, run)
        target = StoredTopic(spark, run.folder, TARGET_TOPIC)

        def publish_batch(lines: DataFrame, batch_id: int) -> None:
            target.publish(to_messages(lines, F.col("line"), headers), batch_id)

        def start_relay(sink: _Sink) -> StreamingQuery:
            return start_consumer(
                source, READ_UNCOMMITTED_SUBSCRIPTION, sink, run.checkpoint, run.every
            )

        _run_with_failure_injection(run, start_relay, publish_batch, fail_after_batch)
    return target.read().select(
        get_header("source_shard").cast("int").alias("source_shard"),
        get_header("source_offset").cast("bigint").alias("source_offset"),
        F.col("value").cast("string").alias("line"),
    )


_RECORD_TIME = f"{floor_sql('epoch_us(create_time)', 1_000_000)} // 1000000"
_TIMED_RECORDS = f"""(
    SELECT *, {_DECODED_LINE} AS line, {floor_sql("time", 10)} + 10 AS window_end,
           max(time) OVER (PARTITION BY shard ORDER BY log_offset {PRECEDING_ROWS_FRAME}) AS progress
    FROM (SELECT *, {_RECORD_TIME} AS time FROM {_DISTINCT_RECORDS})
)"""
CLOSED_WINDOW_TOTALS_SQL = f"""
    SELECT id, window_end, {COUNT_AND_SUM} FROM {parse_readings_sql(_TIMED_RECORDS)}
    WHERE coalesce(progress < window_end + 3, true) AND window_end + 3 <= (
        SELECT min(reached) FROM (SELECT max({_RECORD_TIME}) AS reached FROM topic_records GROUP BY shard)
    )
    GROUP BY id, window_end
"""


def topic_window_relay(
    spark: SparkSession, data_dir: str, fail_after_batch: int | None = None
) -> DataFrame:
    """Publish per-sensor totals over 10-second record-time windows to a second topic and read them back.

    Lateness is determined by each shard's own watermark, and windows close on the minimum watermark across shards,
    so the result does not depend on how the shards interleave. Late readings are written to a separate table.
    ``fail_after_batch`` injects a failure to test recovery, as in :func:`topic_relay_exactly_once`.
    """
    aggregates = {"n": folds.count(), "vc_sum": folds.total("vc")}
    shards = list(
        collect_shard_aggregates(
            read_table(spark, data_dir, "topic_records"), F.count("*")
        )
    )
    with _create_topic_run(spark, data_dir) as run:
        source = _create_source(spark, data_dir, run)
        target = StoredTopic(spark, run.folder, TOTALS_TOPIC)
        late_readings = BatchTable(spark, run.folder / "late")

        def aggregate_batch(
            batch_df: DataFrame, state: Memory
        ) -> tuple[DataFrame, DataFrame]:
            records = source.settle(
                batch_df, READ_UNCOMMITTED_SUBSCRIPTION, state
            ).select(
                *RECORD_KEY,
                F.unix_seconds("create_time").alias("time"),
                decode_utf8(F.col("msg_value")).alias("line"),
            )
            tracked = track_record_progress(state.reuse(records), "time", shards, state)
            readings = tracked._replace(
                rows=state.reuse(parse_valid_readings(tracked.rows))
            )
            totals = aggregate_closed_windows(
                readings,
                ["id"],
                "time",
                TUMBLING,
                aggregates,
                LATENESS_POLICY.wait,
                state,
            )
            return totals, get_dropped_late_rows(
                readings, "time", TUMBLING, LatenessPolicy(LATENESS_POLICY.wait)
            )

        def publish_batch(outputs: tuple[DataFrame, DataFrame], batch_id: int) -> None:
            totals, late_df = outputs
            late_readings.append(late_df, batch_id)
            headers = {"id": F.col("id"), WINDOW_END: F.col(WINDOW_END)}
            target.publish(
                to_messages(
                    totals,
                    F.to_json(F.struct(WINDOW_END, *aggregates)),
                    headers,
                    F.col("id"),
                ),
                batch_id,
            )

        def start_relay(sink: _Sink) -> StreamingQuery:
            return start_stateful_query(
                source.fetch(READ_UNCOMMITTED_SUBSCRIPTION, run.checkpoint),
                aggregate_batch,
                sink,
                run.checkpoint,
                run.every,
            )

        _run_with_failure_injection(run, start_relay, publish_batch, fail_after_batch)
    payload = F.from_json(
        F.col("value").cast("string"), f"{WINDOW_END} bigint, n bigint, vc_sum bigint"
    )
    return (
        target.read()
        .select(F.col("key").cast("string").alias("id"), payload.alias("total"))
        .select("id", "total.*")
    )


def _run_with_failure_injection(
    run: StreamRun,
    start_query: Callable[[_Sink], StreamingQuery],
    sink: _Sink,
    fail_after_batch: int | None,
) -> None:
    """Run a query that writes to ``sink``. If ``fail_after_batch`` is set, fail after writing that batch and restart."""

    def write_then_fail(outputs: object, batch_id: int) -> None:
        sink(outputs, batch_id)
        if batch_id == fail_after_batch:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    try:
        run.play(lambda: start_query(write_then_fail))
    except StreamingQueryException as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise
        run.play(lambda: start_query(sink))


UNKEYED_MESSAGES_SQL = """
    SELECT 'ws' AS topic, NULL::VARCHAR AS key_text, line AS value_text, strlen(line)::INTEGER AS value_bytes
    FROM sensor_lines
"""


def topic_publish_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw sensor lines without a key, across a restart, and return the messages visible to consumers."""
    return _publish_lines(spark, data_dir, key=None).drop("key_bytes")


KEYED_MESSAGES_SQL = """
    SELECT 'ws' AS topic, split_part(line, ',', 1) AS key_text, line AS value_text,
           strlen(key_text)::INTEGER AS key_bytes, strlen(line)::INTEGER AS value_bytes
    FROM sensor_lines
"""


def topic_publish_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw sensor lines keyed by their first field, across a restart, and return the messages visible to consumers."""
    return _publish_lines(spark, data_dir, key=field(F.col("line"), 1))


def _publish_lines(spark: SparkSession, data_dir: str, key: Column | None) -> DataFrame:
    with StreamRun(
        spark, data_dir, "sensor_lines", order=ANY_ORDER, columns=["seq", "line"]
    ) as run:
        topic = StoredTopic(spark, run.folder, TARGET_TOPIC)

        def start_publishing() -> StreamingQuery:
            messages = to_messages(
                run.stream("sensor_lines"), F.col("line"), {"seq": F.col("seq")}, key
            )
            return start(
                messages.writeStream.foreachBatch(topic.publish),
                run.checkpoint,
                run.every,
            )

        run.play(start_publishing, restart=True)
    return topic.read().select(
        "topic",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
        F.octet_length("key").alias("key_bytes"),
        F.octet_length("value").alias("value_bytes"),
    )


def _consume_lines(
    spark: SparkSession, data_dir: str, subscription: Subscription
) -> DataFrame:
    with _create_topic_run(spark, data_dir) as run:
        source = _create_source(spark, data_dir, run)
        lines_table = BatchTable(spark, run.folder / "lines")
        run.play(
            lambda: start_consumer(
                source, subscription, lines_table.append, run.checkpoint, run.every
            )
        )
        return lines_table.read()


def _create_topic_run(spark: SparkSession, data_dir: str) -> StreamRun:
    # Break ties on the file row index so that even a heavily duplicated record is spread across tasks.
    order = ["log_offset", "_metadata.row_index"]
    columns = [*RECORD_KEY, "msg_value", "txn_id", "create_time"]
    return StreamRun(
        spark, data_dir, "topic_records", order=order, columns=columns, in_place=False
    )


def _create_source(
    spark: SparkSession, data_dir: str, run: StreamRun
) -> FetchedLogSource:
    landing_dir, files_per_batch = run.landing("topic_records")
    markers = read_table(spark, data_dir, "topic_markers")
    return FetchedLogSource(
        spark, {SOURCE_TOPIC: landing_dir}, markers, files_per_batch
    )
