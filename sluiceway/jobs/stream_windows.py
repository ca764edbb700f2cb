"""Windowed aggregations on streams. Each window is emitted once, when it closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.parsing import field, parse_integer, parse_valid_readings
from sluiceway.jobs.common import (
    ARRIVAL_TUMBLING,
    WINDOW_BOUND_MS_NAMES,
    ARRIVAL_ORDER,
    SEQ_ORDER,
    LATENESS_POLICY,
    PER_SENSOR,
    SESSION_BOUND_MS_NAMES,
    INACTIVITY_TIMEOUT_MS,
    TUMBLING,
    contents,
    count_and_sum,
    filter_not_null,
    run_sensor_stream,
    with_arrival_ms,
)
from sluiceway.jobs.common_sql import (
    ARRIVAL_MS,
    PARSED_LINES,
    contents_sql,
    tumbling_sql,
)
from sluiceway.jobs.windows import sessions_sql
from sluiceway.operators.lateness import aggregate_closed_windows
from sluiceway.operators.progress import track_batch_progress
from sluiceway.operators.sessions import sessionize_stream
from sluiceway.operators.windows import aggregate_windows, aggregate_count_windows
from sluiceway.streaming.clock import with_processing_time
from sluiceway.streaming.memory import Memory
from sluiceway.streaming.runs import ANY_ORDER, StreamRun

EVENT_TIME_ORDER = ("ts", "seq")


def _arrival_windows_sql(aggregates: str) -> str:
    return f"""
        SELECT id, window_start AS window_start_ms, window_end AS window_end_ms, {aggregates}
        FROM {tumbling_sql(PARSED_LINES, ARRIVAL_MS, 10_000)} GROUP BY id, window_start, window_end
    """


ARRIVAL_CONTENTS_SQL = _arrival_windows_sql(
    f"count(*) AS n, {contents_sql('arrival_time, seq')} AS contents"
)


def arrival_window_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect and count each sensor's readings in 10-second tumbling arrival-time windows."""
    contents_agg = contents(ARRIVAL_ORDER).aggregate()
    return _aggregate_arrival_windows(
        spark, data_dir, F.count("*").alias("n"), contents_agg.alias("contents")
    )


ARRIVAL_REDUCE_SQL = _arrival_windows_sql(
    "last(ts ORDER BY arrival_time, seq) AS ts, sum(vc)::BIGINT AS vc_sum"
)


def arrival_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each sensor's 10-second arrival-time windows to the last reading's timestamp and the level sum."""
    last_ts = folds.last("ts", ARRIVAL_ORDER).aggregate()
    return _aggregate_arrival_windows(
        spark, data_dir, last_ts.alias("ts"), F.sum("vc").alias("vc_sum")
    )


ARRIVAL_SUMS_SQL = _arrival_windows_sql("sum(vc)::VARCHAR AS vc_sum_text")


def arrival_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each sensor's levels in 10-second tumbling arrival-time windows, and cast the sum to a string."""
    return _aggregate_arrival_windows(
        spark, data_dir, F.sum("vc").cast("string").alias("vc_sum_text")
    )


def _aggregate_arrival_windows(
    spark: SparkSession, data_dir: str, *aggregates: Column
) -> DataFrame:
    with StreamRun(spark, data_dir, "sensor_lines", order=ARRIVAL_ORDER) as run:
        readings = with_arrival_ms(parse_valid_readings(run.stream("sensor_lines")))
        bounded_stream = run.with_final_time(readings, "arrival_ms")
        windows = aggregate_windows(
            bounded_stream, ["id"], "arrival_ms", ARRIVAL_TUMBLING, *aggregates
        )
        return run.appended(windows.withColumnsRenamed(WINDOW_BOUND_MS_NAMES))


def live_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each sensor's readings in 10-second tumbling processing-time windows.

    Intended for sources without arrival times. Window assignment is nondeterministic across runs, but a sensor's
    windows always account for all of its readings.
    """
    with StreamRun(
        spark, data_dir, "sensor_lines", order=ANY_ORDER, columns=["line"]
    ) as run:
        readings = parse_valid_readings(run.stream("sensor_lines"))
        bounded_stream = run.with_final_time(
            with_processing_time(readings, "clock_ms"), "clock_ms"
        )
        windows = aggregate_windows(
            bounded_stream, ["id"], "clock_ms", ARRIVAL_TUMBLING, *count_and_sum()
        )
        return run.appended(windows.withColumnsRenamed(WINDOW_BOUND_MS_NAMES))


CLOSED_WINDOWS_SQL = f"""
    SELECT id, window_start, window_end, count(*) AS n, {contents_sql("ts, seq")} AS contents
    FROM {tumbling_sql(PARSED_LINES)} WHERE window_end <= (SELECT max(ts) FROM {PARSED_LINES}) GROUP BY ALL
"""


def ordered_stream_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each sensor's 10-second event-time windows from a time-ordered stream, with no watermark delay."""
    aggregates = {"n": folds.count(), "contents": contents(EVENT_TIME_ORDER)}

    def emit_closed_windows(readings: DataFrame, state: Memory) -> DataFrame:
        tracked = track_batch_progress(readings, "ts", state)
        return aggregate_closed_windows(
            tracked, ["id"], "ts", TUMBLING, aggregates, 0, state
        )

    order = [parse_integer(field(F.col("line"), 2), "bigint"), "seq"]
    with StreamRun(
        spark, data_dir, "sensor_lines", order=order, columns=["seq", "line"]
    ) as run:
        return run.output(
            parse_valid_readings(run.stream("sensor_lines")),
            emit_closed_windows,
            order=["ts"],
        )


def out_of_order_stream_windows(
    spark: SparkSession, data_dir: str, wait: int = LATENESS_POLICY.wait
) -> DataFrame:
    """Count each sensor's readings in 10-second event-time windows, with a watermark delay of ``wait`` seconds.

    The watermark advances once per micro-batch, so on-time readings are always counted and late ones may be.
    """

    def emit_closed_windows(readings: DataFrame, state: Memory) -> DataFrame:
        tracked = track_batch_progress(readings, "ts", state)
        return aggregate_closed_windows(
            tracked, ["id"], "ts", TUMBLING, {"n": folds.count()}, wait, state
        )

    return run_sensor_stream(spark, data_dir, emit_closed_windows)


SESSIONS_SQL = sessions_sql("5000")


def session_windows(
    spark: SparkSession, data_dir: str, gap_ms: int = INACTIVITY_TIMEOUT_MS
) -> DataFrame:
    """Group each sensor's readings into session windows that close after ``gap_ms`` of inactivity."""
    with StreamRun(
        spark,
        data_dir,
        "readings",
        order=ARRIVAL_ORDER,
        columns=["id", "vc", "arrival_time"],
    ) as run:
        readings = with_arrival_ms(filter_not_null(run.stream("readings"), "id"))
        bounded_stream = run.with_final_time(readings, "arrival_ms")
        sessions = sessionize_stream(
            bounded_stream, ["id"], "arrival_ms", gap_ms, *count_and_sum()
        )
        return run.appended(sessions.withColumnsRenamed(SESSION_BOUND_MS_NAMES))


LAST_FIVE_READINGS_SQL = f"""
    SELECT id, min(seq) OVER recent AS first_seq, seq AS last_seq, count(*) OVER recent AS n,
           string_agg(ts || ':' || vc, ',') OVER recent AS contents
    FROM {PARSED_LINES} WINDOW recent AS (PARTITION BY id ORDER BY seq ROWS 4 PRECEDING)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) % 2 = 0
"""


def count_window_sliding(
    spark: SparkSession, data_dir: str, size: int = 5, slide: int = 2
) -> DataFrame:
    """Emit a sliding count window of each sensor's last ``size`` readings, once every ``slide`` readings."""

    def emit_count_windows(readings: DataFrame, state: Memory) -> DataFrame:
        aggregates = [
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("n"),
            contents(SEQ_ORDER).aggregate().alias("contents"),
        ]
        return aggregate_count_windows(
            readings, PER_SENSOR, size, slide, *aggregates, memory=state
        ).drop("window_no")

    return run_sensor_stream(spark, data_dir, emit_count_windows)
