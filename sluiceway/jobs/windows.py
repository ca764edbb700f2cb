"""Batch window aggregations over stored readings. The input is bounded, so late rows are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.parsing import parse_valid_readings
from sluiceway.functions.times import MILLIS_PER_SECOND
from sluiceway.jobs.common import (
    WINDOW_BOUND_MS_NAMES,
    PER_SENSOR,
    SESSION_BOUND_MS_NAMES,
    SLIDING,
    TOP_N,
    TUMBLING,
    count_and_sum,
    load_readings,
    with_arrival_ms,
)
from sluiceway.jobs.common_sql import (
    ARRIVAL_MS,
    COUNT_AND_SUM,
    PRECEDING_ROWS_FRAME,
    READINGS_WITH_ID,
    PARSED_LINES,
    READINGS_WITH_TS,
    sliding_sql,
    tumbling_sql,
)
from sluiceway.operators.ranking import most_frequent
from sluiceway.operators.sessions import sessionize_table
from sluiceway.operators.windows import (
    WINDOW_END,
    WindowDefinition,
    aggregate_windows,
    aggregate_count_windows,
)
from sluiceway.plans.pieces import SeriesSpec
from sluiceway.sources.tables import read_table


def top_levels_sql(windowed_source: str) -> str:
    return f"""
        SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY n DESC, vc))::INTEGER AS place, vc, n
        FROM (SELECT window_end, vc, count(*) AS n FROM {windowed_source} GROUP BY ALL)
        QUALIFY place <= 2
    """


TOP_LEVELS_SQL = top_levels_sql(sliding_sql(PARSED_LINES))


def window_top_levels(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return the ``n`` most frequent water levels across all sensors per 10-second window, sliding every 5 seconds."""
    readings = parse_valid_readings(read_table(spark, data_dir, "sensor_lines"))
    counts = aggregate_windows(readings, ["vc"], "ts", SLIDING, F.count("*").alias("n"))
    return most_frequent(counts, [WINDOW_END], "vc", "n", n)


TUMBLING_TOTALS_SQL = f"""
    SELECT id, window_start, window_end, {COUNT_AND_SUM} FROM {tumbling_sql(READINGS_WITH_TS)}
    WHERE id IS NOT NULL GROUP BY ALL
"""


def event_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each sensor's readings in 10-second tumbling event-time windows."""
    return aggregate_windows(
        load_readings(spark, data_dir, "id"), ["id"], "ts", TUMBLING, *count_and_sum()
    )


SLIDING_TOTALS_SQL = f"""
    SELECT id, window_start, window_end, {COUNT_AND_SUM} FROM {sliding_sql(READINGS_WITH_TS)}
    WHERE id IS NOT NULL GROUP BY ALL
"""


def event_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each sensor's readings in 10-second event-time windows, sliding every 5 seconds."""
    return aggregate_windows(
        load_readings(spark, data_dir, "id"), ["id"], "ts", SLIDING, *count_and_sum()
    )


NETWORK_TOTALS_SQL = f"SELECT window_start, window_end, {COUNT_AND_SUM} FROM {sliding_sql(READINGS_WITH_TS)} GROUP BY ALL"


def all_sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum readings across all sensors in 10-second event-time windows, sliding every 5 seconds."""
    return aggregate_windows(
        load_readings(spark, data_dir), [], "ts", SLIDING, *count_and_sum()
    )


SLIDING_ARRIVAL_TOTALS_SQL = f"""
    SELECT id, window_start AS window_start_ms, window_end AS window_end_ms, {COUNT_AND_SUM}
    FROM {sliding_sql(READINGS_WITH_ID, ARRIVAL_MS, 10_000, 2_000)} GROUP BY ALL
"""


def arrival_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each sensor's readings in 10-second arrival-time windows, sliding every 2 seconds."""
    readings = with_arrival_ms(load_readings(spark, data_dir, "id"))
    totals = aggregate_windows(
        readings,
        ["id"],
        "arrival_ms",
        WindowDefinition(size=10_000, slide=2_000),
        *count_and_sum(),
    )
    return totals.withColumnsRenamed(WINDOW_BOUND_MS_NAMES)


def sessions_sql(gap_expr: str) -> str:
    return f"""
        SELECT id, min(time) AS session_start_ms, max(time + gap) AS session_end_ms, {COUNT_AND_SUM}
        FROM (
            SELECT *, sum(if(time > reach, 1, 0)) OVER (PARTITION BY id ORDER BY time, seq) AS session_no
            FROM (
                SELECT *, max(time + gap) OVER (PARTITION BY id ORDER BY time, seq {PRECEDING_ROWS_FRAME}) AS reach
                FROM (SELECT *, {ARRIVAL_MS} AS time, {gap_expr} AS gap FROM {READINGS_WITH_ID}) WHERE gap > 0
            )
        )
        GROUP BY id, session_no
    """


DYNAMIC_GAP_SESSIONS_SQL = sessions_sql("(ts % 10 + 10) % 10 * 1000")


def session_windows_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings using a dynamic gap of ``ts`` modulo 10, in seconds."""
    readings = with_arrival_ms(load_readings(spark, data_dir, "id", "ts"))
    gap_ms = F.pmod("ts", F.lit(10)) * MILLIS_PER_SECOND
    sessions = sessionize_table(
        readings, SeriesSpec(["id"], ["arrival_ms", "seq"]), gap_ms, *count_and_sum()
    )
    return sessions.withColumnsRenamed(SESSION_BOUND_MS_NAMES)


TUMBLING_COUNT_WINDOWS_SQL = f"""
    SELECT id, window_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(vc)::BIGINT AS vc_sum
    FROM (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) + 4) // 5 AS window_no FROM {READINGS_WITH_ID})
    GROUP BY ALL HAVING count(*) = 5
"""


def count_window_tumbling(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Sum each sensor's readings in tumbling count windows of ``size`` rows. Incomplete windows are dropped."""
    aggregates = (
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum("vc").alias("vc_sum"),
    )
    return aggregate_count_windows(
        load_readings(spark, data_dir, "id"), PER_SENSOR, size, size, *aggregates
    )
