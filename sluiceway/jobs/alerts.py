"""Jobs for level jump alerts, dynamic threshold alerts and tracking high levels with a state TTL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.parsing import (
    READING_FIELDS,
    parse_valid_numbers,
    parse_valid_readings,
)
from sluiceway.functions.times import MICROS_PER_SECOND
from sluiceway.jobs.common import (
    ARRIVAL_ORDER,
    HIGH_LEVEL_THRESHOLD,
    JUMP_THRESHOLD,
    PER_SENSOR,
    INACTIVITY_TIMEOUT_MS,
    SLIDING,
    TOP_N,
    run_sensor_stream,
    load_readings,
    with_arrival_ms,
)
from sluiceway.jobs.common_sql import (
    ARRIVAL_MS,
    COMPLETE_READINGS,
    PRECEDING_ROWS_FRAME,
    READINGS_WITH_ID,
    PARSED_LINES,
    parse_numbers_sql,
    sliding_sql,
)
from sluiceway.operators.alerts import with_ttl_value, jumps, with_latest_setting
from sluiceway.operators.ranking import most_frequent
from sluiceway.operators.sessions import sessionize_table
from sluiceway.operators.windows import WINDOW_END, WINDOW_START, aggregate_windows
from sluiceway.plans.pieces import SeriesSpec
from sluiceway.sources.tables import read_table
from sluiceway.streaming.memory import NO_STATE, Memory
from sluiceway.streaming.runs import StreamRun

STATE_TTL_SECONDS = 5
INITIAL_THRESHOLD = 0


def jumps_sql(table: str) -> str:
    return f"""(
        SELECT *, lag(vc, 1, 0) OVER (PARTITION BY id ORDER BY seq) AS previous_vc FROM {table}
        QUALIFY abs(vc::BIGINT - previous_vc) > 10
    )"""


LEVEL_JUMPS_SQL = f"SELECT seq, id, vc, previous_vc FROM {jumps_sql(PARSED_LINES)}"


def level_jumps(readings: DataFrame, memory: Memory = NO_STATE) -> DataFrame:
    """Return readings that differ from the sensor's ``previous_vc`` (initially 0) by more than ``JUMP_THRESHOLD``."""
    alerts_df = jumps(readings, PER_SENSOR, "vc", JUMP_THRESHOLD, memory)
    return alerts_df.select("seq", "id", "vc", F.col("previous").alias("previous_vc"))


def level_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a streaming alert when a sensor's level differs from its previous level by more than 10."""
    return run_sensor_stream(spark, data_dir, level_jumps)


TOP_SENSORS_BY_JUMPS_SQL = f"""
    SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY n_jumps DESC, id))::INTEGER AS place,
           id, n_jumps
    FROM (SELECT window_end, id, count(*) AS n_jumps FROM {sliding_sql(jumps_sql(COMPLETE_READINGS))} GROUP BY ALL)
    QUALIFY place <= 2
"""


def top_jumping_sensors(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Find the top N sensors by jump count in each sliding event-time window."""
    jumps_df = jumps(
        load_readings(spark, data_dir, *READING_FIELDS),
        PER_SENSOR,
        "vc",
        JUMP_THRESHOLD,
    )
    counts_df = aggregate_windows(
        jumps_df, ["id"], "ts", SLIDING, F.count("*").alias("n_jumps")
    )
    return most_frequent(counts_df, [WINDOW_END], "id", "n_jumps", n)


HIGH_LEVEL_TTL_ON_READ_SQL = f"""
    SELECT seq, id,
           last_value(if(vc > 10, vc, NULL) IGNORE NULLS)
               OVER (PARTITION BY id, spell ORDER BY arrival_time, seq {PRECEDING_ROWS_FRAME}) AS remembered_vc
    FROM (
        SELECT *, sum(if(pause >= 5000000, 1, 0)) OVER (PARTITION BY id ORDER BY arrival_time, seq) AS spell
        FROM (
            SELECT *, epoch_us(arrival_time) - lag(epoch_us(arrival_time)) OVER history AS pause
            FROM {PARSED_LINES} WINDOW history AS (PARTITION BY id ORDER BY arrival_time, seq)
        )
    )
"""


def last_high_level_ttl_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sensor's last high level on a stream, with a 5-second TTL refreshed by every reading."""

    def track_high_level(readings: DataFrame, memory: Memory) -> DataFrame:
        return _get_last_high_level(readings, memory, renew_on_read=True)

    return run_sensor_stream(spark, data_dir, track_high_level, order=ARRIVAL_ORDER)


HIGH_LEVEL_TTL_ON_WRITE_SQL = f"""
    SELECT seq, id, if(epoch_us(arrival_time) - high.time < 5000000, high.vc, NULL) AS remembered_vc
    FROM (
        SELECT *, last_value(if(vc > 10, {{'time': epoch_us(arrival_time), 'vc': vc}}, NULL) IGNORE NULLS)
                      OVER (PARTITION BY id ORDER BY arrival_time, seq {PRECEDING_ROWS_FRAME}) AS high
        FROM {READINGS_WITH_ID}
    )
"""


def last_high_level_ttl_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sensor's last high level, with a 5-second TTL refreshed only on write."""
    return _get_last_high_level(
        load_readings(spark, data_dir, "id"), NO_STATE, renew_on_read=False
    )


def _get_last_high_level(
    readings: DataFrame, memory: Memory, *, renew_on_read: bool
) -> DataFrame:
    timestamped_df = readings.select(
        "seq", "id", "vc", F.unix_micros("arrival_time").alias("arrival_us")
    )
    series = SeriesSpec(["id"], ["arrival_us", "seq"])
    high_level = F.when(F.col("vc") > HIGH_LEVEL_THRESHOLD, F.col("vc"))
    ttl_us = STATE_TTL_SECONDS * MICROS_PER_SECOND
    result_df = with_ttl_value(
        timestamped_df, series, high_level, ttl_us, memory, renew_on_read=renew_on_read
    )
    return result_df.select("seq", "id", F.col("remembered").alias("remembered_vc"))


def _breaches_sql(table: str, time_expr: str) -> str:
    return f"""(
        SELECT reading.*, coalesce(latest.threshold, 0) AS threshold
        FROM (SELECT *, {time_expr} AS time FROM {table}) AS reading
        ASOF LEFT JOIN (
            SELECT {time_expr} AS time, arg_max(num, seq) AS threshold FROM {parse_numbers_sql("threshold_lines")} GROUP BY ALL
        ) AS latest ON reading.time > latest.time
        WHERE vc > coalesce(latest.threshold, 0)
    )"""


THRESHOLD_ALERTS_SQL = f"SELECT seq, id, ts, vc, threshold FROM {_breaches_sql(PARSED_LINES, 'epoch_us(arrival_time)')}"


def find_threshold_breaches(
    readings: DataFrame, updates: DataFrame, time_col: str, memory: Memory = NO_STATE
) -> DataFrame:
    """Return readings strictly above the latest ``threshold`` set by the control feed before they arrived."""
    enriched_df = with_latest_setting(
        readings, updates, time_col, "seq", "threshold", INITIAL_THRESHOLD, memory
    )
    return enriched_df.filter(F.col("vc") > F.col("threshold"))


def dynamic_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on levels above a threshold that a control stream updates at runtime."""

    def detect_breaches(df: DataFrame, memory: Memory) -> DataFrame:
        is_update = F.col("threshold").isNotNull()
        breaches_df = find_threshold_breaches(
            df.filter(~is_update).drop("threshold"),
            df.filter(is_update),
            "time",
            memory,
        )
        return breaches_df.select("seq", *READING_FIELDS, "threshold")

    with StreamRun(
        spark, data_dir, "sensor_lines", "threshold_lines", order=ARRIVAL_ORDER
    ) as run:
        readings = parse_valid_readings(run.stream("sensor_lines"))
        updates = parse_valid_numbers(run.stream("threshold_lines"), "threshold")
        combined_df = readings.unionByName(updates, allowMissingColumns=True)
        timestamped_df = combined_df.withColumn(
            "time", F.unix_micros("arrival_time")
        ).drop("arrival_time")
        return run.output(timestamped_df, detect_breaches, order=["time"])


BREACH_EPISODES_SQL = f"""
    SELECT id, min(time) AS first_ms, max(time) AS last_ms, count(*) AS n, max(vc) AS peak_vc,
           max(vc::BIGINT - threshold) AS peak_excess
    FROM (
        SELECT *, sum(if(pause > 5000, 1, 0)) OVER (PARTITION BY id ORDER BY time, seq) AS episode
        FROM (
            SELECT *, time - lag(time) OVER (PARTITION BY id ORDER BY time, seq) AS pause
            FROM {_breaches_sql(READINGS_WITH_ID, ARRIVAL_MS)}
        )
    )
    GROUP BY id, episode
"""


def threshold_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's threshold breaches into episodes, using a 5-second inactivity gap."""
    readings = with_arrival_ms(load_readings(spark, data_dir, "id", "vc"))
    updates = with_arrival_ms(
        parse_valid_numbers(read_table(spark, data_dir, "threshold_lines"), "threshold")
    )
    episodes_df = sessionize_table(
        find_threshold_breaches(readings, updates, "arrival_ms"),
        SeriesSpec(["id"], ["arrival_ms", "seq"]),
        INACTIVITY_TIMEOUT_MS,
        F.max("arrival_ms").alias("last_ms"),
        F.count("*").alias("n"),
        F.max("vc").alias("peak_vc"),
        F.max(F.col("vc").cast("bigint") - F.col("threshold")).alias("peak_excess"),
    )
    return episodes_df.withColumnRenamed(WINDOW_START, "first_ms").drop(WINDOW_END)
