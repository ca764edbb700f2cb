"""Per-sensor timers on streams. Timers still pending at the end of the input produce no output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.parsing import READING_FIELDS, parse_valid_readings
from sluiceway.jobs.common import (
    ARRIVAL_ORDER,
    SEQ_ORDER,
    HIGH_LEVEL_THRESHOLD,
    LATENESS_POLICY,
    PER_SENSOR,
    INACTIVITY_TIMEOUT_MS,
    filter_not_null,
    load_readings,
    with_arrival_ms,
)
from sluiceway.jobs.common_sql import (
    ARRIVAL_MS,
    COMPLETE_READINGS,
    READINGS_WITH_ID,
    PARSED_LINES,
    with_progress_sql,
)
from sluiceway.operators.timers import (
    DEADLINE,
    FIRED_AT,
    SET_AT,
    TimerRules,
    cancellable_timers,
    fire_timers,
    fire_ordered_timers,
    set_timers,
    detect_inactivity,
)
from sluiceway.streaming.clock import mark_heartbeats
from sluiceway.streaming.memory import Memory
from sluiceway.streaming.runs import ANY_ORDER, StreamRun

_MAX_ARRIVAL_MS = f"(SELECT max({ARRIVAL_MS}) FROM readings)"

FIRED_EVENT_TIMERS_SQL = f"""
    SELECT DISTINCT id, ts + 5 AS deadline FROM {PARSED_LINES} WHERE ts <= (SELECT max(ts) - 9 FROM {PARSED_LINES})
"""


def event_time_timers(spark: SparkSession, data_dir: str, delay: int = 5) -> DataFrame:
    """Fire a timer ``delay`` seconds after each reading's event time, once the watermark passes that deadline."""
    with StreamRun(
        spark, data_dir, "sensor_lines", order=SEQ_ORDER, columns=["line"]
    ) as run:
        timers = set_timers(
            parse_valid_readings(run.stream("sensor_lines")), ["id"], "ts", delay
        )
        return run.output(
            timers,
            lambda df, state: fire_timers(df, delay, LATENESS_POLICY.wait, state),
            order=ANY_ORDER,
        )


FIRED_UNCANCELLED_TIMERS_SQL = f"""
    WITH events AS (
        SELECT *, ts::HUGEINT + 9 AS due,
               min(seq) FILTER (vc <= 10) OVER (PARTITION BY id ORDER BY seq DESC) AS cancelled_at
        FROM {with_progress_sql(COMPLETE_READINGS)}
    ), timers AS (
        SELECT min(seq) AS seq, id, due, cancelled_at FROM events
        WHERE vc > 10 AND coalesce(progress < due, true) GROUP BY id, due, cancelled_at
    )
    SELECT timers.seq AS set_seq, id, (due - 4)::BIGINT AS deadline, advances.seq AS fired_seq
    FROM timers ASOF JOIN (SELECT seq, ts::HUGEINT AS ts FROM events WHERE coalesce(ts > progress, true)) AS advances
        ON timers.due <= advances.ts
    WHERE coalesce(advances.seq < cancelled_at, true)
    UNION ALL SELECT seq, id, (due - 4)::BIGINT, seq FROM events WHERE vc > 10 AND progress >= due
"""


def cancellable_event_timers(
    spark: SparkSession, data_dir: str, delay: int = 5
) -> DataFrame:
    """Alert on a high water level unless a low reading cancels it before the watermark passes ``ts + delay``."""
    is_high = F.col("vc") > HIGH_LEVEL_THRESHOLD
    rules = TimerRules(
        cancels=~is_high, sets=is_high, deadline=F.try_add("ts", F.lit(delay))
    )

    def emit_fired_timers(readings: DataFrame, state: Memory) -> DataFrame:
        fired = cancellable_timers(
            readings, PER_SENSOR, "ts", rules, LATENESS_POLICY.wait, state
        )
        return fired.select(
            F.col(SET_AT).alias("set_seq"),
            "id",
            DEADLINE,
            F.col(FIRED_AT).alias("fired_seq"),
        )

    with StreamRun(
        spark, data_dir, "readings", order=SEQ_ORDER, columns=["seq", *READING_FIELDS]
    ) as run:
        return run.output(
            filter_not_null(run.stream("readings"), *READING_FIELDS), emit_fired_timers
        )


FIRED_ARRIVAL_TIMERS_SQL = f"""
    SELECT DISTINCT id, {ARRIVAL_MS} + 5000 AS deadline_ms FROM {READINGS_WITH_ID} WHERE deadline_ms <= {_MAX_ARRIVAL_MS}
"""


def arrival_time_timers(
    spark: SparkSession, data_dir: str, delay_ms: int = 5_000
) -> DataFrame:
    """Fire a timer ``delay_ms`` after each reading's arrival time, as recorded by the collector."""
    with StreamRun(
        spark, data_dir, "readings", order=ARRIVAL_ORDER, columns=["id", "arrival_time"]
    ) as run:
        fired = fire_ordered_timers(
            _read_arrival_stream(run), ["id"], "arrival_ms", delay_ms
        )
        return run.appended(fired.withColumnRenamed(DEADLINE, "deadline_ms"))


INACTIVITY_ALERTS_SQL = f"""
    SELECT id, {ARRIVAL_MS} + 5000 AS deadline_ms, seq AS last_seq, vc AS last_vc FROM {READINGS_WITH_ID}
    QUALIFY deadline_ms <= {_MAX_ARRIVAL_MS}
        AND coalesce(lead({ARRIVAL_MS}) OVER (PARTITION BY id ORDER BY arrival_time, seq) > deadline_ms, true)
"""


def silent_sensor_alerts(
    spark: SparkSession, data_dir: str, timeout_ms: int = INACTIVITY_TIMEOUT_MS
) -> DataFrame:
    """Alert once when a sensor has been inactive for ``timeout_ms``, without waiting for its next reading."""
    last_reading = (
        folds.last(F.struct("seq", "vc"), ARRIVAL_ORDER).aggregate().alias("last")
    )
    with StreamRun(
        spark,
        data_dir,
        "readings",
        order=ARRIVAL_ORDER,
        columns=["id", "vc", *ARRIVAL_ORDER],
    ) as run:
        readings = _read_arrival_stream(run)
        if not run.is_resumable:
            # At end of input, advance time past the last arrival: a timer due at that millisecond can no longer
            # be cancelled.
            (max_arrival_ms,) = (
                with_arrival_ms(load_readings(spark, data_dir))
                .agg(F.max("arrival_ms"))
                .first()
            )
            readings = run.with_final_time(
                readings, "arrival_ms", at=(max_arrival_ms or 0) + 1
            )
        alerts = detect_inactivity(
            readings, ["id"], "arrival_ms", timeout_ms, last_reading
        )
        flattened = alerts.select("id", DEADLINE, "last.seq", "last.vc")
        return run.appended(flattened.toDF("id", "deadline_ms", "last_seq", "last_vc"))


def _read_arrival_stream(run: StreamRun) -> DataFrame:
    """Return the readings stream, marking rows with a null sensor id as heartbeats that still advance time."""
    return mark_heartbeats(
        with_arrival_ms(run.stream("readings")), F.col("id").isNull()
    )
