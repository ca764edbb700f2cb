"""Windowing and audit jobs that evaluate each reading against the watermark at the time it arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.parsing import (
    READING_FIELDS,
    parse_valid_numbers,
    parse_valid_readings,
)
from sluiceway.functions.times import (
    MICROS_PER_SECOND,
    MILLIS_PER_SECOND,
    seconds_to_millis,
    saturating_add,
)
from sluiceway.jobs.common import (
    ARRIVAL_ORDER,
    SEQ_ORDER,
    LATENESS_POLICY,
    SLIDING,
    TOP_N,
    TUMBLING,
    contents,
    run_sensor_stream,
    load_readings,
    with_arrival_ms,
)
from sluiceway.jobs.common_sql import (
    ARRIVAL_MS,
    PRECEDING_ROWS_FRAME,
    NUMBERS,
    PARSED_LINES,
    READINGS_WITH_TS,
    contents_sql,
    floor_sql,
    sliding_sql,
    tumbling_sql,
    with_progress_sql,
)
from sluiceway.jobs.windows import top_levels_sql
from sluiceway.operators.lateness import (
    LatenessPolicy,
    aggregate_closed_windows,
    compare_lateness_policies,
    aggregate_with_revisions,
    get_dropped_late_rows,
)
from sluiceway.operators.progress import (
    PROGRESS_COL,
    shard_progress_report,
    track_progress,
    track_shard_progress,
    with_periodic_progress,
)
from sluiceway.operators.ranking import most_frequent
from sluiceway.operators.windows import WINDOW_END, WINDOW_START
from sluiceway.streaming.memory import Memory
from sluiceway.streaming.runs import StreamRun

IDLE_TIMEOUT_SECONDS = 5
CANDIDATE_LATENESS_POLICIES = (
    LatenessPolicy(0, 0),
    LatenessPolicy(3, 0),
    LatenessPolicy(3, 2),
    LatenessPolicy(5, 0),
    LatenessPolicy(0, 5),
)

_LINE_PROGRESS = with_progress_sql(PARSED_LINES)
_FINAL_PROGRESS = f"(SELECT max(ts) FROM {PARSED_LINES})"

ON_TIME_WINDOWS_SQL = f"""
    SELECT id, window_start, window_end, count(*) AS n, {contents_sql("seq")} AS contents
    FROM {tumbling_sql(_LINE_PROGRESS)}
    WHERE coalesce(progress < window_end + 3, true) AND window_end + 3 <= {_FINAL_PROGRESS}
    GROUP BY ALL
"""


def per_row_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each sensor's 10-second windows using a per-row watermark with a 3-second delay."""

    def aggregate_batch(readings: DataFrame, state_store: Memory) -> DataFrame:
        tracked = track_progress(readings, "ts", SEQ_ORDER, state_store)
        aggregates = {"n": folds.count(), "contents": contents(SEQ_ORDER)}
        return aggregate_closed_windows(
            tracked,
            ["id"],
            "ts",
            TUMBLING,
            aggregates,
            LATENESS_POLICY.wait,
            state_store,
        )

    return run_sensor_stream(spark, data_dir, aggregate_batch)


ON_TIME_TOP_LEVELS_SQL = top_levels_sql(f"""(
        SELECT * FROM {sliding_sql(_LINE_PROGRESS)}
        WHERE coalesce(progress < window_end + 3, true) AND window_end + 4 <= {_FINAL_PROGRESS}
    )""")


def window_top_levels_stream(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Rank the ``n`` most frequent levels in each sliding window, one second after the window closes."""

    def rank_levels(readings: DataFrame, state_store: Memory) -> DataFrame:
        tracked = track_progress(readings, "ts", SEQ_ORDER, state_store)
        counts = aggregate_closed_windows(
            tracked,
            ["vc"],
            "ts",
            SLIDING,
            {"n": folds.count()},
            LATENESS_POLICY.wait,
            state_store,
            hold=1,
        )
        return most_frequent(counts, [WINDOW_END], "vc", "n", n)

    return run_sensor_stream(spark, data_dir, rank_levels)


_SHARD_PROGRESS = f"""(
    SELECT *, max(slowest) OVER (ORDER BY time, seq {PRECEDING_ROWS_FRAME}) AS progress, max(slowest) OVER () AS final
    FROM (
        SELECT *, least(
            if(time - max(time) FILTER (parity = 0) OVER so_far < 5000000,
               max(num) FILTER (parity = 0) OVER so_far, NULL),
            if(time - max(time) FILTER (parity = 1) OVER so_far < 5000000,
               max(num) FILTER (parity = 1) OVER so_far, NULL)
        ) AS slowest
        FROM (SELECT *, num % 2 AS parity, epoch_us(arrival_time) AS time FROM {NUMBERS} WHERE num >= 0)
        WINDOW so_far AS (ORDER BY time, seq ROWS UNBOUNDED PRECEDING)
    )
)"""
PARITY_WINDOWS_SQL = f"""
    SELECT parity, window_start, window_end, count(*) AS n FROM {tumbling_sql(_SHARD_PROGRESS, "num::BIGINT")}
    WHERE coalesce(progress < window_end, true) AND window_end <= final
    GROUP BY ALL
"""


def idle_shard_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clock ticks per parity shard and window, advancing the watermark even while one shard is idle."""
    order = ["arrival_us", "seq"]
    idle_timeout_us = IDLE_TIMEOUT_SECONDS * MICROS_PER_SECOND

    def aggregate_batch(ticks: DataFrame, state_store: Memory) -> DataFrame:
        tracked = track_shard_progress(
            ticks, "num", order, "parity", [0, 1], idle_timeout_us, state_store
        )
        return aggregate_closed_windows(
            tracked, ["parity"], "num", TUMBLING, {"n": folds.count()}, 0, state_store
        )

    with StreamRun(spark, data_dir, "number_lines", order=ARRIVAL_ORDER) as run:
        ticks = parse_valid_numbers(run.stream("number_lines")).filter(
            F.col("num") >= 0
        )
        parity = (F.col("num") % 2).alias("parity")
        arrival_us = F.unix_micros("arrival_time").alias("arrival_us")
        return run.output(
            ticks.select("seq", "num", parity, arrival_us), aggregate_batch, order=order
        )


WINDOW_REVISIONS_SQL = f"""
    WITH accepted AS (
        SELECT *, coalesce(progress >= window_end + 3, false) AS revises FROM {tumbling_sql(_LINE_PROGRESS)}
        WHERE coalesce(progress < window_end + 5, true)
    )
    SELECT id, window_end, 0 AS revision, count(*) AS n, sum(vc)::BIGINT AS vc_sum FROM accepted
    WHERE NOT revises AND window_end + 3 <= {_FINAL_PROGRESS} GROUP BY id, window_end
    UNION ALL
    SELECT id, window_end, (count(*) FILTER (revises) OVER so_far)::INTEGER, count(*) OVER so_far,
           (sum(vc) OVER so_far)::BIGINT
    FROM accepted WINDOW so_far AS (PARTITION BY id, window_end ORDER BY seq) QUALIFY revises
"""


def late_window_revisions(
    spark: SparkSession, data_dir: str, patience: LatenessPolicy = LATENESS_POLICY
) -> DataFrame:
    """Emit each window after the watermark delay, then a revision for each late reading within the allowed lateness.

    Readings that exceed the allowed lateness are written to a separate output.
    """

    def aggregate_batch(
        readings: DataFrame, state_store: Memory
    ) -> dict[str, DataFrame]:
        tracked = track_progress(readings, "ts", SEQ_ORDER, state_store)
        aggregates = {"n": folds.count(), "vc_sum": folds.total("vc")}
        return aggregate_with_revisions(
            tracked, ["id"], "ts", TUMBLING, aggregates, patience, state_store
        )._asdict()

    with StreamRun(
        spark, data_dir, "sensor_lines", order=SEQ_ORDER, columns=["seq", "line"]
    ) as run:
        tables = run.outputs(
            parse_valid_readings(run.stream("sensor_lines")), aggregate_batch
        )
    return (
        tables["results"]
        .read()
        .withColumn("revision", F.col("revision").cast("int"))
        .drop(WINDOW_START)
    )


TOO_LATE_READINGS_SQL = f"""
    SELECT seq, id, ts, vc, window_end FROM {tumbling_sql(_LINE_PROGRESS)} WHERE progress >= window_end + 5
"""


def late_readings_output(
    spark: SparkSession, data_dir: str, patience: LatenessPolicy = LATENESS_POLICY
) -> DataFrame:
    """Return the readings that arrive after their window's allowed lateness has expired."""

    def select_late_readings(readings: DataFrame, state_store: Memory) -> DataFrame:
        late_df = get_dropped_late_rows(
            track_progress(readings, "ts", SEQ_ORDER, state_store),
            "ts",
            TUMBLING,
            patience,
        )
        return late_df.select("seq", *READING_FIELDS, WINDOW_END)

    return run_sensor_stream(spark, data_dir, select_late_readings)


_LATENESS_COLUMNS = "seq, ts, progress * 1000 - 3001 AS watermark_ms, coalesce(ts * 1000 < watermark_ms, false) AS is_late"
LATENESS_SQL = f"SELECT {_LATENESS_COLUMNS} FROM {with_progress_sql(READINGS_WITH_TS)}"


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each stored reading with the watermark at its arrival and whether it was late."""
    return _flag_late_readings(
        track_progress(load_readings(spark, data_dir, "ts"), "ts", SEQ_ORDER).rows
    )


PERIODIC_LATENESS_SQL = f"""
    SELECT {_LATENESS_COLUMNS} FROM (
        SELECT *, max(ts) OVER (ORDER BY tick RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress
        FROM (SELECT *, {floor_sql(ARRIVAL_MS, 2000)} AS tick FROM {READINGS_WITH_TS})
    )
"""


def periodic_watermark_audit(
    spark: SparkSession, data_dir: str, period_ms: int = 2_000
) -> DataFrame:
    """Flag late stored readings using a periodic watermark emitted every ``period_ms``."""
    readings = with_arrival_ms(load_readings(spark, data_dir, "ts"))
    return _flag_late_readings(
        with_periodic_progress(readings, "ts", "arrival_ms", period_ms)
    )


def _flag_late_readings(readings: DataFrame) -> DataFrame:
    # The watermark is inclusive (no more events are expected at or before it), so subtract an extra millisecond.
    watermark_ms = saturating_add(
        seconds_to_millis(F.col(PROGRESS_COL)),
        -LATENESS_POLICY.wait * MILLIS_PER_SECOND - 1,
    )
    # Compare in seconds to stay correct for timestamps that overflow 64 bits as milliseconds.
    is_late = F.coalesce(
        F.col("ts") < saturating_add(F.col(PROGRESS_COL), -LATENESS_POLICY.wait),
        F.lit(False),
    )
    return readings.select(
        "seq", "ts", watermark_ms.alias("watermark_ms"), is_late.alias("is_late")
    )


LATENESS_POLICY_OUTCOMES_SQL = f"""
    SELECT wait_s, lateness_s,
           count(seq) FILTER (coalesce(progress < window_end + wait_s, true)) AS n_on_time,
           count(seq) FILTER (progress - window_end - wait_s BETWEEN 0 AND lateness_s - 1) AS n_revising,
           count(seq) FILTER (progress >= window_end + wait_s + lateness_s) AS n_lost
    FROM (VALUES (0, 0), (3, 0), (3, 2), (5, 0), (0, 5)) AS settings(wait_s, lateness_s)
    LEFT JOIN {tumbling_sql(with_progress_sql(READINGS_WITH_TS))} ON true
    GROUP BY ALL
"""


def watermark_delay_tradeoff(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[LatenessPolicy] = CANDIDATE_LATENESS_POLICIES,
) -> DataFrame:
    """Count on-time, late and dropped stored readings for each candidate watermark delay and allowed lateness."""
    tracked = track_progress(load_readings(spark, data_dir, "ts"), "ts", SEQ_ORDER)
    outcomes = compare_lateness_policies(tracked, "ts", TUMBLING, candidates)
    return outcomes.withColumnsRenamed({"wait": "wait_s", "lateness": "lateness_s"})


GATEWAY_PROGRESS_SQL = f"""
    SELECT *, if(bool_and(max_ts IS NOT NULL) FILTER (NOT is_idle) OVER (),
                 min(max_ts) FILTER (NOT is_idle) OVER (), NULL) AS overall_ts
    FROM (
        SELECT *, max(last_arrival_ms) OVER () - last_arrival_ms >= 5000 AS is_idle
        FROM (SELECT gateway, max(ts) AS max_ts, max({ARRIVAL_MS}) AS last_arrival_ms FROM readings GROUP BY gateway)
    )
"""


def gateway_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gateway's max event time and idle status, and the minimum progress across active gateways."""
    readings = with_arrival_ms(load_readings(spark, data_dir))
    report = shard_progress_report(
        readings,
        "gateway",
        "ts",
        "arrival_ms",
        IDLE_TIMEOUT_SECONDS * MILLIS_PER_SECOND,
    )
    return report.withColumnsRenamed(
        {
            "max_time": "max_ts",
            "last_arrival": "last_arrival_ms",
            "overall": "overall_ts",
        }
    )
