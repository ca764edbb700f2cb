"""Running aggregations on streams. Results are emitted per micro-batch and do not depend on batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.parsing import parse_valid_numbers, parse_valid_readings
from sluiceway.jobs.common import SEQ_ORDER, PER_SENSOR, TOP_N, run_sensor_stream
from sluiceway.jobs.common_sql import (
    PRECEDING_ROWS_FRAME,
    NUMBERS,
    PARSED_LINES,
    SENSOR_RUNNING_WINDOW,
)
from sluiceway.operators.running import (
    to_changelog,
    running,
    running_histogram,
    running_top_k,
    with_stored_counts,
)
from sluiceway.operators.sql import start_streaming_upsert
from sluiceway.plans.pieces import SeriesSpec
from sluiceway.sinks.tables import UpsertTable
from sluiceway.streaming.memory import Memory
from sluiceway.streaming.runs import StreamRun

RUNNING_TOTAL_SQL = f"SELECT seq, id, (sum(vc) OVER {SENSOR_RUNNING_WINDOW})::BIGINT AS vc_sum FROM {PARSED_LINES}"


def running_level_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, emit the running sum of its sensor's levels."""

    def compute_sum(readings: DataFrame, state: Memory) -> DataFrame:
        return running(
            readings, PER_SENSOR, {"vc_sum": folds.total("vc")}, state
        ).select("seq", "id", "vc_sum")

    return run_sensor_stream(spark, data_dir, compute_sum)


RUNNING_AVERAGE_SQL = f"""
    SELECT seq, id, (sum(vc) OVER so_far)::DOUBLE / count(*) OVER so_far AS vc_avg
    FROM {PARSED_LINES} WINDOW so_far AS {SENSOR_RUNNING_WINDOW}
"""


def running_level_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, emit the running average of its sensor's levels."""

    def compute_average(readings: DataFrame, state: Memory) -> DataFrame:
        totals = running(
            readings,
            PER_SENSOR,
            {"vc_sum": folds.total("vc"), "n": folds.count()},
            state,
        )
        return totals.select(
            "seq", "id", (F.col("vc_sum") / F.col("n")).alias("vc_avg")
        )

    return run_sensor_stream(spark, data_dir, compute_average)


RUNNING_TOP_LEVELS_SQL = f"""
    SELECT seq, id, top[1] AS top1, top[2] AS top2, top[3] AS top3
    FROM (SELECT seq, id, max(vc, 3) OVER {SENSOR_RUNNING_WINDOW} AS top FROM {PARSED_LINES})
"""


def running_top_levels(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each reading, emit its sensor's top ``k`` levels so far."""

    def compute_top_k(readings: DataFrame, state: Memory) -> DataFrame:
        return running_top_k(readings, PER_SENSOR, "vc", k, state).drop("ts", "vc")

    return run_sensor_stream(spark, data_dir, compute_top_k)


RUNNING_TOP_NUMBERS_SQL = f"""
    SELECT seq, top[1] AS top1, top[2] AS top2
    FROM (SELECT seq, max(num, 2) FILTER (num > 0) OVER (ORDER BY seq) AS top FROM {NUMBERS})
"""


def running_top_numbers(
    spark: SparkSession, data_dir: str, k: int = TOP_N
) -> DataFrame:
    """For each number in the stream, emit the global (unkeyed) top ``k`` positive numbers so far."""

    def compute_top_k(numbers: DataFrame, state: Memory) -> DataFrame:
        return running_top_k(
            numbers, SeriesSpec([], SEQ_ORDER), "positive", k, state
        ).drop("positive")

    with StreamRun(
        spark, data_dir, "number_lines", order=SEQ_ORDER, columns=["seq", "line"]
    ) as run:
        positive_num = F.when(F.col("num") > 0, F.col("num")).alias("positive")
        return run.output(
            parse_valid_numbers(run.stream("number_lines")).select("seq", positive_num),
            compute_top_k,
        )


RUNNING_EXTREMES_SQL = f"""
    SELECT seq, id, first_value(ts) OVER so_far AS first_ts,
           min(vc) OVER so_far AS vc_min, (min([vc, seq, ts]) OVER so_far)[3] AS min_ts,
           max(vc) OVER so_far AS vc_max, (min([-vc::BIGINT, seq, ts]) OVER so_far)[3] AS max_ts
    FROM {PARSED_LINES} WINDOW so_far AS {SENSOR_RUNNING_WINDOW}
"""


def running_level_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, emit its sensor's running min and max level, and the timestamp of each first occurrence."""

    def compute_min_max(readings: DataFrame, state: Memory) -> DataFrame:
        aggregates = {
            "first_ts": folds.first("ts", SEQ_ORDER),
            "low": folds.min_by_aggregate("vc", "seq", ["vc", "ts"]),
            "high": folds.max_by_aggregate("vc", "seq", ["vc", "ts"]),
        }
        min_max = running(readings, PER_SENSOR, aggregates, state).select(
            "seq", "id", "first_ts", "low.*", "high.*"
        )
        return min_max.toDF(
            "seq", "id", "first_ts", "vc_min", "min_ts", "vc_max", "max_ts"
        )

    return run_sensor_stream(spark, data_dir, compute_min_max)


HISTOGRAM_CHANGES_SQL = f"""
    SELECT seq, id, vc, row_number() OVER (PARTITION BY id, vc ORDER BY seq) AS n,
           count(DISTINCT vc) OVER {SENSOR_RUNNING_WINDOW} AS n_levels
    FROM {PARSED_LINES}
"""


def running_level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, emit the updated bin of its sensor's level histogram."""

    def count_levels(readings: DataFrame, state: Memory) -> DataFrame:
        return running_histogram(readings, PER_SENSOR, "vc", state).withColumnRenamed(
            "n_distinct", "n_levels"
        )

    with StreamRun(
        spark, data_dir, "sensor_lines", order=SEQ_ORDER, columns=["seq", "line"]
    ) as run:
        levels = parse_valid_readings(run.stream("sensor_lines")).drop("ts")
        return run.output(with_stored_counts(levels, ["id", "vc"]), count_levels)


HISTOGRAMS_SQL = f"SELECT id, vc, count(*) AS n FROM {PARSED_LINES} GROUP BY id, vc"


def sensor_level_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reading count per sensor and level into a table, and return its contents."""
    with StreamRun(spark, data_dir, "sensor_lines") as run:
        counts = (
            parse_valid_readings(run.stream("sensor_lines"))
            .groupBy("id", "vc")
            .agg(F.count("*").alias("n"))
        )
        target = UpsertTable(
            spark,
            run.folder / "histograms",
            "id string, vc int, n bigint",
            keys=["id", "vc"],
        )
        run.play(
            lambda: start_streaming_upsert(
                spark, counts, target, run.checkpoint, run.every
            )
        )
        return target.read()


GATEWAY_COUNTS_SQL = "SELECT seq, gateway, row_number() OVER (PARTITION BY gateway ORDER BY seq) AS n FROM readings"


def gateway_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a running record count per gateway that resumes after a query restart."""

    def count_records(records: DataFrame, state: Memory) -> DataFrame:
        counts = running(
            records, SeriesSpec(["gateway"], SEQ_ORDER), {"n": folds.count()}, state
        )
        return counts.select("seq", "gateway", "n")

    with StreamRun(
        spark,
        data_dir,
        "readings",
        order=SEQ_ORDER,
        columns=["seq", "gateway"],
        in_place=False,
    ) as run:
        return run.output(run.stream("readings"), count_records, restart=True)


SUM_CHANGES_SQL = f"""
    WITH sums AS (
        SELECT seq, id, row_number() OVER so_far AS place, (sum(vc) OVER so_far)::BIGINT AS new_sum,
               (sum(vc) OVER (PARTITION BY id ORDER BY seq {PRECEDING_ROWS_FRAME}))::BIGINT AS old_sum
        FROM readings WINDOW so_far AS {SENSOR_RUNNING_WINDOW}
    )
    SELECT seq, if(place = 1, '+I', '+U') AS op, id, new_sum AS vc_sum FROM sums
    UNION ALL SELECT seq, '-U', id, old_sum FROM sums WHERE place > 1
"""


def sum_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the running sum per sensor as a changelog of inserts, retractions and updates."""

    def build_changelog(readings: DataFrame, state: Memory) -> DataFrame:
        return to_changelog(
            readings, PER_SENSOR, "vc_sum", folds.total("vc"), state
        ).select("seq", "op", "id", "vc_sum")

    with StreamRun(
        spark, data_dir, "readings", order=SEQ_ORDER, columns=["seq", "id", "vc"]
    ) as run:
        return run.output(run.stream("readings"), build_changelog)
