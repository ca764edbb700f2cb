"""Estimates for tuning the watermark delay, state size and alert thresholds of other jobs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.times import (
    MILLIS_PER_SECOND,
    SECONDS_PER_HOUR,
    floor_to_multiple,
)
from sluiceway.jobs.common import filter_not_null, load_readings
from sluiceway.operators.limits import (
    find_position_at_fraction,
    fit_limits,
    with_limits,
)
from sluiceway.operators.sketches import estimate_distinct_count, approx_percentiles
from sluiceway.operators.sql import start_streaming_upsert
from sluiceway.sinks.tables import UpsertTable
from sluiceway.storage import PathLike, materialize, new_work_folder
from sluiceway.streaming.runs import StreamRun

DELAY_PERCENTILES = (50, 90, 95, 99)
DELAY_RANK_ERROR = 0.0005

HISTORY_FRACTION = Fraction(7, 10)
ALERT_FRACTION = 0.05


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per gateway.

    Delays are computed exactly. A percentile value that overflows 64 bits is returned as null.
    """
    delay_ms = (
        F.unix_millis("arrival_time")
        - F.col("ts").cast("decimal(19, 0)") * MILLIS_PER_SECOND
    )
    delays = load_readings(spark, data_dir, "ts").select(
        "gateway", delay_ms.alias("delay_ms")
    )
    estimates = approx_percentiles(
        delays, ["gateway"], "delay_ms", DELAY_PERCENTILES, DELAY_RANK_ERROR
    )
    return estimates.select("gateway", "pct", "n", F.col("delay_ms").try_cast("bigint"))


def active_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensors per hour on a stream, using one sketch per hour."""
    hour_start = floor_to_multiple(
        F.unix_seconds("arrival_time"), SECONDS_PER_HOUR
    ).alias("hour_start")
    aggregates = F.count("*").alias("n_readings"), estimate_distinct_count("id").alias(
        "n_sensors"
    )
    with StreamRun(spark, data_dir, "readings") as run:
        hourly_counts = (
            filter_not_null(run.stream("readings"), "id")
            .groupBy(hour_start)
            .agg(*aggregates)
        )
        schema = "hour_start bigint, n_readings bigint, n_sensors bigint"
        target = UpsertTable(spark, run.folder / "hours", schema, keys=["hour_start"])
        run.play(
            lambda: start_streaming_upsert(
                spark, hourly_counts, target, run.checkpoint, run.every
            )
        )
        return target.read()


def learned_level_limits(
    spark: SparkSession, data_dir: str, folder: PathLike | None = None
) -> DataFrame:
    """Fit each sensor's alert threshold on historical readings and count the alerts on later readings.

    Thresholds are saved to ``folder/limits`` for later runs, and alerts to ``folder/alerts``.
    """
    folder = folder or new_work_folder(spark)
    readings = load_readings(spark, data_dir, "id", "vc").select("seq", "id", "vc")
    cutoff_seq = find_position_at_fraction(readings, "seq", HISTORY_FRACTION)
    is_history = F.lit(False) if cutoff_seq is None else F.col("seq") <= cutoff_seq

    limits = fit_limits(readings.filter(is_history), "id", "vc", ALERT_FRACTION, folder)
    alerts = with_limits(readings.filter(~is_history), limits, "id").filter(
        F.col("vc") > F.col("limit")
    )
    alert_counts = (
        materialize(alerts, f"{folder}/alerts")
        .groupBy("id")
        .agg(F.count("*").alias("n_alerts"))
    )

    count_exprs = F.count_if(is_history).alias("n_history"), F.count_if(
        ~is_history
    ).alias("n_later")
    sensor_counts = readings.groupBy("id").agg(*count_exprs)
    report = (
        with_limits(sensor_counts, limits, "id")
        .join(alert_counts, "id", "left")
        .fillna({"n_alerts": 0})
    )
    return report.withColumnRenamed("limit", "level_limit")
