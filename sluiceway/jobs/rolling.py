"""Running per-sensor aggregates over the stored readings, with one output row per reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.folds import MergeableAggregates
from sluiceway.jobs.common import SEQ_ORDER, PER_SENSOR, load_readings
from sluiceway.jobs.common_sql import READINGS_WITH_ID, SENSOR_RUNNING_WINDOW
from sluiceway.operators.custom_fold import RESULT_COL, custom_fold
from sluiceway.operators.running import running

_READING_COLUMNS = ("seq", "ts", "vc")

ROLLING_SUM_SQL = f"""
    SELECT seq, id, first_value(ts) OVER so_far AS first_ts, (sum(vc) OVER so_far)::BIGINT AS vc_sum
    FROM {READINGS_WITH_ID} WINDOW so_far AS {SENSOR_RUNNING_WINDOW}
"""


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running sum of levels per sensor, with the timestamp of the sensor's first reading."""
    return _compute_running_aggregates(
        spark,
        data_dir,
        {"first_ts": folds.first("ts", SEQ_ORDER), "vc_sum": folds.total("vc")},
    )


ROLLING_EXTREMES_SQL = f"""
    SELECT seq, id, first_value(ts) OVER so_far AS first_ts,
           min(vc) OVER so_far AS vc_min, max(vc) OVER so_far AS vc_max
    FROM {READINGS_WITH_ID} WINDOW so_far AS {SENSOR_RUNNING_WINDOW}
"""


def rolling_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running min and max level per sensor, with the timestamp of the sensor's first reading."""
    min_max_aggregates = {
        "vc_min": folds.min_aggregate("vc"),
        "vc_max": folds.max_aggregate("vc"),
    }
    return _compute_running_aggregates(
        spark,
        data_dir,
        {"first_ts": folds.first("ts", SEQ_ORDER), **min_max_aggregates},
    )


LATEST_TIME_AND_SUM_SQL = f"SELECT seq, id, ts, (sum(vc) OVER {SENSOR_RUNNING_WINDOW})::BIGINT AS vc_sum FROM {READINGS_WITH_ID}"


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running sum of levels per sensor, with the timestamp of the current reading."""
    running_sums = running(
        load_readings(spark, data_dir, "id"), PER_SENSOR, {"vc_sum": folds.total("vc")}
    )
    return running_sums.select("seq", "id", "ts", "vc_sum")


def _extreme_reading_sql(rank_expr: str) -> str:
    return f"""
        SELECT seq, id, best.seq AS best_seq, best.ts AS best_ts, best.vc AS best_vc
        FROM (
            SELECT seq, id,
                   min({{'rank': {rank_expr}, 'seq': seq, 'ts': ts, 'vc': vc}}) FILTER (vc IS NOT NULL) OVER so_far AS best
            FROM {READINGS_WITH_ID} WINDOW so_far AS {SENSOR_RUNNING_WINDOW}
        )
    """


HIGHEST_READING_SQL = _extreme_reading_sql("-vc::BIGINT")
LOWEST_READING_SQL = _extreme_reading_sql("vc")


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full reading with the running maximum level per sensor, keeping the earliest on ties."""
    max_by_df = _compute_running_aggregates(
        spark, data_dir, {"best": folds.max_by_aggregate("vc", "seq", _READING_COLUMNS)}
    )
    return _flatten_reading(max_by_df, "best", "best")


def rolling_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full reading with the running minimum level per sensor, keeping the earliest on ties."""
    min_by_df = _compute_running_aggregates(
        spark, data_dir, {"best": folds.min_by_aggregate("vc", "seq", _READING_COLUMNS)}
    )
    return _flatten_reading(min_by_df, "best", "best")


LATEST_HIGHEST_READING_SQL = f"""
    SELECT seq, id, kept.seq AS kept_seq, kept.ts AS kept_ts, kept.vc AS kept_vc
    FROM (
        SELECT seq, id, max({{'vc': vc, 'seq': seq, 'ts': ts}}) OVER {SENSOR_RUNNING_WINDOW} AS kept
        FROM {READINGS_WITH_ID} WHERE vc IS NOT NULL
    )
"""


def rolling_custom_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each sensor's readings with a Python function that keeps the highest-level reading, or the latest on ties."""

    def max_by_level(acc: tuple, reading: tuple) -> tuple:
        return acc if acc.vc > reading.vc else reading

    readings = load_readings(spark, data_dir, "id", "vc").select(
        "id", *_READING_COLUMNS
    )
    return _flatten_reading(
        custom_fold(
            readings, PER_SENSOR, _READING_COLUMNS, max_by_level, associative=True
        ),
        RESULT_COL,
        "kept",
    )


def _compute_running_aggregates(
    spark: SparkSession, data_dir: str, aggregates: MergeableAggregates
) -> DataFrame:
    return running(load_readings(spark, data_dir, "id"), PER_SENSOR, aggregates).select(
        "seq", "id", *aggregates
    )


def _flatten_reading(df: DataFrame, struct_col: str, prefix: str) -> DataFrame:
    return df.select(
        "seq",
        "id",
        *[
            F.col(struct_col)[name].alias(f"{prefix}_{name}")
            for name in _READING_COLUMNS
        ],
    )
