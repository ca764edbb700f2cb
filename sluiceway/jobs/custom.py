"""Jobs that apply user-defined Python logic per window or per group."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from statistics import median_low

from pyspark.sql import DataFrame, Row, SparkSession

from sluiceway.functions.aggregates import TableAggregate, register_table_aggregate
from sluiceway.jobs.common import (
    ARRIVAL_TUMBLING,
    WINDOW_BOUND_MS_NAMES,
    ARRIVAL_ORDER,
    JUMP_THRESHOLD,
    filter_not_null,
    load_readings,
    with_arrival_ms,
)
from sluiceway.jobs.common_sql import ARRIVAL_MS, READINGS_WITH_ID_AND_VC, tumbling_sql
from sluiceway.operators.custom_windows import (
    WindowAccumulator,
    accumulate_windows,
    process_windows,
)
from sluiceway.operators.sql import register_view
from sluiceway.plans.pieces import SeriesSpec
from sluiceway.streaming.memory import Memory
from sluiceway.streaming.runs import StreamRun

_SENSOR_WINDOWS = SeriesSpec(["id"], ARRIVAL_ORDER), "arrival_ms", ARRIVAL_TUMBLING
_WINDOWED_READINGS = tumbling_sql(READINGS_WITH_ID_AND_VC, ARRIVAL_MS, 10_000)

# Partial aggregate over consecutive readings: (count, min level, max level, largest rise).
_LevelStats = tuple[int, float, float, float]


def _merge_level_stats(earlier: _LevelStats, later: _LevelStats) -> _LevelStats:
    (count, low, high, rise), (later_count, later_low, later_high, later_rise) = (
        earlier,
        later,
    )
    return (
        count + later_count,
        min(low, later_low),
        max(high, later_high),
        max(rise, later_rise, later_high - low),
    )


LARGEST_RISE = WindowAccumulator(
    start=lambda: (0, math.inf, -math.inf, 0),
    add=lambda stats, reading: _merge_level_stats(
        stats, (1, reading.vc, reading.vc, 0)
    ),
    merge=_merge_level_stats,
    finish=lambda stats: (stats[0], stats[-1]),
    schema="n bigint, largest_rise bigint",
)

LARGEST_RISES_SQL = f"""
    SELECT id, window_start AS window_start_ms, window_end AS window_end_ms, count(*) AS n, max(rise) AS largest_rise
    FROM (
        SELECT *, vc::BIGINT - min(vc) OVER (PARTITION BY id, window_start ORDER BY arrival_time, seq) AS rise
        FROM {_WINDOWED_READINGS}
    )
    GROUP BY id, window_start, window_end
"""


def window_custom_accumulator(
    spark: SparkSession, data_dir: str, accumulator: WindowAccumulator = LARGEST_RISE
) -> DataFrame:
    """Compute the largest level rise per sensor and 10-second window using a mergeable accumulator."""

    def accumulate(readings: DataFrame, state_store: Memory) -> DataFrame:
        return accumulate_windows(
            readings, *_SENSOR_WINDOWS, ["vc"], accumulator, state_store
        )

    return _run_arrival_stream(spark, data_dir, accumulate)


def far_from_median(
    window: Row, readings: Iterator[Row]
) -> Iterator[tuple[int, int, int, int]]:
    """Return readings that differ from the window's median level by more than 10, with the median and row count."""
    levels_by_seq = dict(readings)
    median = median_low(levels_by_seq.values())
    return (
        (seq, level, median, len(levels_by_seq))
        for seq, level in levels_by_seq.items()
        if abs(level - median) > JUMP_THRESHOLD
    )


MEDIAN_OUTLIERS_SQL = f"""
    SELECT seq, id, window_start AS window_start_ms, window_end AS window_end_ms, vc, median_vc, n
    FROM {_WINDOWED_READINGS}
    JOIN (
        SELECT id, window_start, list_sort(list(vc))[(count(*) + 1) // 2] AS median_vc, count(*) AS n
        FROM {_WINDOWED_READINGS} GROUP BY id, window_start
    ) USING (id, window_start)
    WHERE abs(vc::BIGINT - median_vc) > 10
"""


def window_custom_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit outliers relative to the median of each sensor's 10-second window when the window closes."""

    def find_outliers(readings: DataFrame, state_store: Memory) -> DataFrame:
        schema = "seq bigint, vc int, median_vc int, n bigint"
        return process_windows(
            readings,
            *_SENSOR_WINDOWS,
            ["seq", "vc"],
            far_from_median,
            schema,
            state_store,
        )

    return _run_arrival_stream(spark, data_dir, find_outliers).select(
        "seq", "id", *WINDOW_BOUND_MS_NAMES.values(), "vc", "median_vc", "n"
    )


def _run_arrival_stream(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Memory], DataFrame],
) -> DataFrame:
    with StreamRun(
        spark,
        data_dir,
        "readings",
        order=ARRIVAL_ORDER,
        columns=[*ARRIVAL_ORDER, "id", "vc"],
    ) as run:
        readings = with_arrival_ms(filter_not_null(run.stream("readings"), "id", "vc"))
        return run.output(
            run.with_final_time(readings, "arrival_ms"), transform
        ).withColumnsRenamed(WINDOW_BOUND_MS_NAMES)


def _extend_ranges(
    ranges: list[tuple[int, int, int]], value: int, count: int
) -> list[tuple[int, int, int]]:
    low, _, range_count = (
        ranges.pop() if ranges and ranges[-1][1] == value - 1 else (value, value, 0)
    )
    ranges.append((low, value, range_count + count))
    return ranges


CONSECUTIVE_RANGES = TableAggregate(
    start=list,
    add=_extend_ranges,
    finish=lambda ranges: (
        (range_no, *value_range) for range_no, value_range in enumerate(ranges, start=1)
    ),
    schema="number int, low int, high int, occurrences bigint",
)

LEVEL_RANGES_SQL = f"""
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY min(vc)))::INTEGER AS range_no,
           min(vc) AS low_vc, max(vc) AS high_vc, count(*) AS n
    FROM (SELECT *, vc - dense_rank() OVER (PARTITION BY id ORDER BY vc) AS island FROM {READINGS_WITH_ID_AND_VC})
    GROUP BY id, island
"""


def named_table_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's levels into ranges of consecutive integers using a table aggregate registered for SQL."""
    register_table_aggregate(spark, "consecutive_ranges", CONSECUTIVE_RANGES)
    register_view(load_readings(spark, data_dir, "id", "vc"), "sensor_levels")
    return spark.sql("""
        SELECT * FROM consecutive_ranges(TABLE(SELECT id, vc, count(*) FROM sensor_levels GROUP BY id, vc))
        AS ranges(id, range_no, low_vc, high_vc, n)
        """)
