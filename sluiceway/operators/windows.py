"""Tumbling and sliding windows over time or over row counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.times import saturating_add
from sluiceway.operators.ranking import top_n_per_group
from sluiceway.operators.running import running
from sluiceway.plans.pieces import SeriesSpec
from sluiceway.streaming.clock import (
    CLOCK_COL,
    CLOCK_ORIGIN,
    mark_heartbeats,
    clock_to_time,
    format_duration,
    with_clock,
)
from sluiceway.streaming.memory import NO_STATE, Memory

WINDOW_START = "window_start"
WINDOW_END = "window_end"
WINDOW_BOUND_COLUMNS = (WINDOW_START, WINDOW_END)


@dataclass(frozen=True)
class WindowDefinition:
    """Half-open windows of length ``size`` that start at every multiple of ``slide``, shifted by ``offset``."""

    size: int
    slide: int
    offset: int = 0

    def __post_init__(self) -> None:
        if self.size < 1 or self.slide < 1:
            raise ValueError("a window's size and slide must be positive")

    @classmethod
    def tumbling(cls, size: int) -> WindowDefinition:
        return cls(size, size)

    def elapsed(self, time_col: str) -> Column:
        """Return the time elapsed between the most recent window start and ``time_col``."""
        return F.pmod(
            F.pmod(time_col, F.lit(self.slide)) - self.offset, F.lit(self.slide)
        )

    def assign(self, df: DataFrame, time_col: str) -> DataFrame:
        """Explode each row into one row per containing window, with its bounds. Rows with a null time are dropped."""
        timed_df = df.filter(F.col(time_col).isNotNull())
        elapsed = self.elapsed(time_col)
        if self.size > self.slide:
            slide_offsets = F.sequence(
                F.lit(0), F.lit(self.size - 1), F.lit(self.slide)
            )
            timed_df = timed_df.withColumn("_earlier", F.explode(slide_offsets))
            elapsed = elapsed + F.col("_earlier")
        if self.size % self.slide:
            timed_df = timed_df.filter(elapsed < self.size)
        bounds = {
            WINDOW_START: saturating_add(F.col(time_col), -elapsed),
            WINDOW_END: saturating_add(F.col(time_col), self.size - elapsed),
        }
        return timed_df.withColumns(bounds).drop("_earlier")


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_def: WindowDefinition,
    *aggregates: Column,
    wait: int = 0,
) -> DataFrame:
    """Return the keys, window bounds and aggregates for each key and non-empty window.

    In batch mode, every row is included. In streaming mode, Spark emits each window once and evicts its state,
    after the micro-batch in which the maximum event time reaches the window end plus the watermark delay
    ``wait``. Whether a late row is still included depends on the micro-batch boundaries;
    ``lateness.aggregate_closed_windows`` evaluates lateness per row instead.
    """
    if not df.isStreaming:
        return (
            window_def.assign(df, time_col)
            .groupBy(*keys, *WINDOW_BOUND_COLUMNS)
            .agg(*aggregates)
        )

    duration = max(window_def.size, window_def.slide)
    if duration > window_def.size:
        # Spark windows cannot have gaps, so extend each over the preceding gap, whose rows only advance the watermark.
        df = mark_heartbeats(df, window_def.elapsed(time_col) >= window_def.size)
    start_offset = format_duration(
        (CLOCK_ORIGIN + window_def.offset + window_def.size - duration)
        % window_def.slide
    )
    window = F.window(
        CLOCK_COL,
        format_duration(duration),
        format_duration(window_def.slide),
        start_offset,
    )
    aggregated_df = (
        with_clock(df, F.col(time_col), wait).groupBy(*keys, window).agg(*aggregates)
    )
    return with_window_bounds(aggregated_df, "window").withColumn(
        WINDOW_START, F.col(WINDOW_END) - window_def.size
    )


def with_window_bounds(df: DataFrame, window_col: str) -> DataFrame:
    """Replace a Spark window struct over the clock column with integer start and end columns."""
    bounds = [
        clock_to_time(F.col(window_col)[field]).alias(name)
        for field, name in zip(("start", "end"), WINDOW_BOUND_COLUMNS)
    ]
    col_index = df.columns.index(window_col)
    return df.select(*df.columns[:col_index], *bounds, *df.columns[col_index + 1 :])


def aggregate_count_windows(
    df: DataFrame,
    series: SeriesSpec,
    size: int,
    slide: int,
    *aggregates: Column,
    memory: Memory = NO_STATE,
) -> DataFrame:
    """Aggregate up to the last ``size`` rows of each key, once every ``slide`` rows.

    Returns the keys, a 1-based ``window_no`` and the aggregates. Rows after a key's last closed window produce
    no output yet. In streaming mode, each key's row count and last ``size - 1`` rows are kept in the state store.
    """
    counted_df = running(df, series, {"_row": folds.count()}, memory)
    indexed_df = memory.reuse(
        counted_df.select(*df.columns, (F.col("_row") - 1).alias("_index"))
    )

    slot = memory.slot("count-window-tails")
    tails_df = slot.add(
        indexed_df,
        lambda state_df: top_n_per_group(
            state_df, series.keys, [F.desc("_index")], size - 1, place=None
        ),
    )
    previous_df = slot.recall(tails_df.schema, tails_df.select(*series.keys))
    combined_df = indexed_df.withColumn("_is_new", F.lit(True))
    if previous_df is not None:
        combined_df = combined_df.unionByName(
            previous_df.withColumn("_is_new", F.lit(False))
        )

    closes_window = F.col("_is_new") & (F.col("_index") == F.col(WINDOW_END) - 1)
    window_no = F.expr(f"{WINDOW_END} div {slide}").alias("window_no")
    windowed_df = WindowDefinition(size, slide, offset=-size % slide).assign(
        combined_df, "_index"
    )
    aggregated_df = windowed_df.groupBy(*series.keys, window_no).agg(
        *aggregates, F.max(closes_window).alias("_closes")
    )
    return aggregated_df.filter("_closes").drop("_closes")
