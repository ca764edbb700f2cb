"""Session windows.

Each row covers the interval from its event time to that time plus a gap, which is a constant or a per-row expression.
A key's overlapping or adjacent intervals form one session. Rows whose gap is not positive are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.times import MILLIS_PER_SECOND, saturating_add
from sluiceway.operators.running import before, running
from sluiceway.operators.windows import WINDOW_END, WINDOW_START, with_window_bounds
from sluiceway.plans.pieces import SeriesSpec, plan_hot_key_chunks
from sluiceway.streaming.clock import CLOCK_COL, format_duration, with_clock


def sessionize_table(
    df: DataFrame, series: SeriesSpec, gap: Column | int, *aggregates: Column
) -> DataFrame:
    """Return one row per session of a table, with the keys, window bounds and aggregates.

    The first order column is the event time. Spark's ``session_window`` would sort all rows of a key in one task.
    Instead, two parallel scans assign sessions: a row starts a new one if all earlier intervals end before it.
    """
    event_time = F.col(series.order[0])
    intervals_df = df.filter(event_time.isNotNull() & (F.lit(gap) > 0)).withColumn(
        "_span_end", saturating_add(event_time, gap)
    )
    chunk_plan = plan_hot_key_chunks(intervals_df, series)
    max_end_df = running(
        intervals_df,
        series,
        {"_reach": folds.max_aggregate("_span_end")},
        pieces=chunk_plan,
    )
    is_session_start = F.col(before("_reach")).isNull() | (
        F.col(before("_reach")) < event_time
    )
    labelled_df = running(
        max_end_df,
        series,
        {WINDOW_START: folds.max_aggregate(F.when(is_session_start, event_time))},
        pieces=chunk_plan,
    )
    return labelled_df.groupBy(*series.keys, WINDOW_START).agg(
        F.max("_span_end").alias(WINDOW_END), *aggregates
    )


def sessionize_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: Column | int,
    *aggregates: Column,
    watermark_delay: int = 0,
) -> DataFrame:
    """Emit each session of a stream once, when any row's event time passes its end plus ``watermark_delay``.

    With hot keys, enable ``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition``, as
    ``StreamRun`` does.
    """
    # A row exactly at a session's end still extends it, so delay the watermark by one more unit.
    watermarked_df = with_clock(stream_df, F.col(time_col), watermark_delay + 1)
    if isinstance(gap, int):
        session = F.session_window(CLOCK_COL, format_duration(gap))
    else:
        session = F.session_window(
            CLOCK_COL,
            F.make_interval(secs=gap.cast("decimal(15, 0)") / MILLIS_PER_SECOND),
        )
    return with_window_bounds(
        watermarked_df.groupBy(*keys, session).agg(*aggregates), "session_window"
    )
