"""Adapt integer event times to Spark's built-in watermark.

Spark's watermark starts at the epoch and drops anything earlier, but sensors with a reset clock report negative
times. Times are therefore offset far past the epoch, at one millisecond per unit. A timestamp can then represent
times within ``CLOCK_RANGE`` of zero, over 100,000 years in milliseconds, which is ample for arrival times. For
arbitrary sensor-reported times, ``operators.progress`` supports the full 64-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOCK_COL = "_clock"
HEARTBEAT_COL = "_heartbeat"
CLOCK_RANGE = 4 * 10**15
CLOCK_ORIGIN = CLOCK_RANGE + 10**14


def format_duration(units: int) -> str:
    """Format a number of clock units as a duration string for Spark's window and watermark functions."""
    return f"{units} milliseconds"


def clamp_to_clock_range(time: Column) -> Column:
    """Clamp a time to ``[-CLOCK_RANGE, CLOCK_RANGE]``."""
    return F.greatest(F.least(time, F.lit(CLOCK_RANGE)), F.lit(-CLOCK_RANGE))


def with_clock(
    df: DataFrame, time: Column, wait: int, name: str = CLOCK_COL, *, exact: bool = True
) -> DataFrame:
    """Add a clock column with a watermark delay of ``wait``.

    Rows with a null time are dropped, as are heartbeats once they have advanced the watermark. A time outside the
    clock range fails the query. With ``exact=False``, intended for clocks that only drive state eviction, it is
    clamped instead. Heartbeat times are always clamped.
    """
    clamped_time = clamp_to_clock_range(time)
    if exact:
        is_heartbeat = (
            F.col(HEARTBEAT_COL) if HEARTBEAT_COL in df.columns else F.lit(False)
        )
        error = F.raise_error(
            F.concat(F.lit("Spark's watermark cannot hold the time "), time)
        )
        clamped_time = F.when((clamped_time != time) & ~is_heartbeat, error).otherwise(
            clamped_time
        )
    timestamped_df = df.filter(time.isNotNull()).withColumn(
        name, F.timestamp_millis(clamped_time + CLOCK_ORIGIN)
    )
    watermarked_df = timestamped_df.withWatermark(name, format_duration(wait))
    if HEARTBEAT_COL not in df.columns:
        return watermarked_df
    # Reference the clock column so that Catalyst does not push this filter below the watermark.
    return watermarked_df.filter(
        ~(F.col(HEARTBEAT_COL) & (F.unix_millis(F.col(name)) > 0))
    ).drop(HEARTBEAT_COL)


def clock_to_time(clock: Column) -> Column:
    """Convert a clock timestamp back to its integer time."""
    return F.unix_millis(clock) - CLOCK_ORIGIN


def mark_heartbeats(stream: DataFrame, condition: Column) -> DataFrame:
    """Flag matching rows as heartbeats, which advance the watermark but are excluded from windows and timers."""
    is_heartbeat = (
        F.col(HEARTBEAT_COL) if HEARTBEAT_COL in stream.columns else F.lit(False)
    )
    return stream.withColumn(HEARTBEAT_COL, is_heartbeat | condition.eqNullSafe(True))


def with_heartbeats(stream: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Union a stream with a second stream of heartbeats, which only needs the time column."""
    data_df = mark_heartbeats(stream, F.lit(False))
    heartbeat_df = mark_heartbeats(heartbeats, F.lit(True))
    return data_df.unionByName(heartbeat_df, allowMissingColumns=True)


def with_processing_time(stream: DataFrame, name: str) -> DataFrame:
    """Add the micro-batch start time in epoch milliseconds, for feeds without arrival times.

    The time is stored in the checkpoint, so a retried batch gets the same value. A heartbeat on every
    trigger closes windows and fires timers even while the whole feed is idle.
    """
    heartbeats = stream.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return with_heartbeats(stream, heartbeats.select()).withColumn(
        name, F.unix_millis(F.current_timestamp())
    )
