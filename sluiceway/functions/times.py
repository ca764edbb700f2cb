"""Time arithmetic.

Operators represent times as 64-bit integers in any unit, with durations in the same unit. This keeps arithmetic
exact and independent of the session time zone, and supports extreme values from faulty clocks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_SECOND = 1_000
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600

MIN_TIME = -(2**63)
MAX_TIME = 2**63 - 1


def time_literal(time: int | None) -> Column:
    return F.lit(time).cast("bigint")


def saturating_add(time: Column, delta: Column | int) -> Column:
    """Return ``time + delta``, clamped to the 64-bit range so that one extreme value cannot fail a job on overflow."""
    limit = F.when(time > 0, MAX_TIME).when(time < 0, MIN_TIME)
    return F.coalesce(F.try_add(time.cast("bigint"), F.lit(delta)), limit)


def seconds_to_millis(time: Column) -> Column:
    """Convert seconds to milliseconds, clamped to the 64-bit range like :func:`saturating_add`."""
    limit = F.when(time > 0, MAX_TIME).when(time < 0, MIN_TIME)
    return F.coalesce(
        F.try_multiply(time.cast("bigint"), F.lit(MILLIS_PER_SECOND)), limit
    )


def floor_to_multiple(time: Column, step: int) -> Column:
    """Round ``time`` down to a multiple of ``step``. Negative times also round toward negative infinity."""
    return saturating_add(time, -F.pmod(time, F.lit(step)))


def format_utc_hour(timestamp: Column) -> Column:
    """Format a timestamp as its UTC hour, e.g. ``2025-03-10 07``, regardless of the session time zone."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
    hour_start = F.timestamp_add(
        "HOUR", epoch_hours, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.substring_index(hour_start.cast("string"), ":", 1)
