"""Per-key timers that fire when event time passes their deadline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.times import saturating_add
from sluiceway.operators.progress import PROGRESS_COL, track_progress
from sluiceway.operators.running import running
from sluiceway.operators.sessions import sessionize_stream
from sluiceway.operators.windows import WINDOW_END, WINDOW_START
from sluiceway.plans.pieces import SeriesSpec, plan_hot_key_chunks
from sluiceway.streaming.clock import CLOCK_COL, clock_to_time, with_clock
from sluiceway.streaming.memory import NO_STATE, Memory

DEADLINE = "deadline"
SET_AT = "set_at"
FIRED_AT = "fired_at"
_MIN_POSITION = -(2**63)


def set_timers(
    df: DataFrame, keys: Sequence[str], time_col: str, delay: int
) -> DataFrame:
    """Return each distinct key and ``deadline`` (event time plus ``delay``), for use by :func:`fire_timers`.

    Rows may be arbitrarily late, so on a stream Spark's state store retains every timer ever set; otherwise a
    late duplicate would fire it again. :func:`fire_ordered_timers` does not need this unbounded state.
    """
    valid_df = df.filter(F.col(time_col).isNotNull())
    return valid_df.select(
        *keys, saturating_add(F.col(time_col), delay).alias(DEADLINE)
    ).dropDuplicates()


def fire_timers(
    timers_df: DataFrame,
    delay: int,
    watermark_delay: int,
    state_store: Memory = NO_STATE,
) -> DataFrame:
    """Return timers more than ``watermark_delay`` behind the maximum event time. The rest stay pending."""
    slot = state_store.slot("pending-timers")
    pending_df = slot.with_recalled(timers_df)
    # The latest timer cannot have fired yet, so the maximum event time can be derived from the pending timers.
    max_event_time = saturating_add(pending_df.agg(F.max(DEADLINE)).scalar(), -delay)
    is_due = saturating_add(F.col(DEADLINE), watermark_delay) < max_event_time
    slot.keep(pending_df.filter(~is_due))
    return pending_df.filter(is_due)


@dataclass(frozen=True, eq=False)
class TimerRules:
    """Column expressions that define how a row affects its key's timers.

    Attributes:
        cancels: Whether the row cancels all pending timers.
        sets: Whether the row then sets a timer, unless an identical one is pending.
        deadline: The deadline of that timer. A timer with a null deadline never fires.
    """

    cancels: Column
    sets: Column
    deadline: Column


def cancellable_timers(
    df: DataFrame,
    series: SeriesSpec,
    time_col: str,
    rules: TimerRules,
    watermark_delay: int,
    state_store: Memory = NO_STATE,
) -> DataFrame:
    """Fire each timer after the first row, of any key, that advances time past its deadline plus ``watermark_delay``.

    The series must be ordered by a single integer position that is unique across keys. Returns the keys,
    ``deadline``, and the positions ``set_at`` and ``fired_at``. Only pending timers are kept in state, so a late
    row can set an already fired timer again, which then fires immediately.

    Rows are not processed sequentially. One reverse scan finds each timer's next cancellation, another finds the row
    that advances time past it, and the earlier of the two determines the outcome. Only the first shuffles all rows.
    """
    (position_col,) = series.order
    slot = state_store.slot("cancellable-timers")
    rule_cols = {
        DEADLINE: F.when(rules.sets, rules.deadline.cast("bigint")),
        "_cancels": rules.cancels,
    }
    projected_df = df.withColumns(rule_cols).select(
        *series.keys, F.col(position_col).alias(SET_AT), time_col, *rule_cols
    )
    # A pending timer is restored as the row that set it, with nulls in the columns that are not stored.
    events_df = slot.with_recalled(projected_df)
    timer_cols = [*series.keys, DEADLINE, SET_AT]

    times_df = state_store.reuse(_aggregate_by_time(events_df, time_col))
    counts_df = times_df.agg(
        F.count("*"), F.sum("_request_count"), F.sum("_cancel_count")
    )
    time_count, request_count, cancel_count = (
        count or 0 for count in counts_df.first()
    )
    requests_df = _get_timer_requests(
        events_df, series.keys, request_count + cancel_count
    )
    advances_df = _get_time_advances(times_df.select("_time", SET_AT), state_store)
    outcomes_df = state_store.reuse(
        _with_firing_position(
            requests_df,
            advances_df,
            watermark_delay,
            request_count + time_count,
            state_store,
        )
    )

    fired_at = F.col(FIRED_AT)
    cancelled_at = F.col("_cancelled_at")
    pending_df = outcomes_df.filter(fired_at.isNull() & cancelled_at.isNull())
    slot.keep(_deduplicate_timers(pending_df, series.keys).select(*timer_cols))
    overdue_df = outcomes_df.filter(fired_at < F.col(SET_AT)).select(
        *timer_cols, F.col(SET_AT).alias(FIRED_AT)
    )
    fired_df = outcomes_df.filter(
        (fired_at >= F.col(SET_AT))
        & (cancelled_at.isNull() | (fired_at < cancelled_at))
    )
    return overdue_df.union(
        _deduplicate_timers(fired_df, series.keys).select(*timer_cols, FIRED_AT)
    )


def _aggregate_by_time(events_df: DataFrame, time_col: str) -> DataFrame:
    """Return each ``_time`` with its counts and the position of its first row, the only one that can advance time."""
    return events_df.groupBy(F.col(time_col).alias("_time")).agg(
        F.min(F.coalesce(SET_AT, F.lit(_MIN_POSITION))).alias(SET_AT),
        F.count(DEADLINE).alias("_request_count"),
        F.count_if("_cancels").alias("_cancel_count"),
    )


def _get_timer_requests(
    events_df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Return the rows that request a timer, each with the position of its key's next cancellation."""
    # A row yields a request if it has a deadline and a cancellation if it cancels, so it can yield both.
    exploded_df = events_df.withColumn("_is_cancel", F.explode(F.lit([False, True])))
    is_cancel = F.col("_is_cancel")
    actions_df = exploded_df.filter(
        F.when(is_cancel, F.col("_cancels")).otherwise(F.col(DEADLINE).isNotNull())
    )
    actions_df = actions_df.select(
        *keys,
        F.bitwise_not(SET_AT).alias("_backwards"),
        F.when(~is_cancel, F.col(DEADLINE)).alias(DEADLINE),
        F.when(is_cancel, F.col(SET_AT)).alias("_cancelled_at"),
    )
    # Nulls sort first, so a request is not affected by a cancellation at its own position.
    reverse_series = SeriesSpec(keys, ["_backwards", "_cancelled_at"])
    next_cancel_agg = {"_cancelled_at": folds.min_aggregate("_cancelled_at")}
    scanned_df = running(
        actions_df,
        reverse_series,
        next_cancel_agg,
        pieces=plan_hot_key_chunks(actions_df, reverse_series, row_count),
    )
    requests_df = scanned_df.filter(F.col(DEADLINE).isNotNull())
    return requests_df.select(
        *keys, DEADLINE, F.bitwise_not("_backwards").alias(SET_AT), "_cancelled_at"
    )


def _get_time_advances(first_positions_df: DataFrame, state_store: Memory) -> DataFrame:
    """Return each new maximum ``_time`` and its position. The maximum from earlier batches precedes all rows."""
    sentinel_df = first_positions_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(_MIN_POSITION).alias(SET_AT)
    )
    tracked_df = track_progress(
        first_positions_df.unionByName(sentinel_df, allowMissingColumns=True),
        "_time",
        [SET_AT],
        state_store,
    ).rows
    advances_df = tracked_df.filter(
        ~(F.col("_time") <= F.col(PROGRESS_COL)).eqNullSafe(True)
    )
    return advances_df.select(
        F.greatest("_time", PROGRESS_COL).alias("_time"), SET_AT
    ).dropna()


def _with_firing_position(
    requests_df: DataFrame,
    advances_df: DataFrame,
    watermark_delay: int,
    row_count: int,
    state_store: Memory,
) -> DataFrame:
    """Add the position at which event time first exceeds each deadline plus ``watermark_delay``, if any.

    For an overdue request, that position precedes the request's own.
    """
    due_times_df = requests_df.withColumn(
        "_time", saturating_add(F.col(DEADLINE), watermark_delay)
    )
    combined_df = state_store.reuse(
        due_times_df.unionByName(advances_df, allowMissingColumns=True)
    )
    combined_df = combined_df.withColumns(
        {"_backwards": F.bitwise_not("_time"), "_is_advance": F.col(DEADLINE).isNull()}
    )
    reverse_series = SeriesSpec([], ["_backwards", "_is_advance", SET_AT])
    fired_at_agg = {
        FIRED_AT: folds.min_aggregate(F.when(F.col("_is_advance"), F.col(SET_AT)))
    }
    scanned_df = running(
        combined_df,
        reverse_series,
        fired_at_agg,
        pieces=plan_hot_key_chunks(combined_df, reverse_series, row_count),
    )
    return scanned_df.filter(~F.col("_is_advance")).select(
        *requests_df.columns, FIRED_AT
    )


def _deduplicate_timers(outcomes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first request for each key and deadline between consecutive cancellations."""
    return outcomes_df.groupBy(*keys, DEADLINE, "_cancelled_at", FIRED_AT).agg(
        F.min(SET_AT).alias(SET_AT)
    )


def fire_ordered_timers(
    stream_df: DataFrame, keys: Sequence[str], time_col: str, delay: int
) -> DataFrame:
    """Emit each distinct key and ``deadline`` of a time-ordered stream once any row's event time reaches it.

    Only pending timers are kept in state.
    """
    watermarked_df = with_clock(
        stream_df, saturating_add(F.col(time_col), delay), wait=delay
    )
    return (
        watermarked_df.groupBy(*keys, CLOCK_COL)
        .count()
        .select(*keys, clock_to_time(F.col(CLOCK_COL)).alias(DEADLINE))
    )


def detect_inactivity(
    stream_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    timeout: int,
    *aggregates: Column,
) -> DataFrame:
    """Emit a key and ``deadline`` when event time passes the deadline with no further row for that key.

    Every row sets a deadline ``timeout`` later and cancels the previous one, so the remaining deadline is
    the end of a session. The aggregates cover the rows since the key's previous period of inactivity.
    """
    sessions_df = sessionize_stream(stream_df, keys, time_col, timeout, *aggregates)
    return sessions_df.drop(WINDOW_START).withColumnRenamed(WINDOW_END, DEADLINE)
