"""Event-time progress as of each row's arrival.

Spark's watermark advances once per micro-batch, so which rows count as late depends on batch boundaries.
Progress here advances with every row. It is global across keys and is computed with a parallel prefix scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.times import floor_to_multiple, time_literal
from sluiceway.operators.running import before, running
from sluiceway.plans.pieces import ChunkPlan, SeriesSpec, plan_hot_key_chunks
from sluiceway.storage import materialize
from sluiceway.streaming.memory import NO_STATE, Memory

PROGRESS_COL = "progress"


class TrackedRows(NamedTuple):
    """Rows annotated with event-time progress.

    Attributes:
        rows: The input with ``progress`` as of just before each row; null for the first row.
        order: The columns that define arrival order.
        now: The progress after the last row, as a literal.
    """

    rows: DataFrame
    order: Sequence[str]
    now: Column


class BatchProgress(NamedTuple):
    """A micro-batch's row count, and the stream's maximum event time before and after it."""

    row_count: int
    earlier: int | None
    now: int | None


def latest_of(*times: int | None) -> int | None:
    return max((time for time in times if time is not None), default=None)


def measure_batch_progress(
    df: DataFrame, time_col: Column | str, state_store: Memory
) -> BatchProgress:
    """Compute a micro-batch's row count and progress in one pass, so that downstream plans need no subqueries."""
    max_time_state = state_store.note("largest-time")
    row_count, batch_max = df.agg(F.count("*"), F.max(time_col)).first()
    previous_max = max_time_state.recall()
    current_max = latest_of(previous_max, batch_max)
    max_time_state.keep(current_max)
    return BatchProgress(row_count, previous_max, current_max)


def track_progress(
    df: DataFrame,
    time_col: str,
    order_cols: Sequence[str],
    state_store: Memory = NO_STATE,
    chunk_plan: ChunkPlan | None = None,
) -> TrackedRows:
    """Track progress as the maximum event time of all preceding rows."""
    batch_progress = measure_batch_progress(df, time_col, state_store)
    series = SeriesSpec([], order_cols)
    chunk_plan = chunk_plan or plan_hot_key_chunks(df, series, batch_progress.row_count)
    scanned_df = running(
        df, series, {PROGRESS_COL: folds.max_aggregate(time_col)}, pieces=chunk_plan
    )
    progress = F.greatest(
        before(PROGRESS_COL), time_literal(batch_progress.earlier)
    ).alias(PROGRESS_COL)
    return TrackedRows(
        scanned_df.select(*df.columns, progress),
        order_cols,
        time_literal(batch_progress.now),
    )


def track_batch_progress(
    df: DataFrame, time_col: str, state_store: Memory
) -> TrackedRows:
    """Track progress as the maximum time of earlier micro-batches, like Spark's watermark but for any 64-bit time."""
    batch_progress = measure_batch_progress(df, time_col, state_store)
    return TrackedRows(
        df.withColumn(PROGRESS_COL, time_literal(batch_progress.earlier)),
        (),
        time_literal(batch_progress.now),
    )


def track_shard_progress(
    df: DataFrame,
    time_col: str,
    order_cols: Sequence[str],
    shard_col: str,
    shards: Sequence[object],
    idle_after: int,
    state_store: Memory = NO_STATE,
) -> TrackedRows:
    """Track progress as the event time of the slowest non-idle shard in ``shards``. Progress never decreases.

    The first order column is the arrival time. A shard is idle until its first row, and whenever
    ``idle_after`` has elapsed since its latest row arrived.
    """
    arrival_time = F.col(order_cols[0])
    shard_aggregates, active_times = {}, []
    for index, shard_id in enumerate(shards):
        in_shard = F.col(shard_col) == shard_id
        shard_aggregates[f"_time_{index}"] = folds.max_aggregate(
            F.when(in_shard, F.col(time_col))
        )
        shard_aggregates[f"_seen_{index}"] = folds.max_aggregate(
            F.when(in_shard, arrival_time)
        )
        active_times.append(
            F.when(
                arrival_time - F.col(f"_seen_{index}") < idle_after,
                F.col(f"_time_{index}"),
            )
        )

    series = SeriesSpec([], order_cols)
    chunk_plan = plan_hot_key_chunks(df, series)
    scanned_df = running(df, series, shard_aggregates, state_store, pieces=chunk_plan)
    min_time_df = state_store.reuse(
        scanned_df.select(
            *df.columns, F.array_min(F.array(*active_times)).alias("_slowest")
        )
    )
    tracked = track_progress(
        min_time_df, "_slowest", order_cols, state_store, chunk_plan
    )
    return tracked._replace(rows=tracked.rows.drop("_slowest"))


def with_periodic_progress(
    df: DataFrame, time_col: str, arrival_col: str, period: int
) -> DataFrame:
    """Add ``progress`` to a table as if it were emitted only at multiples of ``period`` in arrival time.

    Only one row per period is scanned. Those rows are materialized so that Spark can use their size to decide
    whether to broadcast them, in which case the table itself is not shuffled.
    """
    bucketed_df = df.withColumn("_tick", floor_to_multiple(F.col(arrival_col), period))
    period_max_df = materialize(
        bucketed_df.groupBy("_tick").agg(F.max(time_col).alias("_largest"))
    )
    progress_df = materialize(
        track_progress(period_max_df, "_largest", ["_tick"]).rows.drop("_largest")
    )
    return bucketed_df.join(progress_df, "_tick", "left").drop("_tick")


def shard_progress_report(
    df: DataFrame, shard_col: str, time_col: str, arrival_col: str, idle_after: int
) -> DataFrame:
    """Return one row per shard, as of the table's latest arrival time.

    The columns are ``max_time``, ``last_arrival``, ``is_idle`` and ``overall``. ``overall`` is the minimum
    ``max_time`` across non-idle shards, or null if any of them has no event time.
    """
    shard_stats_df = materialize(
        df.groupBy(shard_col).agg(
            F.max(time_col).alias("max_time"), F.max(arrival_col).alias("last_arrival")
        )
    )
    as_of = shard_stats_df.agg(F.max("last_arrival")).scalar()
    report_df = shard_stats_df.withColumn(
        "is_idle", as_of - F.col("last_arrival") >= idle_after
    )
    min_progress = F.when(F.every(F.col("max_time").isNotNull()), F.min("max_time"))
    return report_df.withColumn(
        "overall", report_df.filter(~F.col("is_idle")).agg(min_progress).scalar()
    )
