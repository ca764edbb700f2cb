"""Event-time windows that check each row for lateness against the event-time progress at its arrival.

Results do not depend on micro-batch boundaries, and late rows are returned instead of being dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.folds import MergeableAggregates
from sluiceway.functions.times import MAX_TIME, saturating_add
from sluiceway.operators.progress import PROGRESS_COL, TrackedRows
from sluiceway.operators.running import running
from sluiceway.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    WINDOW_END,
    WindowDefinition,
)
from sluiceway.plans.pieces import SeriesSpec
from sluiceway.streaming.memory import NO_STATE, Memory


@dataclass(frozen=True)
class LatenessPolicy:
    """How long a window accepts rows after event time has reached the window end.

    Attributes:
        wait: The watermark delay: how long the first result is held back for out-of-order rows.
        lateness: The allowed lateness after ``wait``, during which each additional row revises the result.
    """

    wait: int
    lateness: int = 0

    def is_due(self, progress: Column) -> Column:
        """Return whether a row's window has emitted its first result at the given progress."""
        return _is_past_window_end(progress, self.wait)

    def is_closed(self, progress: Column) -> Column:
        """Return whether a row's window has stopped accepting rows at the given progress."""
        return _is_past_window_end(progress, self.wait + self.lateness)


def _is_past_window_end(progress: Column, delay: int) -> Column:
    # A window whose end was clamped to MAX_TIME actually ends later, so progress never passes it.
    window_end = F.nullif(F.col(WINDOW_END), F.lit(MAX_TIME))
    return F.coalesce(saturating_add(progress, -delay) >= window_end, F.lit(False))


class RevisionOutputs(NamedTuple):
    """Window results with their ``revision`` number, and the rows that arrived too late to be included."""

    results: DataFrame
    too_late: DataFrame


def aggregate_closed_windows(
    tracked: TrackedRows,
    keys: Sequence[str],
    time_col: str,
    windows: WindowDefinition,
    aggregates: MergeableAggregates,
    wait: int,
    state_store: Memory = NO_STATE,
    hold: int = 0,
) -> DataFrame:
    """Return one row per key and closed window, with the keys, the window bounds and the aggregates.

    A window accepts rows until progress reaches its end plus ``wait``, and is emitted after a further delay of
    ``hold``. On a stream, only the partial aggregates of windows not yet emitted are kept in state.
    """
    group_cols = [*keys, *WINDOW_BOUND_COLUMNS]
    on_time_df = windows.assign(tracked.rows, time_col).filter(
        ~LatenessPolicy(wait).is_due(F.col(PROGRESS_COL))
    )
    state_slot = state_store.slot("open-windows")
    partials_df = state_slot.with_recalled(
        folds.with_partials(on_time_df, aggregates).select(*group_cols, *aggregates)
    )
    merged_df = state_store.reuse(
        folds.merge_partials(partials_df, group_cols, aggregates)
    )

    is_ready = LatenessPolicy(wait + hold).is_due(tracked.now)
    state_slot.keep(merged_df.filter(~is_ready))
    return folds.finalize_partials(merged_df.filter(is_ready), aggregates)


def get_dropped_late_rows(
    tracked: TrackedRows,
    time_col: str,
    windows: WindowDefinition,
    policy: LatenessPolicy,
) -> DataFrame:
    """Return the rows that arrived after their window closed, with the window bounds."""
    return windows.assign(tracked.rows, time_col).filter(
        policy.is_closed(F.col(PROGRESS_COL))
    )


def aggregate_with_revisions(
    tracked: TrackedRows,
    keys: Sequence[str],
    time_col: str,
    windows: WindowDefinition,
    aggregates: MergeableAggregates,
    policy: LatenessPolicy,
    state_store: Memory = NO_STATE,
) -> RevisionOutputs:
    """Emit revision 0 of a window when it is due, then a new revision for each late row that arrives before it closes.

    Each revision covers all rows accepted so far. A window with no on-time rows starts at revision 1. On a
    stream, one row of partial aggregates per window is kept in state until the window closes.
    """
    group_cols = [*keys, *WINDOW_BOUND_COLUMNS]
    tracked = tracked._replace(rows=state_store.reuse(tracked.rows))
    accepted_df = windows.assign(tracked.rows, time_col).filter(
        ~policy.is_closed(F.col(PROGRESS_COL))
    )
    is_late = policy.is_due(F.col(PROGRESS_COL))
    state_aggs = {
        "revision": folds.count(is_late),
        **aggregates,
        "_emitted": folds.max_aggregate(is_late),
    }

    def to_partials(df: DataFrame) -> DataFrame:
        return folds.with_partials(df, state_aggs).select(*group_cols, *state_aggs)

    # Progress never decreases, so all of a window's on-time rows arrive before its late rows.
    state_slot = state_store.slot("revisable-windows")
    baseline_df = state_store.reuse(
        folds.merge_partials(
            state_slot.with_recalled(to_partials(accepted_df.filter(~is_late))),
            group_cols,
            state_aggs,
        )
    )
    late_df = accepted_df.filter(is_late)
    first_results_df = folds.finalize_partials(
        baseline_df.filter(policy.is_due(tracked.now) & ~F.col("_emitted")), state_aggs
    )
    revisions_df = running(
        late_df, SeriesSpec(group_cols, tracked.order), state_aggs, start=baseline_df
    )

    open_windows_df = baseline_df.unionByName(to_partials(late_df)).filter(
        ~policy.is_closed(tracked.now)
    )
    state_slot.keep(
        folds.merge_partials(open_windows_df, group_cols, state_aggs).withColumn(
            "_emitted", policy.is_due(tracked.now)
        )
    )

    output_columns = [*group_cols, "revision", *aggregates]
    results_df = first_results_df.select(*output_columns).unionByName(
        revisions_df.select(*output_columns)
    )
    return RevisionOutputs(
        results_df, get_dropped_late_rows(tracked, time_col, windows, policy)
    )


def compare_lateness_policies(
    tracked: TrackedRows,
    time_col: str,
    windows: WindowDefinition,
    policies: Sequence[LatenessPolicy],
) -> DataFrame:
    """For each policy, count the rows that would be on time, revise a result, or be dropped.

    All policies are evaluated in a single pass, without duplicating the rows.
    """

    def count_outcomes(policy: LatenessPolicy) -> Column:
        is_due = policy.is_due(F.col(PROGRESS_COL))
        is_closed = policy.is_closed(F.col(PROGRESS_COL))
        return F.struct(
            F.lit(policy.wait).alias("wait"),
            F.lit(policy.lateness).alias("lateness"),
            F.count_if(~is_due).alias("n_on_time"),
            F.count_if(is_due & ~is_closed).alias("n_revising"),
            F.count_if(is_closed).alias("n_lost"),
        )

    outcomes_df = windows.assign(tracked.rows, time_col).agg(
        F.array(*map(count_outcomes, policies)).alias("outcomes")
    )
    return outcomes_df.select(F.inline("outcomes"))
