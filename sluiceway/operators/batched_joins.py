"""Time-bounded stream-stream joins, implemented as one batch join per micro-batch.

Spark's built-in streaming join writes every row to its state store and later evicts it. These joins only carry
over the few rows at the end of a batch that a future row could still match, and they let adaptive query
execution split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.times import MIN_TIME, saturating_add, time_literal
from sluiceway.operators.joins import TimeJoin
from sluiceway.operators.progress import measure_batch_progress, latest_of
from sluiceway.operators.running import before, running
from sluiceway.plans.pieces import SeriesSpec, plan_hot_key_chunks
from sluiceway.streaming.memory import NO_STATE, Memory, TimeRange

SIDE_COL = "_side"
LEFT, RIGHT = 0, 1
_IS_NEW_COL = "_is_new"


class JoinOutputs(NamedTuple):
    """The joined pairs, and the rows from each side that arrived too late to be joined."""

    pairs: DataFrame
    left_late: DataFrame
    right_late: DataFrame


class BatchedJoin:
    """Runs a join on ``merged``, the union of two inputs, or on each of its micro-batches."""

    def __init__(
        self,
        join: TimeJoin,
        left: DataFrame,
        right: DataFrame,
        order: Sequence[str] = (),
    ) -> None:
        """``order`` defines the arrival order across both sides and is only required by :meth:`pairs_and_late_rows`.

        It may include ``SIDE_COL``, which is 0 for the left side and 1 for the right. Its columns are excluded from
        the outputs.
        """
        self._join = join
        self._order = order
        self._columns = [
            [name for name in side_df.columns if name not in order]
            for side_df in (left, right)
        ]
        self.time = F.coalesce(join.left_time, join.right_time)
        left, right = left.withColumn(SIDE_COL, F.lit(LEFT)), right.withColumn(
            SIDE_COL, F.lit(RIGHT)
        )
        self.merged = left.unionByName(right, allowMissingColumns=True).filter(
            self.time.isNotNull()
        )

    def pairs(self, df: DataFrame, state_store: Memory = NO_STATE) -> DataFrame:
        """Return the new pairs produced by ``df``, assuming both sides advance together in event time.

        A row is evicted once the maximum event time across both sides, minus the join's ``wait``, passes its latest
        possible match. This keeps the state small while one side is idle.
        """
        max_event_time = measure_batch_progress(df, self.time, state_store).now
        state_slot = state_store.slot("joinable-rows")
        joinable_df = state_slot.with_recalled(df.withColumn(_IS_NEW_COL, F.lit(True)))
        can_still_match = self._join.last_partner_time() >= saturating_add(
            time_literal(max_event_time), -self._join.wait
        )
        state_slot.keep(
            joinable_df.filter(can_still_match).withColumn(_IS_NEW_COL, F.lit(False))
        )
        return self._new_pairs(joinable_df)

    def pairs_and_late_rows(
        self, df: DataFrame, state_store: Memory = NO_STATE
    ) -> JoinOutputs:
        """Check each row for lateness against the joint progress at its arrival, and join the on-time rows.

        The joint progress is the smaller of the two sides' maximum event times so far. A row is late if its time is
        more than the join's ``wait`` behind that; no row is late until both sides have data. An idle side therefore
        forces the other to buffer its rows. Buffered rows are written once and read only by batches that could match
        them.
        """
        if not self._order:
            raise ValueError("judging rows one by one needs their order of arrival")
        row_count, batch_max_times, time_ranges = self._measure(df)
        max_times_state = state_store.note("largest-times")
        previous_max_times = max_times_state.recall() or [None, None]
        max_times = list(map(latest_of, previous_max_times, batch_max_times))
        max_times_state.keep(max_times)

        flagged_df = state_store.reuse(self._judged(df, row_count, previous_max_times))
        late_df = flagged_df.filter("_is_late")
        on_time_df = flagged_df.filter(~F.col("_is_late")).drop("_is_late")
        joinable_df = on_time_df.withColumn(_IS_NEW_COL, F.lit(True))
        watermark = self._horizon(max_times)
        for side, other_side in ((LEFT, RIGHT), (RIGHT, LEFT)):
            row_buffer = state_store.timeline("held-rows")
            match_range = time_ranges[other_side]
            side_time = F.col((self._join.left_time, self._join.right_time)[side])
            restored_df = (
                row_buffer.recall(on_time_df.schema, match_range)
                if match_range
                else None
            )
            if restored_df is not None:
                joinable_df = joinable_df.union(
                    restored_df.filter(side_time <= match_range.high).withColumn(
                        _IS_NEW_COL, F.lit(False)
                    )
                )
            can_still_match = (F.col(SIDE_COL) == side) & (
                self._join.last_partner_time() >= watermark
            )
            # Implied by can_still_match, but a predicate on the raw time column lets Spark skip cached blocks.
            is_recent = side_time >= saturating_add(
                time_literal(watermark), -self._join.longest_lead()
            )
            row_buffer.advance(
                on_time_df.filter(is_recent & can_still_match),
                time_ranges[side],
                watermark,
            )
        return JoinOutputs(
            self._new_pairs(joinable_df),
            self._side(late_df, LEFT),
            self._side(late_df, RIGHT),
        )

    def _measure(
        self, df: DataFrame
    ) -> tuple[int, list[int | None], list[TimeRange | None]]:
        """Return the row count and, per side, the maximum time and the range from its minimum time to its latest possible match."""

        def time_stats(time_col: str) -> Column:
            latest_match_time = F.when(
                F.col(time_col).isNotNull(), self._join.last_partner_time()
            )
            return F.struct(F.max(time_col), F.min(time_col), F.max(latest_match_time))

        row_count, *side_stats = df.agg(
            F.count("*"),
            time_stats(self._join.left_time),
            time_stats(self._join.right_time),
        ).first()
        time_ranges = [
            None if max_time is None else TimeRange(low, high)
            for max_time, low, high in side_stats
        ]
        return row_count, [stats[0] for stats in side_stats], time_ranges

    def _judged(
        self, df: DataFrame, row_count: int, previous_max_times: Sequence[int | None]
    ) -> DataFrame:
        series = SeriesSpec([], self._order)
        max_time_aggs = {
            "_left": folds.max_aggregate(self._join.left_time),
            "_right": folds.max_aggregate(self._join.right_time),
        }
        scanned_df = running(
            df, series, max_time_aggs, pieces=plan_hot_key_chunks(df, series, row_count)
        )
        left_max, right_max = (
            F.greatest(before(name), time_literal(max_time))
            for name, max_time in zip(max_time_aggs, previous_max_times)
        )
        is_late = (self.time < saturating_add(left_max, -self._join.wait)) & (
            self.time < saturating_add(right_max, -self._join.wait)
        )
        output_columns = dict.fromkeys(
            [*self._columns[LEFT], *self._columns[RIGHT], SIDE_COL]
        )
        return scanned_df.select(
            *output_columns, is_late.eqNullSafe(True).alias("_is_late")
        )

    def _horizon(self, max_times: Sequence[int | None]) -> int:
        """Return the watermark: the earliest event time that is not late."""
        return (
            MIN_TIME
            if None in max_times
            else max(min(max_times) - self._join.wait, MIN_TIME)
        )

    def _new_pairs(self, joinable_df: DataFrame) -> DataFrame:
        is_new_cols = ("_left_is_new", "_right_is_new")
        side_dfs = [
            self._side(joinable_df, side, F.col(_IS_NEW_COL).alias(is_new_cols[side]))
            for side in (LEFT, RIGHT)
        ]
        return (
            self._join(*side_dfs)
            .filter(F.col(is_new_cols[LEFT]) | F.col(is_new_cols[RIGHT]))
            .drop(*is_new_cols)
        )

    def _side(self, df: DataFrame, side: int, *extra_columns: Column) -> DataFrame:
        return df.filter(F.col(SIDE_COL) == side).select(
            *self._columns[side], *extra_columns
        )
