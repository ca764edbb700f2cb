"""Inner joins of two tables or two streams. The inputs must not share column names other than the join keys.

On streams, these joins use Spark's state store, which suits small, frequent micro-batches. For time-bounded
joins with large micro-batches or late rows, use ``operators.batched_joins``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import floor_to_multiple, saturating_add
from sluiceway.plans.salting import HotKeys, find_hot_keys, salt_join_inputs
from sluiceway.streaming.clock import format_duration, with_clock, clamp_to_clock_range
from sluiceway.streaming.heap import StateLoad, estimate_state_bytes

_LEFT_CLOCK = "_left_clock"
_RIGHT_CLOCK = "_right_clock"


class _JoinInputs(NamedTuple):
    """Both inputs, prepared for an equi-join on ``keys`` with additional ``conditions``."""

    left: DataFrame
    right: DataFrame
    keys: Sequence[str]
    conditions: Sequence[Column] = ()


@dataclass(frozen=True)
class KeyJoin:
    """An equi-join on ``keys``. Call the instance with the two inputs.

    On streams, each pair is emitted when its second row arrives, and both sides are kept in state indefinitely.
    """

    keys: Sequence[str]

    def __call__(
        self, left: DataFrame, right: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Join the inputs. Streams need ``hot_keys`` for salting; for tables, adaptive query execution handles skew."""
        output_columns = [
            *left.columns,
            *[name for name in right.columns if name not in self.keys],
        ]
        left, right, keys, conditions = self._prepare(left, right)
        if hot_keys is not None:
            left, right, salt_cols = salt_join_inputs(left, right, keys, hot_keys)
            keys = [*keys, *salt_cols]
        right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
        key_conditions = [F.col(key) == F.col(f"_right_{key}") for key in keys]
        return left.join(right, [*key_conditions, *conditions]).select(*output_columns)

    def profile(self, left: DataFrame, right: DataFrame) -> HotKeys:
        """Find the hot keys that would overload a task of this join, using historical data from both inputs."""
        inputs = self._prepare(left, right)
        return find_hot_keys(inputs.left, inputs.right, inputs.keys)

    def _prepare(self, left: DataFrame, right: DataFrame) -> _JoinInputs:
        return _JoinInputs(left, right, self.keys)


@dataclass(frozen=True)
class TimeJoin(KeyJoin, ABC):
    """An equi-join that also bounds the distance between the two event times.

    A time bucket is added to the join key, so a hot key is spread across tasks and each row is compared only with
    rows close in time. On streams, a row is evicted once no row that is at most ``wait`` late can match it.
    """

    left_time: str
    right_time: str
    wait: int = field(default=0, kw_only=True)

    @abstractmethod
    def last_partner_time(self) -> Column:
        """Return the latest event time a match can have, for a row with only one of the two time columns set."""

    @abstractmethod
    def longest_lead(self) -> int:
        """Return the maximum amount by which a match's time can exceed that of a row from either side."""

    def _on_clocks(
        self, inputs: _JoinInputs, left_time: str, right_time: str, condition: Column
    ) -> _JoinInputs:
        """For streams, add watermarked clock columns and a ``condition`` on them so that Spark can evict state."""
        if not (inputs.left.isStreaming and inputs.right.isStreaming):
            return inputs
        # Spark drops rows that are exactly at the watermark, so add one unit to the delay.
        left = with_clock(
            inputs.left, F.col(left_time), self.wait + 1, _LEFT_CLOCK, exact=False
        )
        right = with_clock(
            inputs.right, F.col(right_time), self.wait + 1, _RIGHT_CLOCK, exact=False
        )
        return _JoinInputs(left, right, inputs.keys, [*inputs.conditions, condition])


@dataclass(frozen=True)
class WindowJoin(TimeJoin):
    """Joins rows with equal keys whose times fall in the same tumbling window of length ``size``."""

    size: int

    def last_partner_time(self) -> Column:
        return saturating_add(
            floor_to_multiple(F.coalesce(self.left_time, self.right_time), self.size),
            self.size - 1,
        )

    def longest_lead(self) -> int:
        return self.size - 1

    def _prepare(self, left: DataFrame, right: DataFrame) -> _JoinInputs:
        inputs = _JoinInputs(
            left.withColumn(
                "_window", floor_to_multiple(F.col(self.left_time), self.size)
            ),
            right.withColumn(
                "_window", floor_to_multiple(F.col(self.right_time), self.size)
            ),
            [*self.keys, "_window"],
        )
        return self._on_clocks(
            inputs, "_window", "_window", F.col(_LEFT_CLOCK) == F.col(_RIGHT_CLOCK)
        )


@dataclass(frozen=True)
class IntervalJoin(TimeJoin):
    """Joins rows with equal keys where ``lower <= right_time - left_time <= upper``."""

    lower: int
    upper: int

    def __post_init__(self) -> None:
        if self.lower > self.upper:
            raise ValueError("the lower bound must not exceed the upper bound")

    def last_partner_time(self) -> Column:
        left_time = F.col(self.left_time)
        right_time = F.col(self.right_time)
        return F.coalesce(
            saturating_add(left_time, self.upper),
            saturating_add(right_time, -self.lower),
        )

    def longest_lead(self) -> int:
        return max(self.upper, -self.lower)

    def state_load(self, left: DataFrame, right: DataFrame) -> StateLoad:
        """Estimate this join's state size when the given historical inputs are replayed in event-time order."""
        # No row stays in state longer than this, so at any moment the state covers at most two spans of this length.
        max_retention = max(self.upper, -self.lower) + self.wait + 3

        def estimate_row_sizes(df: DataFrame, time_col: str) -> DataFrame:
            span = floor_to_multiple(
                clamp_to_clock_range(F.col(time_col)), max_retention
            )
            return df.filter(F.col(time_col).isNotNull()).select(
                span.alias("span"), estimate_state_bytes(df).alias("bytes")
            )

        inputs = self._prepare(left, right)
        row_sizes_df = estimate_row_sizes(inputs.left, self.left_time).union(
            estimate_row_sizes(inputs.right, self.right_time)
        )
        span_sizes_df = row_sizes_df.groupBy("span").agg(F.sum("bytes").alias("bytes"))
        total_bytes, max_span_bytes = span_sizes_df.agg(
            F.sum("bytes"), F.max("bytes")
        ).first()
        return StateLoad(total_bytes or 0, 2 * (max_span_bytes or 0))

    def _prepare(self, left: DataFrame, right: DataFrame) -> _JoinInputs:
        bounds = (self.lower, self.upper)
        earliest, latest = (
            saturating_add(F.col(self.left_time), bound) for bound in bounds
        )
        # Time buckets are as long as the interval, so a left row's matches fall in at most two buckets.
        bucket_size = self.upper - self.lower + 1
        candidate_buckets = F.array_distinct(
            F.array(
                floor_to_multiple(earliest, bucket_size),
                floor_to_multiple(latest, bucket_size),
            )
        )
        inputs = _JoinInputs(
            left.withColumn("_stretch", F.explode(candidate_buckets)),
            right.withColumn(
                "_stretch", floor_to_multiple(F.col(self.right_time), bucket_size)
            ),
            [*self.keys, "_stretch"],
            [F.col(self.right_time).between(earliest, latest)],
        )
        # Times outside the clock's range are clamped to the same value, so the clock interval must include zero.
        widened_bounds = min(self.lower, 0), max(self.upper, 0)
        clock_bounds = [
            F.col(_LEFT_CLOCK) + F.expr(f"INTERVAL {format_duration(bound)}")
            for bound in widened_bounds
        ]
        return self._on_clocks(
            inputs,
            self.left_time,
            self.right_time,
            F.col(_RIGHT_CLOCK).between(*clock_bounds),
        )
