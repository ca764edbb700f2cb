"""Operator state that persists across micro-batches.

Spark's keyed state sends all rows for a key to one task and cannot express cross-key logic. Order-dependent
operators therefore run as ordinary DataFrame plans inside ``foreachBatch`` and store their state as tables
alongside the checkpoint. They accept a :class:`Memory`. In batch mode that is ``NO_STATE``, so the same
code runs without reading or writing any state.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.sinks.tables import BatchTable, NamedTables


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class TableState:
    """Tabular state for one operator. This base class is used in batch mode and stores nothing."""

    def recall(
        self, schema: StructType, keys: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the rows saved by previous batches, optionally filtered to ``keys``, or None in the first batch."""
        return None

    def keep(self, rows: DataFrame) -> DataFrame:
        """Overwrite the state with ``rows`` and return them. Use for state with bounded retention."""
        return rows

    def add(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame] = _identity
    ) -> DataFrame:
        """Append ``combine(rows)`` to the state and return it. Use for state that never expires.

        Appends are compacted only periodically, so rows from different batches may be read back uncombined.
        """
        return combine(rows)

    def with_recalled(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the saved state, which must have the same columns."""
        state_df = self.recall(rows.schema)
        return rows if state_df is None else rows.unionByName(state_df)


class ValueState:
    """A few values used as literals in query plans, such as the latest time. This base class stores nothing."""

    def recall(self) -> Any:
        """Return the latest value saved by a previous batch, deserialized from JSON, or None."""
        return None

    def keep(self, value: object) -> None:
        """Save the value for subsequent batches."""


class TimeRange(NamedTuple):
    """A time range from ``low`` to ``high``, inclusive."""

    low: int
    high: int


class TimeRangeState:
    """Write-once rows indexed by the time range they apply to. This base class stores nothing."""

    def recall(self, schema: StructType, time_range: TimeRange) -> DataFrame | None:
        """Return the rows of previous batches that overlap ``time_range``, or None if no batch overlaps."""
        return None

    def advance(
        self, rows: DataFrame, time_range: TimeRange | None, horizon: int
    ) -> None:
        """Append ``rows`` if ``time_range`` is set, and evict every range that ends before ``horizon``."""


class Memory:
    """Provides state to operators. This base class is the no-op implementation for batch mode."""

    is_first_batch = True

    def slot(self, name: str) -> TableState:
        return TableState()

    def note(self, name: str) -> ValueState:
        return ValueState()

    def timeline(self, name: str) -> TimeRangeState:
        return TimeRangeState()

    def reuse(self, rows: DataFrame) -> DataFrame:
        """Mark a DataFrame for caching because several writes in the same micro-batch will read it."""
        return rows


NO_STATE = Memory()


class _PersistentTableState(TableState):
    def __init__(self, table: BatchTable, batch_id: int) -> None:
        self._table = table
        self._batch_id = batch_id

    def recall(
        self, schema: StructType, keys: DataFrame | None = None
    ) -> DataFrame | None:
        self._table.schema = schema
        state_df = self._table.read_before(self._batch_id)
        if state_df is None or keys is None or not keys.columns:
            return state_df
        lookup_keys = keys.toDF(*[f"_wanted_{name}" for name in keys.columns])
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns
        ]
        return state_df.join(lookup_keys, join_condition, "left_semi")

    def keep(self, rows: DataFrame) -> DataFrame:
        return self._table.replace(rows, self._batch_id)

    def add(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame] = _identity
    ) -> DataFrame:
        appended_df = self._table.append(combine(rows), self._batch_id)
        self._table.compact(self._batch_id, combine)
        return appended_df


class _PersistentValueState(ValueState):
    def __init__(self, table: BatchTable, batch_id: int) -> None:
        self._table = table
        self._batch_id = batch_id

    def recall(self) -> Any:
        return self._table.value_before(self._batch_id)

    def keep(self, value: object) -> None:
        self._table.replace_value(value, self._batch_id)


class _PersistentTimeRangeState(TimeRangeState):
    def __init__(self, table: BatchTable, index: ValueState, batch_id: int) -> None:
        self._table = table
        self._index = index
        self._batch_id = batch_id
        self._held = {
            batch: TimeRange(*bounds) for batch, bounds in index.recall() or []
        }

    def recall(self, schema: StructType, time_range: TimeRange) -> DataFrame | None:
        self._table.schema = schema
        overlapping = {
            batch
            for batch, span in self._held.items()
            if span.low <= time_range.high and time_range.low <= span.high
        }
        return (
            self._table.read_before(self._batch_id, only=overlapping)
            if overlapping
            else None
        )

    def advance(
        self, rows: DataFrame, time_range: TimeRange | None, horizon: int
    ) -> None:
        # Delete files one batch after their range expires, because a retry of this batch would still read them.
        self._table.retain({*self._held, self._batch_id})
        active_ranges = {
            batch: span for batch, span in self._held.items() if span.high >= horizon
        }
        if time_range and time_range.high >= horizon:
            self._table.append(rows, self._batch_id)
            active_ranges[self._batch_id] = time_range
        self._index.keep(list(active_ranges.items()))


class MicroBatchStateStore(Memory):
    """State store for a single micro-batch. Use it as a context manager.

    State is versioned by batch ID, so a retried batch starts from the same state as its first attempt.
    State handles with the same name are distinguished by the order in which they are requested.
    """

    def __init__(self, tables: NamedTables, batch_id: int) -> None:
        self._tables = tables
        self._batch_id = batch_id
        self.is_first_batch = batch_id == 0
        self._uses: Counter[str] = Counter()
        self._cached: list[DataFrame] = []

    def __enter__(self) -> MicroBatchStateStore:
        return self

    def __exit__(self, *_: object) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def slot(self, name: str) -> TableState:
        return _PersistentTableState(self._next_table(name), self._batch_id)

    def note(self, name: str) -> ValueState:
        return _PersistentValueState(self._next_table(name), self._batch_id)

    def timeline(self, name: str) -> TimeRangeState:
        return _PersistentTimeRangeState(
            self._next_table(name), self.note(f"{name}-stretches"), self._batch_id
        )

    def reuse(self, rows: DataFrame) -> DataFrame:
        if not rows.is_cached:
            self._cached.append(rows.persist())
        return rows

    def _next_table(self, name: str) -> BatchTable:
        self._uses[name] += 1
        return self._tables[f"{name}-{self._uses[name]}"]
