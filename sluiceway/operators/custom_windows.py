"""Window operators whose results are computed by user-defined Python functions.

The functions receive ``Row`` objects with the selected fields, in series order. For a table, every window is emitted.
A stream must arrive in event-time order; each window is emitted once, by the micro-batch in which the time of any row
or heartbeat reaches the window end, and is then evicted from state.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway.functions.times import saturating_add, time_literal
from sluiceway.operators.progress import BatchProgress, measure_batch_progress
from sluiceway.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    WINDOW_END,
    WINDOW_START,
    WindowDefinition,
)
from sluiceway.plans.pieces import CHUNK_COL, SeriesSpec, plan_hot_key_chunks
from sluiceway.streaming.clock import HEARTBEAT_COL
from sluiceway.streaming.memory import NO_STATE, Memory

_OUTPUT_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class WindowAccumulator:
    """Computes a window's result incrementally. The state can be any Python value and may be mutated in place.

    Attributes:
        start: Creates the initial, empty state.
        add: Takes a state and the next row, and returns the updated state.
        merge: Takes the states of two consecutive, non-empty chunks of rows, the earlier one first, and returns
            the combined state.
        finish: Converts a window's state to a result tuple.
        schema: The DDL schema of the result tuple.
    """

    start: Callable[[], Any]
    add: Callable[[Any, Row], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    schema: str

    @classmethod
    def reducing(
        cls, reduce_fn: Callable[[Row, Row], tuple], schema: str
    ) -> WindowAccumulator:
        """Create an accumulator from an associative function that reduces an earlier and a later row to one."""

        def combine(acc: Row | None, row: Row) -> Row:
            return row if acc is None else Row(*row.asDict())(*reduce_fn(acc, row))

        return cls(lambda: None, combine, combine, tuple, schema)


def accumulate_windows(
    df: DataFrame,
    series: SeriesSpec,
    time_col: str,
    windows: WindowDefinition,
    fields: Sequence[str],
    accumulator: WindowAccumulator,
    state_store: Memory = NO_STATE,
) -> DataFrame:
    """Return one row per key and ended window, with the keys, the window bounds and the accumulator's columns.

    A hot window is split into consecutive chunks that are accumulated in parallel, and their partial states are merged
    in order. The same applies to a window that spans micro-batches, for which one state is stored while it is open.
    Every other window is accumulated and finalized in a single task.
    """
    windowed_df, has_ended, progress = _assign_windows(
        df, time_col, windows, state_store
    )
    window_keys = [*series.keys, *WINDOW_BOUND_COLUMNS]
    window_series = SeriesSpec(window_keys, series.order)
    result_ddl = f"_result {StructType.fromDDL(accumulator.schema).simpleString()}"

    def aggregate_window(key: Row, rows: Iterator[Row]) -> Iterator[tuple]:
        yield *key, accumulator.finish(
            reduce(accumulator.add, rows, accumulator.start())
        )

    def accumulate_chunk(chunk_key: Row, rows: Iterator[Row]) -> Iterator[tuple]:
        yield *chunk_key, cloudpickle.dumps(
            reduce(accumulator.add, rows, accumulator.start())
        )

    def merge_states(key: Row, partial_states: Iterator[Row]) -> Iterator[tuple]:
        state = reduce(
            accumulator.merge,
            (pickle.loads(serialized) for (serialized,) in partial_states),
        )
        yield (
            (*key, None, accumulator.finish(state))
            if key[-1]
            else (*key, cloudpickle.dumps(state), None)
        )

    max_row_count = (
        progress.row_count * math.ceil(windows.size / windows.slide)
        if progress
        else None
    )
    chunk_plan = plan_hot_key_chunks(windowed_df, window_series, max_row_count)
    needs_merge = chunk_plan.is_cut | _spans_batches(time_col, windows, progress)
    single_pass_df = _map_groups(
        windowed_df.where(~needs_merge),
        window_series,
        fields,
        aggregate_window,
        result_ddl,
    )

    chunked_df = chunk_plan.numbered(windowed_df.where(needs_merge))
    chunk_states_df = _map_groups(
        chunked_df,
        SeriesSpec([*window_keys, CHUNK_COL], series.order),
        fields,
        accumulate_chunk,
        "_state binary",
    )
    state_slot = state_store.slot("open-accumulators")
    partials_df = state_slot.with_recalled(chunk_states_df).withColumn(
        "_ended", has_ended
    )
    output_ddl = f"_state binary, {result_ddl}"
    merged_df = state_store.reuse(
        _map_groups(
            partials_df,
            SeriesSpec([*window_keys, "_ended"], [CHUNK_COL]),
            ["_state"],
            merge_states,
            output_ddl,
        )
    )
    state_slot.keep(
        merged_df.where(~F.col("_ended")).select(
            *window_keys, F.lit(-1).alias(CHUNK_COL), "_state"
        )
    )
    return single_pass_df.union(
        merged_df.where("_ended").select(*single_pass_df.columns)
    ).select(*window_keys, "_result.*")


def process_windows(
    df: DataFrame,
    series: SeriesSpec,
    time_col: str,
    windows: WindowDefinition,
    fields: Sequence[str],
    process_fn: Callable[[Row, Iterator[Row]], Iterable[tuple]],
    schema: str,
    state_store: Memory = NO_STATE,
) -> DataFrame:
    """Call ``process_fn(window, rows)`` for each key and ended window, and return the rows it yields.

    ``window`` contains the keys and the window bounds, which also precede the ``schema`` columns in the result. A
    window's rows stream through a single task, in constant memory unless ``process_fn`` collects them; if a window may
    be too large for that, use :func:`accumulate_windows`. On a stream, the rows of open windows are kept in state.
    """
    windowed_df, has_ended, _ = _assign_windows(df, time_col, windows, state_store)
    state_slot = state_store.slot("open-window-rows")
    window_rows_df = state_slot.with_recalled(
        windowed_df.select(
            *dict.fromkeys(
                [*series.keys, *WINDOW_BOUND_COLUMNS, *series.order, *fields]
            )
        )
    )
    state_slot.keep(window_rows_df.where(~has_ended))

    def process_window(window: Row, rows: Iterator[Row]) -> Iterator[tuple]:
        return ((*window, *output) for output in process_fn(window, rows))

    window_series = SeriesSpec([*series.keys, *WINDOW_BOUND_COLUMNS], series.order)
    return _map_groups(
        window_rows_df.where(has_ended), window_series, fields, process_window, schema
    )


def _assign_windows(
    df: DataFrame, time_col: str, windows: WindowDefinition, state_store: Memory
) -> tuple[DataFrame, Column, BatchProgress | None]:
    """Return the windowed rows without heartbeats, a predicate for ended windows, and the batch's progress, if any."""
    data_df = df.where(~F.col(HEARTBEAT_COL)) if HEARTBEAT_COL in df.columns else df
    if state_store is NO_STATE:
        return windows.assign(data_df, time_col), F.lit(True), None
    progress = measure_batch_progress(df, time_col, state_store)
    return (
        windows.assign(data_df, time_col),
        F.col(WINDOW_END) <= time_literal(progress.now),
        progress,
    )


def _spans_batches(
    time_col: str, windows: WindowDefinition, progress: BatchProgress | None
) -> Column:
    """Return a predicate for rows whose window started before this micro-batch or stays open after it.

    The conditions on ``time_col`` are implied by those on the window bounds, but they let Spark skip the cached blocks
    in between.
    """
    if progress is None:
        return F.lit(False)
    previous_max_time = time_literal(progress.earlier)
    max_time = time_literal(progress.now)
    stays_open = (F.col(time_col) >= saturating_add(max_time, -windows.size)) & (
        F.col(WINDOW_END) > max_time
    )
    started_earlier = (
        F.col(time_col) <= saturating_add(previous_max_time, windows.size)
    ) & (F.col(WINDOW_START) <= previous_max_time)
    return stays_open if progress.earlier is None else stays_open | started_earlier


def _map_groups(
    df: DataFrame,
    series: SeriesSpec,
    fields: Sequence[str],
    group_fn: Callable[[Row, Iterator[Row]], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Stream each group's ordered rows through ``group_fn``, which yields the keys followed by the ``output_ddl`` columns.

    Spark handles sorting and spilling the partitions, and many small groups share one Arrow batch.
    """
    schema = StructType(
        [*df.select(*series.keys).schema, *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_type = pa.struct(to_arrow_schema(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_rows = (
            pair
            for batch in batches
            for pair in zip(*map(_structs_to_rows, batch.columns))
        )
        groups = groupby(keyed_rows, itemgetter(0))
        results = (
            result
            for key, group in groups
            for result in group_fn(key, map(itemgetter(1), group))
        )
        for chunk in batched(results, _OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    sorted_df = df.repartition(*series.keys).sortWithinPartitions(
        *series.keys, *series.order
    )
    return sorted_df.select(
        F.struct(*series.keys).alias("keys"), F.struct(*fields).alias("row")
    ).mapInArrow(map_partition, schema)


def _structs_to_rows(structs: pa.StructArray) -> Iterator[Row]:
    return map(
        Row(*(field.name for field in structs.type)),
        *(field.to_pylist() for field in structs.flatten()),
    )
