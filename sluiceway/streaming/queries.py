"""Helpers for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sluiceway.sinks.tables import NamedTables
from sluiceway.storage import PathLike
from sluiceway.streaming.memory import MicroBatchStateStore, Memory, ValueState

Result = TypeVar("Result")


class OutOfOrderError(RuntimeError):
    """Raised when input precedes data already processed. Continuing would lose it or produce incorrect results."""


def start(
    writer: DataStreamWriter, checkpoint: PathLike, every: str | None = None
) -> StreamingQuery:
    """Start a query that saves its progress to ``checkpoint`` and resumes from it. Does not block.

    If ``every`` is a trigger interval such as ``"10 seconds"``, the query runs until stopped. Otherwise it
    processes all available input and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )


def start_stateful_query(
    stream: DataFrame,
    transform: Callable[[DataFrame, Memory], Result],
    sink: Callable[[Result, int], object],
    checkpoint: PathLike,
    every: str | None = None,
    order_by: Sequence[str | Column] = (),
) -> StreamingQuery:
    """Start a query that calls ``sink(transform(df, state_store), batch_id)`` for every micro-batch.

    ``transform`` may use any operator that accepts a state store. Operators sort rows within a batch, but the
    source must deliver each series in order across batches. If ``order_by`` is given (integer or timestamp columns),
    a batch with a row that sorts before the end of a previous batch fails before writing anything. The query runs in
    update mode, so streaming aggregations emit the rows that each batch changed.
    """
    state_tables = NamedTables(stream.sparkSession, f"{checkpoint}/memory")

    def process_batch(df: DataFrame, batch_id: int) -> None:
        with MicroBatchStateStore(state_tables, batch_id) as state_store:
            batch_df = state_store.reuse(df)
            if order_by:
                _validate_batch_order(
                    batch_df.select(*order_by), state_store.note("last-position")
                )
            sink(transform(batch_df, state_store), batch_id)

    return start(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        every,
    )


def _validate_batch_order(positions: DataFrame, position_state: ValueState) -> None:
    sort_keys = positions.toDF(*(f"part_{i}" for i in range(len(positions.columns))))
    position = F.struct(
        *(
            F.unix_micros(name) if dtype == "timestamp" else name
            for name, dtype in sort_keys.dtypes
        )
    )
    min_position, max_position = (
        sort_keys.dropna().agg(F.min(position), F.max(position)).first()
    )
    if min_position is None:
        return
    prev_position = position_state.recall()
    if prev_position and list(min_position) < prev_position:
        raise OutOfOrderError(
            f"a row at position {list(min_position)} came after the job had got to {prev_position}"
        )
    position_state.keep(list(max_position))
