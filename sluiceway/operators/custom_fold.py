"""A running fold with a user-defined Python combine function."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.operators.ranking import top_n_per_group
from sluiceway.operators.scan import scan
from sluiceway.plans.pieces import ChunkPlan, SeriesSpec, plan_hot_key_chunks
from sluiceway.streaming.memory import NO_STATE, Memory

RESULT_COL = "result"

FoldFunction = Callable[[tuple, tuple], tuple]


def custom_fold(
    df: DataFrame,
    series: SeriesSpec,
    fields: Sequence[str],
    fold_fn: FoldFunction,
    state_store: Memory = NO_STATE,
    *,
    associative: bool,
) -> DataFrame:
    """Add a ``result`` struct: the row's own ``fields`` for a key's first row, then ``fold_fn(previous_result, row)``.

    ``fold_fn`` receives two named tuples of ``fields``, always the earlier one first, and returns a tuple of the
    same fields. It does not have to be commutative.

    Args:
        associative: Whether ``fold_fn(fold_fn(a, b), c)`` equals ``fold_fn(a, fold_fn(b, c))``. If so, hot keys
            are folded in parallel across tasks. Otherwise each step depends on the previous one, so a key's rows
            stream through a single task in constant memory.
    """
    partials_df = df.withColumn(RESULT_COL, F.struct(*fields))
    state_columns = [*series.keys, *series.order, RESULT_COL]

    def get_latest_per_key(results_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            results_df,
            series.keys,
            [F.desc(name) for name in series.order],
            1,
            place=None,
        )

    state_slot = state_store.slot("custom-fold")
    restored_df = state_slot.recall(
        partials_df.select(*state_columns).schema, df.select(*series.keys).distinct()
    )
    chunk_plan = plan_hot_key_chunks(df, series) if associative else ChunkPlan(series)
    initial_df = None if restored_df is None else get_latest_per_key(restored_df)
    folded_df = state_store.reuse(
        scan(
            partials_df,
            series,
            _CustomFoldAccumulator(fold_fn, series.order),
            chunk_plan,
            initial_df,
        )
    )
    state_slot.add(folded_df.select(*state_columns), get_latest_per_key)
    return folded_df


class _CustomFoldAccumulator:
    names = (RESULT_COL,)

    def __init__(self, fold_fn: FoldFunction, order: Sequence[str]) -> None:
        self._rule = fold_fn
        self._order = order

    def condense(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        folded_df = self.accumulate(
            df.select(*group_cols, *self._order, RESULT_COL), group_cols, self._order
        )
        return folded_df.groupBy(*group_cols).agg(
            F.max_by(RESULT_COL, F.struct(*self._order)).alias(RESULT_COL)
        )

    def accumulate(
        self, df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        fold_fn = self._rule
        is_group_start = (
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)) == 1
        )
        sorted_df = df.withColumn("_opens_group", is_group_start).sortWithinPartitions(
            *group_cols, *order
        )
        return sorted_df.mapInArrow(
            lambda batches: _fold_sorted_partition(batches, fold_fn),
            df.schema.toNullable(),
        )


def _fold_sorted_partition(
    batches: Iterator[pa.RecordBatch], fold_fn: FoldFunction
) -> Iterator[pa.RecordBatch]:
    """Fold a partition that is sorted by its group and order columns. A group may span Arrow batches."""
    acc = None
    for batch in batches:
        partials = batch[RESULT_COL]
        record_type = namedtuple(
            "Record", [field.name for field in partials.type], rename=True
        )
        values = map(
            record_type._make, zip(*[field.to_pylist() for field in partials.flatten()])
        )
        flags = [
            flag.to_numpy(zero_copy_only=False)
            for flag in (batch["_opens_group"], partials.is_valid())
        ]
        results = []
        for is_group_start, is_valid, value in zip(*flags, values):
            if is_group_start:
                acc = None
            if is_valid:
                acc = value if acc is None else record_type._make(fold_fn(acc, value))
            results.append(acc)
        result_type = pa.struct([field.with_nullable(True) for field in partials.type])
        folded_batch = batch.set_column(
            batch.schema.get_field_index(RESULT_COL),
            RESULT_COL,
            pa.array(results, result_type),
        )
        yield folded_batch.drop_columns("_opens_group")
