"""Running aggregates: one result per input row, covering its key's rows up to that point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.folds import MergeableAggregate, MergeableAggregates
from sluiceway.operators.ranking import top_n_per_group
from sluiceway.operators.scan import Accumulator, scan
from sluiceway.plans.pieces import ChunkPlan, SeriesSpec, plan_hot_key_chunks
from sluiceway.streaming.memory import NO_STATE, Memory

INSERT, RETRACT, UPDATE = "+I", "-U", "+U"
_STORED_COUNT_COL = "_stored_count"


def before(name: str) -> str:
    """Return the name of the column in which :func:`running` puts an aggregate's value before each row."""
    return f"{name}_before"


def running(
    df: DataFrame,
    series: SeriesSpec,
    aggregates: MergeableAggregates,
    state_store: Memory = NO_STATE,
    *,
    start: DataFrame | None = None,
    restored: DataFrame | None = None,
    pieces: ChunkPlan | None = None,
) -> DataFrame:
    """Add each running aggregate including the current row, and as ``before(name)`` excluding it.

    Args:
        start: Initial partial aggregates per key, for callers that manage this state themselves.
        restored: Initial partial aggregates from a savepoint. The first micro-batch loads them into the state store.
        pieces: A chunk plan already computed for the same rows and series, which avoids sampling them again.
    """
    accumulator = _FoldAccumulator(aggregates)
    partials_df = folds.with_partials(df, aggregates)
    if restored is not None and state_store.is_first_batch:
        start = restored.select(*series.keys, *aggregates)
        _update_partial_state(
            partials_df.select(*start.columns).union(start),
            series,
            accumulator,
            state_store,
        )
    elif start is None:
        start = _update_partial_state(partials_df, series, accumulator, state_store)
    scanned_df = scan(
        partials_df,
        series,
        accumulator,
        pieces or plan_hot_key_chunks(df, series),
        start,
    )
    return folds.finalize_partials(
        scanned_df,
        {**aggregates, **{before(name): agg for name, agg in aggregates.items()}},
    )


def running_top_k(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    k: int,
    state_store: Memory = NO_STATE,
) -> DataFrame:
    """Add ``top1`` to ``top<k>``, the largest values so far. Duplicate values are ranked separately."""
    accumulator = _TopKAccumulator(k)
    typed_null = F.lit(None).cast(df.schema[value_col].dataType)
    partials_df = df.withColumns(
        {**dict.fromkeys(accumulator.names, typed_null), "top1": F.col(value_col)}
    )
    initial_df = _update_partial_state(partials_df, series, accumulator, state_store)
    return scan(
        partials_df, series, accumulator, plan_hot_key_chunks(df, series), initial_df
    )


def with_stored_counts(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key in Spark's state store, for use by :func:`running_count`.

    Each micro-batch gets one extra row per key it contains, holding that key's cumulative count. The store reads
    and writes only those keys, so a small batch is cheap regardless of key cardinality.
    """
    counts_df = stream_df.groupBy(*keys).agg(F.count("*").alias(_STORED_COUNT_COL))
    return stream_df.unionByName(counts_df, allowMissingColumns=True)


def running_count(
    df: DataFrame, series: SeriesSpec, name: str, state_store: Memory = NO_STATE
) -> DataFrame:
    """Number each key's rows from 1. A batch from :func:`with_stored_counts` needs no additional state."""
    if _STORED_COUNT_COL not in df.columns:
        return running(df, series, {name: folds.count()}, state_store).select(
            *df.columns, name
        )
    initial_df = df.groupBy(*series.keys).agg(
        F.sum(F.coalesce(_STORED_COUNT_COL, F.lit(-1))).alias(name)
    )
    data_df = df.filter(F.col(_STORED_COUNT_COL).isNull()).drop(_STORED_COUNT_COL)
    return running(
        data_df, series, {name: folds.count()}, start=state_store.reuse(initial_df)
    ).select(*data_df.columns, name)


def running_histogram(
    df: DataFrame, series: SeriesSpec, value_col: str, state_store: Memory = NO_STATE
) -> DataFrame:
    """Add ``n``, the key's running count of this row's value, and ``n_distinct``, its running distinct count.

    Each output row is therefore the single histogram entry that changed. A stream may first be passed through
    :func:`with_stored_counts`, grouped by its keys and value column.
    """
    counted_df = state_store.reuse(
        running_count(
            df, SeriesSpec([*series.keys, value_col], series.order), "n", state_store
        )
    )
    histogram_df = running(
        counted_df, series, {"n_distinct": folds.count(F.col("n") == 1)}, state_store
    )
    return histogram_df.select(*counted_df.columns, "n_distinct")


def to_changelog(
    df: DataFrame,
    series: SeriesSpec,
    name: str,
    aggregate: MergeableAggregate,
    state_store: Memory = NO_STATE,
) -> DataFrame:
    """Return a running aggregate as a changelog, with the change type in ``op``.

    A key's first row emits an insert. Every later row retracts the old value and emits an update with the new one.
    """

    def build_change(op: str, value_col: str) -> Column:
        return F.struct(F.lit(op).alias("op"), F.col(value_col).alias(name))

    scanned_df = running(
        df, series, {name: aggregate, "_row": folds.count()}, state_store
    )
    insert_changes = F.array(build_change(INSERT, name))
    update_changes = F.array(
        build_change(RETRACT, before(name)), build_change(UPDATE, name)
    )
    return scanned_df.select(
        *series.order,
        *series.keys,
        F.inline(F.when(F.col("_row") == 1, insert_changes).otherwise(update_changes)),
    )


def _update_partial_state(
    partials_df: DataFrame,
    series: SeriesSpec,
    accumulator: Accumulator,
    state_store: Memory,
) -> DataFrame | None:
    """Save this batch's partial aggregate per key, and return the state from earlier batches for those keys."""
    slot = state_store.slot("running")
    saved_df = slot.add(partials_df, lambda df: accumulator.condense(df, series.keys))
    return slot.recall(saved_df.schema, saved_df.select(*series.keys))


class _FoldAccumulator:
    def __init__(self, aggregates: MergeableAggregates) -> None:
        self.names = list(aggregates)
        self._aggregates = aggregates

    def condense(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return folds.merge_partials(df, group_cols, self._aggregates)

    def accumulate(
        self, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        inclusive_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        exclusive_window = window.rowsBetween(Window.unboundedPreceding, -1)
        merge_exprs = {
            name: agg.merge(F.col(name)) for name, agg in self._aggregates.items()
        }
        return df.withColumns(
            {name: expr.over(inclusive_window) for name, expr in merge_exprs.items()}
            | {
                before(name): expr.over(exclusive_window)
                for name, expr in merge_exprs.items()
            }
        )


class _TopKAccumulator:
    """Accumulates the ``k`` largest values into ``k`` columns, in descending order."""

    def __init__(self, k: int) -> None:
        if k < 1:
            raise ValueError("k must be at least 1")
        self.names = [f"top{rank}" for rank in range(1, k + 1)]

    def condense(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        # Only the k rows with the largest top1 can contribute, so at most k * k values are collected.
        top_df = top_n_per_group(
            df, group_cols, [F.desc(self.names[0])], len(self.names), place=None
        )
        values = F.sort_array(
            F.flatten(F.collect_list(F.array(*self.names))), asc=False
        )
        return top_df.groupBy(*group_cols).agg(
            *[F.get(values, i).alias(name) for i, name in enumerate(self.names)]
        )

    def accumulate(
        self, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        """Compute one running maximum per rank, which is linear in the number of rows.

        When two top-k lists merge, the candidates for rank j are the minimum of rank i from one list and rank j - i
        from the other. Ranks are computed from the top, so the preceding list's higher ranks are already known.
        """
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        inclusive_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        temp_cols = {name: f"_running_{name}" for name in self.names}
        for index, name in enumerate(self.names):
            higher_ranks = self.names[:index]
            pair_mins = [
                _least_or_null(F.col(current), F.col(before(previous)))
                for current, previous in zip(higher_ranks, reversed(higher_ranks))
            ]
            candidate = (
                F.greatest(F.col(name), *pair_mins) if pair_mins else F.col(name)
            )
            max_candidate = F.max(candidate)
            previous_max = max_candidate.over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            df = df.withColumns(
                {
                    temp_cols[name]: max_candidate.over(inclusive_window),
                    before(name): previous_max,
                }
            )
        return df.drop(*self.names, *map(before, self.names)).withColumnsRenamed(
            {temp_col: name for name, temp_col in temp_cols.items()}
        )


def _least_or_null(left: Column, right: Column) -> Column:
    """Return the smaller value, or null if either is null."""
    return F.when(left <= right, left).when(right < left, right)
