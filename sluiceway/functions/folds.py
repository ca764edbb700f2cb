"""Aggregates whose partial results can be merged in any order.

This lets an operator split a hot key across tasks, or a stream across micro-batches, and still produce
exact results. Order-dependent aggregates embed the sort key in their partial results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class MergeableAggregate:
    """An aggregate defined by partial, merge and finalize steps.

    Attributes:
        partial: Expression for a single row's partial result. Nulls are ignored.
        merge: Spark aggregate function that combines partial results into one partial result.
        finish: Converts a partial result to the final output value.
    """

    partial: Column
    merge: Callable[[Column], Column]
    finish: Callable[[Column], Column] = lambda partial: partial

    def aggregate(self) -> Column:
        """Return a regular aggregate expression for use in ``agg``."""
        return self.finish(self.merge(self.partial))


MergeableAggregates = Mapping[str, MergeableAggregate]


def with_partials(df: DataFrame, aggregates: MergeableAggregates) -> DataFrame:
    """Add a column of per-row partial results for each aggregate, named by its key in ``aggregates``."""
    return df.withColumns({name: agg.partial for name, agg in aggregates.items()})


def merge_partials(
    partials_df: DataFrame, group_cols: Sequence[str], aggregates: MergeableAggregates
) -> DataFrame:
    """Merge partial results into one row per group."""
    return partials_df.groupBy(*group_cols).agg(
        *[agg.merge(F.col(name)).alias(name) for name, agg in aggregates.items()]
    )


def finalize_partials(
    partials_df: DataFrame, aggregates: MergeableAggregates
) -> DataFrame:
    """Replace partial results with their final values."""
    return partials_df.withColumns(
        {name: agg.finish(F.col(name)) for name, agg in aggregates.items()}
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _with_sort_key(value: Column | str, order_cols: Sequence[str]) -> Column:
    return F.struct(*order_cols, _to_column(value).alias("_value"))


def count(condition: Column | None = None) -> MergeableAggregate:
    """Count all rows, or only those matching ``condition``."""
    increment = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    return MergeableAggregate(
        increment.cast("bigint"),
        F.sum,
        lambda row_count: F.coalesce(row_count, F.lit(0)),
    )


def total(value: Column | str) -> MergeableAggregate:
    """Sum the non-null values, widening integers to 64 bits. The result is null if there are none."""
    return MergeableAggregate(_to_column(value) + F.lit(0).cast("bigint"), F.sum)


def max_aggregate(value: Column | str) -> MergeableAggregate:
    """Compute the maximum non-null value."""
    return MergeableAggregate(_to_column(value), F.max)


def min_aggregate(value: Column | str) -> MergeableAggregate:
    """Compute the minimum non-null value."""
    return MergeableAggregate(_to_column(value), F.min)


def first(value: Column | str, order_cols: Sequence[str]) -> MergeableAggregate:
    """Select the value from the first row in sort order, even if it is null."""
    return MergeableAggregate(
        _with_sort_key(value, order_cols), F.min, lambda row: row["_value"]
    )


def last(
    value: Column | str, order_cols: Sequence[str], where: Column | None = None
) -> MergeableAggregate:
    """Select the value from the last row in sort order, optionally filtered by ``where``, even if it is null."""
    sortable = _with_sort_key(value, order_cols)
    return MergeableAggregate(
        sortable if where is None else F.when(where, sortable),
        F.max,
        lambda row: row["_value"],
    )


def max_by_aggregate(
    value_col: str, position_col: str, columns: Sequence[str]
) -> MergeableAggregate:
    """Select a struct of ``columns`` from the row with the maximum value, breaking ties by lowest integer position."""
    sortable = F.struct(
        value_col,
        F.bitwise_not(position_col).alias("_earliness"),
        F.struct(*columns).alias("_value"),
    )
    return MergeableAggregate(
        F.when(F.col(value_col).isNotNull(), sortable), F.max, lambda row: row["_value"]
    )


def min_by_aggregate(
    value_col: str, position_col: str, columns: Sequence[str]
) -> MergeableAggregate:
    """Select a struct of ``columns`` from the row with the minimum value, breaking ties by lowest position."""
    sortable = _with_sort_key(F.struct(*columns), [value_col, position_col])
    return MergeableAggregate(
        F.when(F.col(value_col).isNotNull(), sortable), F.min, lambda row: row["_value"]
    )


def string_aggregate(
    text: Column, order_cols: Sequence[str], separator: str = ","
) -> MergeableAggregate:
    """Concatenate strings in sort order. The result grows with group size, so use it on bounded windows."""
    return MergeableAggregate(
        F.array(_with_sort_key(text, order_cols)),
        lambda partials: F.flatten(F.collect_list(partials)),
        lambda entries: F.array_join(F.sort_array(entries)["_value"], separator),
    )
