"""The parallel prefix scan used by all running aggregates.

``Window.partitionBy(key).orderBy(position)`` sorts all rows of a key in one task, or the whole table if there
is no key. Here a hot key is first split into consecutive chunks. Each chunk is aggregated to one row, those
few rows are scanned to compute each chunk's prefix, and the prefix is prepended to the chunk as an extra row.
One ordinary window per key and chunk then gives exact results with a single shuffle of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.plans.pieces import PARTITION_COL, CHUNK_COL, ChunkPlan, SeriesSpec


class Accumulator(Protocol):
    """An associative operation on the columns ``names``, which hold partial aggregates."""

    names: Sequence[str]

    def condense(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return one row per group, with the grouping columns and the merged partial aggregate of its rows."""

    def accumulate(
        self, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        """Replace each row's partial aggregate with that of its group's rows up to and including it."""


def scan(
    df: DataFrame,
    series: SeriesSpec,
    accumulator: Accumulator,
    chunk_plan: ChunkPlan,
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Run a prefix scan over each series. ``initial_df`` holds per-key partial aggregates that precede all rows."""
    group_cols = [*series.keys, CHUNK_COL]
    chunked_df = chunk_plan.numbered(df)
    seeded_df = chunked_df
    if initial_df is not None:
        initial_df = initial_df.select(*series.keys, *accumulator.names)
        unsplit_initial_df = initial_df.filter(~chunk_plan.is_cut).withColumn(
            CHUNK_COL, F.lit(0)
        )
        seeded_df = seeded_df.unionByName(unsplit_initial_df, allowMissingColumns=True)
    if chunk_plan.cut_count:
        chunk_totals_df = accumulator.condense(
            chunked_df.filter(chunk_plan.is_cut), group_cols
        )
        if initial_df is not None:
            chunk_totals_df = chunk_totals_df.unionByName(
                initial_df.filter(chunk_plan.is_cut).withColumn(CHUNK_COL, F.lit(-1))
            )
        prefixes_df = _compute_chunk_prefixes(chunk_totals_df, series.keys, accumulator)
        seeded_df = chunk_plan.dealt(
            seeded_df.unionByName(prefixes_df, allowMissingColumns=True)
        )
        # Also group by the partition column so that Spark reuses the existing partitioning instead of shuffling again.
        group_cols = [*group_cols, PARTITION_COL]

    # The extra rows have a null position, so they sort first and can be filtered out afterwards.
    accumulated_df = accumulator.accumulate(seeded_df, group_cols, series.order)
    return accumulated_df.filter(F.col(series.order[0]).isNotNull()).drop(
        CHUNK_COL, PARTITION_COL
    )


def _compute_chunk_prefixes(
    chunk_totals_df: DataFrame, keys: Sequence[str], accumulator: Accumulator
) -> DataFrame:
    """Return the partial aggregate of everything before each chunk. These windows process one row per chunk."""
    chunk_window = Window.partitionBy(*keys).orderBy(CHUNK_COL)
    prefix_cols = [
        F.lag(name).over(chunk_window).alias(name) for name in accumulator.names
    ]
    return accumulator.accumulate(chunk_totals_df, keys, [CHUNK_COL]).select(
        *keys, CHUNK_COL, *prefix_cols
    )
