"""Top-N ranking, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    place: str | None = "place",
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_cols``, with their 1-based rank in the column ``place``.

    Each task keeps only its local top ``n`` rows per group before the shuffle, so a hot group causes no
    skew. Spark applies this optimization for ``n`` below ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if not group_cols:
        df = df.orderBy(*order_cols).limit(n)
    rank_col = place or "_place"
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    top_df = ranked_df.filter(F.col(rank_col) <= n)
    return top_df if place else top_df.drop(rank_col)


def most_frequent(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    count_col: str,
    n: int,
) -> DataFrame:
    """Return each group's top ``n`` items by count, breaking ties by ascending item."""
    return top_n_per_group(
        counts_df, group_cols, [F.desc(count_col), item_col], n
    ).select(*group_cols, "place", item_col, count_col)
