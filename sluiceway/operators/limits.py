"""Per-key alert limits fitted from historical data."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.plans.pieces import CHUNK_COL, SeriesSpec, plan_hot_key_chunks
from sluiceway.storage import PathLike, materialize

# Row counts at which a key's own median and tail estimates get the same weight as the pooled estimates.
MIN_ROWS_FOR_MEDIAN = 3
MIN_ROWS_FOR_TAIL = 400

# Fraction of values clipped at each end before fitting, so that outliers such as fault codes cannot set a limit.
CLIPPED_FRACTION = 0.005

_PERCENTILE_ACCURACY = 2_000


def find_position_at_fraction(
    df: DataFrame, position_col: str, fraction: Fraction
) -> int | None:
    """Return the largest position in the first ``fraction`` of the rows (rounded down), or None if there are none.

    Rows are counted per chunk of positions, and only the chunk that contains the result is sorted.
    """
    chunk_plan = plan_hot_key_chunks(df, SeriesSpec([], [position_col]))
    chunked_df = chunk_plan.numbered(df.select(position_col))
    chunk_sizes = sorted(chunked_df.groupBy(CHUNK_COL).count().collect())
    remaining = int(fraction * sum(size for _, size in chunk_sizes))
    for chunk_id, size in chunk_sizes:
        if 0 < remaining <= size:
            row_number = F.row_number().over(
                Window.partitionBy(CHUNK_COL).orderBy(position_col)
            )
            ranked_df = chunked_df.filter(F.col(CHUNK_COL) == chunk_id).withColumn(
                "place", row_number
            )
            return ranked_df.filter(F.col("place") == remaining).first()[position_col]
        remaining -= size
    return None


def fit_limits(
    history_df: DataFrame,
    key_col: str,
    value_col: str,
    exceedance_rate: float,
    output_dir: PathLike,
) -> DataFrame:
    """Fit per-key limits that values should exceed at ``exceedance_rate``, and write them under ``output_dir``.

    Most keys have too few rows to estimate a tail percentile, but enough to estimate a median. Each limit
    therefore starts from the key's median plus a tail offset pooled over all keys, and moves towards the key's
    own percentile as its history grows.

    Returns the key, ``n_history`` and ``limit``. The row with a null key holds the default limit for unseen keys.
    """

    def percentile(column: Column | str, fraction: float | list[float]) -> Column:
        return F.percentile_approx(column, fraction, _PERCENTILE_ACCURACY)

    def shrink_to_prior(estimate: Column, prior: Column, prior_weight: int) -> Column:
        return (F.col("n_history") * estimate + prior_weight * prior) / (
            F.col("n_history") + prior_weight
        )

    values_df = history_df.dropna(subset=[key_col, value_col]).select(
        key_col, F.col(value_col).cast("double").alias("level")
    )
    fractions = [
        CLIPPED_FRACTION,
        1 - exceedance_rate,
        1 - min(CLIPPED_FRACTION, exceedance_rate),
    ]
    lower_bound, global_limit, upper_bound = values_df.agg(
        percentile("level", fractions)
    ).first()[0] or (0.0, 0.0, 0.0)
    clipped_df = values_df.withColumn(
        "level", F.least(F.greatest("level", F.lit(lower_bound)), F.lit(upper_bound))
    )

    quantiles = percentile("level", [0.5, 1 - exceedance_rate])
    profiles_df = clipped_df.groupBy(key_col).agg(
        F.count("*").alias("n_history"),
        quantiles[0].alias("median"),
        quantiles[1].alias("tail"),
    )
    profiles_df = materialize(profiles_df, f"{output_dir}/profiles")
    tail_offset = (
        clipped_df.join(profiles_df, key_col)
        .agg(percentile(F.col("level") - F.col("median"), 1 - exceedance_rate))
        .scalar()
    )

    prior_limit = shrink_to_prior(
        F.col("median") + tail_offset, F.lit(global_limit), MIN_ROWS_FOR_MEDIAN
    )
    limits_df = profiles_df.select(
        key_col,
        "n_history",
        shrink_to_prior(F.col("tail"), prior_limit, MIN_ROWS_FOR_TAIL).alias("limit"),
    )
    default_df = history_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(None), F.lit(0), F.lit(global_limit)
    )
    return materialize(limits_df.union(default_df), f"{output_dir}/limits")


def with_limits(df: DataFrame, limits_df: DataFrame, key_col: str) -> DataFrame:
    """Add each row's ``limit`` from a table written by :func:`fit_limits`."""
    default_limit = (
        limits_df.filter(F.col(key_col).isNull()).agg(F.max("limit")).scalar()
    )
    return df.join(limits_df.select(key_col, "limit"), key_col, "left").withColumn(
        "limit", F.coalesce("limit", default_limit)
    )
