"""Approximate aggregates based on mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.storage import materialize

# Number of buckets used to parallelize merging the sketches of thousands of tasks.
MAX_SKETCHES = 64

# In a sketch that tracks n items, any count error or omitted count is at most (this factor / n) of the total count.
_FREQUENT_ITEMS_ERROR = 5.4

_MAX_EXACT_DOUBLE_INT = 2**53


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return one row per key and ``pct``, with the exact count ``n`` and the approximate percentile value.

    Values are integers of any width. The result is one of the key's actual values, and its rank is off by at most
    ``rank_error`` times the count. Estimates too large for a double to represent exactly require a second pass.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    fractions = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(
        F.col(value_col).cast("double"), fractions, math.ceil(1 / rank_error)
    )
    summary_df = non_null_df.groupBy(*keys).agg(
        F.count("*").alias("n"), estimates.alias("_rounded")
    )
    with_pct_df = summary_df.withColumn("pct", F.lit(list(percents)))
    estimates_df = materialize(
        with_pct_df.select(*keys, "n", F.inline(F.arrays_zip("pct", "_rounded")))
    )

    is_exact = F.abs("_rounded") < _MAX_EXACT_DOUBLE_INT
    exact_df = estimates_df.filter(is_exact).withColumn(
        value_col, F.col("_rounded").cast(df.schema[value_col].dataType)
    )
    if estimates_df.filter(~is_exact).isEmpty():
        return exact_df.drop("_rounded")
    return exact_df.drop("_rounded").unionByName(
        _resolve_rounded_estimates(
            estimates_df.filter(~is_exact), non_null_df, keys, value_col
        )
    )


def _resolve_rounded_estimates(
    estimates_df: DataFrame, df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Among the few integers that round to each estimate, select the one ranked closest to the percentile."""
    group_cols = ["_key", "n", "pct"]
    rounded_value = F.col(value_col).cast("double")
    join_key = F.struct(*keys).alias("_key")
    joined_df = df.select(join_key, value_col).join(
        estimates_df.select(join_key, "n", "pct", "_rounded"), "_key"
    )
    # All smaller values are counted in a single null group, which sorts first.
    candidate = F.when(rounded_value == F.col("_rounded"), F.col(value_col)).alias(
        value_col
    )
    counts_df = (
        joined_df.filter(rounded_value <= F.col("_rounded"))
        .groupBy(*group_cols, candidate)
        .count()
    )
    ranked_df = counts_df.withColumn(
        "_rank", F.sum("count").over(Window.partitionBy(*group_cols).orderBy(value_col))
    )
    percentile_value = F.min(
        F.when(F.col("_rank") * 100 >= F.col("n") * F.col("pct"), F.col(value_col))
    )
    resolved_df = ranked_df.groupBy(*group_cols).agg(
        F.coalesce(percentile_value, F.max(value_col)).alias(value_col)
    )
    return resolved_df.select("_key.*", "n", "pct", value_col)


def estimate_distinct_count(value_col: str, log2_entries: int = 14) -> Column:
    """Return an aggregate that estimates the number of distinct non-null values with a Theta sketch.

    It is exact up to ``2**log2_entries`` values; above that, the relative standard error is
    ``1 / sqrt(2**log2_entries)``. Duplicates do not affect the estimate. Values are hashed first because the
    sketch skips empty strings.
    """
    hashed = F.when(F.col(value_col).isNotNull(), F.xxhash64(value_col))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, log2_entries))


def build_frequency_sketches(
    df: DataFrame, item_col: str, max_error: float
) -> DataFrame:
    """Build at most ``MAX_SKETCHES`` frequent-item sketches of a table, or of a stream in ``complete`` mode.

    Combined, they estimate any item's count to within ``max_error`` times the row count.
    """
    max_items_tracked = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    top_items = F.call_function(
        "approx_top_k", F.col(item_col), max_items_tracked, max_items_tracked
    )
    bucketed_df = df.withColumn("_lane", F.spark_partition_id() % MAX_SKETCHES)
    return (
        bucketed_df.groupBy("_lane")
        .agg(top_items.alias("items"), F.count("*").alias("n"))
        .drop("_lane")
    )


def frequent_items(sketches_df: DataFrame, min_support: float) -> DataFrame:
    """Return each ``item`` whose ``n_estimate`` is at least ``min_support`` times the exact row count ``n_total``."""
    estimates_df = (
        sketches_df.select(F.inline("items"))
        .groupBy("item")
        .agg(F.sum("count").alias("n_estimate"))
    )
    with_total_df = estimates_df.withColumn(
        "n_total", sketches_df.agg(F.sum("n")).scalar()
    )
    return with_total_df.filter(F.col("n_estimate") >= min_support * F.col("n_total"))
