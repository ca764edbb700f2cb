"""Key salting for skewed joins.

Adaptive query execution handles skew in batch joins, but not in stream-stream joins.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from sluiceway.functions.lookup import SortedLookup
from sluiceway.plans.pieces import (
    SAMPLES_PER_CHUNK,
    get_target_chunk_rows,
    get_min_chunk_rows,
)
from sluiceway.sinks.tables import BatchTable
from sluiceway.storage import Location

_SALT_BUCKETS_SCHEMA = StructType().add("key", LongType()).add("lanes", IntegerType())


@dataclass(frozen=True)
class HotKeys:
    """For each side of a join, a mapping from the hash of each hot key to its number of salt buckets.

    Salts become part of a streaming join's state, so the counts must not change for the life of a checkpoint.
    """

    left: Mapping[int, int]
    right: Mapping[int, int]


def find_hot_keys(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> HotKeys:
    """Detect hot keys by sampling two batch DataFrames. Returns at most a few entries per shuffle partition."""
    return HotKeys(
        _count_salt_buckets(left_df, join_keys),
        _count_salt_buckets(right_df, join_keys),
    )


def load_or_find_hot_keys(folder: Location, find_fn: Callable[[], HotKeys]) -> HotKeys:
    """Load the hot keys from ``folder``. The first call computes and persists them for later runs to reuse."""
    table = BatchTable(folder.spark, folder)
    if table.read_before(1) is None:
        hot_keys = find_fn()
        payload = json.dumps(
            [list(hot_keys.left.items()), list(hot_keys.right.items())]
        )
        table.append(
            folder.spark.range(1, numPartitions=1).select(
                F.lit(payload).alias("lanes")
            ),
            0,
        )
        return hot_keys
    return HotKeys(*map(dict, json.loads(table.read().first().lanes)))


def salt_join_inputs(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides with salt columns to join on, and the names of those columns.

    A hot key's rows are assigned to salt buckets by a hash of all their columns, and the other side's rows for
    that key are replicated to every bucket, so each pair still matches exactly once. Other keys are not replicated.
    """
    salt_cols = []
    if hot_keys.left:
        salt_cols.append("_left_lane")
        left_df, right_df = _salt_and_replicate(
            left_df, right_df, join_keys, hot_keys.left, salt_cols[-1]
        )
    if hot_keys.right:
        salt_cols.append("_right_lane")
        right_df, left_df = _salt_and_replicate(
            right_df, left_df, join_keys, hot_keys.right, salt_cols[-1]
        )
    return left_df, right_df, salt_cols


def _count_salt_buckets(df: DataFrame, join_keys: Sequence[str]) -> dict[int, int]:
    spark, row_count = df.sparkSession, df.count()
    # A key's join cost is the product of both sides' row counts, so the square root of a chunk justifies a bucket.
    rows_per_bucket = max(
        math.isqrt(get_min_chunk_rows(spark)), get_target_chunk_rows(spark, row_count)
    )
    if row_count <= rows_per_bucket:
        return {}
    fraction = min(SAMPLES_PER_CHUNK / rows_per_bucket, 1.0)
    sample_df = (
        df.dropna(subset=list(join_keys))
        .select(F.xxhash64(*join_keys).alias("key"))
        .sample(fraction, seed=0)
    )
    bucket_counts_df = sample_df.groupBy("key").agg(
        F.ceil(F.count("*") / (fraction * rows_per_bucket)).alias("lanes")
    )
    return dict(bucket_counts_df.filter(F.col("lanes") > 1).collect())


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    bucket_counts: Mapping[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    entries = [
        json.dumps({"key": hot_key_hash, "lanes": count})
        for hot_key_hash, count in sorted(bucket_counts.items())
    ]
    lookup = SortedLookup(entries, _SALT_BUCKETS_SCHEMA)
    key_hash = F.xxhash64(*join_keys)
    floor_entry = F.col(salt_col)
    num_buckets = F.when(
        floor_entry["key"] == key_hash, floor_entry["lanes"]
    ).otherwise(1)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return lookup.with_last(
            df, salt_col, lambda entry: entry["key"] <= key_hash
        ).withColumn(salt_col, salt)

    row_salt = F.pmod(F.xxhash64(*skewed_df.columns), num_buckets).cast("int")
    return with_salt(skewed_df, row_salt), with_salt(
        other_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
