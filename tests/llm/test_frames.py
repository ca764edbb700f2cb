"""Tests for the utilities shared by the operators."""

import numpy as np
from pyspark.sql import functions as F

from sluiceway.llm.batches import split_by_size
from sluiceway.llm.frames import GROUP_SIZE, salted_join, pack_columns, unpack_columns
from sluiceway.llm.texts import range_hashes
from sluiceway.session import session_settings
from tests.support import table


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 999) AS key"
    )
    group_sizes_df = skewed_df.groupBy("key").agg(F.count("*").alias(GROUP_SIZE))
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = salted_join(skewed_df, group_sizes_df, ["key"], ["id"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 7_500


def test_unpack_columns_replaces_existing_column_case_insensitively(spark):
    df = unpack_columns(
        pack_columns(table(spark, "Shard int, row int", [(1, 2)])),
        {"slot": F.lit(3), "shard": F.lit(4)},
    )
    assert df.first().asDict() == {"shard": 4, "row": 2, "slot": 3}


def test_range_hashes_depend_only_on_content():
    values = np.random.default_rng(0).integers(0, 3, 40_000).astype(np.uint8)
    starts = np.arange(39_990)
    ends = starts + 1 + starts % 7
    contents = [values[start:end].tobytes() for start, end in zip(starts, ends)]
    hashes = range_hashes(values, starts, ends).tolist()
    assert len(set(zip(contents, hashes))) == len(set(contents)) == len(set(hashes))


def test_split_by_size_ends_batch_after_oversized_item():
    assert list(split_by_size(np.array([4, 4, 50, 1, 1]), 10)) == [(0, 3), (3, 5)]
