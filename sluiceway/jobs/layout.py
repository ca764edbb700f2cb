"""Repartitioning jobs. Each job reports the physical partition ID of every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.parsing import READING_FIELDS, parse_valid_numbers
from sluiceway.jobs.common import load_readings
from sluiceway.jobs.common_sql import NUMBERS
from sluiceway.plans.layout import (
    repartition_by_key,
    repartition_by_expression,
    repartition_randomly,
    repartition_round_robin,
)
from sluiceway.session import get_shuffle_partitions
from sluiceway.sources.tables import read_table


def partition_by_sensor(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Repartition by sensor ID so that each sensor's readings are in a single partition."""
    partitions = partitions or _default_partition_count(spark)
    return _with_partition_info(
        repartition_by_key(_readings(spark, data_dir), partitions, ["id"]), partitions
    )


def rebalance_rows(
    spark: SparkSession,
    data_dir: str,
    partitions: int | None = None,
    *,
    in_turn: bool = False,
) -> DataFrame:
    """Distribute readings evenly regardless of sensor: round-robin if ``in_turn`` is set, otherwise randomly."""
    partitions = partitions or _default_partition_count(spark)
    readings = _readings(spark, data_dir)
    rebalanced_df = (
        repartition_round_robin(readings, partitions)
        if in_turn
        else repartition_randomly(readings, partitions, ["seq"])
    )
    return _with_partition_info(rebalanced_df, partitions)


NUMBER_SHARDS_SQL = f"SELECT seq, num, abs(num % 2) AS partition_no FROM {NUMBERS}"


def shard_by_number(
    spark: SparkSession, data_dir: str, partitions: int = 2
) -> DataFrame:
    """Partition numbers by their value modulo the partition count."""
    numbers = parse_valid_numbers(read_table(spark, data_dir, "number_lines")).select(
        "seq", "num"
    )
    return repartition_by_expression(numbers, partitions, F.col("num")).withColumn(
        "partition_no", F.spark_partition_id()
    )


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_readings(spark, data_dir).select("seq", *READING_FIELDS)


def _default_partition_count(spark: SparkSession) -> int:
    return max(2, get_shuffle_partitions(spark))


def _with_partition_info(df: DataFrame, partitions: int) -> DataFrame:
    return df.withColumns(
        {"n_partitions": F.lit(partitions), "partition_no": F.spark_partition_id()}
    )
