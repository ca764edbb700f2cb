"""Explicit repartitioning strategies for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repartition_by_key(
    df: DataFrame, num_partitions: int, keys: Sequence[str]
) -> DataFrame:
    """Hash-partition rows by key. A key's rows share one partition, so hot keys cause skew."""
    return df.repartition(num_partitions, *keys)


def repartition_by_expression(
    df: DataFrame, num_partitions: int, partition_expr: Column
) -> DataFrame:
    """Assign each row to the partition given by an integer expression modulo ``num_partitions``."""
    return df.repartitionById(
        num_partitions, F.pmod(partition_expr, F.lit(num_partitions)).cast("int")
    )


def repartition_round_robin(df: DataFrame, num_partitions: int) -> DataFrame:
    """Distribute rows across partitions in round-robin order."""
    return df.repartition(num_partitions)


def repartition_randomly(
    df: DataFrame, num_partitions: int, id_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Assign each row to a pseudo-random partition.

    The partition is a hash of the columns that identify the row, so it is deterministic across task retries.
    With ``rand()``, losing an executor could drop or duplicate rows.
    """
    return repartition_by_expression(
        df, num_partitions, F.xxhash64(F.lit(seed), *id_cols)
    )
