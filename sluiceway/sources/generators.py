"""Synthetic data sources for load testing and for running a job before its real source exists."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps a row number to a field value.
FieldGenerator = Callable[[Column], Column]


@dataclass(frozen=True)
class SequenceField:
    """Generates consecutive values starting at ``first``."""

    first: int
    data_type: str = "bigint"

    def __call__(self, number: Column) -> Column:
        return (number + self.first).cast(self.data_type)


@dataclass(frozen=True)
class UniformField:
    """Generates uniformly distributed values from ``low`` to ``high``, inclusive.

    Each value is derived from a hash of the seed, the bounds and the row number, so it is deterministic across
    task retries. Two fields with equal bounds are independent if their seeds differ.
    """

    low: int
    high: int
    data_type: str = "int"
    seed: int = 0

    def __post_init__(self) -> None:
        if self.low > self.high:
            raise ValueError("low must not exceed high")

    def __call__(self, number: Column) -> Column:
        row_hash = F.xxhash64(
            F.lit(self.seed), F.lit(self.low), F.lit(self.high), number
        )
        return (F.pmod(row_hash, F.lit(self.high - self.low + 1)) + self.low).cast(
            self.data_type
        )


def generate_rows(
    spark: SparkSession,
    num_rows: int,
    fields: Mapping[str, FieldGenerator],
    *,
    tasks: int | None = None,
    rows_per_second: int | None = None,
) -> DataFrame:
    """Generate one row for each number from 0 to ``num_rows - 1``, split evenly across ``tasks`` partitions.

    If ``rows_per_second`` is set, return a rate-limited stream of the same rows.
    """
    tasks = tasks or spark.sparkContext.defaultParallelism
    if rows_per_second is None:
        numbers_df = spark.range(num_rows, numPartitions=tasks).toDF("value")
    else:
        rate_reader = spark.readStream.format("rate").options(
            rowsPerSecond=rows_per_second, numPartitions=tasks
        )
        numbers_df = rate_reader.load().filter(F.col("value") < num_rows)
    return numbers_df.select(
        *[generator(F.col("value")).alias(name) for name, generator in fields.items()]
    )
