"""Size replay micro-batches so that short-lived state fits on the JVM heap.

A time-based join stores every row and evicts it one micro-batch later. This is several times more expensive in RocksDB
than on the heap, but on-heap state is safe only if the batches and the rows retained between them are bounded.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.session import get_shuffle_partitions

BATCH_STATE_SETTING = "spark.sluiceway.batchStateBytes"
BATCH_STATE_BYTES_PER_CORE = 64 * 2**20
# The state store can hold two batches plus the rows retained between them at the same time.
MAX_HEAP_FRACTION = 1 / 8

# A join stores two map entries per row. The join key appears in both, and again in the row itself.
_ROW_BYTES = 320
_TEXT_SIZE_MULTIPLIER = 3


class StateLoad(NamedTuple):
    """Estimated state size in bytes: the total for a replay, and the peak retained between batches."""

    total: int
    held: int


def estimate_state_bytes(df: DataFrame) -> Column:
    """Estimate the heap bytes per row in join state, assuming a few primitive columns."""
    lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return sum(lengths, F.lit(0).cast("bigint")) * _TEXT_SIZE_MULTIPLIER + _ROW_BYTES


def num_batches_to_fit_heap(spark: SparkSession, estimate: StateLoad) -> int | None:
    """Return the micro-batch count that keeps state on the heap, or None if retained rows alone exceed the budget."""
    budget = int(
        spark.conf.get(BATCH_STATE_SETTING, None) or _default_heap_budget(spark)
    )
    return (
        max(math.ceil(estimate.total / budget), 1) if estimate.held <= budget else None
    )


def _default_heap_budget(spark: SparkSession) -> float:
    sc = spark.sparkContext
    if sc._jsc.isLocal():
        heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    else:
        # The executor list includes the driver.
        num_executors = max(len(sc._jsc.sc().statusTracker().getExecutorInfos()) - 1, 1)
        executor_heap_bytes = (
            sc._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g") * 2**20
        )
        heap_bytes = executor_heap_bytes * min(
            num_executors, get_shuffle_partitions(spark)
        )
    return min(
        BATCH_STATE_BYTES_PER_CORE * sc.defaultParallelism,
        heap_bytes * MAX_HEAP_FRACTION,
    )
