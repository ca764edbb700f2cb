"""Splitting of a hot key's ordered rows into contiguous chunks that can be sorted in parallel."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.functions.lookup import SortedLookup
from sluiceway.session import get_shuffle_partitions

CHUNK_COL = "_piece"
PARTITION_COL = "_partition"

MIN_CHUNK_ROWS_SETTING = "spark.sluiceway.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 25_000

# With several chunks per partition, a key just below the split threshold adds only a fraction to its partition.
CHUNKS_PER_PARTITION = 4
SAMPLES_PER_CHUNK = 32


@dataclass(frozen=True)
class SeriesSpec:
    """The grouping and ordering columns that define a series.

    Attributes:
        keys: Columns that identify a series. Null is a valid key. If empty, all rows form a single series.
        order: Non-null sort columns whose combination is unique within a series.
    """

    keys: Sequence[str]
    order: Sequence[str]


class ChunkPlan:
    """The split points that divide each series into chunks. Without ``split_points``, no series is split."""

    def __init__(
        self,
        series: SeriesSpec,
        split_points: SortedLookup | None = None,
        partitions: int = 1,
    ) -> None:
        self._series = series
        self._cuts = split_points
        self._partitions = partitions

    @property
    def cut_count(self) -> int:
        return len(self._cuts or ())

    @cached_property
    def is_cut(self) -> Column:
        """Whether a row's key has any split point. References only the key columns."""
        if not self.cut_count:
            return F.lit(False)
        # Build the IN list as SQL text so that it reaches the JVM in a single call.
        key_hashes = ", ".join(
            sorted({f"{point['_key']}L" for point in self._cuts.entries()})
        )
        return F.expr(f"{_key_hash_sql(self._series.keys)} IN ({key_hashes})")

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``CHUNK_COL``, a chunk ID that is non-decreasing within a series and 0 for an unsplit series."""
        if not self.cut_count:
            return df.withColumn(CHUNK_COL, F.lit(0))
        position = F.struct(
            F.expr(_key_hash_sql(self._series.keys)).alias("_key"), *self._series.order
        )
        positioned_df = df.withColumn("_position", F.when(self.is_cut, position))
        return self._cuts.with_count(
            positioned_df, CHUNK_COL, lambda point: point < F.col("_position")
        ).drop("_position")

    def dealt(self, chunked_df: DataFrame) -> DataFrame:
        """Add ``PARTITION_COL`` and repartition by it, so that a key's chunks go to consecutive partitions.

        Hash-partitioning the chunks would assign several to one task while leaving other tasks empty.
        """
        partitions = F.lit(self._partitions)
        base_partition = F.pmod(F.expr(_key_hash_sql(self._series.keys)), partitions)
        assigned_df = chunked_df.withColumn(
            PARTITION_COL,
            F.pmod(base_partition + F.col(CHUNK_COL), partitions).cast("int"),
        )
        return assigned_df.repartitionById(self._partitions, PARTITION_COL)


def get_min_chunk_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows that justifies a separate task."""
    return int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS)))


def get_target_chunk_rows(spark: SparkSession, row_count: int) -> int:
    """Return how many of ``row_count`` rows a single key can have without causing a straggler task."""
    return max(row_count // (CHUNKS_PER_PARTITION * get_shuffle_partitions(spark)), 1)


def plan_hot_key_chunks(
    df: DataFrame, series: SeriesSpec, row_count: int | None = None
) -> ChunkPlan:
    """Find the keys that are too large for one task and compute their split points.

    Counts the rows unless ``row_count`` is given, then takes a sample whose size depends only on the number of
    shuffle partitions. Every n-th sampled row of a key becomes a split point, so small keys get none and there
    are at most about ``CHUNKS_PER_PARTITION`` per partition. Split points affect only load balance, never results.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    chunk_rows = max(get_min_chunk_rows(spark), get_target_chunk_rows(spark, row_count))
    if not series.keys:
        # All rows form a single series, which would run on one core unless it is split.
        chunk_rows = min(
            chunk_rows, max(row_count // CHUNKS_PER_PARTITION, SAMPLES_PER_CHUNK)
        )
    if row_count <= chunk_rows:
        return ChunkPlan(series)

    stride = max(chunk_rows // SAMPLES_PER_CHUNK, 1)
    is_sampled = F.xxhash64(*series.keys, *series.order) % stride == 0
    sample_df = df.filter(is_sampled).select(
        F.expr(_key_hash_sql(series.keys)).alias("_key"), *series.order
    )
    row_number = F.row_number().over(Window.partitionBy("_key").orderBy(*series.order))
    split_points_df = sample_df.withColumn("_place", row_number).filter(
        F.col("_place") % (chunk_rows // stride) == 0
    )
    expected_chunks = math.ceil(row_count / chunk_rows)
    partitions = min(get_shuffle_partitions(spark), expected_chunks)
    return ChunkPlan(
        series,
        SortedLookup.collect(
            split_points_df.drop("_place"), at_most=2 * expected_chunks
        ),
        partitions,
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes key columns of any number and type to a non-null bigint."""
    return f"xxhash64({', '.join(f'`{key}`' for key in keys) or '0'})"
