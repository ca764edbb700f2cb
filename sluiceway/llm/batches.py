"""Helpers for running NumPy code on a task's Arrow batches in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_ARROW_BATCH_BYTES = 4 * 2**20
# Small enough that a slice's temporary arrays fit in the CPU cache.
SLICE_BYTES = 2**19


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to suit large rows, unless it has been set explicitly."""
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, str(MAX_ARROW_BATCH_BYTES))


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as an Arrow UDF. Its first argument must be the text column."""
    limit_arrow_batch_size(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy() + 1
        results = [
            func(*(column[start:end] for column in columns))
            for start, end in split_by_size(sizes, SLICE_BYTES)
        ]
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Catalyst does not duplicate the expensive call in every filter and projection that uses it.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges, each totalling at most ``target_size`` plus the size of its last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset (the exclusive prefix sum), followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two parallel arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(counts)[:-1])[range_indices],
    )


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array in which row ``i`` holds the next ``counts[i]`` values."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(counts), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and per-row counts, the inverse of ``build_list_array``. Null lists are treated as empty."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, pc.list_value_length(lists).fill_null(0).to_numpy()
