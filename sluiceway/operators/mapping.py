"""User-defined mappers that hold a resource, such as a model or a connection, for the duration of a task."""

from __future__ import annotations

import copy
from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame


class PartitionMapper(ABC):
    """An Arrow batch transformation with setup and teardown hooks. Each task uses its own copy."""

    def setup(self, partition_id: int) -> None:
        """Run once per task, before the first batch."""

    @abstractmethod
    def map(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Transform one batch of the task's rows."""

    def teardown(self) -> None:
        """Run once per task, after the last batch, even if mapping failed."""


def map_with_lifecycle(
    df: DataFrame, mapper: PartitionMapper, schema: str
) -> DataFrame:
    """Apply a mapper to a table or stream. ``schema`` is the schema of the batches it returns."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_mapper = copy.deepcopy(mapper)
        task_mapper.setup(TaskContext.get().partitionId())
        try:
            yield from map(task_mapper.map, batches)
        finally:
            task_mapper.teardown()

    return df.mapInArrow(map_partition, schema)
