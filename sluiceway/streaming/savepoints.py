"""Portable snapshots of a job's state and input position that other jobs can start from.

A checkpoint is tied to one query plan and partition count. A savepoint is a plain table plus an input position, so
a modified job can restore it with any parallelism, any number of times.
"""

from __future__ import annotations

import json
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sluiceway.storage import Location, PathLike


class Savepoint(NamedTuple):
    """Keyed state and the input position it was captured at. The position can be any JSON-serializable value."""

    state: DataFrame
    position: Any

    def write(self, path: PathLike) -> None:
        """Write the savepoint to a new directory. The position is written last, so a partial write cannot be read."""
        self.state.write.parquet(f"{path}/state")
        (Location(self.state.sparkSession, path) / "position.json").write_text(
            json.dumps(self.position)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: PathLike) -> Savepoint:
        position = json.loads((Location(spark, path) / "position.json").read_text())
        return cls(spark.read.parquet(f"{path}/state"), position)
