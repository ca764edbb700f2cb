"""A ``foreach`` sink for user-defined row writers."""

from __future__ import annotations

import re
import uuid
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from sluiceway.storage import Location, PathLike
from sluiceway.streaming.queries import start

ROWS_PER_FLUSH = 100_000


class RowWriter(Protocol):
    """A sink that writes one row at a time. Each task of each micro-batch gets its own copy."""

    def open(self, partition_id: int, batch_id: int) -> None:
        """Called once per task, before any rows are written."""

    def write(self, row: Row) -> None:
        """Called for each row."""

    def close(self, error: Exception | None) -> None:
        """Called once if ``open`` succeeded, with the error that aborted the task, if any."""


def start_foreach_writer(
    stream_df: DataFrame,
    writer: RowWriter,
    checkpoint: PathLike,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes every row to ``writer``.

    A failed task is retried with the same partition ID and batch ID, so a writer that keys its output on that
    pair delivers each row exactly once.
    """
    return start(
        stream_df.writeStream.foreach(_ForeachAdapter(writer)),
        checkpoint,
        trigger_interval,
    )


class _ForeachAdapter:
    """Adapts a :class:`RowWriter` to ``foreach``, which silently skips a task's rows unless ``open`` returns True."""

    def __init__(self, writer: RowWriter) -> None:
        self._writer = writer
        self.process = writer.write
        self.close = writer.close

    def open(self, partition_id: int, batch_id: int) -> bool:
        self._writer.open(partition_id, batch_id)
        return True


class FolderWriter:
    """A :class:`RowWriter` that writes one Parquet file per task and batch, identified by a ``session`` column.

    The file has a temporary name that Spark's readers ignore, and is renamed when the writer closes without error.
    """

    def __init__(self, folder: Location, schema: StructType) -> None:
        folder.make_folder()
        self.schema = StructType(
            [*schema.toNullable(), StructField("session", StringType())]
        )
        # Arrow uses the s3 URI scheme where Hadoop uses s3a.
        self._uri = re.sub("^s3a:", "s3:", folder.uri())

    def open(self, partition_id: int, batch_id: int) -> None:
        self._files, folder = FileSystem.from_uri(self._uri)
        self._session = f"batch-{batch_id}-task-{partition_id}"
        self._unfinished = f"{folder}/_{self._session}-{uuid.uuid4().hex}"
        self._finished = f"{folder}/{self._session}.parquet"
        self._file = pq.ParquetWriter(
            self._unfinished, to_arrow_schema(self.schema), filesystem=self._files
        )
        self._rows: list[tuple] = []

    def write(self, row: Row) -> None:
        self._rows.append((*row, self._session))
        if len(self._rows) >= ROWS_PER_FLUSH:
            self._flush()

    def close(self, error: Exception | None) -> None:
        with self._file:
            if error is None:
                self._flush()
        is_first_to_commit = (
            self._files.get_file_info(self._finished).type == FileType.NotFound
        )
        if error is None and is_first_to_commit:
            self._files.move(self._unfinished, self._finished)
        else:
            self._files.delete_file(self._unfinished)

    def _flush(self) -> None:
        rows = pa.array(self._rows, pa.struct(self._file.schema))
        self._file.write_batch(pa.RecordBatch.from_struct_array(rows))
        self._rows.clear()
