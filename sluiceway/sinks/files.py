"""File archives.

Streaming archives use Spark's file sink, which records committed files in a metadata log that readers consult.
A restart therefore neither loses nor duplicates rows, and partially written files are never visible.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sluiceway.functions.times import format_utc_hour
from sluiceway.storage import PathLike
from sluiceway.streaming.queries import start

HOUR_BUCKET_COL = "hour_bucket"
MAX_FILE_BYTES = 2**20
MAX_FILE_AGE = "1 minute"

# A task flushes all its file buffers once it has this many, which bounds its memory usage.
MAX_OPEN_FILES = 256

_BYTE_ORDER_MARK = "\ufeff"
_FILE_SCHEMA = f"{HOUR_BUCKET_COL} string, value string"


def write_lines(df: DataFrame, folder: PathLike, column: str = "line") -> None:
    """Write a batch DataFrame's lines to UTF-8 text files that round-trip exactly through ``read_lines``."""
    line = F.col(column)
    # Readers strip one byte order mark at the start of a file, so a first line that starts with one needs a second.
    is_first_line = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    escaped_line = F.when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK),
        F.concat(F.lit(_BYTE_ORDER_MARK), line),
    )
    df.select(escaped_line.otherwise(line)).write.option("maxRecordsPerFile", 0).text(
        str(folder)
    )


def start_bulk_archive(
    stream_df: DataFrame,
    folder: PathLike,
    checkpoint: PathLike,
    trigger_interval: str | None = None,
    *,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> StreamingQuery:
    """Archive a stream as structured files, partitioned by the ``partition_by`` columns."""
    writer = stream_df.writeStream.format(file_format).option("path", str(folder))
    return start(writer.partitionBy(*partition_by), checkpoint, trigger_interval)


def read_bulk_archive(
    spark: SparkSession,
    folder: PathLike,
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the committed files of a bulk archive, with columns in ``schema`` order."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .load(str(folder))
        .select(*schema.names)
    )


def start_text_archive(
    stream_df: DataFrame,
    folder: PathLike,
    checkpoint: PathLike,
    trigger_interval: str | None = MAX_FILE_AGE,
    *,
    column: str = "line",
    timestamp_col: str = "arrival_time",
    max_file_bytes: int = MAX_FILE_BYTES,
) -> StreamingQuery:
    """Archive lines as rolling text files, partitioned by the UTC hour of ``timestamp_col``.

    A file rolls over after the line that brings it to ``max_file_bytes`` or at the end of its micro-batch, so
    ``trigger_interval`` is its maximum age. Spark can roll files only by row count, so each task concatenates
    its lines into one row per file. No shuffle is needed.
    """
    lines_df = stream_df.select(
        format_utc_hour(F.col(timestamp_col)), F.coalesce(column, F.lit(""))
    ).toDF(HOUR_BUCKET_COL, "value")
    files_df = lines_df.mapInArrow(
        lambda batches: _pack_files(batches, max_file_bytes), _FILE_SCHEMA
    )
    writer = files_df.writeStream.format("text").options(
        path=str(folder), maxRecordsPerFile=1
    )
    return start(writer.partitionBy(HOUR_BUCKET_COL), checkpoint, trigger_interval)


def read_text_archive(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Read every ``line`` of a text archive with its ``hour_bucket`` and ``file_name``.

    The files are small and are read whole, since the line reader would strip a leading byte order mark.
    """
    files_df = spark.read.text(str(folder), wholetext=True)
    # An empty archive has no partition folders to infer the column from.
    hour = (
        F.col(HOUR_BUCKET_COL) if HOUR_BUCKET_COL in files_df.columns else F.lit(None)
    )
    lines = F.split("value", "\n")
    line = F.explode(F.slice(lines, 1, F.size(lines) - 1)).alias("line")
    return files_df.select(
        hour.cast("string").alias(HOUR_BUCKET_COL), line, F.col("_metadata.file_name")
    )


def _pack_files(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate (hour, line) rows into one (hour, file content) row per output file."""
    buffers: defaultdict[str, bytearray] = defaultdict(bytearray)

    def flush(hour: str, num_bytes: int) -> pa.RecordBatch:
        # Omit the trailing newline, because the sink appends one to every row.
        content = buffers[hour][: num_bytes - 1].decode()
        del buffers[hour][:num_bytes]
        return pa.record_batch(
            {HOUR_BUCKET_COL: pa.array([hour], pa.string()), "value": [content]}
        )

    def flush_all() -> Iterator[pa.RecordBatch]:
        yield from (
            flush(hour, len(content)) for hour, content in buffers.items() if content
        )
        buffers.clear()

    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by(
            HOUR_BUCKET_COL, use_threads=False
        )
        lines_by_hour = grouped.aggregate([("value", "list")])
        for hour, text in zip(
            lines_by_hour[HOUR_BUCKET_COL].to_pylist(),
            pc.binary_join(lines_by_hour["value_list"], "\n"),
        ):
            buffers[hour] += text.as_buffer().to_pybytes() + b"\n"
            while len(buffers[hour]) >= max_bytes:
                yield flush(hour, buffers[hour].index(b"\n", max_bytes - 1) + 1)
        if len(buffers) >= MAX_OPEN_FILES:
            yield from flush_all()
    yield from flush_all()
