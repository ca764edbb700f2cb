"""Batch and streaming readers for files and folders."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from sluiceway.storage import Location, PathLike

BATCH_BYTES_SETTING = "spark.sluiceway.batchBytes"
BATCH_BYTES_PER_CORE = 128 * 2**20
_NAME_WITH_WILDCARD = r"*[\[\]\{\}\*\?\\]*"


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch, in bytes. Defaults to about one full task per core."""
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def find_unstreamable_names(folder: Location) -> list[str]:
    """List the names in ``folder`` that contain glob characters. Spark's file source duplicates such files' rows."""
    return folder.names(_NAME_WITH_WILDCARD)


def stream_files(
    spark: SparkSession,
    path: PathLike,
    file_format: str,
    schema: str,
    files_per_batch: int | None = None,
    glob_filter: str = "*",
) -> DataFrame:
    """Stream a single file, or a folder's existing and new files that match ``glob_filter``, oldest first."""
    rate_limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", get_batch_bytes(spark))
    )
    location = Location(spark, path)
    if invalid_names := find_unstreamable_names(location):
        raise ValueError(
            f"rename {location / invalid_names[0]}: a stream repeats the rows of files named like patterns"
        )
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    pattern = (
        re.sub(r"[^/]+$", r"{\g<0>}", str(location))
        if location.is_file()
        else str(location)
    )
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .option(*rate_limit)
        .load(pattern, pathGlobFilter=glob_filter)
    )


def read_lines(
    spark: SparkSession, path: PathLike, *, streaming: bool = False
) -> DataFrame:
    """Read a UTF-8 text file, or a folder of them, into a DataFrame with one ``line`` per row."""
    lines_df = (
        stream_files(spark, path, "text", "value string")
        if streaming
        else spark.read.text(str(path))
    )
    return lines_df.toDF("line")
