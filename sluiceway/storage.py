"""Path utilities for the cluster's shared file system."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_LOCAL_FOLDER_SETTING = "spark.sluiceway.localWorkFolder"


class Location:
    """A file or directory on any file system that Spark can access. ``location / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._text}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that do not know the cluster's default file system."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted child names that match a glob pattern, or an empty list if the directory is missing."""
        matches = self._file_system.globStatus((self / pattern)._path) or []
        return sorted(match.getPath().getName() for match in matches)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def make_empty_file(self) -> None:
        self._file_system.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._file_system.create(self._path, False)) as file:
            file.write(text.encode())

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as file:
            return file.readAllBytes().decode()

    def move_to(self, target: Location) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def set_modified(self, epoch_ms: int) -> None:
        self._file_system.setTimes(self._path, epoch_ms, -1)

    def remove(self) -> None:
        """Delete the path recursively. Use only on uniquely named paths that the caller created in this run."""
        self._file_system.delete(self._path, True)


PathLike = str | os.PathLike | Location


def new_work_folder(spark: SparkSession) -> Location:
    """Return a unique work directory path under the shared directory configured in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = (
            spark.conf.get(_LOCAL_FOLDER_SETTING, None)
            or f"file://{tempfile.mkdtemp(prefix='sluiceway-')}"
        )
        spark.conf.set(_LOCAL_FOLDER_SETTING, shared_dir)
    return Location(spark, shared_dir) / f"sluiceway-{uuid.uuid4().hex}"


def materialize(df: DataFrame, output_dir: PathLike | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back.

    The result is computed once and survives executor loss. Spark also gets accurate size statistics, so
    it chooses a broadcast join only when the data is actually small.
    """
    spark = df.sparkSession
    path = str(output_dir or new_work_folder(spark))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
