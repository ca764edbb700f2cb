"""Replay stored feeds as streams, either in a specified order or in place."""

from __future__ import annotations

import math
import time
from collections import deque
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.sources.files import stream_files
from sluiceway.storage import Location

FEED_COL = "_feed"
LANDING_THREADS = 64


class Replay:
    """Range-partitions feeds into files by ``order`` and moves them to a landing directory on demand.

    All feeds share the same files, so their streams advance together: each micro-batch covers the same range
    of ``order`` in every feed. ``order`` may include ``FEED_COL``, the index of a row's feed in ``feeds``.
    If ``order`` is empty, the feeds are split without a shuffle. If ``columns`` is given, only those are copied.
    """

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        order: Sequence[str | Column],
        work_dir: Location,
        batches: int,
        files_per_batch: int,
        columns: Sequence[str] | None = None,
    ) -> None:
        self.landing = work_dir / "landing"
        self._staging = work_dir / "staging"
        unused_cols = {
            name
            for df in feeds.values()
            for name in df.columns
            if columns and name not in columns
        }
        self._columns = {
            name: df.drop(*unused_cols).columns for name, df in feeds.items()
        }

        tagged_dfs = [
            df.withColumn(FEED_COL, F.lit(feed_index))
            for feed_index, df in enumerate(feeds.values())
        ]
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        num_files = batches * files_per_batch
        if order:
            # Rows are not sorted within a range partition, so each partition must be written to a single file.
            writer = (
                union_df.repartitionByRange(num_files, *order)
                .drop(*unused_cols)
                .write.option("maxRecordsPerFile", 0)
            )
        else:
            writer = union_df.drop(*unused_cols).write.option(
                "maxRecordsPerFile", math.ceil(union_df.count() / num_files)
            )
        writer.parquet(str(self._staging))
        self.landing.make_folder()

        self._schema = union_df.drop(*unused_cols).schema.toDDL()
        file_names = sorted(
            self._staging.names("part-*"), key=lambda name: int(name.split("-")[1])
        )
        self._waiting = deque(batched(file_names, files_per_batch))
        self._last_file = file_names[-1]
        self._start_ms = int(time.time()) * 1000
        self.files_per_batch = files_per_batch

    def stream(self, name: str) -> DataFrame:
        """Return a stream of one feed's rows from the landing directory."""
        return (
            self._files()
            .filter(F.col(FEED_COL) == list(self._columns).index(name))
            .select(*self._columns[name])
        )

    def end_signal(self) -> DataFrame:
        """Return a stream that emits a single row with no columns in the last micro-batch."""
        is_signal = (F.col("_metadata.file_name") == self._last_file) & (
            F.col("_metadata.row_index") == 0
        )
        return self._files().filter(is_signal).select()

    def land(self, fraction: float = 1.0) -> None:
        """Move the given fraction of the pending micro-batches to the landing directory, in order."""
        with ThreadPoolExecutor(LANDING_THREADS) as pool:
            for _ in range(int(len(self._waiting) * fraction)):
                file_names = self._waiting.popleft()
                # The file source orders by modification time, which some file systems store in whole seconds.
                modified_ms = self._start_ms - 1000 * len(self._waiting)
                list(pool.map(self._land_file, file_names, repeat(modified_ms)))

    def _land_file(self, file_name: str, modified_ms: int) -> None:
        staged_file = self._staging / file_name
        staged_file.set_modified(modified_ms)
        staged_file.move_to(self.landing / file_name)

    def _files(self) -> DataFrame:
        return stream_files(
            self.landing.spark,
            self.landing,
            "parquet",
            self._schema,
            self.files_per_batch,
        )


def are_files_ordered(df: DataFrame, order: Sequence[str | Column]) -> bool:
    """Check that a table's files, sorted by name, have increasing modification times and ``order`` ranges.

    The ranges must not overlap. This is the layout a collector writes. Only the ``order`` columns are read, and
    one row per file is shuffled.
    """
    position = F.struct(*order).alias("position")
    positions_df = df.select(
        "_metadata.file_path",
        F.col("_metadata.file_modification_time").alias("landed"),
        position,
    )
    file_stats = positions_df.groupBy("file_path", "landed").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    # Metadata paths are URL-encoded, except for plus signs.
    window = Window.orderBy(
        F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    )
    is_ordered = (F.col("landed") > F.lag("landed").over(window)) & (
        F.col("first") > F.lag("last").over(window)
    )
    return (
        file_stats.select(is_ordered.alias("follows")).filter("NOT follows").isEmpty()
    )


class FolderReplay:
    """Replays a table's files in place, oldest first, without copying or renaming them.

    ``land`` only updates a glob filter on ``file_names``. A stream keeps the filter it was created with, which
    initially matches every file, so a job that stops partway through must recreate its stream on every start.
    """

    def __init__(
        self,
        table: Location,
        schema: str,
        file_names: Sequence[str],
        work_dir: Location,
        batches: int,
    ) -> None:
        self.landing = table
        self.files_per_batch = max(len(file_names) // batches, 1)
        self.owes_end_signal = False
        self._schema = schema
        self._names = file_names
        self._signals = work_dir / "signals"
        self._landed = "*"

    def stream(self) -> DataFrame:
        spark = self.landing.spark
        return stream_files(
            spark,
            self.landing,
            "parquet",
            self._schema,
            self.files_per_batch,
            self._landed,
        )

    def end_signal(self) -> DataFrame:
        """Return a stream that emits a single row with no columns once ``land_end_signal`` is called."""
        self.owes_end_signal = True
        self._signals.make_folder()
        return stream_files(
            self.landing.spark, self._signals, "text", "value string"
        ).select()

    def land(self, fraction: float = 1.0) -> None:
        """Set the glob to the shortest prefix of the first file name that matches at most ``fraction`` of the files."""
        first_file = self._names[0]
        max_files = len(self._names) * fraction
        prefixes = (first_file[:length] for length in range(len(first_file)))
        prefix = next(
            (
                p
                for p in prefixes
                if sum(name.startswith(p) for name in self._names) <= max_files
            ),
            first_file,
        )
        self._landed = f"{prefix}*"

    def land_end_signal(self) -> None:
        (self._signals / "end").write_text("end")
        self.owes_end_signal = False
