"""Runs a streaming job over stored tables, either as a full replay or incrementally from its last checkpoint."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluiceway.functions.times import MAX_TIME
from sluiceway.session import (
    SMALL_ROW_SETTINGS,
    session_settings,
    get_shuffle_partitions,
)
from sluiceway.sinks.files import read_bulk_archive, start_bulk_archive
from sluiceway.sinks.tables import NamedTables
from sluiceway.sources.files import (
    BATCH_BYTES_PER_CORE,
    BATCH_BYTES_SETTING,
    get_batch_bytes,
    find_unstreamable_names,
)
from sluiceway.sources.tables import SCHEMAS, read_table, stream_table, table_location
from sluiceway.storage import Location, PathLike, new_work_folder
from sluiceway.streaming.clock import with_heartbeats
from sluiceway.streaming.heap import StateLoad, num_batches_to_fit_heap
from sluiceway.streaming.memory import Memory
from sluiceway.streaming.queries import OutOfOrderError, start_stateful_query
from sluiceway.streaming.replay import FolderReplay, Replay, are_files_ordered

ANY_ORDER = ()

_RESUME_FOLDER_SETTING = "spark.sluiceway.resumeFolder"
_TRIGGER_SETTING = "spark.sluiceway.trigger"
_WHOLE_BACKLOG_BYTES = 2**62
MIN_BATCHES_SETTING = "spark.sluiceway.minReplayBatches"
DEFAULT_MIN_BATCHES = 2

# Stateful streams cannot coalesce partitions, so small inputs start with fewer shuffle partitions.
MIN_BYTES_PER_TASK = 256 * 2**10
BYTES_PER_PARTITION = 16 * 2**20

# Larger inputs keep their state off-heap in RocksDB.
MAX_BYTES_FOR_HEAP_STATE = 16 * 2**20
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Short-lived state stays on the heap regardless of input size, because micro-batches are sized so that it fits.
BOUNDED_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    ),
    "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
    # Replayed sources advance together, so an idle source need not hold back the watermark and delay state eviction.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
}

# Small inputs never reach the skew threshold, so AQE re-planning after every stage only adds latency.
SMALL_INPUT_SETTINGS = {"spark.sql.adaptive.enabled": "false"}

# On local disk Hadoop already writes checksums, and the default checkpoint file manager forks a process per rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def resume(
    job: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
    folder: PathLike,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job incrementally on the files added since its last run, and return its full output.

    Use this to schedule a job on growing tables. If ``every`` is a trigger interval such as ``"10 seconds"``, the
    job instead keeps running and polls for new files until its query is stopped. Each job stores its state and
    outputs in its own subdirectory of ``folder``.

    Input is read in place. An order-dependent job processes all new files in one micro-batch, so their relative
    order does not matter. A row that sorts before already processed data fails the job with an ``OutOfOrderError``.
    """
    with session_settings(
        spark,
        {
            _RESUME_FOLDER_SETTING: f"{folder}/{job.__name__}",
            _TRIGGER_SETTING: every or "",
        },
    ):
        return job(spark, data_dir)


class StreamRun:
    """Context manager for a single run of a streaming job over the tables in a directory.

    If ``order`` is given, the tables are replayed together from a temporary copy that is deleted on exit;
    ``columns`` and ``where`` limit what is copied and read. A single multi-file table is replayed without a copy if
    its files arrived in that order, or if the order is ``ANY_ORDER``. Set ``in_place=False`` to disable this for a
    job that lands files after creating its stream, or that uses a custom reader. Without ``order``, the source
    files are read directly.

    Micro-batches and state are sized from the input tables. Outputs and checkpoints are written under a new
    ``folder`` and are not cleaned up. A job that replays in time order and evicts its state quickly can pass
    ``state_load`` to estimate the state size. A large replay is then split into micro-batches whose state fits on
    the heap, unless too many rows are retained at once.

    Inside :func:`resume`, the run continues an earlier one instead: it reuses that run's folder, always reads in
    place, and does not advance time to its final value when the input ends. The same applies with ``every``, the
    trigger interval of a run that continues until it is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: PathLike,
        *tables: str,
        order: Sequence[str | Column] | None = None,
        columns: Sequence[str] | None = None,
        where: Column | None = None,
        every: str | None = None,
        in_place: bool = True,
        state_load: Callable[[], StateLoad] | None = None,
    ) -> None:
        resume_folder = spark.conf.get(_RESUME_FOLDER_SETTING, None)
        self.every = every or spark.conf.get(_TRIGGER_SETTING, "") or None
        self.is_resumable = bool(resume_folder or self.every)
        self.folder = (
            Location(spark, resume_folder) if resume_folder else new_work_folder(spark)
        )
        self.checkpoint = self.folder / "checkpoint"
        self._spark = spark
        self._data_dir = data_dir
        self._tables = tables
        self._order = order
        self._columns = columns
        self._where = where
        self._in_place = in_place
        self._bytes = sum(
            table_location(spark, data_dir, table).size() for table in tables
        )
        is_large_replay = (
            bool(order)
            and not self.is_resumable
            and self._bytes > MAX_BYTES_FOR_HEAP_STATE
        )
        self._heap_batches = (
            num_batches_to_fit_heap(spark, state_load())
            if state_load and is_large_replay
            else None
        )
        self._replay: Replay | FolderReplay | None = None

    def __enter__(self) -> StreamRun:
        with ExitStack() as cleanup:
            cleanup.enter_context(session_settings(self._spark, self._settings()))
            if self._order is not None and not self.is_resumable:
                replay_folder = self.folder / "replayed"
                cleanup.callback(replay_folder.remove)
                self._replay = self._prepare_replay(replay_folder)
            self._cleanup = cleanup.pop_all()
        return self

    def __exit__(self, *_: object) -> None:
        self._cleanup.close()

    def stream(self, table: str) -> DataFrame:
        """Return the given table as a streaming DataFrame."""
        if isinstance(self._replay, Replay):
            return self._replay.stream(table)
        source_df = (
            self._replay.stream()
            if self._replay
            else stream_table(self._spark, self._data_dir, table)
        )
        df = self._filtered(source_df)
        return (
            df.select(*[name for name in df.columns if name in self._columns])
            if self._columns
            else df
        )

    def landing(self, table: str) -> tuple[Location, int | None]:
        """Return a table's landing directory and number of files per micro-batch, for jobs with a custom reader."""
        if self._replay:
            return self._replay.landing, self._replay.files_per_batch
        return table_location(self._spark, self._data_dir, table), None

    def land(self, fraction: float = 1.0) -> None:
        """Make the given fraction of the remaining replay input available to the stream."""
        if self._replay:
            self._replay.land(fraction)

    def with_final_time(
        self, stream_df: DataFrame, time_col: str, at: int = MAX_TIME
    ) -> DataFrame:
        """Add a heartbeat at the end of a replay, because Spark does not close the final windows on its own."""
        if not self._replay:
            return stream_df
        return with_heartbeats(
            stream_df,
            self._replay.end_signal().select(F.lit(at).cast("bigint").alias(time_col)),
        )

    def play(
        self, start: Callable[[], StreamingQuery], *, restart: bool = False
    ) -> None:
        """Run a query over all input. With ``restart``, a replay stops partway through and the query is restarted."""
        for fraction in (0.5, 1.0) if restart and self._replay else (1.0,):
            self.land(fraction)
            self._await(start())
        if isinstance(self._replay, FolderReplay) and self._replay.owes_end_signal:
            self._replay.land_end_signal()
            self._await(start())

    def appended(
        self, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write an append-only stream to files and return the written rows."""
        output = self.folder / "output"
        self.play(
            lambda: start_bulk_archive(
                stream_df,
                output,
                self.checkpoint,
                self.every,
                partition_by=partition_by,
            )
        )
        return read_bulk_archive(self._spark, output, stream_df.schema)

    def outputs(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, Memory], Mapping[str, DataFrame]],
        *,
        restart: bool = False,
        order: Sequence[str | Column] | None = None,
    ) -> NamedTables:
        """Apply a stateful function to every micro-batch and return the sink holding its named output tables.

        ``order`` overrides the run's sort order if the stream no longer has the original columns.
        """
        sink, order = NamedTables(self._spark, self.folder), self.order_to_check(order)
        self.play(
            lambda: start_stateful_query(
                stream_df,
                process_batch,
                sink.append,
                self.checkpoint,
                self.every,
                order,
            ),
            restart=restart,
        )
        return sink

    def output(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, Memory], DataFrame],
        *,
        restart: bool = False,
        order: Sequence[str | Column] | None = None,
    ) -> DataFrame:
        """Run :meth:`outputs` for a function with a single output and return that output as a DataFrame."""
        sink = self.outputs(
            stream_df,
            lambda rows, state: {"output": process_batch(rows, state)},
            restart=restart,
            order=order,
        )
        return sink["output"].read()

    def order_to_check(
        self, override: Sequence[str | Column] | None = None
    ) -> Sequence[str | Column]:
        """Return the sort order to validate each micro-batch against. A sorted replay copy needs no validation."""
        if isinstance(self._replay, Replay) or not self._order:
            return ANY_ORDER
        return self._order if override is None else override

    def _await(self, query: StreamingQuery) -> None:
        try:
            while not query.awaitTermination(1):
                self._require_no_drops(query)
            self._require_no_drops(query)
        finally:
            query.stop()

    def _require_no_drops(self, query: StreamingQuery) -> None:
        """Raise if the watermark dropped late rows, which Spark reports only in the query's progress metrics."""
        progress_reports = query.recentProgress if self.order_to_check() else []
        if any(
            operator.numRowsDroppedByWatermark
            for report in progress_reports
            for operator in report.stateOperators
        ):
            raise OutOfOrderError(
                "rows came behind the time that the job had got to, and are missing from its output"
            )

    def _filtered(self, rows: DataFrame) -> DataFrame:
        return rows if self._where is None else rows.filter(self._where)

    def _prepare_replay(self, folder: Location) -> Replay | FolderReplay:
        min_batches = int(
            self._spark.conf.get(MIN_BATCHES_SETTING, str(DEFAULT_MIN_BATCHES))
        )
        num_batches = max(
            min_batches,
            math.ceil(self._bytes / get_batch_bytes(self._spark)),
            self._heap_batches or 1,
        )
        if self._in_place and len(self._tables) == 1:
            location = table_location(self._spark, self._data_dir, self._tables[0])
            file_names = location.names("[^_.]*.parquet")
            if (
                len(file_names) >= min_batches
                and not find_unstreamable_names(location)
                and self._has_order(self._tables[0])
            ):
                return FolderReplay(
                    location, SCHEMAS[self._tables[0]], file_names, folder, num_batches
                )
        files_per_batch = self._tasks_for(
            self._bytes / num_batches, BATCH_BYTES_PER_CORE
        )
        source_dfs = {
            table: self._filtered(read_table(self._spark, self._data_dir, table))
            for table in self._tables
        }
        return Replay(
            source_dfs, self._order, folder, num_batches, files_per_batch, self._columns
        )

    def _has_order(self, table: str) -> bool:
        return not self._order or are_files_ordered(
            read_table(self._spark, self._data_dir, table), self._order
        )

    def _settings(self) -> dict[str, object]:
        # A checkpoint permanently fixes the partition count and state store provider, and resumed tables will grow.
        num_partitions = get_shuffle_partitions(self._spark)
        if not self.is_resumable:
            num_partitions = min(
                num_partitions,
                self._tasks_for(
                    self._bytes / (self._heap_batches or 1), BYTES_PER_PARTITION
                ),
            )
        is_large = self.is_resumable or self._bytes > MAX_BYTES_FOR_HEAP_STATE
        return {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # A micro-batch is cached for only a few seconds, so compression is not worth the overhead.
            "spark.sql.inMemoryColumnarStorage.compressed": "false",
            # Merge sessions before the shuffle so that a hot key does not send all its rows to a single task.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
            **SMALL_ROW_SETTINGS,
            **(LARGE_STATE_SETTINGS if is_large else SMALL_INPUT_SETTINGS),
            **(BOUNDED_STATE_SETTINGS if self._heap_batches else {}),
            **(
                {BATCH_BYTES_SETTING: _WHOLE_BACKLOG_BYTES}
                if self.is_resumable and self._order
                else {}
            ),
            **(LOCAL_DISK_SETTINGS if self.folder.uri().startswith("file:") else {}),
        }

    def _tasks_for(self, size: float, max_bytes_per_task: int) -> int:
        usable_cores = min(
            self._spark.sparkContext.defaultParallelism,
            math.ceil(size / MIN_BYTES_PER_TASK),
        )
        return max(2, usable_cores, math.ceil(size / max_bytes_per_task))
