"""A long-running alarm board that compares each sensor's latest level with the current threshold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.parsing import parse_valid_numbers, parse_valid_readings
from sluiceway.jobs.alerts import INITIAL_THRESHOLD
from sluiceway.jobs.common_sql import PARSED_LINES, parse_numbers_sql
from sluiceway.jobs.tables import newest_per_sensor
from sluiceway.operators.routing import union_strict
from sluiceway.sinks.tables import MergedTable
from sluiceway.sources.files import stream_files
from sluiceway.sources.tables import SCHEMAS, read_table
from sluiceway.storage import Location, PathLike, materialize
from sluiceway.streaming.queries import start_stateful_query
from sluiceway.streaming.runs import StreamRun

FEEDS = ("sensor_lines", "threshold_lines")
DELIVERY_CUTOFFS = (
    datetime(2025, 3, 11, tzinfo=UTC),
    datetime(2025, 3, 12, tzinfo=UTC),
)


class AlarmBoard:
    """Context manager that streams sensor lines and threshold updates from two directories into an alarm board.

    The query starts on entry and polls for new files at the trigger interval ``every`` until exit. Readings and the
    threshold are stored separately and combined at read time, so a threshold update does not rewrite any readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        sensor_dir: PathLike,
        threshold_dir: PathLike,
        work_dir: PathLike,
        every: str,
    ) -> None:
        readings = parse_valid_readings(
            stream_files(spark, sensor_dir, "parquet", SCHEMAS["sensor_lines"])
        )
        updates = stream_files(
            spark, threshold_dir, "parquet", SCHEMAS["threshold_lines"]
        )
        self._stream = readings.unionByName(
            parse_valid_numbers(updates, "threshold"), allowMissingColumns=True
        )
        self._readings = MergedTable(spark, f"{work_dir}/readings", newest_per_sensor)
        self._threshold = MergedTable(
            spark, f"{work_dir}/threshold", _get_latest_update
        )
        self._checkpoint = f"{work_dir}/checkpoint"
        self._every = every

    def __enter__(self) -> AlarmBoard:
        self.query = start_stateful_query(
            self._stream, lambda df, _: df, self._store, self._checkpoint, self._every
        )
        return self

    def __exit__(self, *_: object) -> None:
        self.query.stop()

    def catch_up(self) -> None:
        """Block until all available input files have been processed."""
        # Wait twice: the first call can return after a directory listing that started before the last file landed.
        for _ in range(2):
            self.query.processAllAvailable()

    def read(self) -> DataFrame:
        """Return each sensor's latest reading with the current ``threshold`` and an ``in_alarm`` flag.

        At least one input file must have been processed.
        """
        latest_update = self._threshold.read().first()
        threshold = F.lit(
            latest_update.threshold if latest_update else INITIAL_THRESHOLD
        ).cast("int")
        return self._readings.read().withColumns(
            {"threshold": threshold, "in_alarm": F.col("vc") > threshold}
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_update = F.col("threshold").isNotNull()
        self._readings.merge(
            batch_df.filter(~is_update).select("id", "seq", "ts", "vc"), batch_id
        )
        self._threshold.merge(
            batch_df.filter(is_update).select("arrival_time", "seq", "threshold"),
            batch_id,
        )


def _get_latest_update(updates: DataFrame) -> DataFrame:
    return updates.orderBy(F.desc("arrival_time"), F.desc("seq")).limit(1)


def _boards_sql(table: str, columns: str, partition_by: str, order_by: str) -> str:
    delivery_index = " + ".join(
        f"(epoch_us(arrival_time) >= {cutoff.timestamp():.0f}000000)::INTEGER"
        for cutoff in DELIVERY_CUTOFFS
    )
    return f"""(
        SELECT delivery, {columns} FROM {table} JOIN (VALUES (1), (2), (3)) AS deliveries(delivery)
        ON delivery > {delivery_index} QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by} DESC, seq DESC) = 1
    )"""


BOARD_PER_DELIVERY_SQL = f"""
    SELECT delivery, id, seq, ts, vc, coalesce(num, 0) AS threshold, vc > coalesce(num, 0) AS in_alarm
    FROM {_boards_sql(PARSED_LINES, "id, seq, ts, vc", "delivery, id", "ts")}
    LEFT JOIN {_boards_sql(parse_numbers_sql("threshold_lines"), "num", "delivery", "arrival_time")} USING (delivery)
"""


def live_alarm_board(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = DELIVERY_CUTOFFS,
    every: str = "100 milliseconds",
) -> DataFrame:
    """Replay the stored feeds into a running alarm board in daily batches, returning a snapshot after each batch.

    In resume mode, stream directly from the table directories instead and return only the final snapshot.
    """
    with StreamRun(spark, data_dir, *FEEDS) as run:
        if not run.is_resumable:
            return _collect_board_snapshots(spark, data_dir, run.folder, cuts, every)
        with AlarmBoard(
            spark,
            *(run.landing(feed)[0] for feed in FEEDS),
            run.folder,
            run.every or every,
        ) as board:
            wait = board.query.awaitTermination if run.every else board.catch_up
            wait()
        return board.read()


def _collect_board_snapshots(
    spark: SparkSession,
    data_dir: str,
    work_dir: Location,
    cuts: Sequence[datetime],
    every: str,
) -> DataFrame:
    landing_dirs = [work_dir / feed for feed in FEEDS]
    snapshots = []
    for landing_dir in landing_dirs:
        landing_dir.make_folder()
    with AlarmBoard(spark, *landing_dirs, work_dir, every) as board:
        for delivery_number, time_range in enumerate(
            pairwise([None, *cuts, None]), start=1
        ):
            for feed, landing_dir in zip(FEEDS, landing_dirs):
                read_table(spark, data_dir, feed).filter(
                    _arrived_between(*time_range)
                ).write.parquet(str(landing_dir), "append")
            board.catch_up()
            snapshots.append(
                materialize(
                    board.read().select(F.lit(delivery_number).alias("delivery"), "*")
                )
            )
    return union_strict(*snapshots)


def _arrived_between(start: datetime | None, end: datetime | None) -> Column:
    arrival_time = F.col("arrival_time")
    return (arrival_time >= F.lit(start) if start else F.lit(True)) & (
        arrival_time < F.lit(end) if end else F.lit(True)
    )
