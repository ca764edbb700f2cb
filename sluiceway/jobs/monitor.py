"""An application that runs several streaming jobs concurrently on the sensor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluiceway.functions.parsing import parse_valid_readings
from sluiceway.jobs.alerts import jumps_sql, level_jumps
from sluiceway.jobs.common import ARRIVAL_TUMBLING, SEQ_ORDER, with_arrival_ms
from sluiceway.jobs.common_sql import ARRIVAL_MS, PARSED_LINES, floor_sql
from sluiceway.jobs.routing import get_level_warnings
from sluiceway.operators.windows import WINDOW_BOUND_COLUMNS
from sluiceway.sinks.tables import BatchTable, MergedTable
from sluiceway.storage import PathLike
from sluiceway.streaming.queries import start, start_stateful_query
from sluiceway.streaming.runs import StreamRun

MONITOR_SUMMARY_SQL = f"""
    SELECT id, count(*) FILTER (vc > 10) AS n_warnings,
           count(*) FILTER (seq IN (SELECT seq FROM {jumps_sql(PARSED_LINES)})) AS n_jumps,
           count(DISTINCT {floor_sql(ARRIVAL_MS, 10_000)}) AS n_windows, count(*) AS n_readings
    FROM {PARSED_LINES} GROUP BY id
"""


class SensorMonitor:
    """Context manager that computes warnings, jump alerts and window totals from one stream of raw lines.

    Each job runs as a separate query with its own checkpoint and output table, so it can be restarted
    independently of the others.
    """

    JOBS = ("warnings", "jumps", "totals")

    def __init__(
        self,
        lines: DataFrame,
        output_dir: PathLike,
        checkpoint_dir: PathLike,
        every: str = "1 second",
    ) -> None:
        spark = lines.sparkSession
        self.warnings = BatchTable(spark, f"{output_dir}/warnings")
        self.jumps = BatchTable(spark, f"{output_dir}/jumps")
        # The collector's clock can move backwards, so windows are never final and counts are merged into the table.
        self.totals = MergedTable(spark, f"{output_dir}/totals", _sum_window_counts)
        self._readings = parse_valid_readings(lines)
        self._checkpoints = checkpoint_dir
        self._every = every
        self._queries: dict[str, StreamingQuery] = {}

    def __enter__(self) -> SensorMonitor:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop(*self._queries)

    def start(self, *jobs: str) -> None:
        """Start or resume the given jobs without blocking."""
        for job in jobs:
            self._queries[job] = self._start_query(job, f"{self._checkpoints}/{job}")

    def stop(self, *jobs: str) -> None:
        for job in jobs:
            self._queries.pop(job).stop()

    def catch_up(self, *jobs: str) -> None:
        """Block until the given jobs have processed all available input."""
        for job in jobs:
            self._queries[job].processAllAvailable()

    def wait(self) -> None:
        """Block until any job stops or fails."""
        while not any(query.awaitTermination(1) for query in self._queries.values()):
            continue

    def summary(self) -> DataFrame:
        """Return per-sensor counts of warnings, jumps, windows and readings from the three output tables."""
        zero, one = F.lit(0), F.lit(1)
        count_cols = ("n_warnings", "n_jumps", "n_windows", "n_readings")
        counts = (
            self.warnings.read()
            .select("id", one, zero, zero, zero)
            .union(self.jumps.read().select("id", zero, one, zero, zero))
            .union(self.totals.read().select("id", zero, zero, one, "n"))
        )
        return (
            counts.toDF("id", *count_cols)
            .groupBy("id")
            .agg(*[F.sum(name).alias(name) for name in count_cols])
        )

    def _start_query(self, job: str, checkpoint: str) -> StreamingQuery:
        if job == "warnings":
            writer = get_level_warnings(self._readings).writeStream.foreachBatch(
                self.warnings.append
            )
            return start(writer, checkpoint, self._every)
        if job == "jumps":
            levels = self._readings.select("seq", "id", "vc")
            return start_stateful_query(
                levels,
                level_jumps,
                self.jumps.append,
                checkpoint,
                self._every,
                SEQ_ORDER,
            )
        if job == "totals":
            windowed_df = ARRIVAL_TUMBLING.assign(
                with_arrival_ms(self._readings), "arrival_ms"
            )
            writer = windowed_df.select(
                "id", *WINDOW_BOUND_COLUMNS, F.lit(1).alias("n")
            ).writeStream.foreachBatch(self.totals.merge)
            return start(writer, checkpoint, self._every)
        raise ValueError(f"unknown job {job!r}; choose from {self.JOBS}")


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("id", *WINDOW_BOUND_COLUMNS).agg(F.sum("n").alias("n"))


def sensor_monitor_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on the sensor lines, restart the jump alert query halfway through, and return the summary."""
    with (
        StreamRun(
            spark, data_dir, "sensor_lines", order=SEQ_ORDER, in_place=False
        ) as run,
        SensorMonitor(
            run.stream("sensor_lines"),
            run.folder,
            run.checkpoint,
            run.every or "0 seconds",
        ) as monitor,
    ):
        run.land(0.5)
        monitor.start(*monitor.JOBS)
        monitor.catch_up("jumps")
        monitor.stop("jumps")
        run.land()
        monitor.start("jumps")
        if run.every:
            monitor.wait()
        else:
            monitor.catch_up(*monitor.JOBS)
    return monitor.summary()
