"""Job upgrades: stop a running job with a savepoint and resume a modified job from it."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.jobs.common import (
    ARRIVAL_ORDER,
    JUMP_THRESHOLD,
    count_and_sum,
    filter_not_null,
)
from sluiceway.jobs.common_sql import PRECEDING_ROWS_FRAME, READINGS_WITH_ID_AND_VC
from sluiceway.operators.running import before, running, running_count
from sluiceway.operators.sql import start_streaming_upsert
from sluiceway.plans.pieces import SeriesSpec
from sluiceway.session import session_settings, get_shuffle_partitions
from sluiceway.sinks.tables import UpsertTable
from sluiceway.storage import PathLike, new_work_folder
from sluiceway.streaming.memory import Memory
from sluiceway.streaming.runs import StreamRun
from sluiceway.streaming.savepoints import Savepoint

UPGRADE_TIME = datetime(2025, 3, 11, tzinfo=UTC)

ALERTS_ABOVE_MEAN_SQL = f"""
    SELECT seq, id, vc, n_before, sum_before, row_number() OVER (PARTITION BY id ORDER BY arrival_time, seq) AS alert_no
    FROM (
        SELECT *, count(*) OVER earlier AS n_before, (sum(vc) OVER earlier)::BIGINT AS sum_before
        FROM {READINGS_WITH_ID_AND_VC} WINDOW earlier AS (PARTITION BY id ORDER BY arrival_time, seq {PRECEDING_ROWS_FRAME})
    )
    WHERE epoch_us(arrival_time) >= {UPGRADE_TIME.timestamp():.0f}000000 AND (vc::HUGEINT - 10) * n_before > sum_before
"""


def saved_state_upgrade(
    spark: SparkSession, data_dir: str, at: datetime = UPGRADE_TIME
) -> DataFrame:
    """Aggregate per sensor until ``at``, then resume from the savepoint as an alerting job with more shuffle partitions."""
    savepoint_path = new_work_folder(spark)
    num_partitions = save_totals(savepoint_path, spark, data_dir, until=at)
    return alert_above_mean(
        savepoint_path, spark, data_dir, num_partitions + max(num_partitions // 2, 1)
    )


def save_totals(
    savepoint_path: PathLike, spark: SparkSession, data_dir: str, until: datetime
) -> int:
    """Count and sum each sensor's levels before ``until``, write a savepoint, and return the shuffle partition count."""
    with StreamRun(
        spark, data_dir, "readings", where=F.col("arrival_time") < F.lit(until)
    ) as run:
        totals = (
            filter_not_null(run.stream("readings"), "id", "vc")
            .groupBy("id")
            .agg(*count_and_sum())
        )
        table = UpsertTable(
            spark,
            run.folder / "totals",
            "id string, n bigint, vc_sum bigint",
            keys=["id"],
        )
        run.play(
            lambda: start_streaming_upsert(
                spark, totals, table, run.folder / "totals-checkpoint"
            )
        )
        Savepoint(table.read(), until.isoformat()).write(savepoint_path)
        return get_shuffle_partitions(spark)


def alert_above_mean(
    savepoint_path: PathLike, spark: SparkSession, data_dir: str, num_partitions: int
) -> DataFrame:
    """Restore totals from a savepoint and alert on each level more than 10 above the mean of its sensor's prior levels.

    The savepoint position is pushed down as a scan filter, so already processed files and row groups are skipped.
    """
    savepoint = Savepoint.read(spark, savepoint_path)
    per_sensor = SeriesSpec(["id"], ARRIVAL_ORDER)

    def detect_alerts(readings: DataFrame, state: Memory) -> DataFrame:
        aggregates = {"n": folds.count(), "vc_sum": folds.total("vc")}
        running_totals = running(
            readings, per_sensor, aggregates, state, restored=savepoint.state
        )
        prior_count = F.col(before("n"))
        prior_sum = F.col(before("vc_sum"))
        alerts = state.reuse(
            running_totals.filter(
                (F.col("vc").cast("decimal(10, 0)") - JUMP_THRESHOLD) * prior_count
                > prior_sum
            )
        )
        numbered_alerts = running_count(alerts, per_sensor, "alert_no", state)
        return numbered_alerts.select(
            "seq",
            "id",
            "vc",
            prior_count.alias("n_before"),
            prior_sum.alias("sum_before"),
            "alert_no",
        )

    is_unprocessed = F.col("arrival_time") >= F.lit(
        datetime.fromisoformat(savepoint.position)
    )
    columns = [*ARRIVAL_ORDER, "id", "vc"]
    with (
        StreamRun(
            spark,
            data_dir,
            "readings",
            order=ARRIVAL_ORDER,
            columns=columns,
            where=is_unprocessed,
        ) as run,
        session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}),
    ):
        return run.output(
            filter_not_null(run.stream("readings"), "id", "vc"), detect_alerts
        )
