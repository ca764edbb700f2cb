"""Constants and helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.folds import MergeableAggregate
from sluiceway.functions.parsing import parse_valid_readings
from sluiceway.operators.lateness import LatenessPolicy
from sluiceway.operators.windows import WINDOW_END, WINDOW_START, WindowDefinition
from sluiceway.plans.pieces import SeriesSpec
from sluiceway.sources.tables import read_table
from sluiceway.streaming.memory import Memory
from sluiceway.streaming.runs import StreamRun

SEQ_ORDER = ("seq",)
# The collector's clock can move backwards, so arrival order may differ from sequence order.
ARRIVAL_ORDER = ("arrival_time", "seq")
PER_SENSOR = SeriesSpec(keys=("id",), order=SEQ_ORDER)

HIGH_LEVEL_THRESHOLD = 10
JUMP_THRESHOLD = 10
INACTIVITY_TIMEOUT_MS = 5_000
TOP_N = 2

# Event time is in seconds and arrival time in milliseconds.
TUMBLING = WindowDefinition.tumbling(10)
SLIDING = WindowDefinition(size=10, slide=5)
ARRIVAL_TUMBLING = WindowDefinition.tumbling(10_000)
LATENESS_POLICY = LatenessPolicy(wait=3, lateness=2)

WINDOW_BOUND_MS_NAMES = {WINDOW_START: "window_start_ms", WINDOW_END: "window_end_ms"}
SESSION_BOUND_MS_NAMES = {
    WINDOW_START: "session_start_ms",
    WINDOW_END: "session_end_ms",
}


def load_readings(spark: SparkSession, data_dir: str, *required_cols: str) -> DataFrame:
    """Load the typed ``readings`` table, dropping rows with a null in any of ``required_cols``."""
    return filter_not_null(read_table(spark, data_dir, "readings"), *required_cols)


def filter_not_null(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``. Unlike ``dropna``, this allows predicate pushdown."""
    for name in required_cols:
        df = df.filter(F.col(name).isNotNull())
    return df


def with_arrival_ms(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival_ms", F.unix_millis("arrival_time"))


def count_and_sum() -> tuple[Column, Column]:
    """Return aggregate expressions for the reading count ``n`` and the sum of levels ``vc_sum``."""
    return F.count("*").alias("n"), F.sum("vc").alias("vc_sum")


def contents(order: Sequence[str]) -> MergeableAggregate:
    """Aggregate a window's readings into an ordered, comma-separated string of ``ts:vc`` pairs."""
    return folds.string_aggregate(F.concat_ws(":", "ts", "vc"), order)


def run_sensor_stream(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Memory], DataFrame],
    order: Sequence[str] = SEQ_ORDER,
) -> DataFrame:
    """Stream the valid sensor readings through ``transform`` and return all emitted rows."""
    with StreamRun(
        spark, data_dir, "sensor_lines", order=order, columns=[*order, "line"]
    ) as run:
        return run.output(parse_valid_readings(run.stream("sensor_lines")), transform)
