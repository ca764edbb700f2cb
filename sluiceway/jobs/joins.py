"""Stream-stream join jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.times import floor_to_multiple
from sluiceway.jobs.common import LATENESS_POLICY, TUMBLING, filter_not_null
from sluiceway.jobs.common_sql import PRECEDING_ROWS_FRAME, floor_sql
from sluiceway.operators.batched_joins import SIDE_COL, BatchedJoin
from sluiceway.operators.joins import IntervalJoin, KeyJoin, TimeJoin, WindowJoin
from sluiceway.plans.salting import load_or_find_hot_keys
from sluiceway.sources.tables import read_table
from sluiceway.streaming.heap import StateLoad
from sluiceway.streaming.replay import FEED_COL
from sluiceway.streaming.runs import StreamRun

TUMBLING_WINDOW_JOIN = WindowJoin(["id"], "gate_ts", "reading_ts", size=TUMBLING.size)
TWO_SECOND_INTERVAL_JOIN = IntervalJoin(
    ["id"], "gate_ts", "reading_ts", lower=-2, upper=2
)

SITE_PAIRS_SQL = "SELECT site_id, site_name, pump_name, units FROM site_names JOIN site_pumps USING (site_id)"


def site_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join site names with site pumps on ``site_id``, regardless of which side arrives first."""
    tables = ("site_names", "site_pumps")
    join = KeyJoin(["site_id"])
    static_dfs = [read_table(spark, data_dir, table) for table in tables]
    with StreamRun(spark, data_dir, *tables) as run:
        hot_keys = load_or_find_hot_keys(
            run.folder / "hot-keys", lambda: join.profile(*static_dfs)
        )
        # Add the file row index so that salting can spread even identical rows of a hot key across tasks.
        names, pumps = (
            run.stream(table).withColumn(table, F.col("_metadata.row_index"))
            for table in tables
        )
        return run.appended(join(names, pumps, hot_keys).drop(*tables))


WINDOW_PAIRS_SQL = f"""
    SELECT moves.seq AS gate_seq, readings.seq AS reading_seq, moves.id, {floor_sql("moves.ts", 10)} AS window_start,
           moves.ts AS gate_ts, readings.ts AS reading_ts, vc
    FROM gate_moves AS moves
    JOIN readings ON moves.id = readings.id AND {floor_sql("moves.ts", 10)} = {floor_sql("readings.ts", 10)}
"""


def gate_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join gate movements with the same sensor's readings in the same 10-second event-time window."""
    window_start = floor_to_multiple(F.col("gate_ts"), TUMBLING_WINDOW_JOIN.size).alias(
        "window_start"
    )
    joined_df = _join_in_time_order(spark, data_dir, TUMBLING_WINDOW_JOIN)
    return joined_df.select(
        "gate_seq", "reading_seq", "id", window_start, "gate_ts", "reading_ts", "vc"
    )


INTERVAL_PAIRS_SQL = """
    SELECT moves.seq AS gate_seq, readings.seq AS reading_seq, moves.id, moves.ts AS gate_ts,
           readings.ts AS reading_ts, vc
    FROM gate_moves AS moves JOIN readings ON moves.id = readings.id AND readings.ts - moves.ts BETWEEN -2 AND 2
"""


def gate_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each gate movement with the same sensor's readings from 2 seconds before to 2 seconds after."""
    joined_df = _join_in_time_order(spark, data_dir, TWO_SECOND_INTERVAL_JOIN)
    return joined_df.select(
        "gate_seq", "reading_seq", "id", "gate_ts", "reading_ts", "vc"
    )


def gate_interval_join_low_latency(
    spark: SparkSession, data_dir: str, every: str | None = None
) -> DataFrame:
    """Run the 2-second interval join using Spark's state store. Use this variant for sub-second triggers.

    If ``every`` is set to a trigger interval such as ``"200 milliseconds"``, the job streams directly from
    the source table directories until it is stopped.
    """
    static_dfs = _select_gate_moves(
        read_table(spark, data_dir, "gate_moves")
    ), _readings(read_table(spark, data_dir, "readings"))
    with _create_gate_run(
        spark,
        data_dir,
        ["ts", "seq"],
        every,
        lambda: TWO_SECOND_INTERVAL_JOIN.state_load(*static_dfs),
    ) as run:
        hot_keys = load_or_find_hot_keys(
            run.folder / "hot-keys",
            lambda: TWO_SECOND_INTERVAL_JOIN.profile(*static_dfs),
        )
        moves = _select_gate_moves(run.stream("gate_moves"))
        readings = _readings(run.stream("readings"))
        joined_df = TWO_SECOND_INTERVAL_JOIN(moves, readings, hot_keys)
        return run.appended(
            joined_df.select(
                "gate_seq", "reading_seq", "id", "gate_ts", "reading_ts", "vc"
            )
        )


PAIRS_AND_LATE_ROWS_SQL = f"""
    WITH merged AS (
        SELECT 0 AS side, seq, id, ts, NULL::INTEGER AS vc, arrival_time FROM gate_moves
        UNION ALL SELECT 1, seq, id, ts, vc, arrival_time FROM readings
    ), judged AS (
        SELECT *, coalesce(ts < max(ts) FILTER (side = 0) OVER earlier - 3
                       AND ts < max(ts) FILTER (side = 1) OVER earlier - 3, false) AS late
        FROM merged WHERE id IS NOT NULL AND ts IS NOT NULL
        WINDOW earlier AS (ORDER BY arrival_time, side, seq {PRECEDING_ROWS_FRAME})
    )
    SELECT 'pair' AS kind, move.id, move.seq AS gate_seq, move.ts AS gate_ts,
           reading.seq AS reading_seq, reading.ts AS reading_ts, reading.vc
    FROM judged AS move JOIN judged AS reading ON move.id = reading.id AND abs(move.ts - reading.ts) <= 2
    WHERE move.side = 0 AND reading.side = 1 AND NOT move.late AND NOT reading.late
    UNION ALL SELECT 'gate_late', id, seq, ts, NULL, NULL, NULL FROM judged WHERE late AND side = 0
    UNION ALL SELECT 'reading_late', id, NULL, NULL, seq, ts, vc FROM judged WHERE late AND side = 1
"""


def gate_interval_join_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-join gate movements and readings in arrival order, writing each side's late rows to its own output."""
    order = ["arrival_time", SIDE_COL, "seq"]
    with _create_gate_run(
        spark, data_dir, order=["arrival_time", FEED_COL, "seq"]
    ) as run:
        join = BatchedJoin(
            replace(TWO_SECOND_INTERVAL_JOIN, wait=LATENESS_POLICY.wait),
            _select_gate_moves(run.stream("gate_moves"), "arrival_time", "seq"),
            _readings(run.stream("readings"), "arrival_time", "seq"),
            order,
        )
        tables = run.outputs(
            join.merged,
            lambda batch_df, state_store: join.pairs_and_late_rows(
                batch_df, state_store
            )._asdict(),
            order=order,
        )

    def read_with_kind(output_name: str, kind: str) -> DataFrame:
        return tables[output_name].read().select(F.lit(kind).alias("kind"), "*")

    return (
        read_with_kind("pairs", "pair")
        .unionByName(read_with_kind("left_late", "gate_late"), allowMissingColumns=True)
        .unionByName(
            read_with_kind("right_late", "reading_late"), allowMissingColumns=True
        )
    )


def _join_in_time_order(
    spark: SparkSession, data_dir: str, join: TimeJoin
) -> DataFrame:
    with _create_gate_run(spark, data_dir, order=["ts", "seq"]) as run:
        moves = _select_gate_moves(run.stream("gate_moves"))
        readings = _readings(run.stream("readings"))
        batched_join = BatchedJoin(join, moves, readings)
        return run.output(
            batched_join.merged, batched_join.pairs, order=[batched_join.time]
        )


def _create_gate_run(
    spark: SparkSession,
    data_dir: str,
    order: Sequence[str],
    every: str | None = None,
    estimate_state_size: Callable[[], StateLoad] | None = None,
) -> StreamRun:
    tables = ("gate_moves", "readings")
    columns = [*order, "id", "ts", "vc"]
    return StreamRun(
        spark,
        data_dir,
        *tables,
        order=order,
        columns=columns,
        every=every,
        state_load=estimate_state_size,
    )


def _select_gate_moves(df: DataFrame, *extra_cols: str) -> DataFrame:
    return filter_not_null(df, "id", "ts").selectExpr(
        "id", "seq AS gate_seq", "ts AS gate_ts", *extra_cols
    )


def _readings(df: DataFrame, *extra_cols: str) -> DataFrame:
    return filter_not_null(df, "id", "ts").selectExpr(
        "id", "seq AS reading_seq", "ts AS reading_ts", "vc", *extra_cols
    )
