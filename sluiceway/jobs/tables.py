"""Jobs that upsert, backfill and deduplicate source data into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluiceway.functions.parsing import READING_FIELDS, parse_valid_readings
from sluiceway.jobs.common import (
    SEQ_ORDER,
    LATENESS_POLICY,
    TUMBLING,
    count_and_sum,
    filter_not_null,
    load_readings,
)
from sluiceway.jobs.common_sql import (
    ARRIVAL_MS,
    COMPLETE_READINGS,
    COUNT_AND_SUM,
    PARSED_LINES,
    READINGS_WITH_TS,
    tumbling_sql,
    with_progress_sql,
)
from sluiceway.operators.progress import PROGRESS_COL, track_progress
from sluiceway.operators.ranking import top_n_per_group
from sluiceway.operators.routing import union_with_source
from sluiceway.operators.windows import WINDOW_END
from sluiceway.sinks.tables import MergedTable, UpsertTable
from sluiceway.sources.tables import read_table
from sluiceway.storage import materialize, new_work_folder
from sluiceway.streaming.queries import start
from sluiceway.streaming.runs import ANY_ORDER, StreamRun

WINDOW_KEY = ["id", WINDOW_END]
WINDOW_TOTALS_SCHEMA = "id string, window_end bigint, n bigint, vc_sum bigint, n_backfilled bigint, vc_backfilled bigint"

LATEST_READINGS_SQL = f"""
    SELECT id, seq, ts, vc FROM {READINGS_WITH_TS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
"""


def newest_per_sensor(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each sensor by event time, breaking ties by latest arrival (``seq``)."""
    return top_n_per_group(
        readings, ["id"], [F.desc("ts"), F.desc("seq")], 1, place=None
    )


def latest_reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's latest reading into a table across a query restart, and return its contents."""
    with StreamRun(
        spark, data_dir, "readings", order=ANY_ORDER, columns=["seq", *READING_FIELDS]
    ) as run:
        target = MergedTable(spark, run.folder / "latest", newest_per_sensor)

        def start_merge_query() -> StreamingQuery:
            readings = filter_not_null(run.stream("readings"), "id", "ts").select(
                "id", "seq", "ts", "vc"
            )
            return start(
                readings.writeStream.foreachBatch(target.merge),
                run.checkpoint,
                run.every,
            )

        run.play(start_merge_query, restart=True)
        return target.read()


BACKFILLED_TOTALS_SQL = f"""
    SELECT id, window_end, {COUNT_AND_SUM}, count(*) FILTER (progress >= window_end + 5) AS n_backfilled,
           coalesce(sum(vc) FILTER (progress >= window_end + 5), 0)::BIGINT AS vc_backfilled
    FROM {tumbling_sql(with_progress_sql(COMPLETE_READINGS))} GROUP BY id, window_end
"""


def backfill_late_readings(
    totals_table: UpsertTable, late_readings: DataFrame, version: int
) -> None:
    """Backfill stored window totals with late readings, rewriting only the affected windows.

    ``late_readings`` must hold all readings so far that exceeded the allowed lateness. Previously backfilled
    amounts are subtracted first, so the merge is idempotent.
    """
    late_totals = late_readings.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("n_late"), F.sum("vc").alias("vc_late")
    )
    updated_totals = late_totals.join(
        totals_table.read(), WINDOW_KEY, "left"
    ).selectExpr(
        *WINDOW_KEY,
        "coalesce(n - n_backfilled, 0) + n_late AS n",
        "coalesce(vc_sum - vc_backfilled, 0) + vc_late AS vc_sum",
        "n_late AS n_backfilled",
        "vc_late AS vc_backfilled",
    )
    totals_table.upsert(updated_totals, version)


def late_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the window totals a stream would have produced, then backfill readings past the allowed lateness."""
    work_dir = new_work_folder(spark)
    totals_table = UpsertTable(
        spark, work_dir / "totals", WINDOW_TOTALS_SCHEMA, WINDOW_KEY
    )
    tracked = track_progress(
        load_readings(spark, data_dir, *READING_FIELDS), "ts", SEQ_ORDER
    )
    is_too_late = LATENESS_POLICY.is_closed(F.col(PROGRESS_COL)).alias("is_too_late")
    flagged_df = (
        TUMBLING.assign(tracked.rows, "ts")
        .select("seq", *READING_FIELDS, WINDOW_END, is_too_late)
        .persist()
    )
    try:
        initial_totals = (
            flagged_df.filter(~F.col("is_too_late"))
            .groupBy(*WINDOW_KEY)
            .agg(*count_and_sum())
        )
        totals_table.upsert(
            initial_totals.withColumns(
                {"n_backfilled": F.lit(0), "vc_backfilled": F.lit(0)}
            ),
            0,
        )
        late_readings = materialize(
            flagged_df.filter("is_too_late").drop("is_too_late"), work_dir / "too_late"
        )
    finally:
        flagged_df.unpersist()
    backfill_late_readings(totals_table, late_readings, version=1)
    return totals_table.read()


MERGED_HISTORY_SQL = f"""
    SELECT id, ts, vc, count(*) FILTER (typed) AS n_typed, count(*) FILTER (NOT typed) AS n_text,
           min({ARRIVAL_MS}) AS first_arrival_ms
    FROM (
        SELECT id, ts, vc, arrival_time, true AS typed FROM {COMPLETE_READINGS}
        UNION ALL SELECT id, ts, vc, arrival_time, false FROM {PARSED_LINES}
    )
    GROUP BY id, ts, vc
"""


def merged_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed and text sources and deduplicate them into a stored history with one row per reading."""
    columns = [*READING_FIELDS, "arrival_time"]
    sources = {
        "typed": load_readings(spark, data_dir, *READING_FIELDS).select(*columns),
        "text": parse_valid_readings(
            read_table(spark, data_dir, "sensor_lines")
        ).select(*columns),
    }
    source_counts = [
        F.count_if(F.col("origin") == source).alias(f"n_{source}") for source in sources
    ]
    first_arrival = F.unix_millis(F.min("arrival_time")).alias("first_arrival_ms")
    return materialize(
        union_with_source(sources)
        .groupBy(*READING_FIELDS)
        .agg(*source_counts, first_arrival)
    )
