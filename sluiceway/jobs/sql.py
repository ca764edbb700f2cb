"""Spark SQL jobs, some of which use registered functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.functions.aggregates import call_aggregate, run_sql
from sluiceway.functions.parsing import parse_valid_numbers
from sluiceway.functions.registry import register_text_hash, register_weighted_average
from sluiceway.jobs.common import TOP_N, load_readings
from sluiceway.jobs.common_sql import NUMBERS
from sluiceway.operators.ranking import top_n_per_group
from sluiceway.operators.sql import register_view, start_streaming_upsert
from sluiceway.sinks.tables import BatchTable, UpsertTable
from sluiceway.sources.tables import read_table
from sluiceway.streaming.queries import start
from sluiceway.streaming.runs import StreamRun

_SUM_PER_GATEWAY = (
    "SELECT id, sum(vc) AS sum_vc FROM gateway_levels WHERE id > 5 GROUP BY id"
)
_AVERAGE_PER_CREW = "SELECT crew, weighted_average(score, weight) AS weighted_avg FROM crew_scores GROUP BY crew"
_AVERAGES_SCHEMA = "crew string, weighted_avg double"
_CREWS_PER_BAND = """
    SELECT floor(weighted_avg) AS band, count(*) AS n_crews,
           min(weighted_avg) AS lowest_avg, max(weighted_avg) AS highest_avg
    FROM {averages} WHERE weighted_avg IS NOT NULL GROUP BY band
"""
_BANDS_SCHEMA = "band bigint, n_crews bigint, lowest_avg double, highest_avg double"

GATEWAY_SUMS_SQL = "SELECT gateway AS id, sum(vc)::BIGINT AS sum_vc FROM readings WHERE gateway > 5 GROUP BY gateway"


def sql_sum_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the level sum of each gateway with an id above 5 into a table, and return its contents."""
    with StreamRun(spark, data_dir, "readings") as run:
        _register_gateway_levels_view(run.stream("readings"))
        target = UpsertTable(
            spark, run.folder / "sums", "id int, sum_vc bigint", keys=["id"]
        )
        run.play(
            lambda: start_streaming_upsert(
                spark, _SUM_PER_GATEWAY, target, run.checkpoint, run.every
            )
        )
        return target.read()


UPPER_GATEWAY_SUMS_SQL = f"SELECT * FROM ({GATEWAY_SUMS_SQL}) WHERE id > 7"


def sql_view_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the level sums per gateway as a view, and query it for gateway ids above 7."""
    _register_gateway_levels_view(load_readings(spark, data_dir))
    register_view(spark.sql(_SUM_PER_GATEWAY), "gateway_sums")
    return spark.sql("SELECT id, sum_vc FROM gateway_sums WHERE id > 7")


READINGS_AFTER_START_SQL = "SELECT seq, id, ts, vc FROM readings WHERE ts > 2"


def sql_filter_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the readings stream as the ``sensor`` view and filter it with SQL in append mode."""
    with StreamRun(spark, data_dir, "readings") as run:
        register_view(run.stream("readings"), "sensor")
        return run.appended(
            spark.sql("SELECT seq, id, ts, vc FROM sensor WHERE ts > 2")
        )


ID_HASHES_SQL = """
    WITH units AS (
        SELECT id, flatten(list_transform(
            list_transform(regexp_extract_all(id, '(?s).'), lambda letter: unicode(letter)::BIGINT),
            lambda code: if(code < 65536, [code], [55296 + (code - 65536) // 1024, 56320 + code % 1024])
        )) AS units
        FROM (SELECT DISTINCT id FROM readings)
    ), hashes AS (
        SELECT id, list_reduce([0] || units, lambda so_far, unit: (so_far * 31 + unit) % 4294967296) AS hashed
        FROM units
    )
    SELECT seq, id, ((hashed + 2147483648) % 4294967296 - 2147483648)::INTEGER AS id_hash
    FROM readings LEFT JOIN hashes USING (id)
"""


def sensor_id_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the registered function ``text_hash`` to each reading's sensor id."""
    register_text_hash(spark)
    return load_readings(spark, data_dir).select(
        "seq", "id", F.call_function("text_hash", "id").alias("id_hash")
    )


WEIGHTED_AVERAGES_SQL = """
    SELECT crew,
           sum(score::HUGEINT * weight)::DOUBLE / nullif(sum(weight) FILTER (score IS NOT NULL), 0) AS weighted_avg
    FROM scores GROUP BY crew
"""


def weighted_score_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crew's weighted average score with the registered aggregate ``weighted_average``."""
    register_weighted_average(spark)
    register_view(read_table(spark, data_dir, "scores"), "crew_scores")
    return run_sql(spark, _AVERAGE_PER_CREW)


def weighted_score_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each crew's weighted average score into a table as scores arrive."""
    register_weighted_average(spark)
    with StreamRun(spark, data_dir, "scores") as run:
        weighted_avg = call_aggregate(
            spark, "weighted_average", "score", "weight"
        ).alias("weighted_avg")
        averages = run.stream("scores").groupBy("crew").agg(weighted_avg)
        target = UpsertTable(
            spark, run.folder / "averages", _AVERAGES_SCHEMA, keys=["crew"]
        )
        run.play(
            lambda: start_streaming_upsert(
                spark, averages, target, run.checkpoint, run.every
            )
        )
        return target.read()


SCORE_BANDS_SQL = f"""
    SELECT floor(weighted_avg)::BIGINT AS band, count(*) AS n_crews,
           min(weighted_avg) AS lowest_avg, max(weighted_avg) AS highest_avg
    FROM ({WEIGHTED_AVERAGES_SQL}) WHERE weighted_avg IS NOT NULL GROUP BY band
"""


def sql_stream_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table that groups crews into bands by their current weighted average score.

    A band's min and max cannot be retracted when a crew moves to another band, so each micro-batch recomputes the
    bands from the stored averages. This scans one narrow row per crew rather than the raw scores.
    """
    register_weighted_average(spark)
    with StreamRun(spark, data_dir, "scores") as run:
        averages_table = UpsertTable(
            spark, run.folder / "averages", _AVERAGES_SCHEMA, keys=["crew"]
        )
        bands_table = BatchTable(
            spark, run.folder / "bands", StructType.fromDDL(_BANDS_SCHEMA)
        )

        def refresh_bands(batch_df: DataFrame, batch_id: int) -> None:
            averages_table.upsert(batch_df, batch_id)
            bands_table.replace(
                spark.sql(_CREWS_PER_BAND, averages=averages_table.read()), batch_id
            )

        register_view(run.stream("scores"), "crew_scores")
        writer = (
            run_sql(spark, _AVERAGE_PER_CREW)
            .writeStream.outputMode("update")
            .foreachBatch(refresh_bands)
        )
        run.play(lambda: start(writer, run.checkpoint, run.every))
        return bands_table.read()


TWO_LARGEST_NUMBERS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY num DESC))::INTEGER AS place, num FROM {NUMBERS} WHERE num > 0
    QUALIFY place <= 2
"""


def top_two_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two largest positive numbers with their ranks. Ties get distinct ranks, as with ``row_number``."""
    positive_df = parse_valid_numbers(
        read_table(spark, data_dir, "number_lines")
    ).filter(F.col("num") > 0)
    return top_n_per_group(
        positive_df.select("num"), [], [F.desc("num")], TOP_N
    ).select("place", "num")


def _register_gateway_levels_view(readings: DataFrame) -> None:
    register_view(
        readings,
        "gateway_levels",
        {"id": "gateway", "ts": "ts", "vc": "vc"},
        "id int, ts bigint, vc int",
    )
