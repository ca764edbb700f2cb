"""Stateless row-level jobs that ingest, filter, route and union data."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.parsing import (
    OK,
    READING_FIELDS,
    classify_readings,
    parse_valid_numbers,
    parse_valid_readings,
)
from sluiceway.jobs.common import HIGH_LEVEL_THRESHOLD, load_readings
from sluiceway.jobs.common_sql import NUMBERS, PARSED_LINES, parse_fields_sql
from sluiceway.operators.mapping import PartitionMapper, map_with_lifecycle
from sluiceway.operators.routing import (
    branch,
    explode_first_match,
    union_with_source,
    route,
    union_strict,
)
from sluiceway.sources.tables import read_table
from sluiceway.streaming.memory import Memory
from sluiceway.streaming.runs import StreamRun

CLASSIFIED_LINES_SQL = f"""
    SELECT seq, status, if(status = 'ok', id, NULL) AS id, if(status = 'ok', ts, NULL) AS ts,
           if(status = 'ok', vc, NULL) AS vc, if(status = 'ok', NULL, line) AS rejected_line
    FROM (
        SELECT *, CASE WHEN len(string_split(line, ',')) < 3 THEN 'too_few_fields'
                       WHEN ts IS NULL THEN 'bad_ts' WHEN vc IS NULL THEN 'bad_vc' ELSE 'ok' END AS status
        FROM {parse_fields_sql("sensor_lines")}
    )
"""


def sensor_line_ingest(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Ingest raw lines into a typed table and a quarantine table with rejection reasons, and return their union.

    With ``strict``, the first malformed line fails the job.
    """

    def split_by_status(lines: DataFrame, _: Memory) -> dict[str, DataFrame]:
        is_valid = F.col("status") == OK
        return {
            "readings": lines.filter(is_valid).select("seq", *READING_FIELDS),
            "quarantine": lines.filter(~is_valid).select(
                "seq", "status", F.col("line").alias("rejected_line")
            ),
        }

    with StreamRun(spark, data_dir, "sensor_lines") as run:
        lines = run.stream("sensor_lines").select("seq", "line")
        tables = run.outputs(classify_readings(lines, strict=strict), split_by_status)
    readings = (
        tables["readings"]
        .read()
        .select("seq", F.lit(OK).alias("status"), *READING_FIELDS)
    )
    return readings.unionByName(tables["quarantine"].read(), allowMissingColumns=True)


ROUTED_READINGS_SQL = f"SELECT seq, if(id IN ('s1', 's2'), id, 'main') AS route, id, ts, vc FROM {PARSED_LINES}"


def sensor_route_outputs(
    spark: SparkSession, data_dir: str, sensors: tuple[str, ...] = ("s1", "s2")
) -> DataFrame:
    """Route the sensor stream to one output partition per sensor in ``sensors``, and the rest to ``main``."""
    with StreamRun(spark, data_dir, "sensor_lines") as run:
        readings = parse_valid_readings(run.stream("sensor_lines"))
        routed = route(
            readings,
            {sensor: F.col("id") == sensor for sensor in sensors},
            otherwise="main",
        )
        return run.appended(
            routed.select("seq", "route", *READING_FIELDS), partition_by=["route"]
        )


READINGS_AND_WARNINGS_SQL = f"""
    SELECT 'main' AS channel, seq, id, ts, vc, NULL::INTEGER AS threshold FROM {PARSED_LINES}
    UNION ALL SELECT 'warn', seq, id, ts, vc, 10 FROM {PARSED_LINES} WHERE vc > 10
"""


def get_level_warnings(
    readings: DataFrame, threshold: int = HIGH_LEVEL_THRESHOLD
) -> DataFrame:
    """Return the readings whose level is strictly above ``threshold``, with the threshold added as a column."""
    return readings.filter(F.col("vc") > threshold).withColumn(
        "threshold", F.lit(threshold)
    )


def high_level_warnings(
    spark: SparkSession, data_dir: str, threshold: int = HIGH_LEVEL_THRESHOLD
) -> DataFrame:
    """Write every reading to ``main``, and a warning for each one above ``threshold`` to the ``warn`` side output."""

    def build_outputs(readings: DataFrame, _: Memory) -> dict[str, DataFrame]:
        return {"main": readings, "warn": get_level_warnings(readings, threshold)}

    with StreamRun(spark, data_dir, "sensor_lines") as run:
        tables = run.outputs(
            parse_valid_readings(run.stream("sensor_lines").select("seq", "line")),
            build_outputs,
        )
    main_df = tables["main"].read().withColumn("threshold", F.lit(None).cast("int"))
    return union_with_source(
        {"main": main_df, "warn": tables["warn"].read()}, "channel"
    )


PARITY_BRANCHES_SQL = f"SELECT seq, if(num % 2 = 0, 'even', 'odd') AS branch, num FROM {NUMBERS} WHERE num % 2 >= 0"


def number_parity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the number stream into ``even`` and ``odd`` partitions. Negative odd numbers are dropped."""
    remainder = F.col("num") % 2
    with StreamRun(spark, data_dir, "number_lines") as run:
        numbers = parse_valid_numbers(run.stream("number_lines"))
        branched = branch(numbers, {"even": remainder == 0, "odd": remainder == 1})
        return run.appended(
            branched.select("seq", "branch", "num"), partition_by=["branch"]
        )


ONE_SENSOR_SQL = "SELECT seq, id, ts, vc FROM readings WHERE id = 's1'"


def sensor_filter(spark: SparkSession, data_dir: str, sensor: str = "s1") -> DataFrame:
    """Filter the readings to a single sensor."""
    return (
        load_readings(spark, data_dir)
        .filter(F.col("id") == sensor)
        .select("seq", *READING_FIELDS)
    )


SENSOR_IDS_SQL = "SELECT seq, id FROM readings"


def sensor_id_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sequence number and sensor id of each reading."""
    return load_readings(spark, data_dir).select("seq", "id")


EXPANDED_FIELDS_SQL = """
    SELECT seq, 0 AS pos, vc::VARCHAR AS field_text FROM readings WHERE id = 's1'
    UNION ALL SELECT seq, 0, ts::VARCHAR FROM readings WHERE id = 's2'
    UNION ALL SELECT seq, 1, vc::VARCHAR FROM readings WHERE id = 's2'
"""


def sensor_field_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode readings into one row per field: level for ``s1``, timestamp and level for ``s2``, none for others."""
    ts_str = F.col("ts").cast("string")
    level_str = F.col("vc").cast("string")
    cases = [
        (F.col("id") == "s1", [level_str]),
        (F.col("id") == "s2", [ts_str, level_str]),
    ]
    return explode_first_match(
        load_readings(spark, data_dir), cases, "field_text"
    ).select("seq", "pos", "field_text")


ALL_NUMBERS_SQL = f"""
    SELECT vc AS num FROM readings UNION ALL SELECT score FROM scores UNION ALL SELECT num FROM {NUMBERS}
"""


def number_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union levels, scores and the valid number lines into a single integer column."""
    return union_strict(
        load_readings(spark, data_dir).select(F.col("vc").alias("num")),
        read_table(spark, data_dir, "scores").select(F.col("score").alias("num")),
        parse_valid_numbers(read_table(spark, data_dir, "number_lines")).select("num"),
    )


NUMBERS_AND_TEXT_SQL = f"""
    SELECT 'number' AS origin, seq, num::VARCHAR AS content FROM {NUMBERS}
    UNION ALL SELECT 'text', seq, line FROM text_lines
"""


def number_text_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the number and text streams to a common schema and union them, tagging each row with its source."""
    with StreamRun(spark, data_dir, "number_lines", "text_lines") as run:
        numbers = parse_valid_numbers(run.stream("number_lines"))
        inputs = {
            "number": numbers.select(
                "seq", F.col("num").cast("string").alias("content")
            ),
            "text": run.stream("text_lines").select(
                "seq", F.col("line").alias("content")
            ),
        }
        return run.appended(union_with_source(inputs))


class _Increment(PartitionMapper):
    def setup(self, task_index: int) -> None:
        self._task_index = pa.scalar(task_index, pa.int32())

    def map(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        result = pc.add(batch["num"].cast(pa.int64()), 1)
        return pa.record_batch(
            {
                "seq": batch["seq"],
                "result": result,
                "task_index": pa.repeat(self._task_index, len(batch)),
            }
        )

    def teardown(self) -> None:
        del self._task_index


def number_increment_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 1 to each number using a custom mapper that is initialized per task with the task index."""
    with StreamRun(spark, data_dir, "number_lines") as run:
        numbers = parse_valid_numbers(run.stream("number_lines")).select("seq", "num")
        return run.appended(
            map_with_lifecycle(
                numbers, _Increment(), "seq bigint, result bigint, task_index int"
            )
        )
