"""Synthetic sources with the same row count as the stored readings, for load testing at realistic volume.

If ``rows_per_second`` is set, each job returns the same rows as a stream at that rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.jobs.common import load_readings
from sluiceway.operators.sql import register_view
from sluiceway.sources.generators import SequenceField, UniformField, generate_rows

NUMBERED_LINES_SQL = "SELECT i, 'Number:' || i AS line FROM (SELECT row_number() OVER () - 1 AS i FROM readings)"


def numbered_line_source(
    spark: SparkSession, data_dir: str, rows_per_second: int | None = None
) -> DataFrame:
    """Generate the lines ``Number:0``, ``Number:1`` and so on, in parallel."""
    fields = {
        "i": SequenceField(first=0),
        "line": lambda row_index: F.concat(F.lit("Number:"), row_index.cast("string")),
    }
    return generate_rows(
        spark,
        load_readings(spark, data_dir).count(),
        fields,
        rows_per_second=rows_per_second,
    )


def field_spec_source(
    spark: SparkSession, data_dir: str, rows_per_second: int | None = None
) -> DataFrame:
    """Generate random readings from per-field specs and query them with SQL."""
    fields = {
        "id": UniformField(1, 10),
        "ts": SequenceField(first=1),
        "vc": UniformField(1, 100),
    }
    readings = generate_rows(
        spark,
        load_readings(spark, data_dir).count(),
        fields,
        rows_per_second=rows_per_second,
    )
    register_view(readings, "generated_readings")
    return spark.sql("SELECT id, ts, vc FROM generated_readings")
