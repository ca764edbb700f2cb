"""Schemas and readers for the sensor network's source tables, each stored as a Parquet file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.sources.files import stream_files
from sluiceway.storage import Location, PathLike

# The collector assigns every row a unique sequence number, ``seq``, and an ingestion timestamp, ``arrival_time``.
# ``ts`` is the sensor's event time in epoch seconds, and ``vc`` is the water level.
_LINES_SCHEMA = "seq bigint, line string, arrival_time timestamp"

SCHEMAS = {
    "readings": "seq bigint, id string, ts bigint, vc int, gateway int, arrival_time timestamp",
    "gate_moves": "seq bigint, id string, ts bigint, arrival_time timestamp",
    "sensor_lines": _LINES_SCHEMA,
    "threshold_lines": _LINES_SCHEMA,
    "number_lines": _LINES_SCHEMA,
    "text_lines": _LINES_SCHEMA,
    "topic_records": (
        "log_offset bigint, shard int, msg_key binary, msg_value binary, txn_id bigint, create_time timestamp"
    ),
    "topic_markers": "txn_id bigint, outcome string, marker_time timestamp",
    "site_names": "site_id bigint, site_name string",
    "site_pumps": "site_id bigint, pump_name string, units int",
    "scores": "crew string, score int, weight int",
}


def table_location(
    spark: SparkSession, data_dir: PathLike, table_name: str
) -> Location:
    return Location(spark, data_dir) / f"{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: PathLike, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        str(table_location(spark, data_dir, table_name))
    )


def stream_table(spark: SparkSession, data_dir: PathLike, table_name: str) -> DataFrame:
    """Read a table's files directly as a stream. Row order is not guaranteed."""
    return stream_files(
        spark,
        table_location(spark, data_dir, table_name),
        "parquet",
        SCHEMAS[table_name],
    )
