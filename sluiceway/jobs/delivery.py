"""Jobs that write streams to file archives, a JDBC database or a custom writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.parsing import parse_valid_readings
from sluiceway.jobs.common import ARRIVAL_ORDER, SEQ_ORDER, with_arrival_ms
from sluiceway.jobs.common_sql import ARRIVAL_MS, PARSED_LINES
from sluiceway.sinks.database import (
    KeyedDatabaseTable,
    embedded_database,
    start_inserts,
)
from sluiceway.sinks.files import (
    read_bulk_archive,
    read_text_archive,
    start_bulk_archive,
    start_text_archive,
)
from sluiceway.sinks.tables import NamedTables
from sluiceway.sinks.writers import FolderWriter, start_foreach_writer
from sluiceway.storage import materialize
from sluiceway.streaming.runs import ANY_ORDER, StreamRun

DATABASE_URL_SETTING = "spark.sluiceway.database.url"


def hourly_text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw sensor lines as rolling text files bucketed by hour, across a restart, and read them back.

    Files roll over at 1 MiB or at the end of each micro-batch, which is every minute on a live feed.
    """
    with StreamRun(
        spark,
        data_dir,
        "sensor_lines",
        order=ARRIVAL_ORDER,
        columns=["line", "arrival_time"],
    ) as run:
        archive_dir = run.folder / "archive"
        run.play(
            lambda: start_text_archive(
                run.stream("sensor_lines"), archive_dir, run.checkpoint, run.every
            ),
            restart=True,
        )
        return read_text_archive(spark, archive_dir)


ARCHIVED_READINGS_SQL = (
    f"SELECT seq, id, ts, vc, gateway, {ARRIVAL_MS} AS arrival_ms FROM readings"
)


def bulk_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the typed readings as Parquet files, across a restart, and read them back."""
    with StreamRun(spark, data_dir, "readings", order=ANY_ORDER) as run:
        schema = run.stream("readings").schema
        archive_dir = run.folder / "archive"
        run.play(
            lambda: start_bulk_archive(
                run.stream("readings"), archive_dir, run.checkpoint, run.every
            ),
            restart=True,
        )
        return with_arrival_ms(read_bulk_archive(spark, archive_dir, schema)).drop(
            "arrival_time"
        )


FIRST_READING_PER_KEY_SQL = rf"""
    SELECT id, ts, vc FROM {PARSED_LINES}
    WHERE length(regexp_replace(id, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) <= 100
    QUALIFY row_number() OVER (PARTITION BY regexp_replace(id, ' +$', '') ORDER BY seq) = 1
"""


def database_insert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert parsed readings into a new database table keyed by sensor, and read it back.

    The first reading per sensor is inserted; later ones are recorded as rejected. Unless a JDBC URL is set in
    ``spark.sluiceway.database.url``, the job uses an embedded database, which only works in local mode.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    with StreamRun(
        spark, data_dir, "sensor_lines", order=SEQ_ORDER, columns=["seq", "line"]
    ) as run:
        if url is not None:
            return _insert_readings(spark, run, url)
        if run.is_resumable:
            raise ValueError(
                "an embedded database does not outlive its run; give a JDBC URL to resume"
            )
        with embedded_database(spark) as embedded_url:
            return materialize(
                _insert_readings(spark, run, embedded_url), run.folder / "table"
            )


def _insert_readings(spark: SparkSession, run: StreamRun, url: str) -> DataFrame:
    table = KeyedDatabaseTable(
        spark,
        url,
        "ws",
        key="id",
        key_length=100,
        columns={"ts": "BIGINT", "vc": "INTEGER"},
        split_by="ts",
    )
    if not run.checkpoint.names():
        table.create()
    readings = parse_valid_readings(run.stream("sensor_lines"))
    audit_sink = NamedTables(spark, run.folder)
    run.play(
        lambda: start_inserts(
            readings, table, "seq", audit_sink, run.checkpoint, run.every
        )
    )
    return table.read()


def custom_writer_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw sensor lines to a directory using a custom foreach writer, and read them back."""
    with StreamRun(spark, data_dir, "sensor_lines") as run:
        lines = run.stream("sensor_lines").select("seq", "line")
        output_dir = run.folder / "delivered"
        writer = FolderWriter(output_dir, lines.schema)
        run.play(lambda: start_foreach_writer(lines, writer, run.checkpoint, run.every))
        return spark.read.schema(writer.schema).parquet(str(output_dir))
