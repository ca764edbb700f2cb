"""Test helpers for comparing results and running operators on micro-batches."""

import os
import time
import uuid
from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway.session import session_settings
from sluiceway.sinks.files import read_bulk_archive, start_bulk_archive
from sluiceway.sinks.tables import NamedTables
from sluiceway.sources.files import stream_files
from sluiceway.sources.tables import SCHEMAS
from sluiceway.streaming.memory import MicroBatchStateStore
from sluiceway.streaming.queries import start

BLOCK_ROWS = 100


def to_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def query(data_dir, sql):
    """Run SQL in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = f"{data_dir}/{table_name}.parquet"
            conn.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table_name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def query_rows(data_dir, sql):
    return query(data_dir, sql)[1]


def run_in_batches(spark, state_dir, schema, batches, transform, attempts=1):
    """Run a stateful transform on each batch of rows and return the output per batch.

    Each batch runs ``attempts`` times, and every attempt must produce the same output.
    """
    outputs = []
    for batch_id, rows in enumerate(batches):
        attempt_results = []
        for _ in range(attempts):
            with MicroBatchStateStore(
                NamedTables(spark, state_dir), batch_id
            ) as state_store:
                attempt_results.append(
                    to_multiset(transform(table(spark, schema, rows), state_store))
                )
        assert all(result == attempt_results[0] for result in attempt_results)
        outputs.append(attempt_results[0])
    return outputs


def table(spark, schema, rows):
    """Create a small JVM-backed DataFrame that can be read without starting a Python worker."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def land(landing_dir, schema, batches):
    """Write one Parquet file per batch to ``landing_dir``, with increasing modification times."""
    landing_dir.mkdir(exist_ok=True)
    for rows in batches:
        file_index = len(list(landing_dir.iterdir()))
        pq.write_table(
            _to_arrow_table(schema, rows), landing_dir / f"{file_index}.parquet"
        )
        os.utime(
            landing_dir / f"{file_index}.parquet", (file_index + 1, file_index + 1)
        )


def stream(spark, landing_dir, schema, batches):
    """Create a streaming DataFrame that reads each input batch as a separate micro-batch."""
    land(landing_dir, schema, batches)
    return stream_files(spark, landing_dir, "parquet", schema, files_per_batch=1)


def run_available_now(stream_df, base_dir):
    """Run an append-only stream over the available input and return its cumulative output and terminated query."""
    streaming_query = start_bulk_archive(
        stream_df, base_dir / "output", base_dir / "checkpoint"
    )
    streaming_query.awaitTermination()
    return (
        to_multiset(
            read_bulk_archive(
                stream_df.sparkSession, base_dir / "output", stream_df.schema
            )
        ),
        streaming_query,
    )


def collect_stream_rows(stream_df, min_rows, base_dir, timeout_seconds=120):
    """Run an unbounded stream until it emits at least ``min_rows`` rows or times out, and return the emitted rows."""
    emitted_rows = Counter()
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: emitted_rows.update(to_multiset(batch_df))
    )
    streaming_query = start(writer, base_dir / "checkpoint", every="200 milliseconds")
    deadline = time.monotonic() + timeout_seconds
    try:
        while emitted_rows.total() < min_rows and time.monotonic() < deadline:
            streaming_query.awaitTermination(0.2)
    finally:
        streaming_query.stop()
    return emitted_rows


@contextmanager
def counted_work(spark):
    """Yield a counter of the records ``read`` and ``shuffled`` by jobs in the ``with`` block, populated on exit.

    Spark counts each cached batch (``BLOCK_ROWS`` rows here) as a single input record.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(
            spark, {"spark.sql.inMemoryColumnarStorage.batchSize": BLOCK_ROWS}
        ):
            yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for attempt in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics.update(
            read=attempt.inputRecords(), shuffled=attempt.shuffleWriteRecords()
        )


def count_state_rows(streaming_query):
    return sum(
        operator.numRowsTotal
        for operator in streaming_query.lastProgress.stateOperators
    )


def _to_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
