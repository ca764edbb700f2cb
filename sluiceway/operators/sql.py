"""SQL over tables and streams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sluiceway.sinks.tables import UpsertTable
from sluiceway.storage import PathLike
from sluiceway.streaming.queries import start


def register_view(
    df: DataFrame,
    name: str,
    column_mapping: Mapping[str, str] | None = None,
    schema: str | None = None,
) -> None:
    """Register a table or stream as a temporary view.

    Args:
        column_mapping: Maps each view column to its source column. By default, all columns are exposed.
        schema: The declared columns and types. A missing or incompatible column fails here rather than mid-run.
    """
    if column_mapping:
        df = df.select(
            *[
                df[source_col].alias(view_col)
                for view_col, source_col in column_mapping.items()
            ]
        )
    if schema:
        df = df.select(*StructType.fromDDL(schema).names).to(StructType.fromDDL(schema))
    df.createOrReplaceTempView(name)


def start_streaming_upsert(
    spark: SparkSession,
    query: str | DataFrame,
    target: UpsertTable,
    checkpoint_dir: PathLike,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start upserting a streaming aggregate, given as SQL text or a DataFrame, into a table.

    Each micro-batch writes only the keys whose result changed. SQL text is passed to Spark unchanged; to call a
    registered aggregate by name, pass the result of ``aggregates.run_sql``.
    """
    result_df = spark.sql(query) if isinstance(query, str) else query
    return start(
        result_df.writeStream.outputMode("update").foreachBatch(target.upsert),
        checkpoint_dir,
        trigger_interval,
    )
