"""Sinks for message topics backed by Kafka or a file-based log."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.sinks.tables import BatchTable
from sluiceway.storage import PathLike

MESSAGE_COLUMNS = ("topic", "key", "value", "headers")


def to_messages(
    df: DataFrame,
    value: Column,
    id_headers: Mapping[str, Column],
    key: Column | None = None,
) -> DataFrame:
    """Convert rows to the message schema of Spark's Kafka connector, encoding strings as UTF-8.

    ``id_headers`` must uniquely identify the source row. They are sent as message headers so that consumers can
    distinguish a duplicate delivery from two distinct messages with the same content.
    """
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            header_value.cast("string").cast("binary").alias("value"),
        )
        for name, header_value in id_headers.items()
    ]
    return df.select(
        F.lit(key).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.array(*headers).alias("headers"),
    )


def get_header(name: str) -> Column:
    """Return the value of a message header as a string."""
    return F.map_from_entries("headers")[name].cast("string")


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by their headers, which identify the source row."""
    return messages_df.select(*MESSAGE_COLUMNS).dropDuplicates(["headers"])


class StoredTopic:
    """A file-based topic that needs no broker. Each micro-batch is committed atomically and exactly once."""

    def __init__(self, spark: SparkSession, root: PathLike, name: str) -> None:
        self._name = name
        self._log = BatchTable(spark, f"{root}/{name}")

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        self._log.append(
            messages_df.withColumn("topic", F.lit(self._name)).select(*MESSAGE_COLUMNS),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._log.read()


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    The connector is not transactional, so delivery is at-least-once and a retried batch is sent again.
    :meth:`read` deduplicates messages by their headers, and other consumers must do the same.
    """

    spark: SparkSession
    servers: str
    name: str
    connector_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        messages_df.write.format("kafka").options(**self._options()).save(
            topic=self.name
        )

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self._options())
        return deduplicate_messages(
            reader.load(subscribe=self.name, includeHeaders=True)
        )

    def _options(self) -> dict[str, str]:
        return {**self.connector_options, "kafka.bootstrap.servers": self.servers}
