"""Read a message topic from Kafka or from files of fetched records."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructType

from sluiceway.functions import folds
from sluiceway.functions.lookup import SortedLookup
from sluiceway.functions.text import decode_utf8
from sluiceway.functions.times import time_literal
from sluiceway.operators.progress import PROGRESS_COL, TrackedRows, latest_of
from sluiceway.operators.running import before, running
from sluiceway.plans.pieces import SeriesSpec, plan_hot_key_chunks
from sluiceway.sinks.tables import BatchTable
from sluiceway.sources.files import stream_files
from sluiceway.sources.tables import SCHEMAS
from sluiceway.storage import PathLike
from sluiceway.streaming.memory import NO_STATE, Memory, TimeRange
from sluiceway.streaming.queries import OutOfOrderError, start_stateful_query

RECORD_KEY = ["shard", "log_offset"]

# Join records to their transaction outcome by offset block, so a large transaction cannot skew a single task.
OFFSETS_PER_BLOCK = 2**20

REFETCH_BATCHES = 64
MAX_SHARDS = 100_000
_SHARD_VALUE_SCHEMA = StructType().add("shard", IntegerType()).add("value", LongType())


@dataclass(frozen=True)
class Subscription:
    """Consumer settings for a topic.

    Attributes:
        topic: The topic name.
        group: The consumer group. Each group tracks its own offsets.
        start: The starting position for a group with no saved offsets.
        committed_only: Whether to filter out aborted transactions and wait for open ones.
        wait: The watermark delay that event-time operators allow for out-of-order records.
    """

    topic: str
    group: str
    start: Literal["earliest", "latest"] = "earliest"
    committed_only: bool = False
    wait: str = "3 seconds"

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ValueError("start must be 'earliest' or 'latest'")


class TopicSource(Protocol):
    """Interface for reading topics."""

    def fetch(self, subscription: Subscription, checkpoint: PathLike) -> DataFrame:
        """Return a stream of records, which may contain duplicates."""

    def settle(
        self, fetched_df: DataFrame, subscription: Subscription, state_store: Memory
    ) -> DataFrame:
        """Return the deduplicated records of a micro-batch that are visible to the subscriber."""


@dataclass(frozen=True)
class KafkaSource:
    """Reads topics from a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    Attributes:
        connector_options: Additional options, such as credentials or ``maxOffsetsPerTrigger`` for a backlog.
    """

    spark: SparkSession
    servers: str
    connector_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self, subscription: Subscription) -> dict[str, str]:
        return {
            **self.connector_options,
            "kafka.bootstrap.servers": self.servers,
            "kafka.group.id": subscription.group,
            "kafka.isolation.level": (
                "read_committed" if subscription.committed_only else "read_uncommitted"
            ),
            "subscribe": subscription.topic,
            "startingOffsets": subscription.start,
        }

    def fetch(self, subscription: Subscription, checkpoint: PathLike) -> DataFrame:
        return from_kafka_columns(
            self.spark.readStream.format("kafka")
            .options(**self.options(subscription))
            .load()
        )

    def settle(
        self, fetched_df: DataFrame, subscription: Subscription, state_store: Memory
    ) -> DataFrame:
        """Return the batch as is: the broker applies the isolation level and the connector reads each offset once."""
        return fetched_df


@dataclass(frozen=True)
class FetchedLogSource:
    """Reads topics from Parquet files of fetched records.

    Attributes:
        folders: The directory for each topic, where each shard's files arrive in offset order.
        markers: The ``txn_id`` and ``outcome`` of every completed transaction. Required for
            ``committed_only`` subscriptions.
    """

    spark: SparkSession
    folders: Mapping[str, PathLike]
    markers: DataFrame | None = None
    files_per_batch: int | None = None

    def fetch(self, subscription: Subscription, checkpoint: PathLike) -> DataFrame:
        topic_dir = str(self.folders[subscription.topic])
        schema = SCHEMAS["topic_records"]
        fetched_df = stream_files(
            self.spark, topic_dir, "parquet", schema, self.files_per_batch
        )
        if subscription.start == "earliest":
            return fetched_df
        # Save the starting offsets only on a group's first run, so a restart does not skip records that arrived since.
        start_offsets = BatchTable(self.spark, f"{checkpoint}/start")
        if start_offsets.read_before(1) is None:
            start_offsets.append(
                _last_offsets(self.spark.read.schema(schema).parquet(topic_dir)), 0
            )
        return _filter_after_offsets(fetched_df, start_offsets.read())

    def settle(
        self, fetched_df: DataFrame, subscription: Subscription, state_store: Memory
    ) -> DataFrame:
        records = deduplicate_records(fetched_df, state_store)
        if not subscription.committed_only:
            return records
        if self.markers is None:
            raise ValueError("reading committed records needs the transaction markers")
        return filter_committed_records(
            state_store.reuse(records), self.markers, state_store
        )


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the record schema."""
    return messages.select(
        F.col("partition").alias("shard"),
        F.col("offset").alias("log_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("create_time"),
    )


def collect_shard_aggregates(
    records: DataFrame, *aggregates: Column
) -> dict[int, list]:
    """Collect per-shard aggregates to the driver. Raises ``ValueError`` for more than ``MAX_SHARDS`` shards."""
    rows = (
        records.groupBy("shard")
        .agg(*aggregates)
        .orderBy("shard")
        .limit(MAX_SHARDS + 1)
        .collect()
    )
    if len(rows) > MAX_SHARDS:
        raise ValueError(f"a topic may have {MAX_SHARDS} shards at most")
    return {shard: values for shard, *values in rows}


def with_shard_value(
    records: DataFrame, name: str, values: Mapping[int, int]
) -> DataFrame:
    """Add a column with the integer mapped to each record's shard (null if unmapped), without a join."""
    entries = [
        json.dumps({"shard": shard, "value": value})
        for shard, value in sorted(values.items())
    ]
    df = SortedLookup(entries, _SHARD_VALUE_SCHEMA).with_last(
        records, name, lambda entry: entry["shard"] <= F.col("shard")
    )
    return df.withColumn(
        name, F.when(F.col(name)["shard"] == F.col("shard"), F.col(name)["value"])
    )


def deduplicate_records(df: DataFrame, state_store: Memory = NO_STATE) -> DataFrame:
    """Deduplicate records by shard and offset, within and across micro-batches.

    A record at or below its shard's last offset is checked against the offsets of the last ``REFETCH_BATCHES``
    micro-batches. If it is not found, it may never have been processed, so the batch fails with ``OutOfOrderError``.
    """
    offset_state = state_store.note("last-offsets")
    history = state_store.timeline("recent-offsets")
    batch_num, saved_offsets = offset_state.recall() or (0, [])
    last_offsets = dict(saved_offsets)
    offsets = df.select(*RECORD_KEY)

    def find_overlaps(ranges: Mapping[int, list]) -> dict[int, int]:
        return {
            shard: span[0]
            for shard, span in ranges.items()
            if span[0] <= last_offsets.get(shard, -math.inf)
        }

    offset_ranges = collect_shard_aggregates(
        df, F.min("log_offset"), F.max("log_offset")
    )
    if overlaps := find_overlaps(offset_ranges):
        seen_df = history.recall(offsets.schema, TimeRange(0, batch_num)).filter(
            F.col("log_offset") >= min(overlaps.values())
        )
        df = df.join(seen_df, RECORD_KEY, "left_anti").select(*df.columns)
        if out_of_order := find_overlaps(
            collect_shard_aggregates(df, F.min("log_offset"))
        ):
            raise OutOfOrderError(
                f"these shards got an unknown offset below one that was already read: {out_of_order}"
            )

    for shard, (_, max_offset) in offset_ranges.items():
        last_offsets[shard] = max(max_offset, last_offsets.get(shard, max_offset))
    history.advance(
        offsets,
        TimeRange(batch_num, batch_num),
        horizon=batch_num + 1 - REFETCH_BATCHES,
    )
    offset_state.keep([batch_num + 1, list(last_offsets.items())])
    return df.dropDuplicates(RECORD_KEY)


def filter_committed_records(
    records: DataFrame, markers: DataFrame, state_store: Memory = NO_STATE
) -> DataFrame:
    """Return non-transactional and committed records, up to each shard's first open transaction.

    A transaction without a marker is open. When streaming, the records it blocks are buffered in state and are
    re-evaluated only in the first micro-batch that finds a marker for a blocking transaction.
    """
    buffer = state_store.slot("held-records")
    blocker_state = state_store.note("blocked-shards")
    blockers = dict(blocker_state.recall() or [])
    is_blocking = F.col("txn_id").isin([txn_id for _, txn_id in blockers.values()])
    should_release = bool(blockers) and not markers.filter(is_blocking).isEmpty()
    if should_release:
        records, blockers = buffer.with_recalled(records), {}

    block_key = F.struct(
        "txn_id", "shard", F.expr(f"log_offset div {OFFSETS_PER_BLOCK}").alias("number")
    )
    blocks = records.filter(F.col("txn_id").isNotNull()).groupBy(
        block_key.alias("_block"), "txn_id", "shard"
    )
    # Transaction IDs tend to increase over time, so this range filter prunes most markers for each batch.
    outcomes = markers.filter(
        F.col("txn_id").between(*records.agg(F.min("txn_id"), F.max("txn_id")).first())
    )
    status_df = blocks.agg(F.min("log_offset").alias("_first")).join(
        outcomes["txn_id", "outcome"], "txn_id", "left"
    )
    uncommitted_df = state_store.reuse(
        status_df.filter(~F.col("outcome").eqNullSafe("commit"))
    )

    open_df = uncommitted_df.filter(F.col("outcome").isNull())
    blockers = (
        collect_shard_aggregates(open_df, F.min("_first"), F.min_by("txn_id", "_first"))
        | blockers
    )
    blocker_state.keep(list(blockers.items()))

    annotated_df = with_shard_value(
        records, "_first", {shard: offset for shard, (offset, _) in blockers.items()}
    )
    is_blocked = (F.col("log_offset") >= F.col("_first")).eqNullSafe(True)
    if should_release or blockers:
        write_buffer = buffer.keep if should_release else buffer.add
        write_buffer(annotated_df.filter(is_blocked).select(*records.columns))
    visible_df = annotated_df.filter(~is_blocked).join(
        uncommitted_df.select("_block"), block_key == F.col("_block"), "left_anti"
    )
    return visible_df.select(*records.columns)


def track_record_progress(
    records: DataFrame,
    time_col: str,
    shards: Sequence[int],
    state_store: Memory = NO_STATE,
) -> TrackedRows:
    """Add each record's event-time progress: the maximum time of the preceding records in its shard.

    Topic-level progress is the minimum across shards, and is undefined until all ``shards`` have produced a record.
    """
    time_state = state_store.note("shard-times")
    series = SeriesSpec(["shard"], ["log_offset"])
    prev_times = dict(time_state.recall() or [])
    stats = collect_shard_aggregates(records, F.max(time_col), F.count("*"))
    max_times = prev_times | {
        shard: latest_of(batch_max, prev_times.get(shard))
        for shard, (batch_max, _) in stats.items()
    }
    time_state.keep(list(max_times.items()))
    topic_progress = (
        min(max_times.values(), default=None)
        if max_times.keys() >= set(shards)
        else None
    )

    chunks = plan_hot_key_chunks(
        records, series, sum(count for _, count in stats.values())
    )
    running_df = with_shard_value(
        running(
            records, series, {"_own": folds.max_aggregate(time_col)}, pieces=chunks
        ),
        "_own",
        prev_times,
    )
    progress = F.greatest("_own", before("_own")).alias(PROGRESS_COL)
    return TrackedRows(
        running_df.select(*records.columns, progress),
        RECORD_KEY,
        time_literal(topic_progress),
    )


def decode_record_lines(records: DataFrame) -> DataFrame:
    """Drop null-valued records and return ``shard``, ``log_offset``, ``create_time`` and the decoded ``line``."""
    non_null_df = records.filter(F.col("msg_value").isNotNull())
    return non_null_df.select(
        *RECORD_KEY, "create_time", decode_utf8(F.col("msg_value")).alias("line")
    )


def start_consumer(
    source: TopicSource,
    subscription: Subscription,
    sink: Callable[[DataFrame, int], object],
    checkpoint_root: PathLike,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes every line of a topic to ``sink(lines, batch_id)``, including late records."""
    checkpoint = group_checkpoint_path(checkpoint_root, subscription)

    def decode_batch(fetched_df: DataFrame, state_store: Memory) -> DataFrame:
        return state_store.reuse(
            decode_record_lines(source.settle(fetched_df, subscription, state_store))
        )

    return start_stateful_query(
        source.fetch(subscription, checkpoint),
        decode_batch,
        sink,
        checkpoint,
        trigger_interval,
    )


def stream_watermarked_lines(
    source: TopicSource, subscription: Subscription, checkpoint_root: PathLike
) -> DataFrame:
    """Stream a topic's lines with a watermark on ``create_time``, for Spark's event-time operators.

    Like those operators, this drops records that are later than the subscription's watermark delay, which
    bounds the deduplication state.
    """
    if subscription.committed_only and isinstance(source, FetchedLogSource):
        raise ValueError(
            "use start_consumer to read only the committed records of a fetched log"
        )
    lines = decode_record_lines(
        source.fetch(subscription, group_checkpoint_path(checkpoint_root, subscription))
    )
    return lines.withWatermark("create_time", subscription.wait).dropDuplicates(
        [*RECORD_KEY, "create_time"]
    )


def group_checkpoint_path(checkpoint_root: PathLike, subscription: Subscription) -> str:
    """Return the checkpoint directory that stores a consumer group's position in a topic."""
    return f"{checkpoint_root}/{subscription.group}/{subscription.topic}"


def _last_offsets(records: DataFrame) -> DataFrame:
    return records.groupBy("shard").agg(F.max("log_offset").alias("log_offset"))


def _filter_after_offsets(records: DataFrame, last_offsets: DataFrame) -> DataFrame:
    joined_df = records.join(
        last_offsets.withColumnRenamed("log_offset", "_last"), "shard", "left"
    )
    return joined_df.filter(
        F.col("_last").isNull() | (F.col("log_offset") > F.col("_last"))
    ).select(*records.columns)
