"""Fault injection jobs that fail once to verify that a restart publishes no duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.jobs.topics import topic_relay_exactly_once, topic_window_relay


def topic_relay_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy one topic to another, injecting a single failure between publishing and checkpointing."""
    return topic_relay_exactly_once(spark, data_dir, fail_after_batch=0)


def window_relay_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the topic's window totals, injecting a single failure between publishing and checkpointing."""
    return topic_window_relay(spark, data_dir, fail_after_batch=0)
