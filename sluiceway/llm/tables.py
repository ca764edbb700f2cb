"""Readers for the corpus tables, each stored as one Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.sources.tables import table_location

SMALL_TABLE_BYTES = 128 * 2**20
MIN_TASK_BYTES = 2**19


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(str(table_location(spark, data_dir, name)))


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for CPU-intensive work, repartitioning a single small file as it may not be splittable."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    location = table_location(spark, data_dir, "documents")
    if not location.is_file() or location.size() > SMALL_TABLE_BYTES:
        return documents_df
    return documents_df.repartition(
        min(
            spark.sparkContext.defaultParallelism, 1 + location.size() // MIN_TASK_BYTES
        )
    )
