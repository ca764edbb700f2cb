"""Queries that run the corpus operators on full stored tables. Each takes a SparkSession and the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.bpe import Vocabulary, encode_and_decode
from sluiceway.llm.exact_dedup import find_exact_duplicates, lower_ascii
from sluiceway.llm.jaccard_join import jaccard_join
from sluiceway.llm.language_id import identify_language, train_language_model
from sluiceway.llm.line_dedup import remove_repeated_lines
from sluiceway.llm.mixing import sample_mixture, fit_mixture, with_word_count_and_topic
from sluiceway.llm.neighbours import build_index, search_index
from sluiceway.llm.quality import score_quality, train_quality_model
from sluiceway.llm.sharding import assign_shards
from sluiceway.llm.substring_dedup import remove_repeated_spans
from sluiceway.llm.tables import read_corpus_table, read_repartitioned_documents
from sluiceway.storage import materialize

NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
QUALITY_THRESHOLD = 0.3


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the sentences of previously seen passages from each document and report how much was removed."""
    deduplicated_df = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.withColumn("changed", F.col("removed_bytes") > 0)


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards with equal row counts, stratified by source."""
    metadata_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(_text_or_empty()).cast("bigint") + 8).alias("size"),
        F.crc32(_text_or_empty().cast("binary")).alias("text_crc32"),
    )
    balance_mode = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(metadata_df, NUM_SHARDS)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_mode,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings_df),
        embeddings_df.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0),
        NUM_NEIGHBOURS,
    )


EQUAL_TEXT_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    digest = F.sha2(lower_ascii(_text_or_empty()), 256)
    documents_df = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_sha256", digest
    )
    return find_exact_duplicates(documents_df).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at Jaccard similarity 0.8 on 5-word shingles."""
    return jaccard_join(read_repartitioned_documents(spark, data_dir))


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and draw, using smoothed source, language and topic proportions."""
    enriched_df = with_word_count_and_topic(
        read_repartitioned_documents(spark, data_dir)
    )
    metadata_df = materialize(
        enriched_df.select("doc_id", "source", "lang", "topic", "n_words")
    )
    return sample_mixture(metadata_df, fit_mixture(metadata_df), identity=["doc_id"])


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate line runs found by winnowing, then any shorter repeats, and report their positions."""
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return remove_repeated_lines(
        documents_df, min_lines=3, short_repeats=True, join_runs=True
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a neural network trained with one third of them held out."""
    is_held_out = _in_fold(1, 3)
    model = train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions_df = identify_language(
        read_repartitioned_documents(spark, data_dir), model
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, using a model trained with one fifth of the labels held out."""
    documents_df = read_repartitioned_documents(spark, data_dir)
    is_held_out = _in_fold(0, 5)
    score = F.col("quality_score")
    model = train_quality_model(
        documents_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted_label = (score >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents_df, model).select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score"), predicted_label
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every text, and return its token count and digests of the token ids and decoded bytes."""
    return encode_and_decode(
        read_repartitioned_documents(spark, data_dir), Vocabulary.load(rank_file)
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
