"""Corpus preprocessing pipeline: language filter, exact dedup, near dedup, data mixing and byte-level BPE.

Each stage takes the Spark session, the previous stage's output and the table directory. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.bpe import Vocabulary, encode_and_decode
from sluiceway.llm.exact_dedup import drop_exact_duplicates
from sluiceway.llm.frames import pack_columns, unpack_columns
from sluiceway.llm.jaccard_join import drop_near_duplicates
from sluiceway.llm.language_id import identify_language, train_language_model
from sluiceway.llm.mixing import sample_mixture, fit_mixture, with_word_count_and_topic
from sluiceway.llm.tables import read_repartitioned_documents
from sluiceway.storage import materialize, new_work_folder

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has a low language identification score.

    The model is trained on documents with a ``lang`` label, and unlabeled documents are scored too. If no document
    is labeled, the model has no languages and every document is dropped.
    """
    scored_df = identify_language(
        pack_columns(docs, text=F.col("text")), train_language_model(docs)
    )
    return unpack_columns(scored_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (Jaccard threshold 0.8).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def sample_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample about 60% of the words using smoothed source, language and topic weights. Null is its own category."""
    features_df = with_word_count_and_topic(
        pack_columns(
            docs, **{name: F.col(name) for name in ("doc_id", "text", "source", "lang")}
        )
    )
    return unpack_columns(
        sample_mixture(features_df, fit_mixture(features_df)).filter("sampled")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to its text. Null text yields no tokens."""
    decoded_df = encode_and_decode(docs, Vocabulary.load())
    round_trip = (
        F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    ).alias("round_trip")
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return decoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", round_trip
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("jaccard_join", keep_one_of_similar_texts),
    ("mixing", sample_to_target_weights),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_repartitioned_documents(spark, sf_dir)
    work_dir = new_work_folder(spark)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), work_dir / name)
    return docs
