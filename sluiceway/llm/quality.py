"""Text quality scoring with an additive model over simple document-level statistics."""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.additive_model import AdditiveModel, BoostingConfig
from sluiceway.llm.batches import (
    expand_ranges,
    build_list_array,
    flatten_list_array,
    make_text_udf,
)
from sluiceway.llm.frames import deterministic_uniform
from sluiceway.llm.texts import (
    TextBuffer,
    byte_lookup_table,
    range_hashes,
    is_duplicate_within_text,
)

# Order matters: each byte is assigned to the first class that contains it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "beyond_ascii": bytes(range(128, 256)),
    "symbols": bytes(range(128)),
}
_CLASS_OF_BYTE = np.argmax(
    [byte_lookup_table(members) for members in _BYTE_CLASSES.values()], axis=0
).astype(np.uint8)
_IS_LETTER = byte_lookup_table(
    string.ascii_letters.encode() + _BYTE_CLASSES["beyond_ascii"]
)
_IS_TERMINAL_PUNCTUATION = byte_lookup_table(b'.!?"')


def compute_text_features(column: pa.Array) -> dict[str, np.ndarray]:
    """Return the model's features by name, in feature index order. All features are 0 for a null or empty text."""
    texts = TextBuffer(column)
    bin_indices = np.repeat(
        np.arange(texts.count) * len(_BYTE_CLASSES), texts.sizes + 1
    ) + _CLASS_OF_BYTE.take(texts.data)
    byte_counts = np.bincount(
        bin_indices, minlength=texts.count * len(_BYTE_CLASSES)
    ).reshape(texts.count, -1)
    # Exclude the newline that TextBuffer appends to each text.
    byte_counts[:, _CLASS_OF_BYTE[ord("\n")]] -= 1
    word_lengths = texts.word_ends - texts.word_starts
    text_indices = texts.word_owners
    line_ends = np.flatnonzero(texts.word_ends_line)
    line_starts = np.append(0, line_ends + 1)[:-1]
    line_counts = texts.count_words(line_ends)
    trigram_starts = expand_ranges(
        texts.word_offsets[:-1], np.maximum(texts.word_counts - 2, 0)
    )[1]

    def per_word(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(texts.word_counts, 1)

    def per_line(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(line_counts, 1)

    def count_duplicates(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = range_hashes(texts.word_hashes, starts, ends)
        return texts.count_words(
            starts[is_duplicate_within_text(hashes, text_indices[starts])]
        )

    equals_next_word = (np.diff(texts.word_hashes) == 0) & (np.diff(text_indices) == 0)
    return {
        **{
            name: counts / np.maximum(texts.sizes, 1)
            for name, counts in zip(_BYTE_CLASSES, byte_counts.T)
        },
        "words": texts.word_counts,
        "words_per_line": per_line(texts.word_counts),
        "word_length": per_word(np.bincount(text_indices, word_lengths, texts.count)),
        "short_words": per_word(
            texts.count_words((word_lengths == 2) | (word_lengths == 3))
        ),
        "letter_words": per_word(
            texts.count_words(_IS_LETTER[texts.data[texts.word_starts]])
        ),
        "doubled_words": per_word(texts.count_words(np.flatnonzero(equals_next_word))),
        "repeated_words": per_word(
            texts.count_words(is_duplicate_within_text(texts.word_hashes, text_indices))
        ),
        "repeated_triples": per_word(
            count_duplicates(trigram_starts, trigram_starts + 3)
        ),
        "repeated_lines": per_line(count_duplicates(line_starts, line_ends + 1)),
        "finished_lines": per_line(
            texts.count_words(
                line_ends[
                    _IS_TERMINAL_PUNCTUATION[texts.data[texts.word_ends[line_ends] - 1]]
                ]
            )
        ),
    }


def train_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    config: BoostingConfig = BoostingConfig(),
    *,
    sample_rows: int = 40_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Fit the model on at most ``sample_rows`` labelled documents, sampled by a hash of their ids.

    The sampled labels are broadcast and features are computed on the executors, so no text is collected to the
    driver. Labels other than 0 and 1 and labels without a matching document are ignored; duplicate rows count once.
    If there are no labels, the model scores every text 0.5.
    """
    id_labels_df = labels_df.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    )
    valid_labels_df = id_labels_df.filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    )
    # Downsample before the limit so that each task does not emit a full sample of its own.
    sample_key = deterministic_uniform(seed, "id")
    sampled_labels_df = (
        valid_labels_df.filter(sample_key * valid_labels_df.count() < sample_rows)
        .orderBy(sample_key, "label")
        .limit(sample_rows)
    )
    texts_df = documents_df.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    features_udf = make_text_udf(
        documents_df.sparkSession, _feature_lists, "array<double>"
    )
    features_df = texts_df.join(F.broadcast(sampled_labels_df), "id").select(
        "id", "label", features_udf("text").alias("features")
    )
    sample = (
        features_df.distinct()
        .orderBy(sample_key, "label", "features")
        .limit(sample_rows)
        .toArrow()
    )
    values, lengths = flatten_list_array(sample["features"])
    return AdditiveModel.fit(
        values.reshape(len(lengths), lengths.max(initial=0)),
        sample["label"].to_numpy(),
        config,
    )


def score_quality(
    documents_df: DataFrame, model: AdditiveModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the predicted probability of label 1, without a shuffle.

    The score uses the full text and nothing else, so identical texts get identical scores. Null is treated as empty.
    """
    score_udf = make_text_udf(
        documents_df.sparkSession, partial(_predict_scores, model), "double"
    )
    return documents_df.withColumn("quality_score", score_udf(text_column))


def _feature_matrix(column: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_features(column).values()))


def _feature_lists(column: pa.Array) -> pa.Array:
    features = _feature_matrix(column)
    return build_list_array(features.ravel(), np.full(len(features), features.shape[1]))


def _predict_scores(model: AdditiveModel, column: pa.Array) -> pa.Array:
    return pa.array(model.probabilities(_feature_matrix(column)))
