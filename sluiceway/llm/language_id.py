"""Language identification with a byte-level CNN trained on the corpus's own labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import expand_ranges, sizes_to_offsets, make_text_udf
from sluiceway.llm.byte_cnn import ByteCNN, NetworkConfig
from sluiceway.llm.frames import pack_columns, deterministic_uniform, unpack_columns
from sluiceway.llm.texts import TextBuffer

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: Sequence[str]
    network: ByteCNN

    def predict(self, column: pa.Array) -> pa.Array:
        """Predicts each text's language by averaging its window probabilities, weighted by letter count."""
        texts = TextBuffer(pc.utf8_lower(column))
        window_size = self.network.shape.window
        window_counts = texts.sizes // window_size + 1
        text_indices, window_indices = expand_ranges(
            np.zeros_like(window_counts), window_counts
        )
        starts = texts.offsets[text_indices] + window_indices * window_size
        is_letter = (texts.data >= 0x80) | (
            (texts.data >= ord("a")) & (texts.data <= ord("z"))
        )
        weights = np.add.reduceat(
            is_letter.view(np.uint8), starts, dtype=np.uint16
        ).astype(float)
        weighted_probs = (
            self.network.probabilities(
                texts.data, starts, texts.offsets[text_indices + 1] - 1
            )
            * weights[:, None]
        )
        class_scores = np.add.reduceat(
            weighted_probs, sizes_to_offsets(window_counts)[:-1]
        )

        has_letter = pc.match_substring_regex(column, _LETTER_PATTERN).fill_null(False)
        top_language = pa.array(self.languages, pa.string()).take(
            class_scores.argmax(axis=1)
        )
        confidence = class_scores.max(axis=1) / np.maximum(
            class_scores.sum(axis=1), np.finfo(float).tiny
        )
        fields = [
            pc.if_else(has_letter, top_language, UNDETERMINED),
            pc.if_else(has_letter, confidence, 0.0),
        ]
        return pa.StructArray.from_arrays(fields, ["language", "score"])


def train_language_model(
    documents: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    *,
    sample_rows: int = 8_000,
    excerpt_chars: int = 1_024,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Trains the network on a bounded sample, balanced across languages as far as their row counts allow.

    The sample contains at most ``sample_rows`` excerpts of ``excerpt_chars`` characters, each taken at a random
    offset in its text. The id is used only for sampling. Rows with no label or no letters are ignored; if no rows
    remain, the model has no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    text, random_value = F.col("text"), F.col("draw")
    labelled_rows = documents.select(
        F.col(label_column).cast("string").alias("label"),
        F.make_valid_utf8(text_column).alias("text"),
        deterministic_uniform(config.seed, id_column, text_column).alias("draw"),
    ).filter(F.col("label").isNotNull())
    label_counts = (
        labelled_rows.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")

    sampling_rates = F.create_map(
        *(
            F.lit(x)
            for label, count in label_counts
            for x in (label, sample_rows / len(label_counts) / count)
        )
    )
    priority = random_value / sampling_rates.cast("map<string, double>")[F.col("label")]
    start = (
        deterministic_uniform(config.seed, random_value)
        * F.greatest(F.length(text) - excerpt_chars, F.lit(0))
    ).cast("int") + 1
    excerpts = labelled_rows.filter(priority < 1).select(
        "label", priority, F.substring(text, start, excerpt_chars)
    )
    valid_excerpts = excerpts.toDF("label", "priority", "text").filter(
        text.rlike(_LETTER_PATTERN)
    )
    sample = (
        valid_excerpts.orderBy("priority", "label", "text").limit(sample_rows).toArrow()
    )

    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    network = ByteCNN(config, len(languages))
    if len(languages):
        network.fit(TextBuffer(pc.utf8_lower(sample["text"].combine_chunks())), labels)
    return LanguageModel(languages.tolist(), network)


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Adds the predicted language ``lang_pred`` and its probability ``lang_score``, without a shuffle.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Predictions use the full text and no other column, so identical texts get identical results. Case is ignored,
    and ties go to the language that sorts first.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)}
        )
    predict_udf = make_text_udf(
        documents.sparkSession, model.predict, "language string, score double"
    )
    predictions = pack_columns(
        documents, best=predict_udf(F.make_valid_utf8(text_column))
    )
    return unpack_columns(
        predictions,
        {"lang_pred": F.col("best.language"), "lang_score": F.col("best.score")},
    )
