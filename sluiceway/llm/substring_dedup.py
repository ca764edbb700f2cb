"""Substring deduplication: remove passages seen earlier in the corpus by hashing sliding windows of sentences."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    expand_ranges,
    build_list_array,
    flatten_list_array,
    sizes_to_offsets,
    make_text_udf,
)
from sluiceway.llm.frames import (
    ROW,
    GROUP_SIZE,
    salted_join,
    pack_columns,
    unpack_columns,
)
from sluiceway.llm.texts import (
    TextBuffer,
    byte_lookup_table,
    text_scoped_keys,
    range_hashes,
    is_duplicate_within_text,
)
from sluiceway.storage import materialize

_IS_TERMINAL_PUNCTUATION = byte_lookup_table(b".!?")
_IS_CLOSING_PUNCTUATION = byte_lookup_table(b"\"')]")
_METRIC_COLUMNS = ("n_sentences", "removed_sentences", "removed_bytes")
_RESULT_SCHEMA = "text string, " + ", ".join(
    f"{name} bigint" for name in _METRIC_COLUMNS
)


@dataclass(frozen=True)
class SpanConfig:
    """Length settings for the spans that start or end at each sentence.

    Attributes:
        sentences: Target number of sentences per span.
        min_words: Spans with fewer words are extended by more sentences, because short ones can repeat by chance.
        ample_words: A span is not extended further once it has this many words.
        passage_words: Any run of this many words is guaranteed to contain a span, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 40
    passage_words: int = 51

    @property
    def filler_words(self) -> int:
        """Length in words of the fallback span for a passage that contains no sentence-aligned span."""
        return min(self.ample_words, self.passage_words)


def remove_repeated_spans(
    documents_df: DataFrame,
    rule: SpanConfig = SpanConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sentence covered by a span that duplicates an earlier span in the corpus.

    A span is earlier if its document has a smaller id, or if it comes first in the same text. A sentence ends at the
    end of a line, or at a word ending in ``.``, ``!`` or ``?``, optionally followed by one closing quote or bracket.
    Every sentence starts one span and ends another, so a duplicate passage long enough to contain a span is removed
    entirely. Spans are compared by a 64-bit hash of their words, which is case-sensitive and ignores whitespace.

    Sentences can be too long for this to work, for example in unpunctuated text. A run of ``passage_words`` words
    with no complete span gets a content-defined fallback span of ``filler_words`` words. A verbatim repeat of such a
    run is therefore always detected, although leading and trailing words outside the fallback span may remain.

    Returns every row with its deduplicated text, plus ``n_sentences``, ``removed_sentences`` (fully removed ones
    only) and ``removed_bytes``. Null and empty texts are unchanged. Rows that share an id are not deduplicated against
    each other, so duplicate rows get identical results. A row with a null id is only deduplicated against itself.
    """
    spark = documents_df.sparkSession
    span_hashes_udf = make_text_udf(
        spark, partial(_distinct_span_hashes, rule), "array<bigint>"
    )
    non_null_id_df = documents_df.filter(F.col(id_column).isNotNull())
    hashed_df = materialize(
        non_null_id_df.select(
            F.col(id_column).alias("id"), span_hashes_udf(text_column).alias("spans")
        )
    )
    spans_df = hashed_df.select("id", F.explode("spans").alias("span"))
    span_stats_df = spans_df.groupBy("span").agg(
        F.min("id").alias("first_id"), F.count("*").alias(GROUP_SIZE)
    )
    shared_spans_df = materialize(span_stats_df.filter(F.col(GROUP_SIZE) > 1))
    duplicates_df = salted_join(spans_df, shared_spans_df, ["span"], ["id"]).filter(
        F.col("id") > F.col("first_id")
    )
    seen_spans_df = duplicates_df.groupBy("id").agg(F.collect_set("span").alias("seen"))

    remove_spans_udf = make_text_udf(
        spark, partial(_remove_duplicate_spans, rule), _RESULT_SCHEMA
    )
    joined_df = pack_columns(documents_df, id=F.col(id_column)).join(
        seen_spans_df, "id", "left"
    )
    result_df = joined_df.withColumn(
        "cut", remove_spans_udf(F.col(ROW)[text_column], "seen")
    )
    return unpack_columns(
        result_df,
        {
            text_column: F.col("cut.text"),
            **{name: F.col("cut")[name] for name in _METRIC_COLUMNS},
        },
    )


class _Spans:
    """The sentences and spans of a batch of texts, stored as word index ranges in text order."""

    def __init__(self, texts: TextBuffer, rule: SpanConfig) -> None:
        last_byte = texts.data[texts.word_ends - 1]
        second_last_byte = texts.data[texts.word_ends - 2]
        is_sentence_end = (
            texts.word_ends_line
            | _IS_TERMINAL_PUNCTUATION[last_byte]
            | (
                _IS_CLOSING_PUNCTUATION[last_byte]
                & _IS_TERMINAL_PUNCTUATION[second_last_byte]
            )
        )
        self.bounds = np.concatenate([[0], np.flatnonzero(is_sentence_end) + 1])
        self.sentence_owners = texts.word_owners[self.bounds[:-1]]

        starts, ends = _sentence_spans(self.bounds, self.sentence_owners, rule)
        fallback_starts = _fallback_span_starts(texts, starts, ends, rule)
        starts = np.concatenate([starts, fallback_starts])
        ends = np.concatenate([ends, fallback_starts + rule.filler_words])
        radix = self.bounds[-1] + 1
        sorted_keys = np.sort(starts * radix + ends)

        self.starts, self.ends = np.divmod(
            sorted_keys[np.diff(sorted_keys, prepend=-1) > 0], radix
        )
        self.owners = texts.word_owners[self.starts]
        self.hashes = range_hashes(texts.word_hashes, self.starts, self.ends)
        self.repeats = is_duplicate_within_text(self.hashes, self.owners)


def _sentence_spans(
    bounds: np.ndarray, text_indices: np.ndarray, rule: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word indices of the spans that start or end at each sentence."""
    num_sentences = len(text_indices)
    backward_starts = num_sentences - _span_ends(bounds[-1] - bounds[::-1], rule)[::-1]
    starts = np.concatenate([np.arange(num_sentences), backward_starts])
    ends = np.concatenate([_span_ends(bounds, rule), np.arange(num_sentences) + 1])
    in_range = (starts >= 0) & (ends <= num_sentences)
    starts, ends = starts[in_range], ends[in_range]
    in_same_text = text_indices[starts] == text_indices[ends - 1]
    return bounds[starts[in_same_text]], bounds[ends[in_same_text]]


def _fallback_span_starts(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray, rule: SpanConfig
) -> np.ndarray:
    """Return a fallback span start for each passage without a span: the minimum-hash word at which the span fits.

    Spans that touch either end of the passage are ignored, because another text may have no sentence boundary there.
    """
    hashes = texts.word_hashes
    earliest_end = np.full(len(hashes) + 1, len(hashes))
    np.minimum.at(earliest_end, starts, ends)
    earliest_end = np.minimum.accumulate(earliest_end[::-1])[::-1]
    passage_starts = expand_ranges(
        texts.word_offsets[:-1],
        np.maximum(texts.word_counts - rule.passage_words + 1, 0),
    )[1]
    minimizers = uncovered_starts = passage_starts[
        earliest_end[passage_starts + 1] >= passage_starts + rule.passage_words
    ]
    for shift in range(1, rule.passage_words - rule.filler_words + 1):
        minimizers = np.where(
            hashes[uncovered_starts + shift] < hashes[minimizers],
            uncovered_starts + shift,
            minimizers,
        )
    return minimizers[np.diff(minimizers, prepend=-1) > 0]


def _span_ends(bounds: np.ndarray, rule: SpanConfig) -> np.ndarray:
    """Return the exclusive end sentence index of the span starting at each sentence; out of range if too few remain."""
    starts = bounds[:-1]
    target_ends = np.maximum(
        np.arange(len(starts)) + rule.sentences,
        np.searchsorted(bounds, starts + rule.min_words),
    )
    return np.minimum(target_ends, np.searchsorted(bounds, starts + rule.ample_words))


def _distinct_span_hashes(rule: SpanConfig, column: pa.Array) -> pa.Array:
    spans = _Spans(TextBuffer(column), rule)
    is_first = ~spans.repeats
    return build_list_array(
        spans.hashes[is_first].view(np.int64),
        np.bincount(spans.owners[is_first], minlength=len(column)),
    )


def _remove_duplicate_spans(
    rule: SpanConfig, column: pa.Array, seen: pa.Array
) -> pa.Array:
    """Remove spans that occur earlier in the same text or whose hashes are in that text's ``seen`` list."""
    texts = TextBuffer(column)
    spans = _Spans(texts, rule)
    seen_hashes, seen_counts = flatten_list_array(seen)
    seen_keys = text_scoped_keys(
        seen_hashes, np.repeat(np.arange(texts.count), seen_counts)
    )
    was_seen = pc.is_in(
        pa.array(text_scoped_keys(spans.hashes, spans.owners)), pa.array(seen_keys)
    )
    is_duplicate = spans.repeats | was_seen.to_numpy(zero_copy_only=False)
    start_counts, end_counts = (
        np.bincount(endpoints[is_duplicate], minlength=spans.bounds[-1] + 1)
        for endpoints in (spans.starts, spans.ends)
    )
    is_covered = np.cumsum(start_counts - end_counts)[:-1] > 0
    is_sentence_removed = np.diff(sizes_to_offsets(~is_covered)[spans.bounds]) == 0

    text_indices, starts, ends = _covered_byte_ranges(texts, is_covered)
    removed_bytes = np.bincount(text_indices, ends - starts, texts.count).astype(
        np.int64
    )
    segment_bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
    )
    keep_mask[texts.offsets[1:] - 1] = False
    buffers = pa.py_buffer(sizes_to_offsets(texts.sizes - removed_bytes)), pa.py_buffer(
        texts.data[keep_mask]
    )
    deduplicated_texts = pa.LargeStringArray.from_buffers(texts.count, *buffers).cast(
        column.type
    )
    results = [
        pc.if_else(column.is_null(), column, deduplicated_texts),
        np.bincount(spans.sentence_owners, minlength=texts.count),
        np.bincount(spans.sentence_owners[is_sentence_removed], minlength=texts.count),
        removed_bytes,
    ]
    return pa.StructArray.from_arrays(results, ["text", *_METRIC_COLUMNS])


def _covered_byte_ranges(
    texts: TextBuffer, is_covered: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start byte and exclusive end byte of each run of covered words.

    Each range includes its trailing whitespace, or its leading whitespace instead if that preserves a line break.
    """
    continues_run = is_covered[1:] & is_covered[:-1] & (np.diff(texts.word_owners) == 0)
    first_words = np.flatnonzero(is_covered & ~np.append(False, continues_run))
    last_words = np.flatnonzero(is_covered & ~np.append(continues_run, False))
    text_indices = texts.word_owners[first_words]
    keep_line_break = texts.word_ends_line[last_words] & (
        first_words > texts.word_offsets[text_indices]
    )
    text_ends = texts.offsets[text_indices + 1] - 1
    next_start = np.minimum(
        np.append(texts.word_starts, len(texts.data))[last_words + 1], text_ends
    )
    starts = np.where(
        keep_line_break,
        texts.word_ends[first_words - 1],
        texts.word_starts[first_words],
    )
    return (
        text_indices,
        starts,
        np.where(keep_line_break, texts.word_ends[last_words], next_start),
    )
