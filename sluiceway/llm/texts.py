"""Vectorized tokenization and hashing for batches of texts stored as flat NumPy arrays."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NEWLINE = ord("\n")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
_RANGE_BATCH_SIZE = 2**14


class TextBuffer:
    """A contiguous buffer of UTF-8 texts, each terminated by a newline. Nulls are treated as empty strings.

    Words are delimited by ASCII whitespace, so no word or line crosses a text boundary.
    """

    def __init__(self, texts: pa.Array) -> None:
        empty = pa.scalar(b"", pa.large_binary())
        newline = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        self.count = len(texts)
        self.offsets = np.frombuffer(terminated.buffers()[1], np.int64, self.count + 1)
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.offsets[-1])
        self.sizes = np.diff(self.offsets) - 1

    @cached_property
    def _word_edges(self) -> np.ndarray:
        is_space = (self.data == ord(" ")) | (
            (self.data >= ord("\t")) & (self.data <= ord("\r"))
        )
        return np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()

    @property
    def word_starts(self) -> np.ndarray:
        return self._word_edges[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._word_edges[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.word_starts, self.offsets)

    @cached_property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    @cached_property
    def word_owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(self.count), self.word_counts)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.word_starts, self.word_ends)

    @cached_property
    def word_ends_line(self) -> np.ndarray:
        """Boolean mask marking the last word of each line."""
        mask = np.zeros(len(self.word_starts) + 1, bool)
        mask[
            np.searchsorted(self.word_starts, np.flatnonzero(self.data == NEWLINE))
        ] = True
        return mask[1:]

    def count_words(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. ``selection`` is a boolean mask or an array of word indices."""
        return np.bincount(self.word_owners[selection], minlength=self.count)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + _GOLDEN
    mixed = (mixed ^ (mixed >> 30)) * _MIX_FIRST
    mixed = (mixed ^ (mixed >> 27)) * _MIX_SECOND
    return mixed ^ (mixed >> 31)


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty ``values[start:end]``, in linear time even if the ranges overlap.

    Uses a polynomial rolling hash: a difference of prefix sums, normalized to exponent zero. ``starts`` must be
    sorted in ascending order.
    """
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _RANGE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _RANGE_BATCH_SIZE)
        low = starts[batch] - starts[batch_start]
        high = ends[batch] - starts[batch_start]
        size = int(high.max())
        powers = np.cumprod(np.full(size, _GOLDEN, np.uint64))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            powers * values[starts[batch_start] : starts[batch_start] + size],
            out=prefix_sums[1:],
        )
        inverse_powers = powers[size - 1 - low] * pow(_GOLDEN, -size, 2**64)
        hashes[batch] = (prefix_sums[high] - prefix_sums[low]) * inverse_powers + (
            high - low
        ).astype(np.uint64)
    return mix_hash64(hashes)


def text_scoped_keys(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Combine each hash with its text index, so that keys match only for equal hashes in the same text."""
    return hashes.view(np.uint64) ^ mix_hash64(text_indices)


def is_duplicate_within_text(
    hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the hashes that already occurred earlier in the same text."""
    # Dictionary codes are assigned in order of first appearance, so only a new key increases the running maximum.
    codes = (
        pa.array(text_scoped_keys(hashes, text_indices))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
