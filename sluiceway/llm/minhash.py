"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluiceway.llm.batches import expand_ranges, build_list_array, sizes_to_offsets
from sluiceway.llm.texts import (
    TextBuffer,
    range_hashes,
    is_duplicate_within_text,
    mix_hash64,
)

SKETCH_SCHEMA = "digest binary, shingles bigint, signature binary"
SHINGLES_AND_SIGNATURE_SCHEMA = "shingles array<bigint>, signature binary"
SIGNATURE_VALUE_BYTES = 2
_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity between the shingle sets of two matching texts.
        shingle_words: Number of lowercased words per shingle. A shorter text forms a single shingle.
        bands: Number of LSH bands. Texts become candidates if their signatures match on any band.
        band_values: Number of MinHash values per band. With the defaults, 3 in a million pairs at exactly the
            threshold share no band, and fewer than 1 in 10^12 at a similarity of 0.9.
        step: Number of additional MinHash values compared at each pruning step.
        tolerance: A pair is pruned once its probability of meeting the threshold falls below this value.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    step: int = 32
    tolerance: float = 1e-6

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def posterior(self, matches: int, num_compared: int) -> float:
        """Returns the probability of meeting the threshold under a uniform prior (Satuluri and Parthasarathy, 2012).

        The posterior is Beta(matches + 1, num_compared - matches + 1), whose upper tail equals this binomial sum.
        """
        trials, p = num_compared + 1, self.threshold
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(matches + 1)
        )

    @cached_property
    def _fewest_matches(self) -> list[int]:
        """The minimum cumulative match count required to survive each pruning step."""
        prefix_lengths = [
            min(start + self.step, self.values)
            for start in range(0, self.values, self.step)
        ]
        return [
            next((m for m in range(n) if self.posterior(m, n) >= self.tolerance), n)
            for n in prefix_lengths
        ]

    @property
    def most_mismatches(self) -> int:
        """The maximum number of signature values in which a pair can differ and still survive pruning."""
        return self.values - self._fewest_matches[-1]

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Returns the row index pairs that survive every pruning step. Pruned pairs skip the remaining steps."""
        matches = np.zeros(len(left), np.int16)
        for step_index, min_matches in enumerate(self._fewest_matches):
            chunk = signatures[:, step_index * self.step : (step_index + 1) * self.step]
            matches += (chunk[left] == chunk[right]).sum(axis=1, dtype=np.int16)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right

    def _shingles(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Returns each text's distinct 64-bit shingle hashes as one flat array, and the count per text."""
        texts = TextBuffer(pc.utf8_lower(column))
        word_counts = texts.word_counts
        text_indices, starts = expand_ranges(
            texts.word_offsets[:-1],
            np.maximum(word_counts - self.shingle_words + 1, word_counts > 0),
        )
        ends = np.minimum(
            starts + self.shingle_words, texts.word_offsets[text_indices + 1]
        )
        hashes = range_hashes(texts.word_hashes, starts, ends)
        is_distinct = ~is_duplicate_within_text(hashes, text_indices)
        return hashes[is_distinct], np.bincount(
            text_indices[is_distinct], minlength=texts.count
        )

    def _signatures(self, hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
        # An odd multiplier permutes the odd 32-bit integers. The low bits of the minimum identify its shingle.
        odd_hashes = hashes.astype(np.uint32) | 1
        starts = sizes_to_offsets(counts)[:-1][counts > 0]
        multipliers = mix_hash64(np.arange(self.values)).astype(np.uint32) | 1
        signatures = np.zeros((len(counts), self.values), np.uint16)
        signatures[counts > 0] = (
            np.column_stack(
                [
                    np.minimum.reduceat(odd_hashes * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
            >> 1
        )
        return _to_binary_array(signatures)

    def sketches(self, column: pa.Array) -> pa.Array:
        """Returns each text's 128-bit shingle set digest, distinct shingle count and MinHash signature."""
        hashes, counts = self._shingles(column)
        prefix_sums = np.zeros((len(hashes) + 1, 2), np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(hashes), np.cumsum(
            mix_hash64(hashes)
        )
        fields = [
            _to_binary_array(np.diff(prefix_sums[sizes_to_offsets(counts)], axis=0)),
            counts,
            self._signatures(hashes, counts),
        ]
        return pa.StructArray.from_arrays(fields, ["digest", "shingles", "signature"])

    def signed_sets(self, column: pa.Array) -> pa.Array:
        """Returns each text's shingle set and MinHash signature."""
        hashes, counts = self._shingles(column)
        fields = [
            build_list_array(hashes.view(np.int64), counts),
            self._signatures(hashes, counts),
        ]
        return pa.StructArray.from_arrays(fields, ["shingles", "signature"])

    def signature_matrix(self, signatures: pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(
            -1, self.values
        )


def compute_jaccard_similarities(
    shingle_sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Computes the exact Jaccard similarity of the given index pairs within a small batch of shingle sets."""
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    shingle_ids = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    # Only shingles that occur in at least two sets get a column in the set-by-shingle incidence matrix.
    is_shared = np.bincount(shingle_ids) > 1
    shared_indices = np.flatnonzero(is_shared[shingle_ids])
    shared_indices = shared_indices[np.argsort(shingle_ids[shared_indices])]
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[shared_indices]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_indices]]

    intersection_sizes = np.zeros(len(left), np.int64)
    for batch_start in range(0, is_shared.sum(), _COLUMNS_PER_BATCH):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMNS_PER_BATCH])
        )
        incidence = np.zeros(
            (len(shingle_sets), columns[batch][-1] - batch_start + 1), np.float32
        )
        incidence[rows[batch], columns[batch] - batch_start] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right].astype(np.int64)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())
