"""A small CNN classifier over byte windows, with multiple filter widths, max pooling and a softmax output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sluiceway.llm.texts import TextBuffer

PADDING = 256
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class NetworkConfig:
    """Model architecture and training hyperparameters.

    Attributes:
        window: Number of positions in an input window.
        widths: Filter widths, in bytes.
        filters: Number of filters per width. Increase it for more than a dozen languages.
        embedding: Byte embedding dimension.
        steps: Number of Adam steps, each on ``batch`` windows. The learning rate decays from ``rate`` to zero.
    """

    window: int = 128
    widths: Sequence[int] = (2, 3, 5)
    filters: int = 16
    embedding: int = 8
    steps: int = 600
    batch: int = 64
    rate: float = 0.03
    seed: int = 0


class ByteCNN:
    """A byte-level CNN. Filters are columns of one kernel sized for the widest filter; narrower ones are masked."""

    def __init__(self, config: NetworkConfig, classes: int) -> None:
        self.shape = config
        self._span = max(config.widths)
        fan_in = np.repeat(config.widths, config.filters) * config.embedding
        self._mask = np.arange(self._span * config.embedding)[:, None] < fan_in
        normal = np.random.default_rng(config.seed).standard_normal
        weights = {
            "embedding": normal((PADDING + 1, config.embedding)),
            "kernel": normal(self._mask.shape) * self._mask / np.sqrt(fan_in),
            "kernel_bias": np.zeros(len(fan_in)),
            "output": normal((len(fan_in), classes)) / len(fan_in),
            "output_bias": np.zeros(classes),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return one column of bytes per window, padded past its end and long enough for the last filter position."""
        positions = np.arange(self.shape.window + self._span - 1)[:, None] + starts
        return np.where(
            positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
        )

    def probabilities(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.empty((len(starts), self._mask.shape[1]), np.float32)
        for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(offset, offset + _WINDOWS_PER_BATCH)
            pooled[batch] = self._convolve(
                self.windows(data, starts[batch], ends[batch])
            )[1].max(axis=0)
        return self._classify(pooled)[1]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both indexed by position and window."""
        byte_ids = sliding_window_view(windows, self._span, axis=0)
        patches = (
            self.weights["embedding"]
            .take(byte_ids, axis=0)
            .reshape(*byte_ids.shape[:2], -1)
        )
        return patches, np.tensordot(patches, self.weights["kernel"], 1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["kernel_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. Max pooling backpropagates only through the argmax."""
        patches, feature_maps = self._convolve(windows)
        rows = np.arange(len(labels))[:, None]
        max_positions = feature_maps.argmax(axis=0)
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.weights["output"].T * (features > 0)
        grad_embedded = (grad_pooled[:, :, None] * self.weights["kernel"].T).reshape(
            -1, self.shape.embedding
        )
        byte_ids = sliding_window_view(windows, self._span, axis=0)[
            max_positions, rows
        ].ravel()
        return {
            "embedding": np.column_stack(
                [
                    np.bincount(byte_ids, column, PADDING + 1)
                    for column in grad_embedded.T
                ]
            ),
            "kernel": np.einsum("wfk,wf->kf", patches[max_positions, rows], grad_pooled)
            * self._mask,
            "kernel_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def fit(self, texts: TextBuffer, labels: np.ndarray) -> None:
        """Train on random windows with class-balanced sampling. About half are truncated to simulate short texts."""
        config = self.shape
        rng = np.random.default_rng(self.shape.seed)
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            texts.count,
            (config.steps, config.batch),
            p=sample_weights / sample_weights.sum(),
        )
        first_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for step, batch in enumerate(batches, start=1):
            lengths = np.minimum(
                rng.integers(config.window // 8, 2 * config.window, config.batch),
                texts.sizes[batch],
            )
            starts = texts.offsets[batch] + rng.integers(
                texts.sizes[batch] - lengths + 1
            )
            windows = self.windows(texts.data, starts, starts + lengths)
            step_size = (
                config.rate
                * (1 - (step - 1) / config.steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(windows, labels[batch]).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
