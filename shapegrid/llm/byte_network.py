"""A byte-level convolutional network in NumPy, with multiple kernel widths, max pooling and a softmax output."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shapegrid.llm.batches import flatten_bytes, expand_counts

WINDOW_BYTES = 64
KERNEL_WIDTHS = (2, 3, 5)
NUM_FILTERS = 16

# Windows overlap so that the widest kernel covers every position.
STRIDE = WINDOW_BYTES - max(KERNEL_WIDTHS) + 1

# Windows per batch for training and inference, sized so that the activations fit in CPU cache.
BATCH_SIZE = 128


def split_into_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase texts and split them into windows of ``WINDOW_BYTES`` bytes.

    Return the windows, their text indices and their unpadded lengths. A text's last window is zero-padded.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(column))
    text_indices, window_indices = expand_counts(-(-np.diff(offsets) // STRIDE))
    starts = offsets[text_indices] + window_indices * STRIDE
    lengths = np.minimum(offsets[text_indices + 1] - starts, WINDOW_BYTES).astype(
        np.uint8
    )
    return (
        _truncate(
            sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[starts],
            lengths,
        ),
        text_indices,
        lengths,
    )


def _truncate(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return windows * (np.arange(WINDOW_BYTES, dtype=np.uint8) < lengths[:, None])


@dataclass
class ByteConvNet:
    """A convolutional classifier over one-hot bytes. Each kernel has one weight per offset, byte value and filter."""

    kernels: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int) -> ByteConvNet:
        rng = np.random.default_rng(0)
        kernels = [
            rng.normal(0, 0.1, (width, 256, NUM_FILTERS)).astype(np.float32)
            for width in KERNEL_WIDTHS
        ]
        return cls(
            kernels,
            rng.normal(0, 0.1, (len(KERNEL_WIDTHS) * NUM_FILTERS, n_classes)),
            np.zeros(n_classes),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.weights, self.bias]

    def moved_by(self, delta: np.ndarray) -> ByteConvNet:
        """Return a new network with the flat update vector ``delta`` added to its parameters."""
        updates = np.split(
            delta, np.cumsum([param.size for param in self.parameters])[:-1]
        )
        *kernels, weights, bias = (
            param + update.reshape(param.shape).astype(param.dtype)
            for param, update in zip(self.parameters, updates, strict=True)
        )
        return ByteConvNet(kernels, weights, bias)

    def descend(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, float]],
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Train a copy of the network with Adam on cross-entropy loss and return the flat parameter delta.

        Each batch is ``(windows, labels, learning_rate)``. Windows are randomly truncated to simulate short texts.
        """
        network = deepcopy(self)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.parameters] for _ in range(2)
        )
        for step, (windows, labels, learning_rate) in enumerate(batches, 1):
            grads = network.gradients(
                _truncate(windows, rng.integers(4, 2 * WINDOW_BYTES, len(windows))),
                labels,
            )
            step_size = learning_rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for param, grad, m, v in zip(
                network.parameters, grads, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (np.square(grad) - v)
                param -= step_size * m / (np.sqrt(v) + 1e-6)
        return np.concatenate(
            list(map(np.subtract, network.parameters, self.parameters)), axis=None
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        probs = np.empty((len(windows), len(self.bias)))
        for start in range(0, len(windows), BATCH_SIZE):
            feature_maps = self._convolve(windows[start : start + BATCH_SIZE])
            probs[start : start + BATCH_SIZE] = self._softmax(_max_pool(feature_maps))
        return probs

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss with respect to the kernels, weights and bias."""
        feature_maps = list(self._convolve(windows))
        pooled = _max_pool(feature_maps)
        logit_grads = (self._softmax(pooled) - np.eye(len(self.bias))[labels]) / len(
            windows
        )
        pooled_grads = np.split(
            (logit_grads @ self.weights.T) * (pooled > 0), len(self.kernels), axis=1
        )
        kernel_grads = []
        for kernel, feature_map, pooled_grad in zip(
            self.kernels, feature_maps, pooled_grads, strict=True
        ):
            # Max pooling routes the gradient only to the bytes at each filter's maximum activation.
            offsets = np.arange(len(kernel))[:, None, None]
            input_bytes = windows[
                np.arange(len(windows))[:, None], feature_map.argmax(axis=0) + offsets
            ]
            flat_indices = (offsets * 256 + input_bytes) * NUM_FILTERS + np.arange(
                NUM_FILTERS
            )
            grads = np.broadcast_to(pooled_grad, flat_indices.shape)
            kernel_grads.append(
                np.bincount(flat_indices.ravel(), grads.ravel(), kernel.size).reshape(
                    kernel.shape
                )
            )
        return [*kernel_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def _convolve(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a feature map of shape ``(positions, windows, filters)`` for each kernel width."""
        bytes_by_position = windows.T.astype(np.intp, order="C")
        for kernel in self.kernels:
            n_positions = WINDOW_BYTES - len(kernel) + 1
            feature_map = kernel[0].take(bytes_by_position[:n_positions], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    bytes_by_position[offset : offset + n_positions], axis=0
                )
            yield feature_map

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _max_pool(feature_maps: Iterable[np.ndarray]) -> np.ndarray:
    """Take each filter's maximum activation per window, then apply ReLU."""
    return np.maximum(
        np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
    )
