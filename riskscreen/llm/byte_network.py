"""A small byte-level convolutional network implemented in NumPy.

The network applies a byte embedding, convolution filters of several widths, global max pooling,
and a softmax layer that outputs class probabilities (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014). Narrow filters are stored as masked wide ones, so all run in one matrix multiplication.

Softmax is overconfident on out-of-distribution input. Every training batch therefore includes
noise samples with a uniform target distribution (Hendrycks et al., "Deep Anomaly
Detection with Outlier Exposure", 2019). All bytes absent from the training texts share one embedding.

Window batches have shape (position, window), so max pooling reduces over contiguous rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING_ID = 256
# This byte never occurs in UTF-8, so it can represent any byte not seen during training.
UNKNOWN_BYTE = 255
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

BATCH_WINDOWS = 64
MIN_CROP_BYTES = 8
LEARNING_RATE = 0.02
ADAM_DECAYS = (0.9, 0.99)

NOISE_LABEL = -1
NOISE_WINDOWS = 8
NOISE_ALPHABET_SIZE = 12


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract a batch of windows with the given ``starts`` and ``lengths``, right-padded to ``WINDOW_BYTES``."""
    positions = np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < lengths,
        data.take(starts + positions, mode="clip"),
        np.int16(PADDING_ID),
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteNetwork(NamedTuple):
    """Network weights. :meth:`gradients` returns their gradients in the same structure."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the feature maps, each indexed by (position, window)."""
        ngrams = sliding_window_view(windows, MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(ngrams, axis=0, mode="clip").reshape(
            -1, len(self.filters)
        )
        output_shape = (*ngrams.shape[:2], -1)
        return (
            ngrams,
            patches.reshape(output_shape),
            (patches @ self.filters).reshape(output_shape),
        )

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Compute the class logits for each window."""
        pooled = self._convolve(windows)[2].max(axis=0)
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean cross-entropy loss. Max pooling routes them only to each filter's argmax."""
        ngrams, patches, feature_maps = self._convolve(windows)
        max_indices = (feature_maps.argmax(axis=0), np.arange(len(labels))[:, None])
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

        d_logits = softmax(hidden @ self.output + self.output_bias)
        classes = np.arange(len(self.output_bias))
        d_logits -= np.where(
            labels[:, None] == NOISE_LABEL, 1 / len(classes), labels[:, None] == classes
        )
        d_logits /= len(labels)
        d_hidden = d_logits @ self.output.T * (hidden > 0)
        d_filters = np.einsum("wfp,wf->pf", patches[max_indices], d_hidden)
        d_patches = (d_hidden[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embedding = np.column_stack(
            [
                np.bincount(ngrams[max_indices].ravel(), d_channel, PADDING_ID + 1)
                for d_channel in d_patches.T
            ]
        )
        return ByteNetwork(
            d_embedding,
            d_filters,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )


def _filter_mask(filters_per_width: int) -> np.ndarray:
    """Return a mask of the filter matrix entries that lie within each filter's width."""
    return np.repeat(np.arange(MAX_FILTER_WIDTH), EMBEDDING_SIZE)[:, None] < np.repeat(
        FILTER_WIDTHS, filters_per_width
    )


def init_network(
    n_classes: int, filters_per_width: int, rng: np.random.Generator
) -> ByteNetwork:
    """Initialize a network with random weights."""
    mask = _filter_mask(filters_per_width)
    weights = (
        rng.normal(0, 0.5, (PADDING_ID + 1, EMBEDDING_SIZE)),
        rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.05, (mask.shape[1], n_classes)),
        np.zeros(n_classes),
    )
    return ByteNetwork(*(param.astype(np.float32) for param in weights))


def _generate_noise_windows(rng: np.random.Generator) -> np.ndarray:
    """Generate windows of random bytes, each drawn from its own small alphabet to simulate an unknown script."""
    alphabets = rng.integers(
        PADDING_ID, size=(NOISE_ALPHABET_SIZE, NOISE_WINDOWS), dtype=np.int16
    )
    return np.take_along_axis(
        alphabets,
        rng.integers(NOISE_ALPHABET_SIZE, size=(WINDOW_BYTES, NOISE_WINDOWS)),
        axis=0,
    )


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    filters_per_width: int,
    seed: int,
) -> ByteNetwork:
    """Train with Adam on class-balanced random crops. Short crops help the network generalize to short texts."""
    rng = np.random.default_rng(seed)
    network = init_network(labels.max() + 1, filters_per_width, rng)
    mask = _filter_mask(filters_per_width)
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    sample_weights = 1 / np.bincount(labels)[labels]
    byte_to_id = np.where(
        np.bincount(data, minlength=PADDING_ID), np.arange(PADDING_ID), UNKNOWN_BYTE
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network]

    for step, indices in enumerate(
        rng.choice(
            len(texts), (steps, BATCH_WINDOWS), p=sample_weights / sample_weights.sum()
        ),
        1,
    ):
        lengths = np.minimum(
            sizes[indices], rng.integers(MIN_CROP_BYTES, WINDOW_BYTES + 1, len(indices))
        )
        starts = offsets[indices] + rng.integers(sizes[indices] - lengths + 1)
        windows = np.hstack(
            [
                extract_windows(data, starts, lengths),
                byte_to_id[_generate_noise_windows(rng)],
            ]
        )
        gradients = network.gradients(
            windows, np.append(labels[indices], [NOISE_LABEL] * NOISE_WINDOWS)
        )
        gradients = gradients._replace(filters=gradients.filters * mask)

        beta1, beta2 = ADAM_DECAYS
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    network.embedding[:PADDING_ID] = network.embedding[byte_to_id]
    return network
