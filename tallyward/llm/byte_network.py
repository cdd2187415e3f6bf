"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer to produce a score. The mean chunk score plus a
bias is the text's logit. Activation memory does not grow with text length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyward.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tallyward.llm.texts import Texts

CHUNK = 256
WIDTH = 5
DIMENSIONS = 8
FILTERS = 32
HIDDEN = 32
# Chunks overlap by more than the filter width, so the convolution covers every text position.
STRIDE = CHUNK - 16
_PAD_TOKEN = 256
_CHUNK_BATCH_SIZE = 16
# Standard decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = 0.9, 0.999


def count_chunks(texts: Texts) -> np.ndarray:
    return 1 + -(-np.maximum(np.diff(texts.offsets) - CHUNK, 0) // STRIDE)


def extract_chunks(
    texts: Texts, text_ids: np.ndarray, chunk_indices: np.ndarray
) -> np.ndarray:
    """Return one row of byte tokens per chunk.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """
    text_starts = texts.offsets[text_ids]
    text_ends = texts.offsets[text_ids + 1]
    starts = np.maximum(
        np.minimum(text_starts + STRIDE * chunk_indices, text_ends - CHUNK), text_starts
    )
    positions = starts[:, None] + np.arange(CHUNK)
    chunks = np.full(positions.shape, _PAD_TOKEN, np.int16)
    in_bounds = positions < text_ends[:, None]
    chunks[in_bounds] = texts.data[positions[in_bounds]]
    return chunks


class ByteNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize a network that predicts a probability of 0.5 for every text."""
        weights = (
            rng.normal(0, 0.3, (_PAD_TOKEN + 1, DIMENSIONS)),
            rng.normal(0, (WIDTH * DIMENSIONS) ** -0.5, (FILTERS, WIDTH * DIMENSIONS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def probabilities(self, texts: Texts) -> np.ndarray:
        counts = count_chunks(texts)
        offsets = lengths_to_offsets(counts)
        text_ids = offsets_to_segment_ids(offsets)
        chunk_indices = concat_ranges(0, counts)
        scores = np.empty(offsets[-1])
        for start in range(0, len(text_ids), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            feature_maps = self._responses(
                extract_chunks(texts, text_ids[batch], chunk_indices[batch])
            )
            scores[batch] = self._activations(feature_maps.max(axis=2).T) @ self.output
        return _sigmoid(segment_sums(scores, offsets) / counts + self.bias)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute mean log loss gradients. ``chunks`` has shape (texts, chunks per text, CHUNK)."""
        chunks_per_text = chunks.shape[1]
        chunks = chunks.reshape(-1, CHUNK)
        feature_maps = self._responses(chunks)
        max_indices = feature_maps.argmax(axis=2).T
        pooled = feature_maps.max(axis=2).T
        activations = self._activations(pooled)
        logits = (activations @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.bias

        grad_logits = (_sigmoid(logits) - labels) / len(labels)
        grad_scores = np.repeat(grad_logits / chunks_per_text, chunks_per_text)
        grad_hidden = grad_scores[:, None] * self.output * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling backpropagates only to the bytes in each filter's argmax window.
        max_windows = sliding_window_view(chunks, WIDTH, axis=1)[
            np.arange(len(chunks))[:, None], max_indices
        ]
        inputs = self.embedding[max_windows].reshape(len(chunks), FILTERS, -1)
        grad_inputs = (grad_pooled[:, :, None] * self.filters).reshape(-1, DIMENSIONS)
        grad_embedding = [
            np.bincount(max_windows.ravel(), column, _PAD_TOKEN + 1)
            for column in grad_inputs.T
        ]
        return ByteNetwork(
            embedding=np.column_stack(grad_embedding),
            filters=np.einsum("cf,cfi->fi", grad_pooled, inputs),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_scores @ activations,
            bias=grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution feature maps, with shape (filters, chunks, positions)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, WIDTH * DIMENSIONS, axis=1)[
            :, ::DIMENSIONS
        ]
        feature_maps = self.filters @ windows.reshape(-1, WIDTH * DIMENSIONS).T
        return feature_maps.reshape(FILTERS, len(chunks), -1)

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def fit(
    examples: list[np.ndarray],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_shape: tuple[int, int] = (32, 4),
    learning_rate: float = 0.01,
) -> ByteNetwork:
    """Train with Adam on each example's chunks. ``batch_shape`` is (texts, chunks per text)."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not examples:
        return network
    chunks = np.concatenate(examples)
    offsets = lengths_to_offsets([len(example) for example in examples])
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, steps + 1):
        text_ids = rng.integers(len(examples), size=batch_shape[0])
        chunk_ids = rng.integers(
            offsets[text_ids, None], offsets[text_ids + 1, None], batch_shape
        )
        gradients = network.gradients(chunks[chunk_ids], labels[text_ids])
        step_size = learning_rate * min(1, 2 - 2 * step / steps)
        step_size *= (1 - _ADAM_BETAS[1] ** step) ** 0.5 / (1 - _ADAM_BETAS[0] ** step)
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
            second_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
