"""A small byte-level convolutional text classifier and its training loop, implemented in NumPy.

Bytes are embedded and split into overlapping chunks. Each learned filter is convolved over a chunk and max-pooled.
A hidden layer maps the pooled features to the chunk's logit. The predicted probability for a text is the sigmoid
of the mean logit over its chunks.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from clerkwork.llm.texts import lengths_to_offsets, positions_within_ranges

CHUNK_BYTES = 144
FILTER_BYTES = 4
# Chunks overlap by more than the filter width, so every convolution window fits entirely within some chunk.
CHUNK_STRIDE = 128
# Padding symbol for texts shorter than one chunk.
PADDING = 256
_CHUNKS_PER_BATCH = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and hyperparameters for training with Adam."""

    embedding_size: int = 6
    filters: int = 32
    hidden_units: int = 32
    steps: int = 500
    texts_per_step: int = 96
    chunks_per_text: int = 2
    learning_rate: float = 0.02
    weight_decay: float = 0.02
    seed: int = 0


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, at_most: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into evenly spaced chunks. Return one row of symbols per chunk and the chunk count per text.

    The chunks cover each text from its first byte to its last. If ``at_most`` caps the chunks per text, they are
    still spread across the whole text but may leave gaps.
    """
    excess_bytes = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    counts = np.clip(-(-excess_bytes // CHUNK_STRIDE) + 1, 1, at_most)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[text_idx] + positions_within_ranges(counts) * excess_bytes[
        text_idx
    ] // np.maximum(counts[text_idx] - 1, 1)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES
    )
    chunks = windows[starts].astype(np.int16)
    remaining_bytes = offsets[text_idx + 1] - starts
    is_partial = remaining_bytes < CHUNK_BYTES
    chunks[is_partial] = np.where(
        np.arange(CHUNK_BYTES) < remaining_bytes[is_partial, None],
        chunks[is_partial],
        PADDING,
    )
    return chunks, counts


class ByteNetwork(NamedTuple):
    """Network weights. The same structure is used to hold their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text ``data[offsets[i] : offsets[i + 1]]``."""
        chunks, counts = split_into_chunks(data, offsets)
        logits = np.empty(len(chunks))
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            pooled = np.full(
                (len(self.filters), len(chunks[batch])), -np.inf, np.float32
            )
            for window in self._windows(chunks[batch]):
                np.maximum(pooled, self.filters @ window, out=pooled)
            logits[batch] = self._head(pooled.T)[-1]
        return _sigmoid(
            np.add.reduceat(logits, lengths_to_offsets(counts)[:-1]) / counts
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute gradients of the mean log loss. Each text must have the same number of consecutive ``chunks``."""
        windows = self._windows(chunks)
        activations = self.filters @ np.ascontiguousarray(windows.T)
        max_idx = activations.argmax(axis=2)
        features, hidden, logits = self._head(
            np.take_along_axis(activations, max_idx[..., None], axis=2)[..., 0]
        )

        errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        d_logits = np.repeat(errors, len(chunks) // len(labels)) / len(chunks)
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_features = d_hidden @ self.hidden.T

        chunk_idx = np.arange(len(chunks))[:, None]
        symbols_at_max = chunks[
            chunk_idx[..., None], max_idx[..., None] + np.arange(FILTER_BYTES)
        ].ravel()
        d_symbols = (d_features[..., None] * self.filters).reshape(
            len(symbols_at_max), -1
        )
        return ByteNetwork(
            embedding=np.array(
                [
                    np.bincount(symbols_at_max, grads, PADDING + 1)
                    for grads in d_symbols.T
                ]
            ),
            filters=np.einsum("cf,cfw->fw", d_features, windows[max_idx, :, chunk_idx]),
            filter_bias=d_features.sum(axis=0),
            hidden=features.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=hidden.T @ d_logits,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return embedded convolution windows, indexed by position, weight and chunk, as views that share memory."""
        embed_dim = len(self.embedding)
        embedded = (
            self.embedding.take(chunks.T, axis=1)
            .swapaxes(0, 1)
            .reshape(CHUNK_BYTES * embed_dim, len(chunks))
        )
        return np.lib.stride_tricks.sliding_window_view(
            embedded, FILTER_BYTES * embed_dim, axis=0
        )[::embed_dim].swapaxes(1, 2)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features = pooled + self.filter_bias
        hidden = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        return features, hidden, hidden @ self.output + self.output_bias


def train_network(
    chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> ByteNetwork:
    """Train a network on the output of ``split_into_chunks`` with class-balanced sampling. Both labels must occur."""
    rng = np.random.default_rng(config.seed)
    network = _initialize_network(config, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    chunk_offsets = lengths_to_offsets(counts)[:-1]
    sampling_probs = 0.5 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (config.steps, config.texts_per_step), p=sampling_probs
    )
    for step, batch in enumerate(batches, start=1):
        chunk_idx = rng.integers(
            counts[batch, None], size=(len(batch), config.chunks_per_text)
        )
        grads = network.gradients(
            chunks[(chunk_offsets[batch, None] + chunk_idx).ravel()],
            np.float32(labels[batch]),
        )
        learning_rate = (
            config.learning_rate * min(step / 20, 1) * (1 - (step - 1) / config.steps)
        )
        for weights, grad, exp_avg, exp_avg_sq in zip(
            network, grads, first_moments, second_moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + config.weight_decay * weights)
    return network


def constant_network(label: int) -> ByteNetwork:
    """Build a network that predicts ``label`` with probability 1 for any input."""
    network = _initialize_network(
        TrainingConfig(embedding_size=1, filters=1, hidden_units=1),
        np.random.default_rng(0),
    )
    return network._replace(
        output=np.float32([0]), output_bias=np.float32([100 if label else -100])
    )


def _initialize_network(
    config: TrainingConfig, rng: np.random.Generator
) -> ByteNetwork:
    """Initialize random weights, scaled so that the pooled features start near zero."""
    fan_in = FILTER_BYTES * config.embedding_size
    embedding_std = 0.5
    weights = ByteNetwork(
        embedding=rng.normal(0, embedding_std, (config.embedding_size, PADDING + 1)),
        filters=rng.normal(0, fan_in**-0.5, (config.filters, fan_in)),
        filter_bias=np.full(config.filters, -2 * embedding_std),
        hidden=rng.normal(
            0, config.filters**-0.5, (config.filters, config.hidden_units)
        ),
        hidden_bias=np.full(config.hidden_units, 0.1),
        output=rng.normal(0, config.hidden_units**-0.5, config.hidden_units),
        output_bias=np.zeros(1),
    )
    return ByteNetwork(*map(np.float32, weights))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
