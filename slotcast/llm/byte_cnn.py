"""A byte-level convolutional network that predicts one probability per full text.

    bytes -> overlapping chunks -> embeddings -> convolution -> max pooling per chunk -> hidden layer per chunk
          -> mean and max pooling across chunks -> logistic output

Mean pooling captures how prevalent a feature is in a text, and max pooling whether it appears anywhere.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from slotcast.llm.adam import Adam, Weights
from slotcast.llm.arrays import flatten_bytes, lengths_to_offsets

EMBEDDING = 8
FILTER_BYTES = 5
FILTERS = 32
HIDDEN = 16
CHUNK_BYTES = 256
# Chunks overlap so that every convolution window fits within a single chunk.
CHUNK_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1

# Padding symbol for texts shorter than a chunk, outside the range of byte values.
_PADDING = 256
# Number of chunks convolved at once, chosen to keep the working set in the CPU cache.
_BLOCK = 16


class _Activations(NamedTuple):
    pooled: np.ndarray
    hidden: np.ndarray
    summary: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class ByteCNN:
    weights: Weights

    @classmethod
    def untrained(cls, prior: float, seed: int = 0) -> Self:
        """Initialize a network with random filters that predicts `prior` for every text."""
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 1, (_PADDING + 1, EMBEDDING)),
            "filters": rng.normal(
                0,
                (FILTER_BYTES * EMBEDDING) ** -0.5,
                (FILTERS, FILTER_BYTES * EMBEDDING),
            ),
            # Filter responses are roughly standard normal, so their maximum over a chunk is near 2.
            "filter_bias": np.full(FILTERS, -2.0),
            "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN),
            "output": np.zeros(2 * HIDDEN),
            "output_bias": np.log([prior / (1 - prior)]),
        }
        return cls({name: array.astype(np.float32) for name, array in weights.items()})

    def train(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        num_steps: int,
        batch_size: int,
        lr: float,
        seed: int,
    ) -> None:
        """Minimize cross-entropy with Adam over shuffled epochs, decaying the learning rate linearly to 0."""
        rng = np.random.default_rng(seed)
        optimizer = Adam(self.weights)
        num_epochs = -(-num_steps * batch_size // len(texts))
        indices = np.concatenate(
            [rng.permutation(len(texts)) for _ in range(num_epochs)]
        )
        for step, batch in enumerate(
            indices[: num_steps * batch_size].reshape(num_steps, batch_size)
        ):
            optimizer.step(
                self.gradients(texts.take(batch), labels[batch]),
                lr * (1 - step / num_steps),
            )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, bounds = split_into_chunks(texts)
        pooled = np.hstack(
            [responses.max(axis=2) for responses in self._convolve(chunks)]
        ).T
        return self._combine(pooled, bounds).probability

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy. They reach the embeddings only at each filter's argmax."""
        weights, (chunks, bounds) = self.weights, split_into_chunks(texts)
        maxima = [
            (responses.max(axis=2), responses.argmax(axis=2))
            for responses in self._convolve(chunks)
        ]
        pooled, argmax = (np.hstack(part).T for part in zip(*maxima))
        pooled, hidden, text_features, probability = self._combine(pooled, bounds)

        d_logit = ((probability - labels) / len(labels)).astype(hidden.dtype)
        counts = np.diff(bounds)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        is_max = hidden == text_features[text_idx, HIDDEN:]
        max_pool_grad = (
            is_max / np.add.reduceat(is_max, bounds[:-1], dtype=np.int64)[text_idx]
        )
        jacobian = (
            weights["output"][:HIDDEN] / counts[text_idx, None]
            + weights["output"][HIDDEN:] * max_pool_grad
        )
        d_hidden = (d_logit[text_idx, None] * jacobian * (1 - hidden**2)).astype(
            hidden.dtype
        )
        d_pooled = d_hidden @ weights["hidden"].T

        symbols = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            np.arange(len(chunks))[:, None], argmax
        ]
        windows = (
            weights["embedding"].take(symbols, axis=0).reshape(len(chunks), FILTERS, -1)
        )
        d_windows = (d_pooled[:, :, None] * weights["filters"]).reshape(-1, EMBEDDING)
        return {
            "embedding": np.stack(
                [
                    np.bincount(symbols.ravel(), part, _PADDING + 1)
                    for part in d_windows.T
                ],
                axis=1,
            ),
            "filters": np.einsum("cf,cfw->fw", d_pooled, windows),
            "filter_bias": d_pooled.sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logit @ text_features,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray):
        """Yield filter responses of shape (filter, chunk, position), one block of chunks at a time."""
        for start in range(0, len(chunks), _BLOCK):
            embedded = self.weights["embedding"].take(
                chunks[start : start + _BLOCK], axis=0
            )
            flat = embedded.reshape(len(embedded), -1)
            windows = sliding_window_view(flat, FILTER_BYTES * EMBEDDING, axis=1)[
                :, ::EMBEDDING
            ]
            windows = np.ascontiguousarray(windows).reshape(
                -1, FILTER_BYTES * EMBEDDING
            )
            yield (self.weights["filters"] @ windows.T).reshape(
                FILTERS, -1, CHUNK_STRIDE
            )

    def _combine(self, maxima: np.ndarray, bounds: np.ndarray) -> _Activations:
        weights = self.weights
        pooled = maxima + weights["filter_bias"]
        hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
        mean = (
            np.add.reduceat(hidden, bounds[:-1], dtype=np.float64)
            / np.diff(bounds)[:, None]
        )
        text_features = np.hstack([mean, np.maximum.reduceat(hidden, bounds[:-1])])
        logit = text_features @ weights["output"] + weights["output_bias"]
        return _Activations(
            pooled, hidden, text_features, np.exp(-np.logaddexp(0, -logit))
        )


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return chunks covering every byte, one per row, and each text's starting row offset plus the final end offset.

    Every text has at least one chunk. A text's last chunk is shifted back to align with the end of the text.
    """
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 - (-last_start // CHUNK_STRIDE)
    bounds = lengths_to_offsets(counts)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    starts = np.minimum(
        (np.arange(bounds[-1]) - bounds[text_idx]) * CHUNK_STRIDE, last_start[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        offsets[text_idx] + starts
    ].astype(np.uint16)
    padded_rows = np.flatnonzero(lengths[text_idx] < CHUNK_BYTES)
    chunks[padded_rows] = np.where(
        np.arange(CHUNK_BYTES) < lengths[text_idx[padded_rows], None],
        chunks[padded_rows],
        _PADDING,
    )
    return chunks, bounds
