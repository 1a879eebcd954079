"""A GRU language model (Cho et al. 2014) over a fixed vocabulary, with a class-factored softmax.

    P(symbol | state) = P(class of the symbol | state) * P(symbol | its class, state)

Texts are concatenated into one symbol stream, where `END` terminates each text and resets the hidden state. The
stream is split into lanes (parallel sequences along the batch dimension) that are processed one window at a time,
with each lane's hidden state carried over between windows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from slotcast.llm.adam import Adam, Weights

CLASSES = CLASS_SIZE = 64
SYMBOLS = CLASSES * CLASS_SIZE
END = 0
EMBEDDING, HIDDEN = 16, 16
# Number of time steps for truncated backpropagation.
WINDOW = 16
MAX_LANES = 512

# Target number of updates per stream. Short streams use fewer lanes to approach it.
_UPDATES_PER_STREAM = 128
# Hidden states are in [-1, 1], so clipping output weights to this bound prevents overflow in the softmax.
_MAX_OUTPUT_WEIGHT = 64 / HIDDEN
_BLOCK_ROWS = 896
_LN_2 = math.log(2)


class _ForwardCache(NamedTuple):
    """A window's forward activations, cached for the backward pass and indexed by step, feature and lane."""

    embedded: np.ndarray
    carried: np.ndarray
    previous: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class GRU:
    """A GRU model. `output` weights hold one matrix per class, then one predicting the class, each with biases last."""

    weights: Weights

    @classmethod
    def untrained(cls, frequencies: np.ndarray, seed: int = 0) -> Self:
        """Initialize a model that predicts the unigram distribution regardless of context."""
        rng = np.random.default_rng(seed)
        priors = np.maximum(frequencies / frequencies.sum(), 1e-10).reshape(
            CLASSES, CLASS_SIZE
        )
        output = np.zeros((CLASSES + 1, HIDDEN + 1, CLASS_SIZE))
        output[:, -1] = np.log(
            np.vstack([priors / priors.sum(axis=1, keepdims=True), priors.sum(axis=1)])
        )
        weights = {
            "embedding": rng.normal(0, 0.1, (SYMBOLS, EMBEDDING)),
            "input": rng.normal(0, EMBEDDING**-0.5, (3 * HIDDEN, EMBEDDING)),
            "recurrent": rng.normal(0, 0.5 * HIDDEN**-0.5, (3 * HIDDEN, HIDDEN)),
            # Initialize the update gate biases to cover short to long timescales.
            "bias": np.concatenate([np.linspace(-2, 3, HIDDEN), np.zeros(2 * HIDDEN)])[
                :, None
            ],
            "output": output,
        }
        return cls({name: array.astype(np.float32) for name, array in weights.items()})

    def flat(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in self.weights.values()])

    def with_flat(self, values: np.ndarray) -> Self:
        """Return a model of the same shape with weights copied from `values`, ordered as in `flat`."""
        parts = np.split(
            values, np.cumsum([array.size for array in self.weights.values()])
        )
        pairs = zip(self.weights.items(), parts)
        return type(self)(
            {
                name: part.reshape(array.shape).astype(array.dtype)
                for (name, array), part in pairs
            }
        )

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each symbol given all preceding symbols in its text."""
        text_ends = np.flatnonzero(stream == END) + 1
        uniform_bounds = np.linspace(0, len(stream), MAX_LANES + 1)
        bounds = np.unique(
            [0, *text_ends[np.searchsorted(text_ends, uniform_bounds[1:])]]
        )
        log_probs = np.empty(len(stream), np.float32)
        state = self._blank_state(len(bounds) - 1)
        for positions, mask in _windows(bounds, WINDOW * MAX_LANES):
            states = self._forward(
                stream[positions - 1], state[:, : positions.shape[1]]
            ).states
            indices, symbols, features = _sort_by_class(states, stream[positions], mask)
            log_probs[positions.ravel()[indices]], state = (
                self._output_layer(features, symbols),
                states[-1],
            )
        return log_probs

    def train(
        self, stream: np.ndarray, optimizer: Adam, start_lr: float, end_lr: float
    ) -> None:
        """Train for one epoch using truncated backpropagation through time, with one update per window."""
        num_lanes = int(
            np.clip(len(stream) // (WINDOW * _UPDATES_PER_STREAM), 16, MAX_LANES)
        )
        bounds = np.unique(np.linspace(0, len(stream), num_lanes + 1).astype(np.int64))
        state = self._blank_state(len(bounds) - 1)
        num_processed = 0
        for positions, mask in _windows(bounds, WINDOW * num_lanes):
            state = state[:, : positions.shape[1]]
            gradients, state = self.gradients(
                stream[positions - 1], stream[positions], mask, state
            )
            lr_scale = positions.size / (WINDOW * num_lanes)
            optimizer.step(
                gradients,
                lr_scale
                * (start_lr + (end_lr - start_lr) * num_processed / len(stream)),
            )
            output_weights = self.weights["output"][:, :-1]
            np.clip(
                output_weights,
                -_MAX_OUTPUT_WEIGHT,
                _MAX_OUTPUT_WEIGHT,
                out=output_weights,
            )
            num_processed += positions.size

    def gradients(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of a window's summed cross-entropy and its final state. Inputs are (step, lane)."""
        cache = self._forward(inputs, state)
        d_output, d_states = self._output_gradients(cache.states, targets, mask)
        d_input = np.empty_like(cache.gates)
        d_recurrent = np.empty_like(cache.gates)
        d_state = np.zeros_like(state)
        recurrent_weights_t = np.ascontiguousarray(self.weights["recurrent"].T)
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, HIDDEN, -1)
            d_update, d_reset, d_candidate = d_input[step].reshape(3, HIDDEN, -1)
            d_state += d_states[step]
            d_carry = d_state * update
            d_state -= d_carry
            np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state, cache.states[step] - candidate, out=d_update)
            d_recurrent_candidate = np.multiply(
                d_candidate, reset, out=d_recurrent[step, 2 * HIDDEN :]
            )
            np.multiply(
                d_recurrent_candidate * cache.recurrent[step, 2 * HIDDEN :],
                1 - reset,
                out=d_reset,
            )
            d_recurrent[step, : 2 * HIDDEN] = d_input[step, : 2 * HIDDEN]
            d_state = (
                d_carry + recurrent_weights_t @ d_recurrent[step]
            ) * cache.carried[step]
        d_embedded = self.weights["input"].T @ d_input
        symbols = inputs.ravel().astype(np.intp)
        d_embedding_cols = [
            np.bincount(symbols, d_embedded[:, k].ravel(), SYMBOLS)
            for k in range(EMBEDDING)
        ]
        gradients = {
            "embedding": np.stack(d_embedding_cols, axis=1, dtype=state.dtype),
            "input": (d_input @ cache.embedded).sum(axis=0),
            "recurrent": (d_recurrent @ cache.previous.mT).sum(axis=0),
            "bias": d_input.sum(axis=0).sum(axis=1, keepdims=True),
            "output": d_output,
        }
        return gradients, cache.states[-1]

    def _blank_state(self, num_lanes: int) -> np.ndarray:
        return np.zeros((HIDDEN, num_lanes), self.weights["bias"].dtype)

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        embedded = self.weights["embedding"].take(inputs, axis=0)
        carry_mask = (inputs != END).astype(state.dtype)
        gates = self.weights["input"] @ embedded.mT
        gates += self.weights["bias"]
        recurrent = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for step in range(len(inputs)):
            state = np.multiply(state, carry_mask[step], out=prev_states[step])
            hidden_proj = np.matmul(
                self.weights["recurrent"], state, out=recurrent[step]
            )
            sigmoid_gates = gates[step, : 2 * HIDDEN]
            candidate = gates[step, 2 * HIDDEN :]
            sigmoid_gates += hidden_proj[: 2 * HIDDEN]
            _sigmoid_in_place(sigmoid_gates)
            candidate += sigmoid_gates[HIDDEN:] * hidden_proj[2 * HIDDEN :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                sigmoid_gates[:HIDDEN] * (state - candidate),
                out=states[step],
            )
        return _ForwardCache(
            embedded, carry_mask, prev_states, recurrent, gates, states
        )

    def _output_layer(
        self,
        features: np.ndarray,
        symbols: np.ndarray,
        gradients: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return the log-probabilities of `symbols`, which must be sorted by class.

        If `gradients` is given, the weight and feature gradients are accumulated into it. The softmax forward and
        backward passes run together on each block of rows while it is still in the CPU cache.
        """
        classes, class_offsets = np.divmod(symbols, CLASS_SIZE)
        bounds = np.searchsorted(classes, np.arange(CLASSES + 1)).tolist()
        log2_probs = np.zeros(len(symbols), features.dtype)
        ones = np.ones(CLASS_SIZE, features.dtype)
        row_starts = np.arange(_BLOCK_ROWS) * CLASS_SIZE
        # Work in base 2 because exp2 is faster than exp.
        weights_base2 = self.weights["output"] / _LN_2
        weights_t = (
            np.ascontiguousarray(self.weights["output"][:, :-1].mT)
            if gradients
            else None
        )
        for head, (start, end) in enumerate([*pairwise(bounds), (0, len(symbols))]):
            for block_start in range(start, end, _BLOCK_ROWS):
                rows = slice(block_start, min(block_start + _BLOCK_ROWS, end))
                scores = features[rows] @ weights_base2[head]
                target_indices = (
                    row_starts[: len(scores)]
                    + (class_offsets if head < CLASSES else classes)[rows]
                )
                target_logits = scores.take(target_indices)
                exp_sums = np.exp2(scores, out=scores) @ ones
                log2_probs[rows] += target_logits - np.log2(exp_sums)
                if gradients:
                    scores.ravel()[target_indices] -= exp_sums
                    gradients[0][head] += (features[rows].T / exp_sums) @ scores
                    gradients[1][rows] += scores @ weights_t[head] / exp_sums[:, None]
        return log2_probs * _LN_2

    def _output_gradients(
        self, states: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients with respect to the output weights and hidden states."""
        indices, symbols, features = _sort_by_class(states, targets, mask)
        d_output = np.zeros_like(self.weights["output"])
        d_features = np.zeros((len(indices) + 1, HIDDEN), states.dtype)
        self._output_layer(features, symbols, (d_output, d_features))
        # Padding positions past the end of a lane map to the extra all-zero row.
        rows = np.full(targets.shape, len(indices))
        rows.put(indices, np.arange(len(indices)))
        return d_output, d_features.take(rows, axis=0).mT


def _sort_by_class(
    states: np.ndarray, targets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a window's valid flat indices, targets and states (with a bias term of 1), sorted by target class."""
    indices = np.flatnonzero(mask)
    indices = indices[
        np.argsort(
            (targets.take(indices) // CLASS_SIZE).astype(np.uint8), kind="stable"
        )
    ]
    features = np.ones((*targets.shape, HIDDEN + 1), states.dtype)
    features[:, :, :HIDDEN] = states.mT
    return (
        indices,
        targets.take(indices),
        features.reshape(-1, HIDDEN + 1).take(indices, axis=0),
    )


def _windows(bounds: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (step, lane) arrays of about `size` stream positions with a validity mask. Exhausted lanes are dropped."""
    longest_first = np.argsort(-np.diff(bounds), kind="stable")
    starts = bounds[longest_first]
    lengths = np.diff(bounds)[longest_first]
    offset = 0
    while num_lanes := np.count_nonzero(lengths > offset):
        steps = np.arange(
            offset, min(offset + size // num_lanes, lengths[num_lanes // 2])
        )[:, None]
        yield starts[:num_lanes] + np.minimum(
            steps, lengths[:num_lanes] - 1
        ), steps < lengths[:num_lanes]
        offset += len(steps)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
