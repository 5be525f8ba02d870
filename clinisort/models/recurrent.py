"""The two-layer bidirectional LSTM: embedding, two recurrent layers, a dense layer and a softmax.

This is only the arithmetic on one batch. Inside a layer, arrays are laid out as (step, feature, sequence). Each
direction runs by itself, so that its matrix and state stay in the processor's cache.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from clinisort.functions.sequences import PADDING_INDEX, SEQUENCE_LENGTH
from clinisort.labels import LABELS
from clinisort.models.classifier import Weights, score_gradient, softmax

SCORING_BATCH_SIZE = 64
# The LSTM units times the steps of all sequences that one task scores: some seconds of work.
UNIT_STEPS_PER_TASK = 120_000_000

_DIRECTIONS = ("forward", "backward")
_WEIGHT_TYPES = ("kernel", "recurrent", "bias")
# What a step works out: the four gates, in the order of a layer's columns, then the cell and its tanh.
_INNER = _INPUT, _FORGET, _VALUE, _OUTPUT, _CELL, _SQUASHED = range(6)
# Back-propagation works out the derivatives of this many steps at a time, few enough to stay in the cache.
_BLOCK_STEPS = 8
# Too small to matter, but keeps gradients that fade over the padding from turning subnormal, which is slow.
_GRADIENT_FLOOR = 1e-16


class _LSTMDirection:
    """One direction of an LSTM layer, and the state that a batch has reached in it."""

    def __init__(self, weights: Weights, name: str, batch: int):
        self.name = name
        self.matrix = np.vstack([weights[f"{name}_{part}"] for part in _WEIGHT_TYPES])
        self.units = self.matrix.shape[1] // 4
        self.width = len(self.matrix) - self.units - 1
        # What a step multiplies with the matrix: its input, the last hidden state and 1 for the bias.
        self.fed = np.zeros((len(self.matrix), batch), self.matrix.dtype)
        self.fed[-1] = 1
        self.hidden = self.fed[self.width : -1]
        self.inner = np.zeros((len(_INNER), self.units, batch), self.matrix.dtype)

    def steps(self, *inputs: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Advance through the inputs, their features side by side. Each step overwrites the hidden state it yields."""
        write, keep, value, show, cell, squashed = self.inner
        gates = self.inner[:_CELL].reshape(4 * self.units, -1)
        # sigmoid(x) is (tanh(x / 2) + 1) / 2, so one tanh serves all four gates.
        per_gate = np.repeat(
            np.array([[0.5], [0.5], [1], [0.5]], gates.dtype), self.units, axis=0
        )
        matrix = np.ascontiguousarray(self.matrix.T * per_gate)
        scale = per_gate + np.zeros_like(gates)
        shift = 1 - scale
        places = np.split(self.fed[: self.width], len(inputs))
        for parts in zip(*inputs, strict=True):
            for place, part in zip(places, parts):
                place[...] = part
            np.matmul(matrix, self.fed, out=gates)
            np.tanh(gates, out=gates)
            gates *= scale
            gates += shift
            cell *= keep
            cell += write * value
            np.tanh(cell, out=squashed)
            yield np.multiply(show, squashed, out=self.hidden)

    def states(self, *inputs: Sequence[np.ndarray]) -> list[np.ndarray]:
        return [hidden.copy() for hidden in self.steps(*inputs)]

    def last_state(self, *inputs: Sequence[np.ndarray]) -> np.ndarray:
        *_, hidden = self.steps(*inputs)
        return hidden


class _DirectionTrace(_LSTMDirection):
    """A direction that has run through ``inputs`` and remembers its state after 0, 1, 2 and more steps."""

    def __init__(self, weights: Weights, name: str, inputs: np.ndarray):
        super().__init__(weights, name, inputs.shape[2])
        self.inputs = inputs
        self.hidden_after = np.zeros(
            (len(inputs) + 1, *self.hidden.shape), inputs.dtype
        )
        self.inner_after = np.zeros((len(inputs) + 1, *self.inner.shape), inputs.dtype)
        for step, hidden in enumerate(self.steps(inputs), 1):
            self.hidden_after[step], self.inner_after[step] = hidden, self.inner
        self.outputs = self.hidden_after[1:]

    def backward(self, d_outputs: np.ndarray) -> tuple[np.ndarray, Weights]:
        """Given the gradient of the outputs, that of the inputs and of the direction's weights."""
        kernel, recurrent, _ = np.split(self.matrix, [self.width, -1])
        d_inputs = np.empty(self.inputs.shape, self.inputs.dtype)
        d_matrix = np.zeros_like(self.matrix)
        d_cell = from_next = 0
        for first in reversed(range(0, len(d_outputs), _BLOCK_STEPS)):
            block = slice(first, min(first + _BLOCK_STEPS, len(d_outputs)))
            write, keep, value, show, _, squashed = self.inner_after[1:][
                block
            ].swapaxes(0, 1)
            earlier = self.inner_after[block, _CELL]
            hidden = self.hidden_after[block]
            into_cell = show * (1 - squashed**2)
            # Each gate's own derivative for the whole block at once; the loop scales it by what flows back.
            local = [
                value * write * (1 - write),
                earlier * keep * (1 - keep),
                write * (1 - value**2),
            ]
            by_gate = np.stack([*local, squashed * show * (1 - show)], axis=1)
            d_gates = by_gate.reshape(len(by_gate), 4 * self.units, -1)
            for step in reversed(range(len(by_gate))):
                d_state = d_outputs[first + step] + from_next
                d_cell += d_state * into_cell[step]
                by_gate[step, :_OUTPUT] *= d_cell
                by_gate[step, _OUTPUT] *= d_state
                from_next = recurrent @ d_gates[step]
                d_cell *= keep[step]
            fed = np.concatenate(
                [self.inputs[block], hidden, np.ones_like(hidden[:, :1])], axis=1
            )
            d_matrix += np.hstack(fed) @ np.hstack(d_gates).T
            np.matmul(kernel, d_gates, out=d_inputs[block])
        parts = zip(_WEIGHT_TYPES, np.split(d_matrix, [self.width, -1]))
        return d_inputs, {f"{self.name}_{part}": rows for part, rows in parts}


class _BidirectionalLayer:
    """One recorded pass of a batch through both directions of a layer. ``each`` is the ``map`` that runs them."""

    def __init__(self, weights: Weights, name: str, inputs: np.ndarray, each: Callable):
        self.each = each
        names = [f"{name}_{way}" for way in _DIRECTIONS]
        self.ways = list(
            each(partial(_DirectionTrace, weights), names, [inputs, inputs[::-1]])
        )

    def backward(self, d_outputs: Sequence[np.ndarray]) -> tuple[np.ndarray, Weights]:
        """Given the gradient of each direction's outputs in its own order, that of the inputs and of the weights."""
        (d_inputs, of_forward), (d_reversed, of_backward) = self.each(
            _DirectionTrace.backward, self.ways, d_outputs
        )
        d_inputs += d_reversed[::-1]
        return d_inputs, of_forward | of_backward


@dataclass(frozen=True)
class Recurrent:
    """Layer widths for new weights (stored ones bring their own), dropout rates and the scoring batch size.

    Every sequence is padded in front to ``sequence_length`` steps, and padding is read like any other token.
    """

    embedding: int = 128
    first_units: int = 128
    second_units: int = 64
    dense_units: int = 64
    input_dropout: float = 0.2
    output_dropout: float = 0.3
    dense_dropout: float = 0.5
    sequence_length: int = SEQUENCE_LENGTH
    batch_size: int = SCORING_BATCH_SIZE

    word_matrix = "embedding"

    def initial_weights(
        self, vocabulary_size: int, random: np.random.Generator
    ) -> Weights:
        def glorot(rows: int, columns: int) -> np.ndarray:
            return random.uniform(-1, 1, (rows, columns)) * np.sqrt(
                6 / (rows + columns)
            )

        weights = {
            "embedding": random.uniform(-0.05, 0.05, (vocabulary_size, self.embedding)),
            "dense_kernel": glorot(2 * self.second_units, self.dense_units),
            "dense_bias": np.zeros((1, self.dense_units)),
            "output_kernel": glorot(self.dense_units, len(LABELS)),
            "output_bias": np.zeros((1, len(LABELS))),
        }
        layers = {
            "lstm1": (self.embedding, self.first_units),
            "lstm2": (2 * self.first_units, self.second_units),
        }
        for name, (width, units) in layers.items():
            for way in _DIRECTIONS:
                weights[f"{name}_{way}_kernel"] = glorot(width, 4 * units)
                weights[f"{name}_{way}_recurrent"] = np.linalg.qr(
                    random.normal(size=(4 * units, units))
                ).Q.T
                weights[f"{name}_{way}_bias"] = np.repeat(
                    [[0.0, 1.0, 0.0, 0.0]], units, axis=1
                )
        return {
            name: np.ascontiguousarray(matrix, np.float32)
            for name, matrix in weights.items()
        }

    def task_rows(self, weights: Weights, lengths: Sequence[int]) -> int:
        units = sum(
            len(matrix)
            for name, matrix in weights.items()
            if name.endswith("_recurrent")
        )
        return max(UNIT_STEPS_PER_TASK // (units * sum(lengths)), 1)

    def predict(self, weights: Weights, sequences: pa.ListArray) -> np.ndarray:
        return self.predict_lengths(weights, sequences, [self.sequence_length])[0]

    def predict_lengths(
        self, weights: Weights, sequences: pa.ListArray, lengths: Sequence[int]
    ) -> np.ndarray:
        padding = _DirectionTrace(
            weights,
            "lstm1_forward",
            _lookup_embeddings(weights, np.full((max(lengths), 1), PADDING_INDEX)),
        )
        probabilities = np.empty((len(lengths), len(sequences), len(LABELS)))
        # Sequences of similar size have most of their padding in common.
        by_size = np.argsort(sequences.value_lengths().to_numpy(), kind="stable")
        for first in range(0, len(sequences), self.batch_size):
            rows = by_size[first : first + self.batch_size]
            probabilities[:, rows] = list(
                _predict_batch_probabilities(
                    weights, sequences.take(rows), lengths, padding
                )
            )
        return probabilities

    def gradients(
        self,
        weights: Weights,
        sequences: pa.ListArray,
        labels: np.ndarray,
        random: np.random.Generator,
        cores: int = 1,
    ) -> tuple[np.ndarray, Weights]:
        with ThreadPoolExecutor(len(_DIRECTIONS)) as pool:
            forward = _TrainingPass(
                self, weights, sequences, random, pool.map if cores > 1 else map
            )
            return forward.probabilities, forward.gradients(labels)


def _pad_sequences(sequences: pa.ListArray, steps: int) -> np.ndarray:
    """The indexes as (step, sequence), padded in front."""
    is_token = np.arange(steps)[:, None] >= steps - sequences.value_lengths().to_numpy()
    indexes = np.full(is_token.shape, PADDING_INDEX)
    indexes.T[is_token.T] = sequences.flatten().to_numpy()
    return indexes


def _lookup_embeddings(weights: Weights, indexes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(weights["embedding"][indexes].swapaxes(1, 2))


def _apply_dense_layer(weights: Weights, summary: np.ndarray) -> np.ndarray:
    return np.maximum(summary @ weights["dense_kernel"] + weights["dense_bias"], 0)


def _apply_output_layer(weights: Weights, dense: np.ndarray) -> np.ndarray:
    return softmax(dense @ weights["output_kernel"] + weights["output_bias"])


def _predict_batch_probabilities(
    weights: Weights,
    sequences: pa.ListArray,
    lengths: Sequence[int],
    padding: _DirectionTrace,
) -> Iterator[np.ndarray]:
    """One batch's class probabilities under each length, without dropout. States that must be equal are shared.

    Ahead of the batch's first token, the first layer's forward states are those of ``padding``. Its backward states
    start at the last token, so those of the greatest length begin with those of every other.
    """
    direction = partial(_LSTMDirection, weights, batch=len(sequences))
    embedded = _lookup_embeddings(
        weights, _pad_sequences(sequences, sequences.value_lengths().to_numpy().max())
    )
    all_backward = direction("lstm1_backward").states(
        [*embedded[::-1], *padding.inputs[len(embedded) :]]
    )
    for length in lengths:
        tokens = embedded[-length:]
        first = direction("lstm1_forward")
        shared = length - len(tokens)
        first.hidden[:], first.inner[:] = (
            padding.hidden_after[shared],
            padding.inner_after[shared],
        )
        forward = [*padding.outputs[:shared], *first.states(tokens)]
        backward = all_backward[:length]
        summary = [
            direction("lstm2_forward").last_state(forward, backward[::-1]),
            direction("lstm2_backward").last_state(forward[::-1], backward),
        ]
        yield _apply_output_layer(
            weights, _apply_dense_layer(weights, np.vstack(summary).T)
        )


class _TrainingPass:
    """One training batch on its way through the network, with dropout."""

    def __init__(
        self,
        network: Recurrent,
        weights: Weights,
        sequences: pa.ListArray,
        random: np.random.Generator,
        each: Callable,
    ):
        self.weights = weights
        self.random = random
        self.dropouts = []
        self.indexes = _pad_sequences(sequences, network.sequence_length)
        embedded = self._dropped(
            _lookup_embeddings(weights, self.indexes), network.input_dropout
        )
        self.first = _BidirectionalLayer(weights, "lstm1", embedded, each)
        forward, backward = self.first.ways
        per_position = np.concatenate([forward.outputs, backward.outputs[::-1]], axis=1)
        per_position = self._dropped(
            per_position, network.output_dropout, network.input_dropout
        )
        self.second = _BidirectionalLayer(weights, "lstm2", per_position, each)
        self.summary = self._dropped(
            np.vstack([way.hidden for way in self.second.ways]).T,
            network.output_dropout,
        )
        self.dense = self._dropped(
            _apply_dense_layer(weights, self.summary), network.dense_dropout
        )
        self.probabilities = _apply_output_layer(weights, self.dense)

    def _dropped(self, values: np.ndarray, *rates: float) -> np.ndarray:
        kept = math.prod(1 - rate for rate in rates)
        self.dropouts.append(
            (self.random.random(values.shape, np.float32) < kept)
            / values.dtype.type(kept)
        )
        return values * self.dropouts[-1]

    def gradients(self, labels: np.ndarray) -> Weights:
        """Back-propagation of the mean cross-entropy, from the output layer down to the embedding."""
        kept_embedded, kept_per_position, kept_summary, kept_dense = self.dropouts
        d_scores = score_gradient(self.probabilities, labels)
        d_dense = (
            d_scores @ self.weights["output_kernel"].T * kept_dense * (self.dense > 0)
        )
        d_summary = d_dense @ self.weights["dense_kernel"].T * kept_summary
        d_states = np.full(
            (len(self.indexes), *d_summary.T.shape), _GRADIENT_FLOOR, d_dense.dtype
        )
        d_states[-1] = d_summary.T
        d_per_position, of_second = self.second.backward(np.split(d_states, 2, axis=1))
        d_per_position *= kept_per_position
        d_forward, d_backward = np.split(d_per_position, 2, axis=1)
        d_embedded, of_first = self.first.backward([d_forward, d_backward[::-1]])
        words = self.indexes.ravel()
        vocabulary_size = len(self.weights["embedding"])
        by_feature = (d_embedded * kept_embedded).swapaxes(0, 1)
        return {
            "embedding": np.stack(
                [np.bincount(words, d.ravel(), vocabulary_size) for d in by_feature],
                axis=1,
            ),
            **of_first,
            **of_second,
            "dense_kernel": self.summary.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0, keepdims=True),
            "output_kernel": self.dense.T @ d_scores,
            "output_bias": d_scores.sum(axis=0, keepdims=True),
        }
