"""Linear classifier: each class score is the class bias plus the sum of the token weights."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clinisort.functions.sequences import SEQUENCE_LENGTH
from clinisort.labels import LABELS
from clinisort.models.classifier import Weights, score_gradient, softmax


def _sum_rows_by_group(
    values: np.ndarray, groups: np.ndarray, group_count: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, group_count) for column in values.T], axis=1
    )


def _flatten_sequences(sequences: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and token ID of every token in the batch."""
    return sequences.value_parent_indices().to_numpy(), sequences.flatten().to_numpy()


@dataclass(frozen=True)
class Linear:
    """Linear architecture with two weight matrices: ``words`` (one row per vocabulary index) and ``bias`` (one row)."""

    sequence_length: int = SEQUENCE_LENGTH

    word_matrix = "words"

    def initial_weights(
        self, vocabulary_size: int, rng: np.random.Generator | None = None
    ) -> Weights:
        return {
            "words": np.zeros((vocabulary_size, len(LABELS))),
            "bias": np.zeros((1, len(LABELS))),
        }

    def task_rows(self, weights: Weights, lengths: Sequence[int]) -> None:
        return None

    def scores(self, weights: Weights, sequences: pa.ListArray) -> np.ndarray:
        row_ids, token_ids = _flatten_sequences(sequences)
        return (
            _sum_rows_by_group(
                weights["words"].take(token_ids, axis=0), row_ids, len(sequences)
            )
            + weights["bias"]
        )

    def predict(self, weights: Weights, sequences: pa.ListArray) -> np.ndarray:
        return softmax(self.scores(weights, sequences))

    def predict_lengths(
        self, weights: Weights, sequences: pa.ListArray, lengths: Sequence[int]
    ) -> np.ndarray:
        row_ids, token_ids = _flatten_sequences(sequences)
        pos_from_end = sequences.value_lengths().to_numpy().cumsum()[
            row_ids
        ] - np.arange(len(row_ids))
        token_weights = weights["words"].take(token_ids, axis=0)
        sums = [
            _sum_rows_by_group(
                token_weights[pos_from_end <= n],
                row_ids[pos_from_end <= n],
                len(sequences),
            )
            for n in lengths
        ]
        return np.stack([softmax(weight_sum + weights["bias"]) for weight_sum in sums])

    def gradients(
        self,
        weights: Weights,
        sequences: pa.ListArray,
        labels: np.ndarray,
        rng: np.random.Generator | None = None,
        cores: int = 1,
    ) -> tuple[np.ndarray, Weights]:
        probabilities = self.predict(weights, sequences)
        d_scores = score_gradient(probabilities, labels)
        row_ids, token_ids = _flatten_sequences(sequences)
        d_words = _sum_rows_by_group(
            d_scores[row_ids], token_ids, len(weights["words"])
        )
        return probabilities, {
            "words": d_words,
            "bias": d_scores.sum(axis=0, keepdims=True),
        }
