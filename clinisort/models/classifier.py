"""A trained classifier of any architecture, with DataFrame scoring and evaluation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinisort.functions.literals import quoted
from clinisort.functions.probabilities import cross_entropy, argmax_label
from clinisort.labels import PROBABILITY_COLUMNS
from clinisort.models.vocabulary import Vocabulary
from clinisort.operators.sizing import repartition_by_row_count

Weights = dict[str, np.ndarray]

_PROBABILITIES_TYPE = (
    f"struct<{', '.join(f'{name}: double' for name in PROBABILITY_COLUMNS)}>"
)


class Architecture(Protocol):
    """A model's computations on one batch of token ID sequences. Spark handles distribution."""

    # Number of tokens the model reads, counted from the end of the text.
    sequence_length: int
    # Name of the weight matrix with one row per vocabulary index.
    word_matrix: str

    def initial_weights(
        self, vocabulary_size: int, rng: np.random.Generator
    ) -> Weights:
        """Return the initial weight matrices, keyed by name."""

    def task_rows(self, weights: Weights, lengths: Sequence[int]) -> int | None:
        """Return the maximum rows per task when scoring at all ``lengths``, or None if a task can score a whole split."""

    def predict(self, weights: Weights, sequences: pa.ListArray) -> np.ndarray:
        """Return one row of class probabilities per sequence."""

    def predict_lengths(
        self, weights: Weights, sequences: pa.ListArray, lengths: Sequence[int]
    ) -> np.ndarray:
        """Return stacked predictions for each sequence length. Sequences must not exceed ``max(lengths)``."""

    def gradients(
        self,
        weights: Weights,
        sequences: pa.ListArray,
        labels: np.ndarray,
        rng: np.random.Generator,
        cores: int = 1,
    ) -> tuple[np.ndarray, Weights]:
        """Return the batch's training-mode probabilities and the gradient of its mean cross-entropy.

        May use up to ``cores`` threads. The result does not depend on the thread count.
        """


class Evaluation(NamedTuple):
    """Evaluation metrics for a model. Accuracy and loss are 0 for empty input."""

    rows: int
    accuracy: float
    loss: float


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def score_gradient(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean cross-entropy with respect to the scores (logits)."""
    return (
        probabilities
        - np.eye(probabilities.shape[1], dtype=probabilities.dtype)[labels]
    ) / len(labels)


def _probabilities_to_struct(probabilities: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        list(np.ascontiguousarray(probabilities.T, np.float64)),
        names=PROBABILITY_COLUMNS,
    )


def _evaluation_metrics() -> list[Column]:
    """Return the ``Evaluation`` aggregate expressions for scored rows with a ``label_raw`` column."""
    return [
        F.expr("count(1) AS rows"),
        F.expr(
            "coalesce(avg(CAST(predicted_label = label_raw AS double)), 0) AS accuracy"
        ),
        F.coalesce(F.avg(cross_entropy("label_raw")), F.lit(0.0)).alias("loss"),
    ]


@dataclass(frozen=True)
class Classifier:
    """A model's vocabulary and weights. Their size is bounded by the vocabulary cap, regardless of data volume."""

    architecture: Architecture
    vocabulary: Vocabulary
    weights: Weights

    def with_sequence_length(self, length: int | None) -> "Classifier":
        """Return a classifier with the same weights and the given sequence length. None keeps the current length."""
        if length is None:
            return self
        if length < 1:
            raise ValueError("The sequence length must be at least 1")
        return replace(
            self, architecture=replace(self.architecture, sequence_length=length)
        )

    def score(self, df: DataFrame, lengths: Sequence[int] = ()) -> DataFrame:
        """Add class probabilities and ``predicted_label`` to a DataFrame with a ``clean_text`` column.

        If ``lengths`` is given, score all of them in one pass and add one ``length_<n>`` struct per length.
        Cheap models never shuffle. Expensive ones count the rows eagerly and repartition if a task would get too many.
        """
        encoded_df = self.vocabulary.encode(
            self._dealt_out(df, lengths), max(self._lengths(lengths))
        )
        return self.score_sequences(encoded_df, lengths, deal_out=False).drop(
            "token_ids"
        )

    def score_sequences(
        self, df: DataFrame, lengths: Sequence[int] = (), deal_out: bool = True
    ) -> DataFrame:
        """Like ``score``, for ``token_ids`` encoded with this model's vocabulary. ``deal_out`` allows repartitioning."""
        df = self._dealt_out(df, lengths) if deal_out else df
        architecture = self.architecture
        sequence_lengths = self._lengths(lengths)
        names = [f"length_{length}" for length in sequence_lengths]
        broadcast_weights = df.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf(
            f"struct<{', '.join(f'{name}: {_PROBABILITIES_TYPE}' for name in names)}>"
        )
        def class_probabilities(sequences: pa.Array) -> pa.Array:
            probabilities_by_length = architecture.predict_lengths(
                broadcast_weights.value, sequences, sequence_lengths
            )
            return pa.StructArray.from_arrays(
                list(map(_probabilities_to_struct, probabilities_by_length)),
                names=names,
            )

        scored_df = df.withColumn("_all", class_probabilities("token_ids"))
        output_cols = [*PROBABILITY_COLUMNS, "predicted_label"]
        for name in names:
            scored_df = scored_df.select("*", f"_all.{name}.*").withColumn(
                "predicted_label", argmax_label()
            )
            if lengths:
                scored_df = scored_df.withColumn(name, F.struct(*output_cols)).drop(
                    *output_cols
                )
        return scored_df.drop("_all")

    def _dealt_out(self, df: DataFrame, lengths: Sequence[int]) -> DataFrame:
        return repartition_by_row_count(
            df, self.architecture.task_rows(self.weights, self._lengths(lengths))
        )

    def _lengths(self, lengths: Sequence[int]) -> list[int]:
        """Validate, deduplicate and sort ``lengths``, defaulting to the model's sequence length."""
        return sorted(
            {
                self.with_sequence_length(length).architecture.sequence_length
                for length in lengths or [None]
            }
        )

    def evaluate(self, examples_df: DataFrame) -> Evaluation:
        """Compute accuracy and mean cross-entropy on rows with ``token_ids`` and ``label_raw``."""
        return Evaluation(
            *self.score_sequences(examples_df).agg(*_evaluation_metrics()).first()
        )


def compare_models(
    models: Mapping[str, Classifier], examples_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute ``rows``, ``accuracy`` and ``loss`` per ``model`` name and group in one pass over the examples.

    All models must share the vocabulary used to encode the examples' ``token_ids``.
    """
    output_cols = ["predicted_label", *PROBABILITY_COLUMNS]
    for i, (name, model) in enumerate(models.items()):
        prediction = F.expr(
            f"struct({quoted(name)} AS model, {', '.join(output_cols)})"
        )
        examples_df = (
            model.score_sequences(examples_df)
            .withColumn(f"_answer_{i}", prediction)
            .drop(*output_cols)
        )
    structs = ", ".join(f"_answer_{i}" for i in range(len(models)))
    return (
        examples_df.selectExpr("*", f"inline(array({structs}))")
        .groupBy("model", *group_cols)
        .agg(*_evaluation_metrics())
    )
