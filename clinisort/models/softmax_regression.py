"""Softmax regression: fit the linear classifier to convergence with L-BFGS on full-batch gradients summed by Spark.

Each step is a full pass over the data, so the step count determines the cost. MLlib's logistic regression
standardizes features, which works poorly for rare words under this penalty and takes several times as many steps.
"""

from collections import deque
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinisort.functions.sequences import UNKNOWN_INDEX
from clinisort.models.classifier import Classifier, Weights
from clinisort.models.linear import Linear
from clinisort.models.sums import as_matrices, flattened, sum_over_tasks
from clinisort.models.vocabulary import Vocabulary
from clinisort.operators.words import class_counts
from clinisort.sources.scratch import materialize_as_parquet

PENALTY = 0.005
# Stop once the gradient shows the objective is within this relative tolerance of its minimum.
TOLERANCE = 0.002
MAX_ITERATIONS = 500

# Bias for a class without training rows: finite, but low enough to give a probability of exactly 0.
_ABSENT_CLASS_BIAS = -10_000.0
_LBFGS_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


class NotConvergedError(RuntimeError):
    """Raised when the optimizer does not meet the convergence criterion, so there is no model to save."""


def fit_softmax_regression(
    df: DataFrame,
    vocabulary: Vocabulary,
    penalty: float = PENALTY,
    tolerance: float = TOLERANCE,
) -> tuple[Classifier, list[float]]:
    """Fit on rows with ``clean_text`` and ``label_raw``; return the model and the objective value per iteration.

    The objective is the mean cross-entropy plus ``penalty`` times the sum of the squared word weights.
    Out-of-vocabulary words do not contribute to the scores.
    """
    known_tokens_expr = f"array_remove(token_ids, {UNKNOWN_INDEX}) AS token_ids"
    examples_df = materialize_as_parquet(
        vocabulary.encode(df).selectExpr(known_tokens_expr, "label_raw"), "examples"
    )
    class_rows = np.array(examples_df.agg(*class_counts()).first())
    n_rows = max(class_rows.sum(), 1)
    priors = np.maximum(class_rows, 1)[None, :] / n_rows
    initial_weights = Linear().initial_weights(vocabulary.size)
    initial_weights["bias"] = np.where(
        class_rows > 0, np.log(priors), _ABSENT_CLASS_BIAS
    )
    word_mask = np.ones_like(initial_weights["words"])
    penalties = penalty * flattened(
        {"words": word_mask, "bias": np.zeros_like(priors)}, initial_weights
    )
    # The L2 penalty bounds the word weights' curvature from below. Biases are unpenalized; theirs grows with class size.
    min_curvature = (
        2 * penalty * flattened({"words": word_mask, "bias": priors}, initial_weights)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        mean = (
            sum_over_tasks(
                examples_df,
                as_matrices(params, initial_weights),
                _loss_and_gradient,
                1 + params.size,
            )
            / n_rows
        )
        return float(mean[0] + penalties @ params**2), mean[1:] + 2 * penalties * params

    def has_converged(loss: float, gradient: np.ndarray) -> bool:
        return gradient @ (gradient / min_curvature) / 2 <= tolerance * loss

    best_params, history = _minimize(
        objective, flattened(initial_weights, initial_weights), has_converged
    )
    return (
        Classifier(Linear(), vocabulary, as_matrices(best_params, initial_weights)),
        history,
    )


def _loss_and_gradient(
    weights: Weights, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Return a vector of one partition's summed cross-entropy followed by its flattened gradient."""
    total = np.zeros(1 + sum(matrix.size for matrix in weights.values()))
    for batch in batches:
        sequences = batch["token_ids"]
        labels = batch["label_raw"].to_numpy()
        scores = Linear().scores(weights, sequences)
        total[0] += np.sum(
            np.logaddexp.reduce(scores, axis=1) - scores[np.arange(len(labels)), labels]
        )
        total[1:] += len(labels) * flattened(
            Linear().gradients(weights, sequences, labels)[1], weights
        )
    return total


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    has_converged: Callable[[float, np.ndarray], bool],
) -> tuple[np.ndarray, list[float]]:
    """Run L-BFGS with a backtracking line search (Nocedal and Wright, Numerical Optimization, section 7.2)."""
    loss, gradient = objective(params)
    history = [loss]
    curvature_pairs = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while not has_converged(loss, gradient):
        if len(history) > MAX_ITERATIONS:
            raise NotConvergedError(
                f"The objective was still falling after {MAX_ITERATIONS} iterations"
            )
        direction = _descent_direction(gradient, curvature_pairs)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + _SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
            step_size /= 3
            if step_size < _MIN_STEP_SIZE:
                raise NotConvergedError(
                    f"No step lowers the objective from {loss}, though its gradient is not small"
                )
        curvature_pairs.append((step_size * direction, new_gradient - gradient))
        params = params + step_size * direction
        loss = new_loss
        gradient = new_gradient
        history.append(loss)
    return params, history


def _descent_direction(
    gradient: np.ndarray, curvature_pairs: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not curvature_pairs:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(curvature_pairs):
        alphas.append((param_delta @ direction) / (param_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    param_delta, grad_delta = curvature_pairs[-1]
    direction *= (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for param_delta, grad_delta in curvature_pairs:
        direction += (
            alphas.pop() - (grad_delta @ direction) / (param_delta @ grad_delta)
        ) * param_delta
    return direction
