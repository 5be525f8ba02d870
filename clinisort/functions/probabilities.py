"""Expressions over per-class probability, confidence and score columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinisort.functions.cells import select_by_label
from clinisort.functions.numbers import round_half_even
from clinisort.labels import CONFIDENCE_COLUMNS, PROBABILITY_COLUMNS

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
PROBABILITY_EPSILON = 1e-7


def argmax_label(score_cols: Sequence[str] = PROBABILITY_COLUMNS) -> Column:
    """Return the label with the highest score, ignoring nulls. Ties go to the lowest label."""
    max_score = f"greatest({', '.join(score_cols)})"
    return F.expr(
        f"CAST(array_position(array({', '.join(score_cols)}), {max_score}) - 1 AS int)"
    )


def max_softmax_probability(score_cols: Sequence[str]) -> Column:
    """Return the softmax probability of the highest log score, ignoring nulls."""
    max_score = f"greatest({', '.join(score_cols)})"
    return F.expr(
        f"try_divide(1, {' + '.join(f'coalesce(exp({score} - {max_score}), 0)' for score in score_cols)})"
    )


def has_valid_probabilities() -> Column:
    """Check that all class probabilities are in [0, 1]. Return false if any is null or NaN."""
    return F.expr(
        f"coalesce({' AND '.join(f'{p} BETWEEN 0 AND 1' for p in PROBABILITY_COLUMNS)}, false)"
    )


def cross_entropy(label_col: str) -> Column:
    """Return the negative log probability of the label, clipping the probability to keep the loss finite."""
    lower_clipped = F.greatest(
        select_by_label(label_col, PROBABILITY_COLUMNS), F.lit(PROBABILITY_EPSILON)
    )
    return -F.log(F.least(lower_clipped, F.lit(1 - PROBABILITY_EPSILON)))


def to_confidence(probability_col: str) -> Column:
    """Round a probability half-even to 4 decimal places for storage."""
    return round_half_even(probability_col, 6, 4)


def predicted_confidence() -> Column:
    """Return the stored confidence for the predicted class."""
    return select_by_label("predicted_label", CONFIDENCE_COLUMNS)


def probability_percent(probability_col: str) -> Column:
    """Convert an unrounded probability to a percentage, rounded half-even to 2 decimal places."""
    return round_half_even(f"100 * {probability_col}", 5, 2)


def stored_percent(ratio_col: str) -> Column:
    """Convert a stored confidence or accuracy to a percentage, which is exact at 2 decimal places."""
    return F.expr(f"CAST(100 * {ratio_col} AS decimal(6,2))")
