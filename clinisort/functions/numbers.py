"""Rounding helpers for metrics published as fixed-scale decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_ratio(
    numerator: str, denominator: str, precision: int, scale: int
) -> Column:
    """Return the ratio of two counts rounded half-even, or null if the denominator is 0.

    Uses integer arithmetic so that rounding ties are detected exactly.
    """
    scaled = f"CAST({numerator} AS decimal(25,0)) * {10**scale}"
    quotient = f"({scaled} DIV {denominator})"
    rounds_up = f"2 * ({scaled} % {denominator}) + {quotient} % 2 > {denominator}"
    ratio = f"CAST({quotient} + IF({rounds_up}, 1, 0) AS decimal(20,0)) / {10**scale}"
    return F.expr(
        f"CASE WHEN {denominator} > 0 THEN CAST({ratio} AS decimal({precision},{scale})) END"
    )


def round_half_even(expression: str, precision: int, scale: int) -> Column:
    """Round a double half-even to a decimal, avoiding the string conversion that ``bround`` performs."""
    unscaled_value = f"CAST(rint(({expression}) * {10**scale}) AS int)"
    return F.expr(
        f"CAST({unscaled_value} * {10**-scale:.{scale}f} AS decimal({precision},{scale}))"
    )
