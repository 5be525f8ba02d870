"""Approximate percentiles from per-partition sketches, which scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The rank error of an estimate is at most 1 / RANK_ACCURACY of the group's row count.
RANK_ACCURACY = 2_000


def percentiles_per_group(
    df: DataFrame,
    group_column: str,
    value_column: str,
    percentiles: Sequence[int],
    count_column: str,
) -> DataFrame:
    """Return one row per group and ``percentile``, with the exact group size and the estimated value.

    Each estimate is a value that occurs in the group.
    """
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        df.groupBy(group_column)
        .agg(
            F.expr(f"count(1) AS {count_column}"),
            F.expr(
                f"percentile_approx({value_column}, array({fractions}), {RANK_ACCURACY}) AS estimates"
            ),
        )
        .selectExpr(
            group_column,
            count_column,
            f"posexplode(estimates) AS (place, {value_column})",
        )
        .selectExpr(
            group_column,
            f"array({', '.join(map(str, percentiles))})[place] AS percentile",
            count_column,
            value_column,
        )
    )
