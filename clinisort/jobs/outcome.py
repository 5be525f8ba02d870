"""The result type returned by job steps."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame


class StepResult(NamedTuple):
    """A step's output rows (read back from storage if it wrote them) and its metrics for logging."""

    rows: DataFrame
    figures: dict[str, Any]
