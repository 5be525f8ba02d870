"""Foreign key joins from predictions to processed records to raw records.

These are plain equi-joins on narrow columns. Adaptive query execution (AQE) splits skewed partitions
and broadcasts a side only after measuring its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_record_keys(processed: DataFrame) -> DataFrame:
    """``processed_record_id`` and ``raw_record_id`` of every processed record."""
    return processed.selectExpr("id AS processed_record_id", "raw_record_id")


def with_raw_columns(df: DataFrame, raw: DataFrame, *columns: str) -> DataFrame:
    """Add raw record columns by joining on ``raw_record_id``. Unmatched rows are dropped."""
    return df.join(raw.selectExpr("id AS raw_record_id", *columns), "raw_record_id")


def with_ground_truth(
    df: DataFrame, processed: DataFrame, raw: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``raw_record_id``, ``label_raw`` and ``label_name`` to rows that have a ``processed_record_id``.

    The two record tables are joined first, so that the predictions, by far the largest, move only once.
    """
    return df.join(
        with_raw_columns(select_record_keys(processed), raw, "label_raw", "label_name"),
        "processed_record_id",
        how,
    )


def find_orphan_keys(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return each foreign key value without a parent row as ``missing_id``, with its ``child_rows`` count."""
    key_counts = children.groupBy(F.expr(f"{foreign_key} AS missing_id")).agg(
        F.expr("count(1) AS child_rows")
    )
    return key_counts.join(
        parents.selectExpr("id AS missing_id"), "missing_id", "left_anti"
    )
