"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies a document. Rows that match on both columns are duplicates.
DOCUMENT_KEY = ["id", "text_key"]
_NULL_ID_SENTINEL = 2**63 - 1


def key_columns() -> list[Column]:
    """Derive the non-null ``DOCUMENT_KEY`` columns from ``doc_id`` and ``text``. Documents with a null id sort last."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64("text").alias("text_key"),
    ]


def pack_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with the added working ``columns``."""
    return rows.select(F.struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct from ``pack_rows`` and append ``results``, replacing columns of the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    nested_df = rows.select(
        "row",
        F.struct(*(column.alias(name) for name, column in results.items())).alias(
            "results"
        ),
    )
    merged = F.struct(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "results.*"
    )
    return nested_df.select(merged.alias("merged")).select("merged.*")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in the open interval (0, 1) that is deterministic across retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2**52


def is_held_out() -> Column:
    """Flag documents in the 25% test split, which is never used for training. False if ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
