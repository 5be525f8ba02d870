"""Parse the records and headers of CSV objects with Spark SQL expressions.

Spark's CSV source applies one header to all files and silently repairs invalid bytes and quotes. Delivered
files have different column layouts, and corrupt files must be rejected, so each file is parsed independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinisort.functions.literals import quoted
from clinisort.operators.sizing import lookup_join
from clinisort.sources.csv_blocks import read_csv_header_bytes, read_csv_blocks
from clinisort.sources.csv_grammar import (
    CELL_PATTERN,
    NEXT_RECORD_PATTERN,
    QUOTE_PATTERN,
    WITHOUT_BOM,
)

UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"
# Block-level checks in priority order. A file is reported with the first check that any of its blocks fails.
# Unclosed quotes come first because nothing after one is parsed. Empty lines are skipped, so an empty record can
# only be the remainder after an unclosed quote.
CORRUPTION_CHECKS = {
    "unclosed quote": "try_element_at(records, -1) = array('')",
    "invalid UTF-8": "NOT is_valid_utf8(text)",
    "no header": "size(records) = 0",
    "more cells than the header": "exists(records, record -> size(record) > size(records[0]))",
}


def _split_cells_sql(record_sql: str) -> str:
    return f"regexp_extract_all(concat(',', {record_sql}), {quoted(CELL_PATTERN)}, 1)"


def _unquote_sql(cell_sql: str) -> str:
    return f"""IF(startswith({cell_sql}, '"'), regexp_replace({cell_sql}, {quoted(QUOTE_PATTERN)}, '$1$2'), {cell_sql})"""


def _missing_columns_sql(header_col: str, required_columns: Sequence[str]) -> str:
    return f"array_except(array({', '.join(map(quoted, sorted(required_columns)))}), {header_col})"


def read_csv_headers(
    objects_df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Return each object's header as ``available_columns`` and any absent required columns as ``missing_columns``.

    Only the first record is parsed. Bytes are split as Latin-1, so corruption later in the file has no effect.
    """
    first_record_sql = (
        f"regexp_extract(decode({WITHOUT_BOM}, 'ISO-8859-1'), {NEXT_RECORD_PATTERN}, 1)"
    )
    names_sql = (
        f"transform({_split_cells_sql('header')}, cell -> {_unquote_sql('cell')})"
    )
    return (
        read_csv_header_bytes(objects_df)
        .selectExpr(
            "object_key",
            f"CAST(encode({first_record_sql}, 'ISO-8859-1') AS string) AS header",
        )
        .selectExpr(
            "object_key",
            f"IF(header != '' AND is_valid_utf8(header), {names_sql}, array()) AS available_columns",
        )
        .selectExpr(
            "*",
            f"{_missing_columns_sql('available_columns', required_columns)} AS missing_columns",
        )
    )


def read_csv_records(objects_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read the given columns as strings, along with ``object_key``, ``modified_at`` and ``record_no``.

    Cells missing from a short record are null. Every object yields at least one row: a block with no usable
    records yields a row with a null ``record_no``, and ``fault`` and ``detail`` describe any error.
    """
    missing_sql = _missing_columns_sql("header", columns)
    missing_message_sql = f"concat('missing required columns ', to_json({missing_sql}), ', available columns ', to_json(header))"
    column_indices_sql = ", ".join(
        f"CAST(array_position(header, {quoted(column)}) AS int) - 1"
        for column in columns
    )
    data_records_sql = "IF(fault IS NULL, slice(records, 2, size(records)), NULL)"
    cell_exprs = [
        _unquote_sql(f"get(cells, places[{i}])") + f" AS `{column}`"
        for i, column in enumerate(columns)
    ]
    return (
        _parse_blocks(objects_df)
        .selectExpr(
            "*",
            f"""CASE WHEN damage IS NOT NULL THEN '{UNREADABLE}'
                     WHEN size({missing_sql}) > 0 THEN '{MISSING_COLUMNS}'
                END AS fault""",
            f"coalesce(damage, IF(size({missing_sql}) > 0, {missing_message_sql}, NULL)) AS detail",
            f"array({column_indices_sql}) AS places",
        )
        .selectExpr("*", f"posexplode_outer({data_records_sql}) AS (position, cells)")
        .withColumn("record_no", F.expr("greatest(records_before, 1) + position"))
        .selectExpr(
            "object_key", "modified_at", "fault", "detail", "record_no", *cell_exprs
        )
    )


def _parse_blocks(objects_df: DataFrame) -> DataFrame:
    """Parse each block into ``records`` (arrays of raw cells), ``header`` and ``damage`` (the failed check, if any)."""
    records_sql = f"transform(regexp_extract_all(make_valid_utf8(text), {NEXT_RECORD_PATTERN}, 1), record -> {_split_cells_sql('record')})"
    corruption_sql = " ".join(
        [
            "CASE",
            *(
                f"WHEN {condition} THEN '{name}'"
                for name, condition in CORRUPTION_CHECKS.items()
            ),
            "END",
        ]
    )
    return (
        read_csv_blocks(objects_df)
        .selectExpr("*", f"CAST({WITHOUT_BOM} AS string) AS text")
        .selectExpr("*", f"{records_sql} AS records")
        .selectExpr(
            "*",
            f"{corruption_sql} AS damage",
            f"transform(get(records, 0), cell -> {_unquote_sql('cell')}) AS header",
        )
    )


def drop_invalid_files(records_df: DataFrame, file_col: str) -> DataFrame:
    """Keep only records from files in which no block has a ``fault``. Scans ``records_df`` more than once."""
    invalid_files_df = (
        records_df.filter("fault IS NOT NULL").select(file_col).distinct()
    )
    return lookup_join(
        records_df.filter("record_no IS NOT NULL"),
        invalid_files_df,
        file_col,
        "left_anti",
        "record_no",
    )
