"""Expressions for parsing CSV cells: null markers, labels and class names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinisort.functions.literals import sql_in_condition, quoted
from clinisort.labels import LABEL_NAMES, LABELS

# Stricter than a cast, which also accepts "Infinity", "1d" and hexadecimal notation.
_DECIMAL_NUMBER = quoted(
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def marker_to_null(col_name: str, null_markers: Iterable[str]) -> Column:
    """Replace values that exactly match one of ``null_markers`` with null."""
    return F.expr(f"IF({sql_in_condition(col_name, null_markers)}, NULL, {col_name})")


def is_number(col_name: str) -> Column:
    """Check whether the value is a decimal number, allowing a sign, an exponent and surrounding spaces."""
    return F.expr(f"{col_name} RLIKE {_DECIMAL_NUMBER}")


def parse_label(col_name: str) -> Column:
    """Parse a number and truncate it toward zero. Return null unless the result is a valid class label.

    Casting to double rounds 0.99999999999999999 up to 1, so values between 1 and 9 use the first nonzero digit.
    """
    double_sql = f"try_cast({col_name} AS double)"
    digit_sql = f"try_cast(regexp_extract({col_name}, '[1-9]', 0) AS int)"
    truncated_sql = f"CASE WHEN abs({double_sql}) < 1 THEN 0 WHEN abs({double_sql}) < 9 THEN int(sign({double_sql})) * {digit_sql} % 9 END"
    return F.expr(
        f"CASE WHEN {col_name} RLIKE {_DECIMAL_NUMBER} THEN get(array{LABELS}, {truncated_sql}) END"
    )


def is_known_label(label_col: str) -> Column:
    """Check whether an integer is a valid class label."""
    return F.expr(f"{label_col} IN {LABELS}")


def select_by_label(label_col: str, class_exprs: Iterable[str]) -> Column:
    """Select the per-class expression matching ``label_col``, or null for an unknown label."""
    branches = " ".join(
        f"WHEN {label} THEN {expr}" for label, expr in zip(LABELS, class_exprs)
    )
    return F.expr(f"CASE {label_col} {branches} END")


def label_name(label_col: str) -> Column:
    """Map an integer label to its class name."""
    return select_by_label(label_col, map(quoted, LABEL_NAMES))
