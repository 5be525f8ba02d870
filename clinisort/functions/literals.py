"""Convert Python strings to Spark SQL literals.

Passing a word list as a single SQL string takes one JVM call; ``Column.isin`` takes several per word.
"""

from collections.abc import Iterable

# Escape the dollar sign to prevent Spark's "${...}" variable substitution.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def sql_in_condition(expression: str, values: Iterable[str]) -> str:
    """Build a SQL IN predicate for ``expression``, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(quoted, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"
