"""Text cleaning shared by loading, training, batch scoring and live scoring."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinisort.functions.literals import sql_in_condition, quoted

PREVIEW_LENGTH = 80

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def tokenize(text_col: str, stop_words: Iterable[str]) -> Column:
    """Split lowercased text into a-z tokens, keeping order and removing stop words. Null yields an empty array."""
    is_excluded = sql_in_condition("token", ["", *stop_words])
    return F.expr(
        f"filter(split(lower(coalesce(string({text_col}), '')), '[^a-z]+'), token -> NOT {is_excluded})"
    )


def clean_text(text_col: str, stop_words: Iterable[str]) -> Column:
    """Tokenize the text and join the tokens with single spaces."""
    return F.concat_ws(" ", tokenize(text_col, stop_words))


def split_clean_text(cleaned_col: str) -> Column:
    """Split ``clean_text`` output into tokens, which is much cheaper than cleaning it again."""
    return F.expr(f"IF({cleaned_col} = '', array(), split({cleaned_col}, ' '))")


def strip_whitespace(text_col: str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's default ``trim`` only removes spaces."""
    # Right-trimming scans the whole string, so only do it when there is trailing whitespace.
    has_trailing_whitespace = " OR ".join(
        f"endswith({text_col}, {quoted(char)})" for char in WHITE_SPACE
    )
    trim_chars = quoted(WHITE_SPACE)
    return F.expr(
        f"IF({has_trailing_whitespace}, trim(BOTH {trim_chars} FROM {text_col}), trim(LEADING {trim_chars} FROM {text_col}))"
    )


def has_content(text_col: str) -> Column:
    """Return false for null, empty or whitespace-only text, and true otherwise."""
    return F.expr(f"coalesce({text_col} RLIKE {quoted(f'[^{WHITE_SPACE}]')}, false)")


def preview(text_col: str | Column, length: int = PREVIEW_LENGTH) -> Column:
    """Truncate the text to ``length`` code points for display."""
    return F.substring(text_col, 1, length)
