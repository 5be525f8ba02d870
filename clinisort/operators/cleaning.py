"""Text cleaning for DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinisort.functions.text import tokenize


def with_clean_text(
    df: DataFrame, text_col: str, stop_words: Iterable[str]
) -> DataFrame:
    """Replace ``text_col`` with ``clean_text`` and ``token_count`` columns, tokenizing each row once."""
    return (
        df.withColumn("_tokens", tokenize(text_col, stop_words))
        .withColumns(
            {
                "clean_text": F.expr("concat_ws(' ', _tokens)"),
                "token_count": F.expr("size(_tokens)"),
            }
        )
        .drop("_tokens", text_col)
    )
