"""A size-capped vocabulary that encodes cleaned text as token IDs."""

import hashlib
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinisort.functions.sequences import (
    SEQUENCE_LENGTH,
    UNKNOWN_INDEX,
    VOCABULARY_SIZE,
)
from clinisort.operators.words import assign_word_indexes, compute_word_statistics
from clinisort.sources.scratch import eager_checkpoint


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table from ``word`` to ``word_index``. Its size is capped, so every task can hold a copy."""

    table: pa.Table

    @classmethod
    def fit(cls, df: DataFrame, size: int = VOCABULARY_SIZE) -> "Vocabulary":
        """Index the most frequent words in records with ``id``, ``label_raw`` and ``tokens``.

        The table also includes each word's ``occurrences`` and ``unique_words``, the distinct word count before the cap.
        """
        stats_df = eager_checkpoint(
            compute_word_statistics(df).select(
                "word", "occurrences", "first_id", "first_place"
            )
        )
        unique_words = F.expr(f"{stats_df.count()}L")
        return cls(
            assign_word_indexes(stats_df, size)
            .withColumn("unique_words", unique_words)
            .toArrow()
        )

    @property
    def size(self) -> int:
        """The highest index plus one, which includes the padding and unknown-word indexes."""
        return (pc.max(self.table["word_index"]).as_py() or UNKNOWN_INDEX) + 1

    def fingerprint(self) -> str:
        """Return a SHA-256 digest of the words and indexes, used to match saved weights to their vocabulary."""
        pairs = sorted(
            zip(self.table["word_index"].to_pylist(), self.table["word"].to_pylist())
        )
        return hashlib.sha256(repr(pairs).encode()).hexdigest()

    def encode(self, df: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
        """Add ``token_ids``: the indexes of the last ``length`` tokens of ``clean_text``, without padding.

        The lookup runs on Arrow batches because Spark map lookups take linear time, and a join would have to
        explode, shuffle and sort every token to reassemble the sequences.
        """
        broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(
            (
                self.table["word"].combine_chunks(),
                self.table["word_index"].combine_chunks(),
            )
        )

        @F.arrow_udf("array<int>")
        def word_indexes(texts: pa.Array) -> pa.Array:
            words, indexes = broadcast_vocabulary.value
            tokens = pc.split_pattern(pc.if_else(pc.equal(texts, ""), None, texts), " ")
            token_ids = indexes.take(pc.index_in(tokens.flatten(), words)).fill_null(
                UNKNOWN_INDEX
            )
            return pa.ListArray.from_arrays(tokens.offsets, token_ids)

        # A token and its separator take at least two bytes, so most texts can skip the scan for the truncation point.
        truncate_expr = f"IF(octet_length(clean_text) < {2 * length}, clean_text, substring_index(clean_text, ' ', -{length}))"
        return df.withColumn("token_ids", word_indexes(F.expr(truncate_expr)))
