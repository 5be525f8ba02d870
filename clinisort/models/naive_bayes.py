"""Multinomial naive Bayes, fitted with a single count aggregation and no iterations."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinisort.functions.probabilities import argmax_label, max_softmax_probability
from clinisort.functions.sequences import FIRST_WORD_INDEX
from clinisort.labels import LABELS, per_class
from clinisort.models.classifier import Classifier
from clinisort.models.linear import Linear
from clinisort.models.vocabulary import Vocabulary
from clinisort.operators.words import CLASS_COUNT_COLUMNS, class_counts
from clinisort.sources.scratch import eager_checkpoint

SCORE_COLUMNS = per_class("score_{}")
# Maximum number of words whose counts are broadcast. Less frequent words use a shuffle join.
MAX_BROADCAST_WORDS = 500_000


def _count_rows_per_class(df: DataFrame) -> list[int]:
    return list(df.agg(*class_counts()).first())


@dataclass(frozen=True)
class IndexCounts:
    """Per-class counts for each index of a capped vocabulary, sufficient to fit with any smoothing value."""

    vocabulary: Vocabulary
    occurrences: np.ndarray
    class_rows: np.ndarray

    @classmethod
    def of(cls, examples_df: DataFrame, vocabulary: Vocabulary) -> "IndexCounts":
        """Compute the counts from rows with ``token_ids`` and ``label_raw``."""
        token_ids_df = examples_df.selectExpr(
            "label_raw", "explode_outer(token_ids) AS index"
        )
        counts = (
            token_ids_df.filter(f"index >= {FIRST_WORD_INDEX}")
            .groupBy("index")
            .agg(*class_counts())
            .toArrow()
        )
        occurrences = np.zeros((vocabulary.size, len(LABELS)))
        occurrences[counts["index"].to_numpy()] = np.column_stack(
            [counts[name] for name in CLASS_COUNT_COLUMNS]
        )
        return cls(
            vocabulary, occurrences, np.array(_count_rows_per_class(examples_df))
        )

    def classifier(self, smoothing: float = 1.0) -> Classifier:
        """Build a linear classifier with log-likelihood weights. Words not seen in training get zero weight."""
        is_observed = self.occurrences.any(axis=1)
        smoothed_counts = self.occurrences[is_observed] + smoothing
        word_weights = np.zeros_like(self.occurrences)
        word_weights[is_observed] = np.log(
            smoothed_counts / smoothed_counts.sum(axis=0)
        )
        priors = (self.class_rows + 1) / (self.class_rows + 1).sum()
        return Classifier(
            Linear(),
            self.vocabulary,
            {"words": word_weights, "bias": np.log(priors)[None, :]},
        )


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes over all words in a corpus. The vocabulary is unbounded, so the counts stay in a DataFrame."""

    words: DataFrame
    word_count: int
    class_tokens: list[int]
    class_rows: list[int]

    @classmethod
    def fit(cls, df: DataFrame) -> "NaiveBayes":
        """Fit the model on records with ``tokens`` and a valid class label in ``label_raw``."""
        tokens_df = df.selectExpr("label_raw", "explode_outer(tokens) AS word").filter(
            "word IS NOT NULL"
        )
        counts_df = eager_checkpoint(tokens_df.groupBy("word").agg(*class_counts()))
        word_count, *class_tokens = counts_df.selectExpr(
            "count(1)", *(f"nvl(sum({c}), 0)" for c in CLASS_COUNT_COLUMNS)
        ).first()
        return cls(counts_df, word_count, class_tokens, _count_rows_per_class(df))

    def score(
        self, df: DataFrame, key_col: str, broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> DataFrame:
        """Score ``tokens``, returning per-class log scores, ``predicted_label`` and ``confidence`` for each key.

        Likelihoods use add-one smoothing; tokens not seen in training are ignored. A class without
        training rows has a null score.
        """
        tokens_df = df.selectExpr(key_col, "explode_outer(tokens) AS word")
        scores = [
            F.expr(f"{self._score(count_col, n_tokens, n_rows)} AS {name}")
            for name, count_col, n_tokens, n_rows in zip(
                SCORE_COLUMNS, CLASS_COUNT_COLUMNS, self.class_tokens, self.class_rows
            )
        ]
        return (
            self._with_counts(tokens_df, broadcast_words)
            .groupBy(key_col)
            .agg(*scores)
            .withColumns(
                {
                    "predicted_label": argmax_label(SCORE_COLUMNS),
                    "confidence": max_softmax_probability(SCORE_COLUMNS),
                }
            )
        )

    def _score(self, count_col: str, class_tokens: int, class_rows: int) -> str:
        if not class_rows:
            return "CAST(NULL AS double)"
        log_prior = math.log(class_rows / sum(self.class_rows))
        return f"{log_prior!r}D + nvl(sum(ln(({count_col} + 1) / {max(class_tokens + self.word_count, 1)}D)), 0)"

    def _with_counts(self, tokens_df: DataFrame, broadcast_words: int) -> DataFrame:
        """Join tokens to their counts, broadcasting the most frequent words to avoid shuffle skew."""
        if self.word_count <= broadcast_words:
            return tokens_df.join(F.broadcast(self.words), "word", "left")
        # At most ``broadcast_words`` words can each account for more than 1 / ``broadcast_words`` of all tokens.
        is_frequent = f"{' + '.join(CLASS_COUNT_COLUMNS)} > {sum(self.class_tokens) // broadcast_words}L"
        frequent_df = F.broadcast(self.words.filter(is_frequent))
        rare_df = tokens_df.join(frequent_df, "word", "left_anti").join(
            self.words.filter(f"NOT ({is_frequent})"), "word"
        )
        return tokens_df.join(frequent_df, "word", "left").unionByName(rare_df)
