"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed. Backing off from a longer known context costs an escape, whose count is the number of distinct bytes
seen in that context (method C), and excludes those bytes from shorter contexts. Counts are frozen after training, so
a text's code length is exact and independent of other texts. The language with the shortest code length is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinisort.llm.arrays import (
    get_bytes_and_offsets,
    apply_text_udf,
    segment_sums,
    slice_texts,
)
from clinisort.llm.documents import pack_rows, uniform, unpack_rows
from clinisort.operators.sizing import broadcast_if_small, collect_if_small

UNDETERMINED = "und"
# The model is broadcast, so limit the total number of n-gram entries across all languages.
MAX_GRAMS = 10_000_000
# An n-gram packs a byte and its context, with the oldest byte most significant, and must fit in a long.
MAX_ORDER = 6
# Lower bound on a language's baseline bits per byte, because models overfit small or repetitive samples.
MIN_BASELINE_BITS = 2.0
# Up to this many bytes per text may cost twice the limit, since a single key or name can dominate a short text.
ODD_BYTES = 128


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for contexts of one length. ``excluded`` sums the parent's counts of the bytes seen in a context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """PPM statistics for one language, stored as sorted arrays per context length and built from top-order counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            level_ngrams, ngram_idx = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            level_counts = np.bincount(ngram_idx, counts)
            contexts, context_idx, escapes = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            parent_counts = np.zeros(len(level_ngrams))
            if self.levels:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(level_ngrams, length))
                ]
            totals = np.bincount(context_idx, level_counts)
            excluded = np.bincount(context_idx, parent_counts)
            self.levels.append(
                _ContextLevel(
                    level_ngrams, level_counts, contexts, totals, escapes, excluded
                )
            )

    @cached_property
    def usual_bits(self) -> float:
        """Baseline bits per byte on the training texts, with a lower bound of ``MIN_BASELINE_BITS``."""
        deepest_level = self.levels[-1]
        return max(
            MIN_BASELINE_BITS,
            np.average(self.bits(deepest_level.grams), weights=deepest_level.counts),
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending_idx = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending_idx], length + 1)
            context_idx, has_context = _search_sorted(level.contexts, suffixes >> 8)
            ngram_idx, has_ngram = _search_sorted(level.grams, suffixes)
            count = np.where(
                has_ngram, level.counts[ngram_idx], level.escapes[context_idx]
            )
            total = np.where(
                has_context,
                level.totals[context_idx] - excluded + level.escapes[context_idx],
                count,
            )
            bits[pending_idx] += np.log2(total / count)
            pending_idx = pending_idx[~has_ngram]
            excluded = np.where(has_context, level.excluded[context_idx], 0)[~has_ngram]
        bits[pending_idx] += np.log2(256 - len(self.levels[0].grams))
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_idx = encoded.indices.to_numpy().astype(np.intp)
        return np.column_stack(
            [
                segment_sums(tree.bits(unique_ngrams)[ngram_idx], offsets)
                for tree in self.trees.values()
            ]
        )


def fit_languages(
    labelled_df: DataFrame, order: int = 3, sample_bytes: int = 4 * 2**20
) -> LanguageModel:
    """Train a PPM model with contexts of up to ``order`` bytes on the ``text`` and ``lang`` columns.

    For each language, distinct texts are sampled until their total size reaches ``sample_bytes``; the last text is
    not truncated. Rows with a null language or null or empty text are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in slice_texts(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    ngrams, counts = np.unique(
                        _extract_ngrams(texts, order)[0], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    partial_counts_df = _sample_per_language(labelled_df, sample_bytes).mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    )
    counts = collect_if_small(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
        MAX_GRAMS,
    )
    if counts is None:
        raise ValueError(
            f"The model would have more than {MAX_GRAMS:,} counts; lower order or sample_bytes"
        )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(
    documents: DataFrame, model: LanguageModel, max_bits_ratio: float | None = None
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` among the trained languages, and ``bits_per_byte`` to every row.

    Predictions use the full text and no other column. Ties go to the language that sorts first. Null texts, texts
    without letters, and all texts if the model is empty get ``und``, score 0 and null ``bits_per_byte``. High
    ``bits_per_byte`` indicates a poor fit to every language. If ``max_bits_ratio`` is set, a text also gets ``und``
    when its code length exceeds that multiple of its best language's baseline, both before and after lowercasing.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    result_schema = "lang_pred string, score double, bits_per_byte double"
    prediction = apply_text_udf(
        lambda texts: _identify_batch(texts, broadcast_model.value, max_bits_ratio),
        result_schema,
    )
    packed_df = pack_rows(documents, prediction.alias("found"))
    return unpack_rows(
        packed_df,
        **{
            name: F.col("found")[name]
            for name in packed_df.schema["found"].dataType.names
        },
    )


def _identify_batch(
    texts: pa.Array, model: LanguageModel, max_bits_ratio: float | None
) -> pa.StructArray:
    bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
    is_identified = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(model.trees)
    if max_bits_ratio is not None and is_identified.any():
        outlier_idx = np.flatnonzero(
            is_identified & (_bits_ratio(texts, bits, model) > max_bits_ratio)
        )
        if len(outlier_idx):
            lowercased = pc.utf8_lower(texts.take(outlier_idx))
            is_identified[outlier_idx] = (
                _bits_ratio(lowercased, model.code_lengths(lowercased), model)
                <= max_bits_ratio
            )
    min_bits = bits.min(axis=1)
    columns = {
        "lang_pred": pa.array([UNDETERMINED, *model.trees]).take(
            np.where(is_identified, bits.argmin(axis=1) + 1, 0)
        ),
        "score": pa.array(
            is_identified / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        ),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
            mask=~is_identified,
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), names=list(columns))


def _bits_ratio(texts: pa.Array, bits: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Divide each text's best code length by that language's baseline, which counts the first ``ODD_BYTES`` twice."""
    baseline_bits = np.array([tree.usual_bits for tree in model.trees.values()])[
        bits.argmin(axis=1)
    ]
    byte_lengths = np.maximum(pc.binary_length(texts).to_numpy(), 1)
    return bits.min(axis=1) / (
        baseline_bits * (byte_lengths + np.minimum(byte_lengths, ODD_BYTES))
    )


def _sample_per_language(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct texts per language, prefiltering by hash to about twice ``sample_bytes`` to limit the shuffle."""
    texts_df = labelled_df.select(
        "lang",
        "text",
        F.octet_length("text").alias("bytes"),
        uniform("text").alias("draw"),
    )
    texts_df = texts_df.filter(F.col("lang").isNotNull() & (F.col("bytes") > 0))
    fractions_df = texts_df.groupBy("lang").agg(
        F.greatest(2 * sample_bytes / F.sum("bytes"), F.min("draw")).alias("share")
    )
    sampled_df = (
        texts_df.join(broadcast_if_small(fractions_df), "lang")
        .filter("draw <= share")
        .distinct()
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - F.col("bytes")
    return (
        sampled_df.withColumn("before", preceding_bytes)
        .filter(F.col("before") < sample_bytes)
        .select("lang", "text")
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte and each text's offset into that array. Texts are left-padded with spaces."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_replace_slice(texts, 0, 0, " " * order)
    )
    ngrams = np.zeros(len(data) - order, np.int64)
    for start in range(order + 1):
        ngrams <<= 8
        ngrams |= data[start : start + len(ngrams)]
    is_text = np.ones(len(data), bool)
    is_text[offsets[:-1, None] + np.arange(order)] = False
    return ngrams[is_text[order:]], offsets - order * np.arange(len(offsets))


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


def _search_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` in the sorted ``keys``, returning in-bounds indices and a mask of exact matches."""
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return indices, keys[indices] == values
