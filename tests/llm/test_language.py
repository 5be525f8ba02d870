"""Tests for language identification using prediction by partial matching (PPM)."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from clinisort.llm import queries
from clinisort.llm.language import fit_languages, identify_languages
from tests.comparison import collect_sorted_rows, run_sql
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    build_edge_case_documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

NGRAM_ORDER = 2
TRAINING_ROWS = [
    (n, generate_text(random.Random(n), 40, lang), lang)
    for n, lang in enumerate(["aa", "bb", "cc"] * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (90, None, "dd"),
        (91, "", "dd"),
        (92, "unlabelled words", None),
        TRAINING_ROWS[0],
    ]
    return fit_languages(
        with_conflicting_columns(
            create_documents_df(spark, TRAINING_ROWS + ignored_rows), "bytes", "share"
        ),
        NGRAM_ORDER,
    )


def compute_reference_bits(training_texts: list[str], text: str) -> float:
    counts_by_context = defaultdict(Counter)
    for data in (
        b" " * NGRAM_ORDER + training_text.encode() for training_text in training_texts
    ):
        for pos in range(NGRAM_ORDER, len(data)):
            for length in range(NGRAM_ORDER + 1):
                counts_by_context[data[pos - length : pos]][data[pos]] += 1
    bits, data = 0.0, b" " * NGRAM_ORDER + text.encode()
    for pos in range(NGRAM_ORDER, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (
                counts_by_context[data[pos - length : pos]]
                for length in range(NGRAM_ORDER, -1, -1)
            ),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[data[pos]] or len(counts)))
            if data[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model):
    texts = ["kamo shira", "", "verlich даст ka", "Q!😀", "k"]
    texts_by_lang = {
        lang: [text for _, text, label in TRAINING_ROWS if label == lang]
        for lang in model.trees
    }
    assert list(texts_by_lang) == ["aa", "bb", "cc"]
    expected = [
        [
            compute_reference_bits(training_texts, text)
            for training_texts in texts_by_lang.values()
        ]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("context", [b"ka", b"?a", b"??", b"  "])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert all(
        np.exp2(-tree.bits(ngrams)).sum() == pytest.approx(1)
        for tree in model.trees.values()
    )


def test_held_out_accuracy(spark, sample):
    labels = dict(
        collect_sorted_rows(run_sql(sample, "SELECT doc_id, lang FROM documents"))
    )
    held_out = [
        row
        for row in collect_records(queries.predicted_languages(spark, sample))
        if row["held_out"]
    ]
    assert len(held_out) == pytest.approx(len(labels) / 4, rel=0.2)
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) >= 0.98
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(4)
    mixed_language_row = (
        1,
        f"{generate_text(rng, 3_000, 'aa')} {generate_text(rng, 30_000, 'bb')}",
    )
    rows = [mixed_language_row, *build_edge_case_documents()]
    actual = collect_records(
        identify_languages(
            with_conflicting_columns(create_documents_df(spark, rows), "score"), model
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        if any(character.isalpha() for character in row["text"] or ""):
            assert row["lang_pred"] in model.trees and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["bits_per_byte"]) == (
                "und",
                0,
                None,
            )
    assert [row["lang_pred"] for row in actual if row["doc_id"] == 1] == ["bb"]
    assert_extra_columns_preserved(actual)


def test_breaks_language_ties_alphabetically(spark):
    tied_df = create_documents_df(
        spark, [(1, "same words", "yy"), (2, "same words", "xx")]
    )
    assert (
        collect_sorted_rows(
            identify_languages(tied_df, fit_languages(tied_df)), "lang_pred", "score"
        )
        == [("xx", 0.5)] * 2
    )


def test_training_sample_is_bounded_and_covers_every_language(spark):
    sampled_model = fit_languages(
        create_documents_df(spark, TRAINING_ROWS), NGRAM_ORDER, sample_bytes=10
    )
    max_text_bytes = max(len(text.encode()) for _, text, _ in TRAINING_ROWS)
    assert [
        0 < tree.levels[0].totals[0] <= 10 + max_text_bytes
        for tree in sampled_model.trees.values()
    ] == [True] * 3


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_languages(create_documents_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, [(1, "words")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
