"""Tests for column expressions against plain Python reference implementations."""

import sys
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinisort.functions.cells import marker_to_null, parse_label
from clinisort.functions.literals import quoted
from clinisort.functions.numbers import half_even_ratio
from clinisort.functions.probabilities import to_confidence, argmax_label
from clinisort.functions.sequences import pad_sequence
from clinisort.functions.text import (
    WHITE_SPACE,
    clean_text,
    has_content,
    strip_whitespace,
    tokenize,
)
from clinisort.sources.lexicon import ENGLISH_STOP_WORDS, NULL_MARKERS, read_lexicon
from tests import brute_force
from tests.datasets import INVALID_LABELS, VALID_LABELS


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a function that evaluates an expression over a list of values in column ``x``."""

    def evaluate_column(column, values):
        return [
            row[0]
            for row in spark.createDataFrame(pa.table({"x": values}))
            .select(column)
            .collect()
        ]

    return evaluate_column


def test_clean_text_keeps_only_lowercase_content_words(evaluate):
    expected = {
        "BIOPSY Results": "biopsy results",
        "grade-2, 14mm (left)!": "grade mm left",
        "it was not in the": "",
        "patient's  scan\t\nwasn't clear": "patient scan clear",
        "2026": "",
        "": "",
        None: "",
    }
    assert evaluate(clean_text("x", ENGLISH_STOP_WORDS), list(expected)) == list(
        expected.values()
    )


def test_clean_text_returns_empty_string_for_numeric_input(evaluate):
    assert evaluate(clean_text("x", ENGLISH_STOP_WORDS), [12, None]) == ["", ""]


def test_tokenize_matches_python_across_unicode_characters(evaluate):
    characters = [
        chr(code) for code in range(sys.maxunicode // 8) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        " ".join(f"q{c}q" for c in characters[start : start + 4096])
        for start in range(0, len(characters), 4096)
    ]
    assert evaluate(tokenize("x", ENGLISH_STOP_WORDS), texts) == [
        brute_force.tokens(text) for text in texts
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("aAtThHeEsS '-1\n") | st.characters(codec="utf-8")),
        min_size=1,
        max_size=30,
    )
)
def test_clean_text_matches_python_and_is_idempotent(evaluate, texts):
    cleaned = evaluate(clean_text("x", ENGLISH_STOP_WORDS), texts)
    assert cleaned == [" ".join(brute_force.tokens(text)) for text in texts]
    assert evaluate(clean_text("x", ENGLISH_STOP_WORDS), cleaned) == cleaned


def test_all_whitespace_is_stripped_and_treated_as_blank(evaluate):
    assert WHITE_SPACE.isspace() and len(set(WHITE_SPACE)) == 25
    assert evaluate(
        strip_whitespace("x"), [f"{WHITE_SPACE}a \tb{WHITE_SPACE}", WHITE_SPACE, ""]
    ) == ["a \tb", "", ""]
    assert evaluate(has_content("x"), [WHITE_SPACE, "", None, "NA", " . "]) == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_parse_label_truncates_decimals_toward_zero(evaluate):
    assert evaluate(parse_label("x"), VALID_LABELS) == [
        int(float(label)) for label in VALID_LABELS
    ]
    assert set(evaluate(parse_label("x"), [*INVALID_LABELS, None, "", ".", "e1"])) == {
        None
    }


def test_parse_label_truncates_without_rounding(evaluate):
    nines = "9" * 30
    labels = {
        f"0.{nines}": 0,
        f"-0.{nines}": 0,
        f"1.{nines}": 1,
        f"0.02{nines}e2": 2,
        f"8.{nines}": None,
        "-1": None,
    }
    assert evaluate(parse_label("x"), list(labels)) == list(labels.values())


def test_marker_to_null_requires_exact_match(evaluate):
    assert set(evaluate(marker_to_null("x", NULL_MARKERS), list(NULL_MARKERS))) == {
        None
    }
    assert evaluate(marker_to_null("x", NULL_MARKERS), [" NA", "na", " "]) == [
        " NA",
        "na",
        " ",
    ]
    assert evaluate(marker_to_null("x", []), ["NA"]) == ["NA"]


def test_built_in_lists_match_stored_lexicon(spark, sample):
    lexicon = read_lexicon(spark, sample)
    assert sorted(lexicon.stop_words) == sorted(ENGLISH_STOP_WORDS)
    assert sorted(lexicon.null_markers) == sorted(NULL_MARKERS)


def test_pad_sequence_pads_and_truncates_on_the_left(evaluate):
    sequences = [list(range(1, size + 1)) for size in range(6)]
    assert evaluate(pad_sequence("x", 3), sequences) == [
        ([0] * 3 + sequence)[-3:] for sequence in sequences
    ]


def test_argmax_label_returns_first_maximum_and_ignores_nulls(evaluate):
    values = [[0.4, 0.4, 0.2], [0.2, 0.4, 0.4], [None, -9.0, -1.0], [None, None, None]]
    assert evaluate(argmax_label(["x[0]", "x[1]", "x[2]"]), values) == [0, 1, 2, None]


def test_to_confidence_rounds_half_to_even(evaluate):
    assert evaluate(to_confidence("x"), [0.03125, 0.09375, 1.0]) == [
        Decimal("0.0312"),
        Decimal("0.0938"),
        1,
    ]


@pytest.mark.parametrize("denominator", [3, 8, 200, 2 * 10**15])
def test_half_even_ratio_rounds_ties_exactly(evaluate, denominator):
    numerators = [
        *range(12),
        denominator // 200,
        denominator // 200 + 1,
        4000 * denominator,
    ]
    expected = [
        (Decimal(n) / denominator).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        for n in numerators
    ]
    assert (
        evaluate(half_even_ratio("x", f"{denominator}L", 12, 2), numerators) == expected
    )


@pytest.mark.parametrize(
    "text",
    ["it's", "back\\slash\\", "${spark.app.name}", "%_\\%", "a\nb", "\\u0041", ""],
)
def test_quoted_text_round_trips_as_sql_literal(evaluate, text):
    assert evaluate(F.expr(quoted(text)), [0]) == [text]
