"""Tests for generating the synthetic dataset used by the initial run."""

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from clinisort.jobs.generation import write_dataset
from clinisort.operators.synthetic import generate_synthetic_abstracts
from clinisort.plans.ingestion import read_csv_cells
from clinisort.sources.lexicon import DEFAULT_LEXICON, Phrase
from tests.comparison import collect_sorted_rows

OUTLINES = [
    "{demographics} {symptoms}.",
    "{imaging}.",
    "{pathology}, {staging}.",
    "{treatment}.",
    "{followup}.",
]


def template_to_regex(template: str, phrase_lists: dict[str, list[str]]) -> str:
    """Build a regular expression that matches every possible expansion of a template."""
    segments = re.split(r"\{(\w+)\}", template)
    return "".join(
        (
            f"(?:{'|'.join(template_to_regex(phrase, phrase_lists) for phrase in phrase_lists[segment])})"
            if i % 2
            else re.escape(segment)
        )
        for i, segment in enumerate(segments)
    )


def assert_uniform_distribution(counts: Counter, expected_values):
    assert counts.keys() == set(expected_values)
    mean = counts.total() / len(counts)
    assert all(abs(count - mean) < 5 * mean**0.5 for count in counts.values())


def test_generation_is_deterministic_per_seed(spark):
    baseline_rows, same_seed_rows, other_seed_rows = (
        collect_sorted_rows(
            generate_synthetic_abstracts(spark, DEFAULT_LEXICON, 20, seed)
        )
        for seed in (1, 1, 2)
    )
    assert baseline_rows == same_seed_rows != other_seed_rows


def test_csv_round_trip_preserves_rows_and_order(spark, tmp_path, caplog):
    caplog.set_level("INFO", "clinisort")
    edge_case_phrase = Phrase(
        "followup", None, ' She said "fine",\nwith {no such list} \\ {months}{months}'
    )
    lexicon = replace(
        DEFAULT_LEXICON, phrases=(*DEFAULT_LEXICON.phrases, edge_case_phrase)
    )
    written_rows = collect_sorted_rows(write_dataset(spark, lexicon, str(tmp_path), 30))
    assert [
        row[2:] for row in collect_sorted_rows(read_csv_cells(spark, str(tmp_path)))
    ] == [(text, str(label)) for _, text, label in written_rows]
    assert f"30 records, beginning with: {written_rows[0][1]}" in caplog.text


def test_lexicon_without_templates_raises_descriptive_error(spark):
    with pytest.raises(ValueError, match="no list 'demographics'"):
        generate_synthetic_abstracts(spark, replace(DEFAULT_LEXICON, phrases=()), 1)
