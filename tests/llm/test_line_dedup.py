"""Tests for segment-join line deduplication and banded edit distance."""

import random

import pytest
from pyspark.sql import functions as F

from clinisort.llm import line_dedup, queries
from clinisort.llm.edit_distance import banded_distance, may_be_within, pair_parities
from clinisort.llm.line_dedup import dedup_lines, with_segment_keys
from tests.comparison import collect_sorted_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

ALPHABET = "abé😀 "


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def create_string_pairs_df(spark, min_base_length: int):
    rng = random.Random(min_base_length)
    texts = [
        "".join(
            rng.choices(ALPHABET, k=rng.randint(min_base_length, min_base_length + 14))
        )
        for _ in range(4000)
    ]
    pairs = [
        sorted([text, apply_random_edits(rng, text, rng.randint(0, 6))], key=len)[
            :: rng.choice([1, -1])
        ]
        for text in texts
    ]
    return spark.createDataFrame(pairs, "a string, b string").withColumn(
        "truth", F.levenshtein("a", "b")
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_banded_distance_matches_capped_levenshtein(spark, max_edits):
    distance = banded_distance(F.col("a"), F.col("b"), max_edits)
    pairs_df = create_string_pairs_df(spark, 0)
    assert (
        pairs_df.filter(
            ~distance.eqNullSafe(F.least("truth", F.lit(max_edits + 1)))
        ).take(3)
        == []
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_candidate_filters_have_no_false_negatives(spark, max_edits):
    similar_df = create_string_pairs_df(spark, 12).filter(
        f"truth <= {max_edits} AND length(a) <= length(b)"
    )
    shorter_df = with_segment_keys(
        similar_df.selectExpr("a", "b", "a AS line", "length(a) AS length"), max_edits
    )
    longer_df = shorter_df.selectExpr(
        "a", "b", "keys AS index", "b AS line", "length(b) AS length"
    )
    similar_df = with_segment_keys(longer_df, max_edits)
    shares_join_key = F.arrays_overlap("index", F.concat("keys", "probes"))
    passes_parity_filter = may_be_within(
        pair_parities(F.col("a")), pair_parities(F.col("b")), max_edits
    )
    assert (
        similar_df.count() > 500
        and similar_df.filter(~(shares_join_key & passes_parity_filter)).take(3) == []
    )


@pytest.mark.parametrize(("max_edits", "min_length"), [(2, 10), (3, 14)])
def test_matches_brute_force_on_skewed_near_duplicates(
    spark, monkeypatch, nothing_is_small, max_edits, min_length
):
    monkeypatch.setattr(line_dedup, "TILE_LINES", 8)
    rng = random.Random(max_edits)
    base_lines = (
        [generate_text(rng, rng.randint(1, 6)) for _ in range(25)]
        + ["a" * 20, "ab" * 9]
        + ["one very common line"] * 14
    )
    texts = {
        doc_id: "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5))
            for _ in range(rng.randint(1, 6))
        )
        for doc_id in rng.sample(range(-50, 10**6), 150)
    }
    expected = brute_force.removed_lines(texts, max_edits, min_length)
    actual = collect_records(
        dedup_lines(
            create_documents_df(spark, list(texts.items())), max_edits, min_length
        )
    )
    assert {row["doc_id"]: row["removed_lines"] for row in actual} == expected
    for row in actual:
        lines = texts[row["doc_id"]].split("\n")
        assert row["text"] == "\n".join(
            line for n, line in enumerate(lines) if n not in row["removed_lines"]
        )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(random.Random(7), 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a\n\n \na\n\nb"),
        (4, "own"),
        (4, "own"),
        (None, "b\nlast"),
        (5, "a"),
        (6, long_line),
    ]
    rows += [(7, f"X{long_line[1:]}Y\nshort"), (8, "shirt")]
    result_df = dedup_lines(
        with_conflicting_columns(
            create_documents_df(spark, rows), "n_lines", "removed", "lines"
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_lines") == [
        (None, "last", 2),
        (1, None, 0),
        (2, "", 1),
        (3, "a\n\n \n\nb", 6),
        (4, "own", 1),
        (4, "own", 1),
        (5, "", 1),
        (6, long_line, 1),
        (7, "short", 2),
        (8, "shirt", 1),
    ]
    assert_extra_columns_preserved(collect_records(result_df))


def test_handles_empty_input(spark):
    assert dedup_lines(create_documents_df(spark, [])).isEmpty()


def test_query_removes_duplicates_and_keeps_most_distinct_lines(spark, sample):
    def get_non_blank_lines(rows: list[tuple]) -> list[str]:
        return [line for (text,) in rows for line in text.split("\n") if line.strip()]

    input_lines = set(
        get_non_blank_lines(
            collect_sorted_rows(run_sql(sample, "SELECT text FROM documents"))
        )
    )
    output_lines = get_non_blank_lines(
        collect_sorted_rows(queries.deduplicated_lines(spark, sample), "text")
    )
    assert (
        len(output_lines) == len(set(output_lines)) > 0.98 * len(input_lines)
        and set(output_lines) <= input_lines
    )
