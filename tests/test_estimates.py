"""Tests that approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from clinisort.labels import CONFIDENCE_COLUMNS
from clinisort.operators.words import estimate_frequent_words
from clinisort.plans.corpus import (
    approx_frequent_words,
    approx_token_quantiles,
    approx_unique_words,
)
from clinisort.plans.monitoring import approx_confidence_quantiles
from tests.brute_force import tokens
from tests.comparison import collect_sorted_rows
from tests.datasets import read_rows


def test_approx_unique_words_within_error_bounds(spark, folder):
    words_by_scope = defaultdict(list, all=[])
    for record in read_rows(folder, "raw_records"):
        for scope in ("all", str(record["label_raw"])):
            words_by_scope[scope] += tokens(record["original_text"])
    rows = collect_sorted_rows(approx_unique_words(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (scope, len(words)) for scope, words in words_by_scope.items()
    )
    for scope, _, estimate in rows:
        assert abs(estimate - len(set(words_by_scope[scope]))) <= 0.03 * len(
            set(words_by_scope[scope])
        )


def assert_frequent_words(rows: list[tuple], counts: Counter, total: int):
    assert {word for word, count in counts.items() if count >= 0.0005 * total} <= {
        row[0] for row in rows
    }
    for word, estimate, total_tokens in rows:
        assert total_tokens == total
        assert (
            counts[word] >= 0.0003 * total
            and abs(estimate - counts[word]) <= 0.0001 * total
        )


def test_approx_frequent_words_within_error_bounds(spark, folder):
    counts = Counter(
        word
        for record in read_rows(folder, "raw_records")
        for word in tokens(record["original_text"])
    )
    assert_frequent_words(
        collect_sorted_rows(approx_frequent_words(spark, folder)),
        counts,
        counts.total(),
    )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    records_df = spark.range(600_000).selectExpr(
        "array(concat('rare', id), concat('w', int(sqrt(id)))) AS tokens"
    )
    counts = Counter(f"w{int(i**0.5)}" for i in range(600_000))
    assert_frequent_words(
        collect_sorted_rows(estimate_frequent_words(records_df)), counts, 1_200_000
    )


def assert_percentiles(
    rows: list[tuple],
    groups: dict[object, list],
    percentiles: list[int],
    tolerance: float,
):
    assert [row[:3] for row in rows] == [
        (key, p, len(groups[key])) for key in sorted(groups) for p in percentiles
    ]
    for key, percentile, size, estimate in rows:
        values = sorted(groups[key])
        assert estimate in values
        assert bisect_left(values, estimate) <= (percentile + tolerance) / 100 * size
        assert bisect_right(values, estimate) >= (percentile - tolerance) / 100 * size
    assert all(
        low[3] <= high[3] for low, high in zip(rows, rows[1:]) if low[0] == high[0]
    )


def test_approx_token_quantiles_within_error_bounds(spark, folder):
    token_counts = defaultdict(list)
    for record in read_rows(folder, "raw_records"):
        token_counts[record["label_raw"]].append(len(tokens(record["original_text"])))
    assert_percentiles(
        collect_sorted_rows(approx_token_quantiles(spark, folder)),
        token_counts,
        [5, 25, 50, 75, 95, 99],
        0.5,
    )


def test_approx_confidence_quantiles_within_error_bounds(spark, folder):
    max_confidences = defaultdict(list)
    for prediction in read_rows(folder, "predictions"):
        confidences = [prediction[name] for name in CONFIDENCE_COLUMNS]
        if None not in confidences:
            max_confidences[prediction["run_id"]].append(max(confidences))
    assert_percentiles(
        collect_sorted_rows(approx_confidence_quantiles(spark, folder)),
        max_confidences,
        [5, 25, 50, 75],
        1,
    )
