"""Tests for sequential IDs, deterministic shuffling and exact stratified splits."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinisort.operators.numbering import with_row_number, with_serial_id
from clinisort.plans.features import seeded_shuffle, stratified_split
from tests.comparison import collect_sorted_rows
from tests.datasets import read_rows

KEYS = {
    "without gaps": list(range(-5, 3000)),
    "clustered": [-(2**63), *range(0, 9000, 2), 2**40, 2**63 - 1],
    "scattered": random.Random(4).sample(range(2**60), 2000),
    "none": [],
}


def create_keys_df(spark, keys):
    return spark.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    ).repartition(5)


@pytest.mark.parametrize("kind", KEYS)
def test_serial_ids_follow_key_order(spark, kind):
    numbered_df = with_serial_id(create_keys_df(spark, KEYS[kind]), "key", after=2**33)
    assert collect_sorted_rows(numbered_df, "id", "key") == list(
        enumerate(sorted(KEYS[kind]), 2**33 + 1)
    )


def test_serial_ids_with_too_many_buckets_to_collect(
    spark, nothing_is_small, many_partitions
):
    names = ["b", "B", "", "\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{TEST TUBE}"]
    pairs = [(name, key) for name in names for key in range(0, 5000, 7)]
    df = spark.createDataFrame(pa.table(dict(zip(["name", "key"], zip(*pairs)))))
    numbered_rows = collect_sorted_rows(
        with_serial_id(df, "key", major=["name"]), "id", "name", "key"
    )
    assert numbered_rows == [
        (row_id, *pair) for row_id, pair in enumerate(sorted(pairs), 1)
    ]


def test_row_numbers_are_contiguous_across_range_partitions(spark, many_partitions):
    numbered_df = with_row_number(
        create_keys_df(spark, KEYS["scattered"]), [F.desc("key")]
    )
    assert collect_sorted_rows(numbered_df, "position", "key") == list(
        enumerate(sorted(KEYS["scattered"], reverse=True), 1)
    )


def assert_exact_split_sizes(assignments: list[tuple]):
    counts = Counter(assignments)
    for label, size in Counter(label for label, _ in assignments).items():
        assert (
            counts[label, "test"]
            == counts[label, "validation"]
            == math.floor(size * 15 / 100 + 0.5)
        )


def test_split_has_exact_proportions_and_ignores_id_order(spark, folder):
    rows = collect_sorted_rows(stratified_split(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (r["id"], r["label_raw"]) for r in read_rows(folder, "raw_records")
    )
    assert_exact_split_sizes([row[1:] for row in rows])
    if len(rows) >= 1000:
        lower_half_counts = Counter(row[2] for row in rows[: len(rows) // 2])
        total_counts = Counter(row[2] for row in rows)
        assert all(
            0.4 < lower_half_counts[split] / total_counts[split] < 0.6
            for split in total_counts
        )


def test_shuffle_is_a_permutation_uncorrelated_with_id(spark, folder):
    rows = collect_sorted_rows(
        seeded_shuffle(spark, folder), "id", "original_text", "label_raw", "position"
    )
    source_rows = sorted(
        (r["id"], r["original_text"], r["label_raw"])
        for r in read_rows(folder, "raw_records")
    )
    positions = [row[3] for row in rows]
    assert [row[:3] for row in rows] == source_rows
    assert sorted(positions) == list(range(1, len(rows) + 1))
    if len(rows) >= 100:
        assert abs(np.corrcoef(positions, range(len(rows)))[0, 1]) < 5 / math.sqrt(
            len(rows)
        )
