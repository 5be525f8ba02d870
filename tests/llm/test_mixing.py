"""Tests for source mixing with Pareto order sampling."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clinisort.llm import queries
from clinisort.llm.documents import uniform
from clinisort.llm.mixing import (
    mix_sources,
    explode_copies,
    cyclic_weights,
    allocate_budget,
)
from tests.comparison import collect_sorted_rows, run_sql
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    build_edge_case_documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)


def group_by_source(rows: list[dict]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 35, "d": 0, None: 55}
    weights = {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}
    assert allocate_budget(sizes, weights, 1.5, 2) == {
        "a": 20,
        "b": 105,
        "c": 70,
        "d": 0,
        None: 105,
    }
    assert allocate_budget({"a": 3, "b": 4}, {"a": 1}, 0.5, 2) == {
        "a": Fraction(7, 2),
        "b": 0,
    }


def test_source_mix_meets_targets_within_tolerance(spark, sample):
    texts = dict(
        collect_sorted_rows(run_sql(sample, "SELECT doc_id, text FROM documents"))
    )
    rows = collect_records(queries.source_mix(spark, sample))
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(WORD_PATTERN.findall(text)) for doc_id, text in texts.items()
    }
    groups = dict(sorted(group_by_source(rows).items()))
    sizes = {
        source: sum(row["size"] for row in group) for source, group in groups.items()
    }
    targets = allocate_budget(sizes, cyclic_weights(3, 1, 2)(list(sizes)), 1.5, 2)
    for source, group in groups.items():
        assert {(row["source_size"], row["target"]) for row in group} == {
            (sizes[source], float(targets[source]))
        }
        assert sum(row["taken"] for row in group) == pytest.approx(
            float(targets[source]), rel=0.05
        )
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)


def test_selects_fixed_size_sample_with_lowest_pareto_ranks(spark):
    rng = random.Random(6)
    rows = [
        (n, generate_text(rng, rng.randint(1, 30)), None, "hot" if n % 3 else "cold")
        for n in range(3000)
    ]
    df = create_documents_df(spark, rows).withColumn(
        "random", uniform(F.xxhash64(F.lit(9), "doc_id", "text"), F.lit(0))
    )
    sampling_weight = F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    mixed_rows = collect_records(
        mix_sources(
            df,
            {"hot": 1, "cold": 2},
            budget=0.7,
            preference=sampling_weight,
            draws=1,
            seed=9,
        )
    )
    for source, group in group_by_source(mixed_rows).items():
        group.sort(
            key=lambda row: row["random"]
            / (1 - row["random"])
            / (row["inclusion"] / (1 - row["inclusion"]))
        )
        base_copies, sample_size = int(source == "cold"), round(
            sum(row["inclusion"] for row in group)
        )
        assert [row["copies"] for row in group] == [base_copies + 1] * sample_size + [
            base_copies
        ] * (len(group) - sample_size)
        assert sum(
            (base_copies + row["inclusion"]) * row["size"] for row in group
        ) == pytest.approx(group[0]["target"])
        assert sum(
            row["doc_id"] % 2 == 0 for row in group[:sample_size]
        ) / sample_size == pytest.approx(0.75, abs=0.06)


def test_edge_case_results_are_independent_of_partitioning(spark):
    rows = [
        (*row, None, source)
        for source in ("b", None)
        for row in build_edge_case_documents()
    ] + [(1, None, None, "a")]
    results = []
    for num_partitions in (1, 5):
        df = with_conflicting_columns(
            create_documents_df(spark, rows, num_partitions),
            "size",
            "target",
            "copies",
            "stratum",
        )
        mixed_df = queries.production_mix(df)
        results.append(
            collect_sorted_rows(
                mixed_df, "doc_id", "source", "size", "target", "copies"
            )
        )
    assert results[0] == results[1] and len(results[0]) == len(rows)
    targets = {source: target for _, source, _, target, _ in results[0]}
    assert targets["a"] == 0 and targets[None] == 2 * targets["b"]
    exploded_rows = collect_records(explode_copies(mixed_df))
    assert Counter(row["copy"] for row in exploded_rows) == Counter(
        n for row in results[0] for n in range(row[-1])
    )
    assert_extra_columns_preserved(exploded_rows)


def test_handles_empty_input(spark):
    assert queries.production_mix(create_documents_df(spark, [])).isEmpty()
