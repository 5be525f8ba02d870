"""Tests for the Jaccard similarity join and connected components."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinisort.llm import jaccard_join, queries, queries_sql
from clinisort.llm.components import connected_components
from clinisort.llm.jaccard_join import (
    optimal_match_count,
    drop_near_duplicates,
    link_documents,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    build_edge_case_documents,
    collect_records,
    with_conflicting_columns,
    words,
)


def build_near_duplicate_documents() -> list[tuple]:
    """Build a corpus of near-duplicate documents.

    Covers variants near the threshold, a transitive chain, a shared passage, templates, short texts
    and a pair with a Jaccard similarity of exactly 0.8.
    """
    rng, texts = random.Random(8), []
    for length, num_variants in [
        (90, 70),
        *((rng.randint(5, 200), rng.randint(1, 5)) for _ in range(30)),
    ]:
        base = words(rng, length)
        for _ in range(num_variants):
            variant = list(base)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randint(0, 2)] = rng.choices(
                    ["x", "y"], k=rng.randint(0, 2)
                )
            texts.append(variant)
    chain = words(rng, 250)
    passage = words(rng, 60)
    boundary_words = [f"w{n}" for n in range(14)]
    texts += [chain[start : start + 100] for start in range(0, 150, 8)]
    texts += [passage + words(rng, rng.randint(0, 30)) for _ in range(25)]
    for length, include_template in [(100, False), (35, False), (35, True)]:
        template = words(rng, length)
        texts += [
            template + [f"filling{length}-{n}"] * (5 + n % 2) for n in range(8)
        ] + [template] * include_template
    texts += [
        texts[-2],
        texts[-10],
        boundary_words,
        boundary_words[:12],
        boundary_words[3:],
    ]
    texts += [
        ["Two", "WORDS"],
        ["two\t\n", "words"],
        ["É"],
        ["é"],
        ["la"] * 50,
        ["la"] * 5,
    ]
    return (
        list(zip(rng.sample(range(5000), len(texts)), map(" ".join, texts)))
        + build_edge_case_documents()
    )


def test_near_duplicate_groups_match_sql(spark, sample):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample),
        sample,
        queries_sql.NEAR_DUPLICATE_GROUPS,
    )


@pytest.mark.parametrize(("threshold", "width"), [("0.8", 5), ("0.45", 2)])
def test_matches_brute_force_with_small_blocks(
    spark, monkeypatch, nothing_is_small, threshold, width
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 12)
    rows = build_near_duplicate_documents()
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "n_shingles", "set", "digest"
    )
    actual = collect_sorted_rows(link_documents(df, float(threshold), width))
    assert Counter(actual) == Counter(
        brute_force.cluster_similar_documents(rows, threshold, width)
    )


def test_links_templated_documents_without_pairwise_comparison(spark):
    template = " ".join(words(random.Random(12), 40))
    templated_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{template} ', id) AS text"
    )
    assert collect_sorted_rows(
        link_documents(templated_df).groupBy("component_id", "n_links").count()
    ) == [(0, 29_999, 30_000)]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = " ".join(words(random.Random(9), 100))
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (3, "other"),
        (7, ""),
        (8, None),
    ]
    actual = collect_records(
        drop_near_duplicates(
            with_conflicting_columns(
                create_documents_df(spark, [*rows, (None, "alone")])
            )
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        [rows[1], *rows[4:], (None, "alone")]
    )
    assert_extra_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert link_documents(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("others", "matches"),
    [
        ([1] * 3 + [900] * 40, 1),
        ([1] * 7 + [900] * 40, 5),
        ([4] * 50, 10),
        ([4] * 4, 2),
    ],
)
def test_optimal_match_count_extends_prefix_up_to_frequent_shingles(
    spark, others, matches
):
    assert (
        spark.range(1).select(optimal_match_count(F.lit(others), F.lit(3))).first()[0]
        == matches
    )


def test_connected_components_on_long_path_star_and_self_loop(spark):
    path = random.Random(10).sample(range(1, 61), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    expected = (
        dict.fromkeys(range(2, 61), 1)
        | dict.fromkeys([*range(101, 130), 200], 100)
        | {401: 400}
    )
    assert collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == sorted(expected.items())
