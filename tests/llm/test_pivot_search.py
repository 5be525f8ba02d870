"""Tests for exact top-k vector search."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clinisort.llm import queries, queries_sql
from clinisort.llm.pivot_search import (
    CandidateBlock,
    build_pivot_table,
    quantize,
    top_k,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns


def vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_search(rows, query_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_nearest_embeddings_matches_sql(spark, sample):
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample),
        sample,
        queries_sql.NEAREST_EMBEDDINGS,
    )


def test_top_k_handles_ties_duplicates_and_invalid_vectors_across_blocks(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (400, 3)).tolist()))
    rows += [
        rows[7],
        (7, [2, 2, 2]),
        (500, []),
        (501, [1]),
        (502, [1, 1, 1, 9]),
        (-5, [2**30, 0, 0]),
    ]
    invalid_rows = [
        (None, [1, 1, 1]),
        (600, None),
        (601, [1, None, 1]),
        (602, [2**40, 0, 0]),
    ]
    df = with_conflicting_columns(
        vectors(spark, rows + invalid_rows), "score", "distances"
    )
    query_rows = rows[::20] + rows[-6:]
    result_df = top_k(
        build_pivot_table(df, pivots=6),
        vectors(spark, query_rows + invalid_rows),
        k=4,
        block_rows=90,
    )
    assert collect_sorted_rows(result_df) == brute_force_search(rows, query_rows, 4)


def test_top_k_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    rows = [(1, [1, 0]), (2, [3, 1])]
    table = build_pivot_table(vectors(spark, rows))
    assert collect_sorted_rows(top_k(table, vectors(spark, rows))) == [
        (1, 1, 2, 3),
        (2, 1, 1, 3),
    ]
    assert top_k(table, vectors(spark, [])).isEmpty()
    assert top_k(build_pivot_table(vectors(spark, [])), vectors(spark, rows)).isEmpty()


def test_bounds_prune_most_candidates_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(30, 32))
    points = (
        250
        * (centroids / np.linalg.norm(centroids, axis=1, keepdims=True))[
            rng.integers(30, size=3000)
        ]
    )
    rows = list(
        enumerate((points + rng.normal(0, 2, points.shape)).astype(int).tolist())
    )
    pivot_rows = build_pivot_table(vectors(spark, rows)).rows.toArrow()
    block = CandidateBlock(pivot_rows)
    query_rows = pivot_rows[:20].to_pylist()
    for query in query_rows:
        neighbors = block.search(
            query["vec_id"], np.array(query["vector"]), np.array(query["distances"]), 5
        )
        assert neighbors == [
            row[2:]
            for row in brute_force_search(rows, [(query["vec_id"], query["vector"])], 5)
        ]
    assert block.evaluated < 0.2 * len(query_rows) * len(rows)


def test_quantize_rounds_down_and_returns_null_for_unrepresentable_values(spark):
    values = "array(0.5F, -0.001F, NULL, float('nan'), float('-inf'), 1e30F)"
    assert spark.range(1).select(quantize(F.expr(values))).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
