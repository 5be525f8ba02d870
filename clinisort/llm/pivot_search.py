"""Exact top-k inner product search, using a pivot table to prune candidates.

Each vector's distances to a few dozen pivots are precomputed. By the triangle inequality, the largest difference
between two vectors' pivot distances is a lower bound ``b`` on their own distance, so their inner product is at most
``(|q|^2 + |x|^2 - b^2) / 2``. Candidates are scored in descending order of that upper bound until it falls below the
query's k-th best score. Pruning skips nearly all candidates for clustered or low-dimensional data, and almost none for
vectors spread uniformly over many dimensions. The result is exact either way.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinisort.llm.arrays import to_list_array
from clinisort.operators.sizing import get_task_slots
from clinisort.sources.scratch import materialize_as_parquet

# Up to this squared norm, every inner product fits in a long.
_MAX_SQUARED_NORM = 2.0**62
# Upper bounds are padded by this fraction of the squared distances involved, well above any rounding error.
_ROUNDING_SLACK = 1e-9
_INITIAL_BATCH_SIZE = 32
_NEIGHBOURS_SCHEMA = "query_id long, query_row long, vec_id long, score long"


@dataclass(frozen=True)
class PivotTable:
    """Pivots and indexed vectors, with columns ``vec_id``, ``vector``, ``distances`` and a unique ``row`` id."""

    pivots: np.ndarray
    rows: DataFrame


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null where it is null, non-finite or too large for a long."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**62, F.floor(x)))


def build_pivot_table(
    vectors: DataFrame, pivots: int = 32, sample_rows: int = 2048
) -> PivotTable:
    """Index rows of ``vec_id`` and integer ``vector``, selecting well-separated pivots from ``sample_rows`` rows.

    Rows are excluded if the id, the vector or any component is null, or if the norm is large enough (2^31) that
    scores could overflow. Vectors with fewer components than others are treated as zero-padded.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    sample = (
        valid_vectors.orderBy(F.xxhash64("vec_id", "vector"))
        .limit(sample_rows)
        .toArrow()
    )
    pivot_vectors = _select_pivots(
        _to_padded_matrix(sample["vector"].combine_chunks()).astype(float), pivots
    )
    return PivotTable(pivot_vectors, _with_distances(valid_vectors, pivot_vectors))


def top_k(
    table: PivotTable, queries: DataFrame, k: int = 5, block_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have the same schema as the index input and never match a row with their own id. Ties are broken by the
    smaller id. Duplicate queries and candidates are not deduplicated. If either side is empty, so is the result.

    Neither side is broadcast. Both are partitioned into blocks of about ``block_rows`` rows, regardless of their
    values, and each pair of blocks emits at most ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _with_distances(_filter_valid_vectors(queries), table.pivots)
    num_blocks = max(1, math.ceil(table.rows.count() / block_rows))
    task_slots = get_task_slots(queries.sparkSession)
    num_query_blocks = max(
        math.ceil(queries.count() / block_rows), math.ceil(task_slots / num_blocks)
    )

    def group_by_tile(
        rows: DataFrame,
        partition_axis: str,
        num_partitions: int,
        replication_axis: str,
        num_replicas: int,
    ):
        assigned = rows.withColumn(
            partition_axis, F.pmod(F.xxhash64("row"), F.lit(num_partitions)).cast("int")
        )
        replicated = assigned.withColumn(
            replication_axis, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        num_tasks = min(num_blocks * num_query_blocks, 8 * task_slots)
        return replicated.repartition(num_tasks, "query_block", "block").groupBy(
            "query_block", "block"
        )

    neighbours = (
        group_by_tile(queries, "query_block", num_query_blocks, "block", num_blocks)
        .cogroup(
            group_by_tile(
                table.rows, "block", num_blocks, "query_block", num_query_blocks
            )
        )
        .applyInArrow(
            lambda tile_queries, candidates: _search_tile(tile_queries, candidates, k),
            _NEIGHBOURS_SCHEMA,
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    return rows.filter(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded to the longest list or ``min_width``, whichever is larger."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _select_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_distances(batch: pa.Array) -> pa.Array:
        points = _to_padded_matrix(batch, pivots.shape[1]).astype(float)
        padded_pivots = np.pad(pivots, ((0, 0), (0, points.shape[1] - pivots.shape[1])))
        distance_matrix = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots]
        )
        return to_list_array(
            distance_matrix.ravel(), np.arange(len(points) + 1) * len(pivots)
        )

    indexed = vectors.withColumns(
        {
            "distances": compute_distances("vector"),
            "row": F.monotonically_increasing_id(),
        }
    )
    return materialize_as_parquet(indexed, "pivot-table")


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    neighbours = []
    if queries.num_rows and candidates.num_rows:
        block = CandidateBlock(candidates)
        vectors = _to_padded_matrix(queries["vector"].combine_chunks(), block.width)
        distances = _to_padded_matrix(queries["distances"].combine_chunks())
        for i, (query_id, row_id) in enumerate(
            zip(queries["vec_id"].to_pylist(), queries["row"].to_pylist())
        ):
            neighbours += [
                (query_id, row_id, *hit)
                for hit in block.search(query_id, vectors[i], distances[i], k)
            ]
    columns = np.array(neighbours, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), names=["query_id", "query_row", "vec_id", "score"])


class CandidateBlock:
    """A task-local block of the pivot table. ``evaluated`` counts the inner products computed."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_padded_matrix(rows["vector"].combine_chunks())
        self.width = self.vectors.shape[1]
        self.squared_norms = np.square(self.vectors, dtype=float).sum(axis=1)
        self.distances_by_pivot = np.ascontiguousarray(
            _to_padded_matrix(rows["distances"].combine_chunks()).T
        )
        self.farthest = self.distances_by_pivot.max()
        self.evaluated = 0

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> list[tuple[int, int]]:
        """Return the top-k ids and scores, scoring candidates in batches of doubling size, highest bound first."""
        bounds = self._score_bounds(query, distances)
        pending = np.argsort(-bounds)
        pending = pending[self.ids[pending] != query_id]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        batch_size = max(k, _INITIAL_BATCH_SIZE)
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            self.evaluated += len(batch)
            batch_scores = self.vectors[batch] @ query[: self.width]
            if len(scores) == k:
                batch = batch[batch_scores >= scores[-1]]
                batch_scores = batch_scores[batch_scores >= scores[-1]]
            ids = np.concatenate([ids, self.ids[batch]])
            scores = np.concatenate([scores, batch_scores])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            pending = pending[bounds[pending] >= scores[-1]]
        return list(zip(ids, scores))

    def _score_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        distance_lower_bounds = np.zeros(len(self.ids))
        for candidate_distances, query_distance in zip(
            self.distances_by_pivot, distances
        ):
            np.maximum(
                distance_lower_bounds,
                np.abs(candidate_distances - query_distance),
                out=distance_lower_bounds,
            )
        slack = _ROUNDING_SLACK * max(self.farthest, distances.max()) ** 2
        return (
            np.square(query, dtype=float).sum()
            + self.squared_norms
            - distance_lower_bounds**2
        ) / 2 + slack
