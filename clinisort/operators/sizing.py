"""Choose join and partitioning strategies based on a DataFrame's size at runtime."""

import math
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.session import is_local
from clinisort.sources.scratch import eager_checkpoint

# Maximum number of rows to collect or broadcast from a narrow DataFrame (keys, names, counts).
SMALL_ROWS = 100_000
# Maximum number of ids to broadcast as a single column (40 MB).
BROADCAST_IDS = 5_000_000
# Target input size per task.
TASK_BYTES = 128 * 2**20
# Number of narrow rows that one task can group and sort in a few hundred MB.
ROWS_PER_TASK = 250_000
# A key with more rows than this is a hot key and is spread across tasks.
HOT_KEY_ROWS = 10_000
# A salted key covers at most 2**SALT_BITS row numbers.
SALT_BITS = 16


def collect_if_small(rows: DataFrame, max_rows: int | None = None) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return None if they exceed ``max_rows`` (default ``SMALL_ROWS``)."""
    max_rows = SMALL_ROWS if max_rows is None else max_rows
    head = rows.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a narrow DataFrame if its row count is small, otherwise return it unchanged for a shuffle join."""
    collected = collect_if_small(rows)
    return (
        rows
        if collected is None
        else F.broadcast(rows.sparkSession.createDataFrame(collected, rows.schema))
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, number: str
) -> DataFrame:
    """Join potentially skewed rows to a narrow ``lookup`` table with one row per ``key``.

    A small lookup is broadcast. Otherwise the join key is salted by ranges of ``number``, an integer column that
    distinguishes rows within a key, and each lookup row is replicated only for the salts that occur.
    """
    hinted_lookup = broadcast_if_small(lookup)
    if hinted_lookup is not lookup:
        return rows.join(hinted_lookup, key, how)
    salted_rows = rows.withColumn(
        "_salt", F.expr(f"coalesce(shiftright({number}, {SALT_BITS}), 0)")
    )
    salted_lookup = salted_rows.select(key, "_salt").distinct().join(lookup, key)
    return salted_rows.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def filter_by_ids(
    rows: DataFrame, ids: DataFrame, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    """Keep or drop rows matching ``ids``, a single column of distinct integers, avoiding a shuffle if possible.

    The ids are counted and broadcast unless there are too many. For semi joins, their range enables file skipping.
    """
    ids, can_broadcast, range_predicate = _profile_ids(ids)
    candidates = rows.filter(range_predicate) if how == "left_semi" else rows
    return candidates.join(F.broadcast(ids) if can_broadcast else ids, ids.columns, how)


def prefilter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Prune a join input without a shuffle. Keeps all rows matching ``ids``, but unmatched rows may remain."""
    ids, can_broadcast, range_predicate = _profile_ids(ids)
    return (
        rows.filter(range_predicate).join(F.broadcast(ids), ids.columns, "left_semi")
        if can_broadcast
        else rows.filter(range_predicate)
    )


def _profile_ids(ids: DataFrame) -> tuple[DataFrame, bool, str]:
    """Return the checkpointed ids, whether they can be broadcast, and a SQL predicate for their range."""
    (key,), ids = ids.columns, eager_checkpoint(ids)
    count, min_id, max_id = ids.selectExpr(
        "count(1)", f"min({key})", f"max({key})"
    ).first()
    return (
        ids,
        count <= BROADCAST_IDS,
        f"{key} BETWEEN {min_id}L AND {max_id}L" if count else "false",
    )


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into regular rows and hot-key rows (None if there are none). Requires an ``id`` column."""
    hot_keys = rows.groupBy(key).count().filter(f"count > {HOT_KEY_ROWS}").select(key)
    collected_keys = collect_if_small(hot_keys)
    if collected_keys is not None:
        if not collected_keys.num_rows:
            return rows, None
        hot_keys = rows.sparkSession.createDataFrame(collected_keys, hot_keys.schema)
    return lookup_join(rows, hot_keys, key, "left_anti", "id"), lookup_join(
        rows, hot_keys, key, "left_semi", "id"
    )


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently.

    A cluster may still be scaling up, so outside local mode the shuffle partition count is a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def compute_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the task count for at most ``rows_per_task`` rows each, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(rows / (rows_per_task * cores)), 1)


def repartition_by_row_count(rows: DataFrame, rows_per_task: int | None) -> DataFrame:
    """Repartition if any partition exceeds ``rows_per_task``. Use before work that costs far more than a shuffle.

    Spark splits input by bytes and combines small files regardless of per-row cost. The input is returned
    unchanged if there is no limit or if it is a stream, which cannot be counted.
    """
    if rows_per_task is None or rows.isStreaming:
        return rows
    total_rows, max_rows = (
        rows.groupBy(F.spark_partition_id())
        .count()
        .selectExpr("sum(count)", "max(count)")
        .first()
    )
    return (
        rows.repartition(
            compute_task_count(rows.sparkSession, total_rows, rows_per_task)
        )
        if total_rows and max_rows > rows_per_task
        else rows
    )


def fills_all_slots(rows: DataFrame) -> bool:
    """Return whether Spark's estimated input size is at least one full split per task slot."""
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes >= get_task_slots(rows.sparkSession) * TASK_BYTES


def ensure_parallelism(
    rows: DataFrame, key: str | None = None, slots: int | None = None
) -> DataFrame:
    """Repartition an input with too few splits to use all cores. Use before expensive per-row work.

    An input with a full split or a file per core is returned unchanged, so large tables are never shuffled.
    A unique ``key`` avoids the sort required by round-robin partitioning. The key is hashed twice, because
    a later join on it would otherwise reuse this partitioning, which prevents AQE from splitting a hot key.
    """
    slots = slots or get_task_slots(rows.sparkSession)
    if fills_all_slots(rows) or len(rows._jdf.inputFiles()) >= slots:
        return rows
    return (
        rows.repartition(slots, F.expr(f"xxhash64({key})"))
        if key
        else rows.repartition(slots)
    )
