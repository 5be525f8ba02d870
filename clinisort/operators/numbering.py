"""Assign consecutive row numbers and ids without shuffling all rows into a single partition."""

import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinisort.operators.sizing import collect_if_small, ensure_parallelism
from clinisort.sources.scratch import eager_checkpoint

# A bucket spans 2**BUCKET_BITS values of a unique key, so it holds at most that many rows.
BUCKET_BITS = 10


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str = "position"
) -> DataFrame:
    """Add a 1-based row number. ``order_by`` must define an ordering without ties."""
    return (
        _with_offset(df, order_by, "1L")
        .withColumn(output_column, F.expr("_offset + 1"))
        .drop("_offset")
    )


def with_serial_id(
    df: DataFrame,
    key: str,
    *,
    major: Sequence[str] = (),
    after: int = 0,
    output_column: str = "id",
) -> DataFrame:
    """Add consecutive ids starting at ``after + 1``, ordered by the ``major`` columns and then by ``key``.

    ``key`` must be an integer column that is unique within each ``major`` group. Designed for wide rows: numbering
    needs no shuffle if the keys are contiguous, or if a bitmap of the keys is small enough to broadcast, in which
    case ids come from bit counts. Otherwise the rows are shuffled once, evenly regardless of key distribution.
    """
    if not major:
        count, min_key, max_key = df.selectExpr(
            "count(1)", f"min({key})", f"max({key})"
        ).first()
        if not count or max_key - min_key + 1 == count:
            return ensure_parallelism(df, key).withColumn(
                output_column, F.expr(f"{key} - ({min_key or 0}L) + ({after + 1}L)")
            )
    bucket_columns = [*major, "_bucket"]
    bucketed = df.withColumn("_bucket", F.shiftright(key, BUCKET_BITS))
    bitmaps = collect_if_small(_build_key_bitmaps(bucketed, bucket_columns, key))
    if bitmaps is None or not pc.all(bitmaps["_is_unique"], min_count=0).as_py():
        return number_by_bucket(
            bucketed, bucket_columns, key, output_column, after
        ).drop("_bucket")
    offsets = _broadcast_offsets(
        df.sparkSession, bitmaps.drop_columns("_is_unique"), bucket_columns
    )
    serial_id = F.expr(f"_offset + ({after}L) + {_bitmap_rank_sql(key)}")
    return (
        ensure_parallelism(bucketed, key)
        .join(offsets, bucket_columns)
        .withColumn(output_column, serial_id)
        .drop("_bucket", "_offset", "_bitmap")
    )


def number_by_bucket(
    df: DataFrame,
    bucket_columns: list[str],
    order_by: str,
    output_column: str,
    after: int = 0,
) -> DataFrame:
    """Add row numbers ordered by ``bucket_columns`` and then by ``order_by``. Each bucket must be small."""
    sizes = df.groupBy(*bucket_columns).agg(F.expr("count(1) AS _size"))
    collected_sizes = collect_if_small(sizes)
    if collected_sizes is None:
        offsets = _with_offset(sizes, bucket_columns, "_size").drop("_size")
    else:
        offsets = _broadcast_offsets(df.sparkSession, collected_sizes, bucket_columns)
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(bucket_columns)} ORDER BY {order_by})"
    return (
        df.join(offsets, bucket_columns)
        .withColumn(output_column, F.expr(f"_offset + ({after}L) + {rank_sql}"))
        .drop("_offset")
    )


def _bitmap_position(key: str) -> tuple[range, str, str]:
    """Return the indexes of a bucket bitmap's 64-bit words, and SQL for the word and bit index of ``key``."""
    bit_offset = f"int({key} & {2**BUCKET_BITS - 1})"
    return (
        range(math.ceil(2**BUCKET_BITS / 64)),
        f"shiftright({bit_offset}, 6)",
        f"({bit_offset} & 63)",
    )


def _build_key_bitmaps(df: DataFrame, bucket_columns: list[str], key: str) -> DataFrame:
    """Compute each bucket's ``_size``, the ``_bitmap`` of its keys, and whether those keys are unique."""
    word_indexes, word_index, bit_index = _bitmap_position(key)
    bitmap_sql = ", ".join(
        f"bit_or(IF({word_index} = {i}, shiftleft(1L, {bit_index}), 0L))"
        for i in word_indexes
    )
    bitmaps = df.groupBy(bucket_columns).agg(
        F.expr("count(1) AS _size"), F.expr(f"array({bitmap_sql}) AS _bitmap")
    )
    return bitmaps.selectExpr(
        "*",
        "_size = aggregate(_bitmap, 0, (n, word) -> n + bit_count(word)) AS _is_unique",
    )


def _bitmap_rank_sql(key: str) -> str:
    """Return SQL that counts the keys in ``_bitmap`` that are less than or equal to ``key``."""
    word_indexes, word_index, bit_index = _bitmap_position(key)
    preceding_counts = [
        f"IF({word_index} > {i}, bit_count(_bitmap[{i}]), 0)" for i in word_indexes[:-1]
    ]
    return " + ".join(
        [
            *preceding_counts,
            f"bit_count(shiftleft(_bitmap[{word_index}], 63 - {bit_index}))",
        ]
    )


def _with_offset(
    df: DataFrame, order_by: Sequence[str | Column], size_sql: str
) -> DataFrame:
    """Add ``_offset``, the sum of ``size_sql`` over all preceding rows.

    Range boundaries are sampled and may change on recomputation, so the partitions are checkpointed first.
    """
    partitioned = eager_checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_sizes = (
        partitioned.groupBy("_range").agg(F.expr(f"sum({size_sql}) AS _size")).toArrow()
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(
            _broadcast_offsets(df.sparkSession, partition_sizes, ["_range"]), "_range"
        )
        .withColumn(
            "_offset",
            F.expr(f"sum({size_sql})").over(running_window)
            + F.expr(f"_offset - {size_sql}"),
        )
        .drop("_range")
    )


def _broadcast_offsets(
    spark: SparkSession, sizes: pa.Table, keys: list[str]
) -> DataFrame:
    sorted_sizes = sizes.sort_by([(key, "ascending") for key in keys])
    offsets = pc.subtract(
        pc.cumulative_sum(sorted_sizes["_size"]), sorted_sizes["_size"]
    )
    return F.broadcast(
        spark.createDataFrame(
            sorted_sizes.drop_columns("_size").append_column("_offset", offsets)
        )
    )
