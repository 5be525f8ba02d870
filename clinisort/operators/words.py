"""Corpus word statistics. Partial aggregation within each task prevents skew from frequent words."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinisort.functions.sequences import FIRST_WORD_INDEX, VOCABULARY_SIZE
from clinisort.labels import LABELS, per_class
from clinisort.operators.sizing import get_task_slots

CLASS_COUNT_COLUMNS = per_class("in_{}")
MIN_FREQUENT_WORD_SHARE = 0.0004
# 2**15 HyperLogLog registers give a standard error of 0.6 percent.
_REGISTER_BITS = 15


def class_counts(condition: str = "true") -> list[Column]:
    """Return aggregate expressions that count the rows matching ``condition`` for each ``label_raw`` value."""
    return [
        F.expr(f"count_if({condition} AND label_raw = {label}) AS {name}")
        for label, name in zip(LABELS, CLASS_COUNT_COLUMNS)
    ]


def compute_word_statistics(records: DataFrame) -> DataFrame:
    """Compute per-word statistics in a single shuffle from records with ``id``, ``label_raw`` and ``tokens``.

    Returns total and per-class ``occurrences``, document frequency (``records``) and the first occurrence
    (``first_id`` and ``first_place``). Each text's distinct words are exploded ahead of its tokens to provide
    document frequency and first-occurrence order. All aggregates stay numeric to allow hash aggregation.
    """
    words = records.selectExpr(
        "id", "label_raw", "tokens", "array_distinct(tokens) AS unique"
    ).selectExpr(
        "id",
        "label_raw",
        "size(unique) AS unique_count",
        "concat(unique, tokens) AS both",
    )
    return (
        words.selectExpr("*", "posexplode_outer(both) AS (place, word)")
        .filter("word IS NOT NULL")
        .withColumn("is_token", F.expr("place >= unique_count"))
        .groupBy("word")
        .agg(
            F.expr("count_if(is_token) AS occurrences"),
            F.expr("count_if(NOT is_token) AS records"),
            *class_counts("is_token"),
            F.expr("min(id) AS first_id"),
            F.expr("min_by(place, IF(is_token, NULL, id)) AS first_place"),
        )
    )


def assign_word_indexes(
    statistics: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Assign a ``word_index`` to the top words that fit the vocabulary, by frequency and then first occurrence."""
    order_by = [F.desc("occurrences"), "first_id", "first_place"]
    top_words = statistics.orderBy(*order_by).limit(vocabulary_size - FIRST_WORD_INDEX)
    index = F.row_number().over(Window.orderBy(*order_by)) + (FIRST_WORD_INDEX - 1)
    return top_words.select("word", index.alias("word_index"), "occurrences")


def estimate_distinct_words(records: DataFrame) -> DataFrame:
    """Return the exact ``tokens`` count and estimated ``unique_words`` per ``scope`` (each label and ``all``).

    Each token is added to one HyperLogLog sketch; the overall estimate is the union of the per-class sketches.
    """
    label_sketches = (
        records.selectExpr("label_raw", "explode_outer(tokens) AS word")
        .groupBy("label_raw")
        .agg(
            F.expr("count(word) AS tokens"),
            F.expr(f"hll_sketch_agg(word, {_REGISTER_BITS}) AS sketch"),
        )
    )
    default_total_row = records.sparkSession.sql(
        "SELECT 'all', 0L, CAST(NULL AS binary)"
    )
    return (
        label_sketches.selectExpr(
            "explode(array(CAST(label_raw AS string), 'all')) AS scope",
            "tokens",
            "sketch",
        )
        .union(default_total_row)
        .groupBy("scope")
        .agg(
            F.expr("sum(tokens) AS tokens"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS unique_words"),
        )
    )


def estimate_frequent_words(
    records: DataFrame, min_share: float = MIN_FREQUENT_WORD_SHARE
) -> DataFrame:
    """Return words estimated at ``min_share`` or more of all tokens, with ``estimated_count`` and ``total_tokens``.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of all tokens; it is sized for an
    error of ``min_share / 4``. Per-task sketches are merged in two stages so that no single task receives them all.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    num_merge_groups = math.isqrt(get_task_slots(records.sparkSession)) * 4
    candidates = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    return (
        records.selectExpr(
            f"spark_partition_id() % {num_merge_groups} AS merger", "tokens"
        )
        .selectExpr("merger", "explode_outer(tokens) AS word")
        .filter("word IS NOT NULL")
        .groupBy("merger")
        .agg(
            F.expr("count(1) AS tokens"),
            F.expr(f"approx_top_k_accumulate(word, {num_counters}) AS sketch"),
        )
        # Group by a constant so that empty input yields no rows; a global aggregate would fail in the sketch merge.
        .groupBy(F.lit("corpus"))
        .agg(
            F.expr("sum(tokens) AS total_tokens"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr(f"inline({candidates}) AS (word, estimated_count)", "total_tokens")
        .filter(f"estimated_count >= {min_share}D * total_tokens")
    )
