"""Mix sources to target weights using Pareto order sampling (Rosen, 1997).

A source whose target is 1.6 times its size contributes one guaranteed copy of every document, plus a sample for the
remaining 0.6. Each document gets an inclusion probability such that the expected word count meets the target.
Documents are ranked by ``(u / (1 - u)) / (p / (1 - p))``, their random odds divided by their inclusion odds, and the
lowest ranks are selected. The sample size is fixed at the sum of the probabilities.

This avoids sorting whole sources or shuffling text. A histogram of the ranks locates the bucket containing the
sample's cutoff, only that bucket is sorted, and the cutoff is applied to documents in their existing partitions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinisort.llm.documents import pack_rows, text_or_empty, uniform, unpack_rows
from clinisort.operators.sizing import collect_if_small
from clinisort.sources.scratch import passing_scratch, materialize_as_parquet

# Maximum number of sources in a mix. The plan has one row per source and is built on the driver, then broadcast.
MAX_SOURCES = 500_000
_MIN_BUCKETS = 256

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_PLAN_SCHEMA = pa.schema(
    {
        "planned_source": pa.string(),
        "stratum": pa.int32(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "certain": pa.int32(),
        "intercept": pa.float64(),
        "slope": pa.float64(),
        "sample_rows": pa.int64(),
        "buckets": pa.int64(),
    }
)


def cyclic_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles through ``pattern`` over the sources in code point order, nulls last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_copies: int,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` times the total word count by weight, redistributing any excess over ``max_copies``."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(budget) * sum(sizes.values())
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_words * positive_weights[source] / remaining_weight,
            Fraction(max_copies * sizes[source]),
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    draws: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, ``target``, ``inclusion`` probability and ``copies`` to every row.

    ``weights`` maps each ``source`` to its weight, or builds that mapping from the sorted sources. Null is treated as
    a separate source, and sources without a weight get no copies. Within a source, probabilities are proportional to
    ``preference`` (0 if null or negative), or as close to proportional as possible without exceeding 1. The default
    preference is the logarithm of the size, which slightly favours complete texts over fragments.

    Document sizes vary, so samples with the same row count differ in word count. Each source uses whichever of
    ``draws`` independent samples is closest to its target; ``draws=1`` gives standard Pareto sampling.

    The result depends on ``seed`` and the rows, not on their order or partitioning. Null or blank text has size 0
    and gets only the guaranteed copies. Rows with the same id and text tie, and are included or excluded together.
    """
    if budget < 0 or max_copies < 1 or draws < 1:
        raise ValueError(
            "budget must not be negative, and max_copies and draws must be at least 1"
        )
    clamped_preference = (
        F.lit(None)
        if preference is None
        else F.greatest(F.nanvl(preference, F.lit(0.0)), F.lit(0.0))
    )
    rows = pack_rows(
        documents,
        "source",
        word_count().alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
        clamped_preference.cast("double").alias("preference"),
    ).withColumn("preference", F.coalesce("preference", F.log1p("size")))
    with passing_scratch(documents.sparkSession) as persist_result:
        sizes = materialize_as_parquet(rows.drop("row"), "sizes")
        plan = _build_sampling_plan(sizes, weights, budget, max_copies)
        plan = persist_result(
            plan.join(
                F.broadcast(
                    _compute_rank_cutoffs(_apply_sampling_plan(sizes, plan), draws)
                ),
                "stratum",
                "left",
            ),
            "mix-plan",
        )
    is_sampled = F.coalesce(_pareto_rank() <= F.col("cut"), F.lit(False))
    return unpack_rows(
        _apply_sampling_plan(rows, plan),
        **{
            name: F.col(name) for name in ("size", "source_size", "target", "inclusion")
        },
        copies=F.col("certain") + is_sampled.cast("int"),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    exploded = pack_rows(
        mixed,
        F.posexplode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy", "filler"),
    )
    return unpack_rows(exploded, copy=F.col("copy"))


def _build_sampling_plan(
    sizes: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    preference = F.when(F.col("size") > 0, F.col("preference")).otherwise(0.0)
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("words"),
        F.count_if(F.col("size") > 0).alias("rows"),
        F.max(preference).alias("highest"),
        # Sum as decimals so the result doesn't depend on row order.
        F.sum(preference.cast("decimal(38,9)")).cast("double").alias("preference"),
        F.sum((preference * F.col("size")).cast("decimal(38,9)"))
        .cast("double")
        .alias("preferred_words"),
    )
    collected = collect_if_small(totals, MAX_SOURCES)
    if collected is None:
        raise ValueError(f"A mix can have at most {MAX_SOURCES:,} sources")
    source_stats = sorted(
        collected.to_pylist(), key=lambda row: (row["source"] is None, row["source"])
    )
    word_counts = {row["source"]: row["words"] for row in source_stats}
    targets = allocate_budget(
        word_counts,
        weights(list(word_counts)) if callable(weights) else weights,
        budget,
        max_copies,
    )
    plan = [
        {"stratum": stratum, **_compute_sampling_params(row, targets[row["source"]])}
        for stratum, row in enumerate(source_stats)
    ]
    return sizes.sparkSession.createDataFrame(pa.Table.from_pylist(plan, _PLAN_SCHEMA))


def _compute_sampling_params(stats: dict, target: Fraction) -> dict:
    """Compute a source's guaranteed copies and inclusion probabilities, ``intercept + slope * preference``.

    The word-weighted mean probability equals the fractional part of the target divided by the source size.
    """
    guaranteed_copies, remainder = divmod(target / max(stats["words"], 1), 1)
    mean = stats["preferred_words"] / max(stats["words"], 1)
    slope = (
        min(remainder / mean, (1 - remainder) / (stats["highest"] - mean))
        if stats["highest"] > mean > 0
        else 0.0
    )
    intercept = remainder - slope * mean
    return {
        "planned_source": stats["source"],
        "source_size": stats["words"],
        "target": float(target),
        "certain": guaranteed_copies,
        "intercept": intercept,
        "slope": slope,
        "sample_rows": round(intercept * stats["rows"] + slope * stats["preference"]),
        "buckets": _MIN_BUCKETS + math.isqrt(stats["rows"]),
    }


def _apply_sampling_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    probability = F.least(
        F.greatest(
            F.col("intercept") + F.col("slope") * F.col("preference"), F.lit(0.0)
        ),
        F.lit(1.0),
    )
    joined = df.join(
        F.broadcast(plan), F.col("source").eqNullSafe(F.col("planned_source"))
    )
    return joined.withColumn(
        "inclusion", F.when(F.col("size") > 0, probability).otherwise(0.0)
    )


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds for the row's ``draw``, or null if ``inclusion`` is 0."""
    random = uniform("lot", "draw")
    inclusion = F.col("inclusion")
    return random / (1 - random) * F.try_divide(1 - inclusion, inclusion)


def _compute_rank_cutoffs(sizes: DataFrame, draws: int) -> DataFrame:
    """Return the selected ``draw`` and its inclusive rank cutoff ``cut`` for each sampled ``stratum``.

    A source of n documents has about sqrt(n) buckets, so both windows have at most about sqrt(n) rows per partition.
    """

    def add_rank_and_bucket(df: DataFrame) -> DataFrame:
        df = df.filter("sample_rows > 0 AND inclusion > 0").withColumn(
            "rank", _pareto_rank()
        )
        return df.withColumn(
            "bucket", F.floor(F.col("buckets") * F.col("rank") / (1 + F.col("rank")))
        )

    ranked_draws = add_rank_and_bucket(
        sizes.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))))
    )
    histogram = ranked_draws.groupBy("stratum", "draw", "bucket").agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("words"),
        F.max("sample_rows").alias("rows_wanted"),
        F.max(F.col("target") - F.col("certain") * F.col("source_size")).alias(
            "words_wanted"
        ),
    )
    cumulative_window = Window.partitionBy("stratum", "draw").orderBy("bucket")
    remaining_targets = {
        f"{unit}_wanted": F.col(f"{unit}_wanted")
        - F.sum(unit).over(cumulative_window)
        + F.col(unit)
        for unit in ("rows", "words")
    }
    cutoff_buckets = histogram.withColumns(remaining_targets).filter(
        "rows_wanted BETWEEN 1 AND rows"
    )
    word_count_error = F.abs(
        F.col("words_wanted") - F.col("words") / F.col("rows") * F.col("rows_wanted")
    )
    best_draw = F.min(
        F.struct(
            word_count_error.alias("miss"),
            "draw",
            F.col("bucket").alias("last_bucket"),
            "rows_wanted",
        )
    )
    selected_draws = (
        cutoff_buckets.groupBy("stratum")
        .agg(best_draw.alias("nearest"))
        .select("stratum", "nearest.*")
    )

    cutoff_candidates = add_rank_and_bucket(
        sizes.join(F.broadcast(selected_draws), "stratum")
    ).filter("bucket = last_bucket")
    numbered = cutoff_candidates.withColumn(
        "number", F.row_number().over(Window.partitionBy("stratum").orderBy("rank"))
    )
    return numbered.filter("number = rows_wanted").select(
        "stratum", "draw", F.col("rank").alias("cut")
    )
