"""Streaming classification of submitted texts.

Duplicate requests can arrive arbitrarily late, which rules out a watermark. Tracking every ID in Spark's
state store would cause unbounded state growth, so requests are deduplicated against the ``answers`` table
instead. IDs increase with arrival time, so that lookup skips nearly all of the table's files.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinisort.functions.times import utc_hour
from clinisort.models.classifier import Classifier
from clinisort.operators.predictions import classify
from clinisort.operators.sizing import prefilter_by_ids
from clinisort.schemas import SCHEMAS
from clinisort.sources.warehouse import Warehouse
from clinisort.streaming.batches import start_stream


def start_classification(
    warehouse: Warehouse,
    requests: DataFrame,
    model: Classifier,
    stop_words: Iterable[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends one row per request to ``answers`` and updates ``hourly_requests``."""
    warehouse.create_tables(["answers", "hourly_requests"])
    answers = classify(requests, "user_text", model, stop_words).select(
        *SCHEMAS["answers"]
    )
    return start_stream(warehouse, "classification", answers, _store_answers, interval)


def _store_answers(warehouse: Warehouse, answers: DataFrame) -> None:
    deduplicated = answers.dropDuplicates(["request_id"])
    existing = prefilter_by_ids(
        warehouse.read("answers"), deduplicated.select("request_id")
    )
    appended = warehouse.append(
        "answers", deduplicated.join(existing, "request_id", "left_anti")
    )
    if appended.count:
        warehouse.replace(
            "hourly_requests",
            _merge_hourly_stats(warehouse.read("hourly_requests"), appended.rows),
        )


def _merge_hourly_stats(hourly_stats: DataFrame, answers: DataFrame) -> DataFrame:
    """Merge answers, including late arrivals, into request counts and mean confidence by submission hour and class."""
    answers_with_hour = answers.filter("submitted_at IS NOT NULL").withColumn(
        "hour_start", utc_hour("submitted_at")
    )
    return (
        hourly_stats.union(
            answers_with_hour.selectExpr(
                "hour_start", "predicted_label", "1L", "confidence / 100"
            )
        )
        .groupBy("hour_start", "predicted_label")
        .agg(
            F.expr(
                "sum(requests * mean_confidence) / sum(requests) AS mean_confidence"
            ),
            F.expr("sum(requests) AS requests"),
        )
    )
