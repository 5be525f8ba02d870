"""Filter and deduplicate stored predictions and model outputs, and convert probabilities to predictions."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinisort.functions.cells import label_name
from clinisort.functions.literals import sql_in_condition
from clinisort.functions.probabilities import probability_percent, to_confidence
from clinisort.functions.text import clean_text, has_content
from clinisort.labels import CONFIDENCE_COLUMNS, PERCENTAGE_COLUMNS, PROBABILITY_COLUMNS
from clinisort.models.classifier import Classifier
from clinisort.operators.numbering import with_row_number
from clinisort.operators.sizing import ROWS_PER_TASK, split_hot_keys, compute_task_count

PREDICTION_KEY_COLUMNS = ["run_id", "processed_record_id"]


def get_latest_run_id(predictions: DataFrame) -> str | None:
    """Return the run id of the latest prediction, or None if there are none. Ties go to the greatest run id."""
    latest_row = (
        predictions.orderBy(F.desc("predicted_at"), F.desc("run_id"))
        .select("run_id")
        .first()
    )
    return latest_row and latest_row.run_id


def filter_by_run(predictions: DataFrame, run_id: str | None = None) -> DataFrame:
    """Filter predictions to one run, by default the latest. The run id is a literal to allow predicate pushdown."""
    run_id = get_latest_run_id(predictions) if run_id is None else run_id
    return predictions.filter(
        sql_in_condition("run_id", [] if run_id is None else [run_id])
    )


def get_latest_per_record(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the highest id for each run and record.

    Partial aggregation deduplicates retries before the shuffle.
    """
    latest_values = [
        F.expr(f"max_by({column}, {id_column}) AS {column}") for column in columns
    ]
    return df.groupBy(*PREDICTION_KEY_COLUMNS).agg(
        F.expr(f"max({id_column}) AS {id_column}"), *latest_values
    )


def with_previous_prediction(
    predictions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate predictions by run and record, and add ``previous_<column>`` from the record's prior prediction.

    Deduplication and the window share one shuffle by record. Hot keys (records with too many predictions for
    one task) are handled separately with a self-join on consecutive row numbers.
    The partition count is based on row count, because the rows use far more memory than their shuffle size suggests.
    """
    record_key = "processed_record_id"
    order_by = ["predicted_at", "id"]

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_per_record(df, "id", ["predicted_at", *columns])

    regular_rows, hot_rows = split_hot_keys(predictions, record_key)
    window = f"OVER (PARTITION BY {record_key} ORDER BY {', '.join(order_by)})"
    lags = [f"lag({column}) {window} AS previous_{column}" for column in columns]
    num_partitions = compute_task_count(
        predictions.sparkSession, predictions.count(), ROWS_PER_TASK
    )
    lagged = deduplicate(
        regular_rows.repartition(num_partitions, record_key)
    ).selectExpr("*", *lags)
    if hot_rows is None:
        return lagged
    numbered = with_row_number(deduplicate(hot_rows), [record_key, *order_by])
    previous = numbered.selectExpr(
        record_key,
        "position + 1 AS position",
        *(f"{c} AS previous_{c}" for c in columns),
    )
    return lagged.unionByName(
        numbered.join(previous, [record_key, "position"], "left").drop("position")
    )


def with_prediction_columns(scored: DataFrame, predicted_at: datetime) -> DataFrame:
    """Add the non-key prediction columns. Requires the probabilities, ``predicted_label`` and ``label_raw``."""
    return scored.withColumns(
        {
            "predicted_name": label_name("predicted_label"),
            **{
                confidence: to_confidence(p)
                for confidence, p in zip(CONFIDENCE_COLUMNS, PROBABILITY_COLUMNS)
            },
            "is_correct": F.expr("predicted_label = label_raw"),
            "predicted_at": F.lit(predicted_at),
        }
    )


def classify(
    df: DataFrame, text_column: str, model: Classifier, stop_words: Iterable[str]
) -> DataFrame:
    """Replace ``text_column`` with the predicted class, its ``confidence`` in percent and per-class percentages.

    Rows with blank text are dropped. Supports both batch and streaming DataFrames.
    """
    cleaned = df.filter(has_content(text_column)).withColumn(
        "clean_text", clean_text(text_column, stop_words)
    )
    return (
        model.score(cleaned)
        .withColumns(
            {
                "predicted_name": label_name("predicted_label"),
                "confidence": F.expr(
                    f"100 * greatest({', '.join(PROBABILITY_COLUMNS)})"
                ),
                **{
                    percentage: probability_percent(p)
                    for percentage, p in zip(PERCENTAGE_COLUMNS, PROBABILITY_COLUMNS)
                },
            }
        )
        .drop(text_column, "clean_text", *PROBABILITY_COLUMNS)
    )
