"""Score processed records and store the predictions by run."""

import logging
from collections.abc import Iterable
from datetime import datetime
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinisort.functions.probabilities import has_valid_probabilities, argmax_label
from clinisort.functions.text import clean_text
from clinisort.jobs.maintenance import remove_runs
from clinisort.jobs.outcome import StepResult
from clinisort.labels import PROBABILITY_COLUMNS
from clinisort.models.classifier import Classifier
from clinisort.operators.lineage import with_raw_columns, with_ground_truth
from clinisort.operators.numbering import with_serial_id
from clinisort.operators.predictions import (
    with_prediction_columns,
    get_latest_run_id,
    get_latest_per_record,
    filter_by_run,
)
from clinisort.operators.sizing import (
    filter_by_ids,
    prefilter_by_ids,
    ensure_parallelism,
)
from clinisort.sources.scratch import eager_checkpoint
from clinisort.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SCORE_COLUMNS = ["label_raw", "predicted_label", *PROBABILITY_COLUMNS]


def _score_records(
    records: DataFrame,
    raw: DataFrame,
    model: Classifier,
    stop_words: Iterable[str],
    after: int,
) -> DataFrame:
    """Return a new ``id``, probabilities, and predicted and true labels for each processed record with a raw record.

    Text is scored and dropped before ids are assigned, so it is shuffled only if an expensive model repartitions it.
    Records stored without cleaned text are scored from their raw text and assigned ids after the others.
    """
    # The filter is evaluated from Parquet null-count statistics, so it reads no text.
    null_count = records.filter("clean_text IS NULL").count()
    non_null_count = records.count() - null_count if null_count else None
    inputs = records.selectExpr(
        "id AS processed_record_id", "raw_record_id", "clean_text"
    )
    scored_dfs = []
    if non_null_count != 0:
        texts = ensure_parallelism(
            inputs.filter("clean_text IS NOT NULL") if null_count else inputs,
            "processed_record_id",
        )
        numbered = with_serial_id(
            model.score(texts).drop("clean_text"), "processed_record_id", after=after
        )
        scored_dfs.append(with_raw_columns(numbered, raw, "label_raw"))
    if null_count:
        keys = inputs.filter("clean_text IS NULL").drop("clean_text")
        raw_to_score = (
            prefilter_by_ids(raw, keys.selectExpr("raw_record_id AS id").distinct())
            if non_null_count
            else raw
        )
        raw_texts = ensure_parallelism(
            raw_to_score.select("id", "label_raw", "original_text"), "id"
        )
        scored = model.score(
            raw_texts.withColumn("clean_text", clean_text("original_text", stop_words))
        )
        scored_dfs.append(
            with_raw_columns(
                with_serial_id(
                    keys, "processed_record_id", after=after + non_null_count
                ),
                scored,
                *_SCORE_COLUMNS
            )
        )
    return reduce(
        DataFrame.union,
        [df.select("id", "processed_record_id", *_SCORE_COLUMNS) for df in scored_dfs],
    )


def append_predictions(
    warehouse: Warehouse,
    processed: DataFrame,
    raw: DataFrame,
    model: Classifier,
    stop_words: Iterable[str],
    run_id: str,
    predicted_at: datetime,
) -> StepResult:
    """Score processed records and append the predictions to a run, continuing from the table's last id."""
    with warehouse.transaction() as txn:
        scored = _score_records(
            processed, raw, model, stop_words, after=txn.last_id("predictions")
        )
        predictions = with_prediction_columns(scored, predicted_at).withColumn(
            "run_id", F.lit(run_id)
        )
        written = txn.append(
            "predictions", predictions, run_id, correct=F.count_if("is_correct")
        )
    accuracy = (
        float(round(Fraction(written.figures["correct"], written.count), 4))
        if written.count
        else None
    )
    metrics = {"rows_predicted": written.count, "accuracy": accuracy}
    log.info("Stored predictions of %s: %s", run_id, metrics)
    return StepResult(written.rows, metrics)


def score_run(
    warehouse: Warehouse,
    model: Classifier,
    stop_words: Iterable[str],
    run_id: str,
    predicted_at: datetime,
) -> StepResult:
    """Score all processed records and overwrite the run's predictions. Other runs are unaffected."""
    with warehouse.transaction() as txn:
        txn.drop_runs([run_id])
        processed = txn.read("processed_records")
        raw = txn.read("raw_records")
        return append_predictions(
            txn, processed, raw, model, stop_words, run_id, predicted_at
        )


def score_pending(
    warehouse: Warehouse,
    model: Classifier,
    stop_words: Iterable[str],
    predicted_at: datetime,
    run_id: str | None = None,
) -> StepResult:
    """Score only the processed records that have no prediction in the given run (by default, the latest)."""
    with warehouse.transaction() as txn:
        predictions = txn.read("predictions")
        run_id = get_latest_run_id(predictions) if run_id is None else run_id
        if run_id is None:
            return StepResult(predictions, {"rows_predicted": 0, "accuracy": None})
        processed = txn.read("processed_records")
        scored_ids = (
            filter_by_run(predictions, run_id)
            .selectExpr("processed_record_id AS id")
            .distinct()
        )
        pending = eager_checkpoint(
            filter_by_ids(
                processed,
                processed.select("id").join(scored_ids, "id", "left_anti"),
                "left_semi",
            )
        )
        raw = filter_by_ids(
            txn.read("raw_records"),
            pending.selectExpr("raw_record_id AS id").distinct(),
            "left_semi",
        )
        return append_predictions(
            txn, pending, raw, model, stop_words, run_id, predicted_at
        )


def store_outputs(
    warehouse: Warehouse, outputs: DataFrame, predicted_at: datetime
) -> StepResult:
    """Convert raw model outputs to predictions, overwriting every run that appears in them.

    Only the latest output per run and record is used. It is dropped if its probabilities are invalid
    or its record is unknown, but its run is overwritten even if no predictions remain.
    """
    with warehouse.transaction() as txn:
        latest = get_latest_per_record(
            outputs, "output_id", PROBABILITY_COLUMNS
        ).withColumn("usable", has_valid_probabilities())
        labeled = eager_checkpoint(
            with_ground_truth(
                latest, txn.read("processed_records"), txn.read("raw_records"), "left"
            )
        )
        metrics = labeled.selectExpr(
            "count_if(NOT usable) AS unusable_outputs",
            "count_if(usable AND label_raw IS NULL) AS unknown_records",
        ).first()
        if any(metrics):
            log.warning(
                "Left out %d unusable outputs and %d outputs for unknown records",
                *metrics
            )
        scored = labeled.filter("usable AND label_raw IS NOT NULL").withColumn(
            "predicted_label", argmax_label()
        )
        numbered = with_serial_id(
            scored,
            "processed_record_id",
            major=["run_id"],
            after=txn.last_id("predictions"),
        )
        remove_runs(txn, labeled.select("run_id").distinct())
        written = txn.append(
            "predictions", with_prediction_columns(numbered, predicted_at)
        )
    return StepResult(
        written.rows, {"rows_predicted": written.count, **metrics.asDict()}
    )
