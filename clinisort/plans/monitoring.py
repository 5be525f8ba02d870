"""Model monitoring: performance metrics and prediction drift across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.functions.cells import is_known_label
from clinisort.functions.probabilities import (
    has_valid_probabilities,
    cross_entropy,
    predicted_confidence,
    argmax_label,
)
from clinisort.functions.text import preview
from clinisort.labels import CONFIDENCE_COLUMNS, LABELS, PROBABILITY_COLUMNS
from clinisort.operators.lineage import (
    select_record_keys,
    with_raw_columns,
    with_ground_truth,
)
from clinisort.operators.predictions import (
    PREDICTION_KEY_COLUMNS,
    get_latest_per_record,
    filter_by_run,
    with_previous_prediction,
)
from clinisort.operators.quantiles import percentiles_per_group
from clinisort.operators.sizing import broadcast_if_small, lookup_join
from clinisort.sources.tables import read_table, read_tables

ERRORS_PER_CLASS = 20
CALIBRATION_BINS = 10
CONFIDENCE_PERCENTILES = (5, 25, 50, 75)

_RECORD_TABLES = ("processed_records", "raw_records")


def class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 per run and class, to trace a drop in accuracy to a class."""
    labeled_df = with_ground_truth(
        *read_tables(spark, folder, "predictions", *_RECORD_TABLES)
    )
    class_structs = ", ".join(
        f"""struct({label} AS class_label,
                   count_if(label_raw = {label}) AS actual_count,
                   count_if(predicted_label = {label}) AS predicted_count,
                   count_if(label_raw = {label} AND predicted_label = {label}) AS true_positives)"""
        for label in LABELS
    )
    return (
        labeled_df.groupBy("run_id")
        .agg(F.expr(f"array({class_structs}) AS classes"))
        .selectExpr("run_id", "inline(classes)")
        .selectExpr(
            "*",
            "try_divide(true_positives, predicted_count) AS precision",
            "try_divide(true_positives, actual_count) AS recall",
            "try_divide(2 * true_positives, actual_count + predicted_count) AS f1",
        )
    )


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean confidence and accuracy per predicted class in ten equal-width confidence bins."""
    predictions_df, processed_df, raw_df = read_tables(
        spark, folder, "predictions", *_RECORD_TABLES
    )
    confidence_df = predictions_df.withColumn(
        "confidence", predicted_confidence()
    ).filter("confidence BETWEEN 0 AND 1")
    bin_expr = F.expr(
        f"CAST(least(floor({CALIBRATION_BINS} * confidence), {CALIBRATION_BINS - 1}) AS int) AS bin"
    )
    return (
        with_ground_truth(confidence_df, processed_df, raw_df)
        .groupBy("predicted_label", bin_expr)
        .agg(
            F.expr("count(1) AS prediction_count"),
            F.expr("avg(CAST(confidence AS double)) AS mean_confidence"),
            F.expr("count_if(predicted_label = label_raw) / count(1) AS accuracy"),
        )
    )


def confident_errors(
    spark: SparkSession,
    folder: str,
    run_id: str | None = None,
    per_class: int = ERRORS_PER_CLASS,
) -> DataFrame:
    """Return a run's highest-confidence misclassifications per true class, with a text preview for manual review.

    Each task keeps only its local top-k errors before the shuffle, and text is joined only for the final top-k rows.
    """
    predictions_df, processed_df, raw_df = read_tables(
        spark, folder, "predictions", *_RECORD_TABLES
    )
    confidence_df = filter_by_run(predictions_df, run_id).withColumn(
        "confidence", predicted_confidence()
    )
    top_errors_df = (
        with_ground_truth(confidence_df, processed_df, raw_df)
        .filter("predicted_label != label_raw AND confidence IS NOT NULL")
        .selectExpr(
            "id AS prediction_id",
            "label_raw AS true_label",
            "row_number() OVER (PARTITION BY label_raw ORDER BY confidence DESC, id) AS position",
            "raw_record_id",
            "predicted_label",
            "confidence",
        )
        .filter(f"position <= {per_class}")
    )
    errors_with_text_df = with_raw_columns(
        broadcast_if_small(top_errors_df), raw_df, "original_text"
    )
    return errors_with_text_df.select(
        *top_errors_df.columns, preview("original_text").alias("preview")
    )


def latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest prediction for each raw record across all runs, or nulls if it has none."""
    predictions_df, processed_df, raw_df = read_tables(
        spark, folder, "predictions", *_RECORD_TABLES
    )
    latest_df = (
        predictions_df.groupBy("processed_record_id")
        .agg(
            F.expr("count(1) AS rows"),
            F.expr("max(struct(predicted_at, id, run_id, predicted_name)) AS newest"),
        )
        .join(select_record_keys(processed_df), "processed_record_id")
        .groupBy("raw_record_id")
        .agg(F.expr("sum(rows) AS rows"), F.expr("max(newest) AS newest"))
    )
    return (
        raw_df.selectExpr("id AS raw_record_id", "label_name")
        .join(latest_df, "raw_record_id", "left")
        .selectExpr(
            "raw_record_id",
            "label_name",
            "coalesce(rows, 0) AS prediction_count",
            "newest.id AS prediction_id",
            "newest.run_id",
            "newest.predicted_name",
            "newest.predicted_at",
        )
    )


def prediction_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute label changes and mean confidence shift per run, relative to each record's previous prediction."""
    l1_distance_expr = " + ".join(
        f"abs({column} - previous_{column})" for column in CONFIDENCE_COLUMNS
    )
    changed_count_expr = "count_if(predicted_label != previous_predicted_label)"
    return (
        with_previous_prediction(
            read_table(spark, folder, "predictions"),
            ["predicted_label", *CONFIDENCE_COLUMNS],
        )
        .groupBy("run_id")
        .agg(
            F.expr("count(1) AS records"),
            F.expr("count(previous_predicted_label) AS compared"),
            F.expr(f"{changed_count_expr} AS changed"),
            F.expr(
                f"try_divide({changed_count_expr}, count(previous_predicted_label)) AS change_rate"
            ),
            F.expr(f"avg(CAST({l1_distance_expr} AS double)) / 2 AS mean_shift"),
        )
    )


def unstable_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records whose predicted label changes between runs."""
    sort_key = "struct(predicted_at, id)"
    is_label_flip = "predicted_label != previous_predicted_label"
    return (
        with_previous_prediction(
            read_table(spark, folder, "predictions"), ["predicted_label"]
        )
        .groupBy("processed_record_id")
        .agg(
            F.expr("count(1) AS runs"),
            F.expr(f"count_if({is_label_flip}) AS flips"),
            F.expr("size(collect_set(predicted_label)) AS distinct_labels"),
            F.expr(f"min_by(predicted_label, {sort_key}) AS first_label"),
            F.expr(f"max_by(predicted_label, {sort_key}) AS last_label"),
            F.expr(
                f"max_by(run_id, IF({is_label_flip}, {sort_key}, NULL)) AS last_flip_run_id"
            ),
        )
        .filter("flips > 0")
    )


def approx_confidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate top-class confidence percentiles per run, as a drift signal that needs no ground truth."""
    non_null_df = read_table(spark, folder, "predictions").filter(
        " AND ".join(f"{c} IS NOT NULL" for c in CONFIDENCE_COLUMNS)
    )
    max_confidence_df = non_null_df.selectExpr(
        "run_id", f"greatest({', '.join(CONFIDENCE_COLUMNS)}) AS confidence"
    )
    return percentiles_per_group(
        max_confidence_df,
        "run_id",
        "confidence",
        CONFIDENCE_PERCENTILES,
        "prediction_count",
    )


def evaluate_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, cross-entropy loss and the skipped record count per run from raw model outputs."""
    outputs_df, processed_df, raw_df = read_tables(
        spark, folder, "model_outputs", *_RECORD_TABLES
    )
    labeled_df = with_ground_truth(
        get_latest_per_record(outputs_df, "output_id", PROBABILITY_COLUMNS),
        processed_df,
        raw_df,
        "left",
    ).withColumns(
        {
            "is_evaluated": has_valid_probabilities() & is_known_label("label_raw"),
            "predicted_label": argmax_label(),
            "loss": cross_entropy("label_raw"),
        }
    )
    return labeled_df.groupBy("run_id").agg(
        F.expr("count_if(is_evaluated) AS evaluated"),
        F.expr("count(1) - count_if(is_evaluated) AS skipped"),
        F.expr(
            "avg(CAST(predicted_label = label_raw AS double)) FILTER (WHERE is_evaluated) AS accuracy"
        ),
        F.expr("avg(loss) FILTER (WHERE is_evaluated) AS loss"),
    )


def compare_rescored_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the new model's labels with the stored predictions and the ground truth before runs are overwritten."""
    outputs_df, predictions_df, processed_df, raw_df = read_tables(
        spark, folder, "model_outputs", "predictions", *_RECORD_TABLES
    )
    new_outputs_df = get_latest_per_record(
        outputs_df, "output_id", PROBABILITY_COLUMNS
    ).filter(has_valid_probabilities())
    stored_predictions_df = lookup_join(
        predictions_df,
        outputs_df.select("run_id").distinct(),
        "run_id",
        "left_semi",
        "id",
    )
    joined_df = new_outputs_df.join(
        get_latest_per_record(stored_predictions_df, "id", ["predicted_label"]),
        PREDICTION_KEY_COLUMNS,
    )
    return (
        with_ground_truth(
            joined_df.withColumn("new_label", argmax_label()), processed_df, raw_df
        )
        .withColumnRenamed("predicted_label", "stored_label")
        .groupBy("run_id", "stored_label", "new_label")
        .agg(
            F.expr("count(1) AS records"),
            F.expr("count_if(stored_label = label_raw) AS stored_correct"),
            F.expr("count_if(new_label = label_raw) AS new_correct"),
        )
    )
