"""Dashboard queries: KPIs, run history, predictions and the confusion matrix."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.functions.literals import sql_in_condition, quoted
from clinisort.functions.numbers import half_even_ratio
from clinisort.functions.probabilities import (
    has_valid_probabilities,
    probability_percent,
    stored_percent,
)
from clinisort.functions.text import preview
from clinisort.functions.times import utc_date
from clinisort.labels import (
    CONFIDENCE_COLUMNS,
    LABEL_NAMES,
    PERCENTAGE_COLUMNS,
    PROBABILITY_COLUMNS,
    per_class,
)
from clinisort.operators.history import SUCCESS
from clinisort.operators.lineage import (
    select_record_keys,
    with_raw_columns,
    with_ground_truth,
)
from clinisort.operators.numbering import with_row_number
from clinisort.operators.predictions import filter_by_run
from clinisort.schemas import CORE_TABLES
from clinisort.sources.tables import read_table, read_tables

RECENT_RUNS = 10
RUN_LABEL_LENGTH = 30

ACCURACY_BY_FILE = """
    SELECT r.source_file, r.label_name,
           count(*) AS prediction_count,
           count(DISTINCT p.run_id) AS runs,
           count_if(p.predicted_label = r.label_raw) AS correct,
           count_if(p.predicted_label = r.label_raw) / count(*) AS accuracy
    FROM processed_records c
    JOIN raw_records r ON r.id = c.raw_record_id
    JOIN predictions p ON p.processed_record_id = c.id
    WHERE p.run_id IN (SELECT run_id FROM run_history WHERE status = :status)
    GROUP BY r.source_file, r.label_name
"""

# Match trailing semicolons, even before comments. Skip strings, quoted identifiers and comments, which may contain one.
_COMMENT = r"--[^\n]*+|(?>/\*.*?\*/)"
_QUOTED = r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_TRAILING_SEMICOLON = re.compile(
    rf"(?P<kept>{_QUOTED}|{_COMMENT})|;(?=(?:[\s;]|{_COMMENT})*\Z)", re.DOTALL
)


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the raw record, processed record and run counts, and the latest successful run's accuracy.

    A run with a null ``finished_at`` is treated as the latest. The accuracy is 0 if no run has succeeded.
    """
    return run_select(
        spark,
        folder,
        """
        WITH last_success AS (
            SELECT accuracy FROM run_history WHERE status = :status
            ORDER BY finished_at DESC NULLS FIRST, run_id DESC LIMIT 1
        )
        SELECT (SELECT count(*) FROM raw_records) AS total_records,
               (SELECT count(*) FROM processed_records) AS processed_records,
               (SELECT count(*) FROM run_history) AS total_runs,
               CAST(IF(count(*) = 0, 0, 100 * max(accuracy)) AS decimal(6,2)) AS latest_accuracy_pct
        FROM last_success
        """,
        {"status": SUCCESS},
        tables=("raw_records", "processed_records", "run_history"),
    )


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of raw records in each class."""
    counts_df = (
        read_table(spark, folder, "raw_records")
        .groupBy("label_name")
        .agg(F.expr("count(1) AS record_count"))
    )
    return counts_df.withColumn(
        "share",
        F.col("record_count") / counts_df.selectExpr("sum(record_count)").scalar(),
    )


def recent_runs(
    spark: SparkSession, folder: str, limit: int = RECENT_RUNS
) -> DataFrame:
    """Return the most recently started runs, latest first, with their record counts and accuracy percentage."""
    recent_runs_df = (
        read_table(spark, folder, "run_history")
        .orderBy(F.desc("started_at"), F.desc("run_id"))
        .limit(limit)
    )
    return recent_runs_df.withColumn(
        "accuracy_pct", stored_percent("accuracy")
    ).selectExpr(
        "run_id",
        "row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS position",
        "status",
        "records_ingested",
        "records_processed",
        "records_predicted",
        "accuracy_pct",
        "started_at",
        "finished_at",
    )


def scored_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of runs that have predictions, numbered in descending order for the run picker."""
    return with_row_number(
        read_table(spark, folder, "predictions").select("run_id").distinct(),
        [F.desc("run_id")],
    )


def run_predictions_view(
    spark: SparkSession,
    folder: str,
    run_id: str | None = None,
    class_names: Sequence[str] = LABEL_NAMES,
) -> DataFrame:
    """Return a run's predictions of the given classes, with text and true label. Defaults to the latest run."""
    predictions_df, processed_df, raw_df = read_tables(
        spark, folder, "predictions", "processed_records", "raw_records"
    )
    filtered_df = filter_by_run(predictions_df, run_id).filter(
        sql_in_condition("predicted_name", class_names)
    )
    # Join the text last so that it is shuffled only once before the final sort.
    joined_df = with_raw_columns(
        filtered_df.join(select_record_keys(processed_df), "processed_record_id"),
        raw_df,
        "original_text",
        "label_name",
    )
    return (
        joined_df.withColumns(
            {
                pct_column: stored_percent(c)
                for pct_column, c in zip(PERCENTAGE_COLUMNS, CONFIDENCE_COLUMNS)
            }
        )
        .selectExpr(
            "id AS prediction_id",
            "original_text",
            "label_name AS true_label",
            "predicted_name",
            "is_correct",
            *PERCENTAGE_COLUMNS,
        )
        .orderBy("prediction_id")
    )


def run_accuracy_summary(
    spark: SparkSession, folder: str, class_names: Sequence[str] = LABEL_NAMES[1:]
) -> DataFrame:
    """Count correct and total predictions of the given classes per run, including runs with no matches."""
    predictions_df, processed_df, raw_df = read_tables(
        spark, folder, "predictions", "processed_records", "raw_records"
    )
    labeled_df = with_ground_truth(
        predictions_df.filter(sql_in_condition("predicted_name", class_names)),
        processed_df,
        raw_df,
    )
    run_placeholders_df = predictions_df.selectExpr(
        "run_id", "false AS is_counted", "false AS is_correct"
    )
    return (
        labeled_df.selectExpr("run_id", "true AS is_counted", "is_correct")
        .union(run_placeholders_df)
        .groupBy("run_id")
        .agg(
            preview("run_id", RUN_LABEL_LENGTH).alias("run_label"),
            F.expr("count_if(is_correct) AS correct"),
            F.expr("count_if(is_counted) AS total"),
        )
        .withColumn("accuracy_pct", half_even_ratio("100 * correct", "total", 5, 2))
    )


def accuracy_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accuracy of successful runs, numbered by finish time."""
    runs_df = read_table(spark, folder, "run_history").filter(
        f"status = '{SUCCESS}' AND accuracy IS NOT NULL"
    )
    metrics_df = runs_df.select(
        "run_id", "finished_at", "accuracy", "records_predicted"
    )
    return (
        with_row_number(metrics_df, [F.asc_nulls_last("finished_at"), "run_id"])
        .withColumns(
            {
                "run_date": utc_date("finished_at"),
                "accuracy_pct": stored_percent("accuracy"),
            }
        )
        .select("run_id", "position", "run_date", "accuracy_pct", "records_predicted")
    )


def confusion_counts(
    spark: SparkSession, folder: str, run_id: str | None = None
) -> DataFrame:
    """Count a run's predictions by actual and predicted class. Defaults to the latest run."""
    label_pairs_df = _read_actual_and_predicted(spark, folder, run_id)
    return label_pairs_df.groupBy("actual", "predicted").agg(
        F.expr("count(1) AS prediction_count")
    )


def confusion_matrix(
    spark: SparkSession, folder: str, run_id: str | None = None
) -> DataFrame:
    """Pivot the confusion counts to one row per actual class and one column per predicted class; empty cells are 0."""
    count_exprs = [
        F.expr(f"count_if(predicted = {quoted(name)}) AS {column}")
        for name, column in zip(LABEL_NAMES, per_class("predicted_{}"))
    ]
    return (
        _read_actual_and_predicted(spark, folder, run_id)
        .groupBy("actual")
        .agg(*count_exprs)
    )


def _read_actual_and_predicted(
    spark: SparkSession, folder: str, run_id: str | None
) -> DataFrame:
    predictions_df, processed_df, raw_df = read_tables(
        spark, folder, "predictions", "processed_records", "raw_records"
    )
    labeled_df = with_ground_truth(
        filter_by_run(predictions_df, run_id), processed_df, raw_df
    )
    return labeled_df.selectExpr("label_name AS actual", "predicted_name AS predicted")


def class_probability_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each valid model output into class percentages, ranked in ascending order for the confidence chart."""
    outputs_df = read_table(spark, folder, "model_outputs").filter(
        has_valid_probabilities()
    )
    class_structs = ", ".join(
        f"struct({pct_column} AS percent, {label} AS label, {quoted(name)} AS name)"
        for label, (pct_column, name) in enumerate(zip(PERCENTAGE_COLUMNS, LABEL_NAMES))
    )
    return (
        outputs_df.select("output_id", *PROBABILITY_COLUMNS)
        .distinct()
        .withColumns(
            {
                pct_column: probability_percent(p)
                for pct_column, p in zip(PERCENTAGE_COLUMNS, PROBABILITY_COLUMNS)
            }
        )
        .selectExpr(
            "output_id",
            f"posexplode(sort_array(array({class_structs}))) AS (place, bar)",
        )
        .selectExpr(
            "output_id",
            "bar.name AS class_name",
            "bar.percent AS confidence_pct",
            "place + 1 AS position",
        )
    )


def adhoc_report(spark: SparkSession, folder: str, status: str = SUCCESS) -> DataFrame:
    """Compute accuracy per source file and class for runs with the given status. Demonstrates ``run_select``."""
    return run_select(spark, folder, ACCURACY_BY_FILE, {"status": status})


def run_select(
    spark: SparkSession,
    folder: str,
    query: str,
    parameters: Mapping[str, Any] | None = None,
    tables: Sequence[str] = CORE_TABLES,
) -> DataFrame:
    """Run a SELECT that references the stored tables by name, with ``:name`` parameter markers.

    Parameters are bound, never interpolated. The statement runs as a subquery, so anything other than a query
    is a syntax error, and the table names are scoped to it.
    """
    table_ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = (
        _TRAILING_SEMICOLON.sub(r"\g<kept>", query)
        .replace("{", "{{")
        .replace("}", "}}")
    )
    table_dfs = dict(zip(tables, read_tables(spark, folder, *tables)))
    return spark.sql(
        f"WITH {table_ctes} (\n{escaped_query}\n)",
        args=dict(parameters or {}),
        **table_dfs,
    )
