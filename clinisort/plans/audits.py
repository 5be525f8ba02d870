"""Consistency checks across the stored tables and health checks for the daily job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.functions.times import utc_month
from clinisort.operators.history import FAILED, RUNNING, SUCCESS
from clinisort.operators.lineage import find_orphan_keys
from clinisort.operators.predictions import PREDICTION_KEY_COLUMNS
from clinisort.sources.tables import read_table, read_tables

# (child table, foreign key column, parent table whose ``id`` it references)
FOREIGN_KEYS = (
    ("processed_records", "raw_record_id", "raw_records"),
    ("predictions", "processed_record_id", "processed_records"),
    ("model_outputs", "processed_record_id", "processed_records"),
)


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphaned foreign keys in stored or incoming rows. An empty result means referential integrity holds."""
    table_names = ("raw_records", "processed_records", "predictions", "model_outputs")
    tables = dict(zip(table_names, read_tables(spark, folder, *table_names)))
    violations = [
        find_orphan_keys(tables[child], key, tables[parent]).selectExpr(
            f"'{child}' AS child_table", "*"
        )
        for child, key, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, violations)


def repeated_prediction_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (run, record) keys with more than one prediction or model output.

    A single distinct id means that the same row was redelivered.
    """

    def find_duplicate_keys(
        table: str, id_column: str, distinct_count_sql: str
    ) -> DataFrame:
        return (
            read_table(spark, folder, table)
            .groupBy(*PREDICTION_KEY_COLUMNS)
            .agg(
                F.expr("count(1) AS row_count"),
                F.expr(f"{distinct_count_sql} AS distinct_ids"),
                F.expr(f"max({id_column}) AS newest_id"),
            )
            .filter("row_count > 1")
            .selectExpr(f"'{table}' AS table_name", "*")
        )

    # Prediction ids are unique, so the largest table can skip the extra shuffle of a distinct count.
    duplicate_predictions = find_duplicate_keys("predictions", "id", "count(1)")
    return duplicate_predictions.union(
        find_duplicate_keys("model_outputs", "output_id", "count(DISTINCT output_id)")
    )


def run_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each run's logged metrics with its stored predictions and report the outcome in ``finding``."""
    history, predictions = read_tables(spark, folder, "run_history", "predictions")
    stored_metrics = predictions.groupBy("run_id").agg(
        F.expr("count(1) AS stored_rows"),
        F.expr("avg(CAST(is_correct AS double)) AS stored_accuracy"),
    )
    return history.join(stored_metrics, "run_id", "full").selectExpr(
        "run_id",
        "records_predicted AS logged_rows",
        "coalesce(stored_rows, 0) AS stored_rows",
        "accuracy AS logged_accuracy",
        "stored_accuracy",
        """CASE WHEN status IS NULL THEN 'no_history'
                WHEN stored_rows IS NULL THEN 'no_predictions'
                WHEN records_predicted IS NULL THEN 'not_logged'
                WHEN records_predicted != stored_rows THEN 'count_differs'
                ELSE 'count_matches'
           END AS finding""",
    )


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize run statuses and durations per month and job (site and mode).

    Successful runs with missing or mismatched record counts are also counted as ``incomplete``.
    """
    counts_match = "coalesce(records_ingested = records_processed AND records_processed = records_predicted, false)"
    duration_seconds = "IF(finished_at >= started_at, (unix_micros(finished_at) - unix_micros(started_at)) / 1e6, NULL)"
    return (
        read_table(spark, folder, "run_history")
        .groupBy("dag_id", utc_month("started_at").alias("run_month"))
        .agg(
            F.expr("count(1) AS runs"),
            F.expr(f"count_if(status = '{SUCCESS}') AS succeeded"),
            F.expr(f"count_if(status = '{FAILED}') AS failed"),
            F.expr(f"count_if(status = '{RUNNING}') AS running"),
            F.expr(
                f"count_if(status = '{SUCCESS}' AND NOT {counts_match}) AS incomplete"
            ),
            F.expr(f"avg({duration_seconds}) AS mean_seconds"),
            F.expr(f"max({duration_seconds}) AS max_seconds"),
        )
    )
