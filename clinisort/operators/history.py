"""Aggregate task reports into one row per run and upsert them into the run history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinisort.functions.payloads import count_field, share_field
from clinisort.schemas import SCHEMAS

SUCCESS = "success"
FAILED = "failed"
RUNNING = "running"
CLOUD_TAG, LOCAL_TAG = "[cloud]", "[local]"
LOAD_TASK = "load_raw_data"
CLEAN_TASK = "preprocess_text"
SCORE_TASK = "run_predictions"

# Maps each history metric to the task that reports it and its payload field.
REPORTED_METRICS = {
    "records_ingested": (LOAD_TASK, "rows_inserted"),
    "records_processed": (CLEAN_TASK, "rows_processed"),
    "records_predicted": (SCORE_TASK, "rows_predicted"),
    "accuracy": (SCORE_TASK, "accuracy"),
}
# Columns that keep their original values when a run is logged again.
_INSERT_ONLY_COLUMNS = ("dag_id", "started_at")


def runs_from_reports(reports: DataFrame) -> DataFrame:
    """Build one history row per reported run from the latest report of each task.

    Uses a single max aggregation, so it also works on streams and is unaffected by duplicate or
    out-of-order reports. Only the selected payloads are parsed.
    """
    order_by = "reported_at, try_number, report_id"
    latest_reports = reports.groupBy("run_id").agg(
        F.expr(f"max(struct({order_by}, dag_id, cloud_mode)) AS report"),
        *(
            F.expr(
                f"max(IF(task_id = '{task}', struct({order_by}, payload), NULL)).payload AS {task}"
            )
            for task in (LOAD_TASK, CLEAN_TASK, SCORE_TASK)
        ),
    )
    return latest_reports.withColumns(
        {
            "dag_id": F.expr(
                f"concat(report.dag_id, IF(report.cloud_mode, '{CLOUD_TAG}', '{LOCAL_TAG}'))"
            ),
            "status": F.lit(SUCCESS),
            **{
                metric: (share_field if metric == "accuracy" else count_field)(
                    task, field
                )
                for metric, (task, field) in REPORTED_METRICS.items()
            },
            "started_at": F.expr("report.reported_at"),
            "finished_at": F.expr("report.reported_at"),
        }
    ).select(*SCHEMAS["run_history"])


def merge_runs(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Upsert ``runs`` into the history.

    Existing runs keep their ``dag_id`` and ``started_at``. All other columns are overwritten, even by nulls.
    """

    def merge_column_sql(column: str) -> str:
        if column == "run_id" or column in _INSERT_ONLY_COLUMNS:
            return f"coalesce(old.{column}, new.{column}) AS {column}"
        return f"IF(new.run_id IS NULL, old.{column}, new.{column}) AS {column}"

    joined = history.alias("old").join(
        runs.alias("new"), F.expr("old.run_id = new.run_id"), "full"
    )
    return joined.selectExpr(*map(merge_column_sql, SCHEMAS["run_history"]))
