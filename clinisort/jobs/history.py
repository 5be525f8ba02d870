"""Write to the run history table."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from clinisort.functions.literals import sql_in_condition
from clinisort.operators.history import REPORTED_METRICS, merge_runs
from clinisort.operators.sizing import collect_if_small
from clinisort.reporting import MAX_LOGGED_ROWS
from clinisort.schemas import SCHEMAS
from clinisort.sources.warehouse import MAX_DROPPED_RUNS, Warehouse


def upsert_runs(
    warehouse: Warehouse, runs_df: DataFrame, provisional_df: DataFrame | None = None
) -> DataFrame:
    """Upsert runs and return the updated history. Fail without committing if an upserted run would be duplicated.

    Stored rows whose IDs are in ``provisional_df`` are discarded before the merge. For small batches, only the
    affected rows are written.
    """
    collected_ids = collect_if_small(runs_df.select("run_id"), MAX_DROPPED_RUNS)
    with warehouse.transaction() as txn:
        history_df = txn.read("run_history")
        if provisional_df is not None:
            history_df = history_df.join(provisional_df, "run_id", "left_anti")
        if collected_ids is None:
            merged_df = txn.replace("run_history", merge_runs(history_df, runs_df)).rows
        else:
            run_ids = collected_ids["run_id"].to_pylist()
            txn.drop_from_history(run_ids)
            merged_df = txn.append(
                "run_history",
                merge_runs(
                    history_df.filter(sql_in_condition("run_id", run_ids)), runs_df
                ),
            ).rows
        duplicates_df = merged_df.groupBy("run_id").count().filter("count > 1")
        if not duplicates_df.isEmpty() and (
            duplicate_rows := duplicates_df.join(runs_df, "run_id", "left_semi").take(
                MAX_LOGGED_ROWS
            )
        ):
            raise ValueError(
                f"The run history would hold these runs twice: {[row.run_id for row in duplicate_rows]}"
            )
        txn.merge_small_folders("run_history")
        return txn.read("run_history")


def log_run(
    warehouse: Warehouse,
    run_id: str,
    dag_id: str,
    status: str,
    task_metrics: dict[str, dict],
    started_at: datetime,
    finished_at: datetime,
) -> None:
    """Upsert a single run from its task metrics. Unreported metrics are null, not 0."""
    row = {
        metric: task_metrics.get(task, {}).get(field)
        for metric, (task, field) in REPORTED_METRICS.items()
    }
    if row["accuracy"] is not None:
        row["accuracy"] = Decimal(str(row["accuracy"]))
    row |= {
        "run_id": run_id,
        "dag_id": dag_id,
        "status": status,
        "started_at": started_at,
        "finished_at": finished_at,
    }
    columns = ", ".join(
        f"CAST(:{name} AS {data_type}) AS {name}"
        for name, data_type in SCHEMAS["run_history"].items()
    )
    upsert_runs(warehouse, warehouse.spark.sql(f"SELECT {columns}", args=row))
