"""Streaming updates to the run history and per-run confusion matrices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinisort.jobs.history import upsert_runs
from clinisort.operators.history import runs_from_reports
from clinisort.operators.lineage import select_record_keys, with_raw_columns
from clinisort.operators.sizing import broadcast_if_small, prefilter_by_ids
from clinisort.sources.warehouse import Warehouse
from clinisort.streaming.batches import start_stream


def start_run_history(
    warehouse: Warehouse, reports_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert ``run_history`` from task reports that may be late, duplicated or out of order.

    Spark's state store holds each run's latest reports, and each batch emits only the runs it updated.
    Runs first inserted by this stream are tracked in ``streamed_runs``. Their job name and start time keep
    being updated from the latest report, so the result doesn't depend on batch boundaries.
    """
    warehouse.create_tables(["run_history", "streamed_runs"])

    def write_batch(txn: Warehouse, runs_df: DataFrame) -> None:
        updated_ids_df = broadcast_if_small(runs_df.select("run_id"))
        provisional_df = txn.read("streamed_runs").join(
            updated_ids_df, "run_id", "left_semi"
        )
        existing_df = txn.read("run_history").join(
            updated_ids_df, "run_id", "left_semi"
        )
        txn.append("streamed_runs", runs_df.join(existing_df, "run_id", "left_anti"))
        upsert_runs(txn, runs_df, provisional_df)

    return start_stream(
        warehouse,
        "run_history",
        runs_from_reports(reports_df),
        write_batch,
        every,
        "update",
    )


def start_confusion(
    warehouse: Warehouse,
    predictions_df: DataFrame,
    processed_df: DataFrame,
    raw_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Update the counts in ``run_confusion`` per run, actual class and predicted class as predictions arrive.

    A stream-static join would shuffle both record tables for every batch and could not split a skewed join key.
    Instead, each batch prefilters the records by id, then joins and aggregates with adaptive query execution.
    """
    warehouse.create_tables(["run_confusion"])

    def write_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        keys_df = prefilter_by_ids(
            select_record_keys(processed_df),
            batch_df.select("processed_record_id").distinct(),
        )
        records_df = prefilter_by_ids(
            raw_df, keys_df.selectExpr("raw_record_id AS id").distinct()
        )
        labeled_df = with_raw_columns(
            batch_df.join(keys_df, "processed_record_id"), records_df, "label_name"
        )
        increments_df = labeled_df.selectExpr(
            "run_id", "label_name", "predicted_name", "1L", "predicted_at"
        )
        totals_df = (
            txn.read("run_confusion")
            .union(increments_df)
            .groupBy("run_id", "actual", "predicted")
            .agg(
                F.expr("sum(prediction_count) AS prediction_count"),
                F.expr("max(last_predicted_at) AS last_predicted_at"),
            )
        )
        txn.replace("run_confusion", totals_df)

    stream_df = predictions_df.select(
        "run_id", "processed_record_id", "predicted_name", "predicted_at"
    )
    return start_stream(warehouse, "confusion", stream_df, write_batch, every)
