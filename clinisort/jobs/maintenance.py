"""Table maintenance: delete records and backfill missing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinisort.operators.lineage import with_ground_truth
from clinisort.operators.sizing import collect_if_small, filter_by_ids, lookup_join
from clinisort.sources.warehouse import MAX_DROPPED_RUNS, Warehouse


def remove_runs(warehouse: Warehouse, runs: DataFrame) -> None:
    """Delete all predictions for ``runs``, a single column of distinct ``run_id`` values.

    The table is rewritten only if there are too many runs to drop individually.
    """
    collected_runs = collect_if_small(runs, MAX_DROPPED_RUNS)
    with warehouse.transaction() as txn:
        if collected_runs is None:
            txn.replace(
                "predictions",
                lookup_join(txn.read("predictions"), runs, "run_id", "left_anti", "id"),
            )
        else:
            txn.drop_runs(collected_runs["run_id"].to_pylist())


def delete_records(warehouse: Warehouse, condition: Column) -> dict[str, int]:
    """Delete the raw records matching ``condition``, cascading to their processed records and predictions.

    All three tables are updated in one transaction, so no rows are orphaned. Returns the remaining row
    count for each table. A source file whose records are all deleted can be loaded again.
    """
    should_delete = F.coalesce(condition, F.lit(False))
    with warehouse.transaction() as txn:
        raw, processed, predictions = map(
            txn.read, ("raw_records", "processed_records", "predictions")
        )
        raw_ids = raw.filter(should_delete).selectExpr("id AS raw_record_id")
        child_rows = filter_by_ids(processed, raw_ids, "left_semi")
        remaining_by_table = {
            "raw_records": raw.filter(~should_delete),
            "processed_records": filter_by_ids(processed, raw_ids, "left_anti"),
            "predictions": filter_by_ids(
                predictions,
                child_rows.selectExpr("id AS processed_record_id"),
                "left_anti",
            ),
        }
        row_counts = {
            name: txn.replace(name, df).count for name, df in remaining_by_table.items()
        }
        if "seen_files" in txn.tables():
            deleted_files = (
                raw.groupBy("source_file")
                .agg(F.bool_and(should_delete).alias("whole"))
                .filter("whole")
            )
            txn.replace(
                "seen_files",
                txn.read("seen_files").join(deleted_files, "source_file", "left_anti"),
            )
        return row_counts


def fill_correctness(warehouse: Warehouse) -> DataFrame:
    """Backfill null ``is_correct`` values by comparing each prediction with its ground-truth label.

    Only those rows are joined to the labels, and only their runs are rewritten. Returns the stored table with
    a ``was_filled`` column added.
    """
    with warehouse.transaction() as txn:
        predictions = txn.read("predictions")
        pending = predictions.filter("is_correct IS NULL")
        evaluated = predictions.filter("is_correct IS NOT NULL")
        affected_runs = pending.select("run_id").distinct()
        remove_runs(txn, affected_runs)
        txn.append(
            "predictions",
            lookup_join(evaluated, affected_runs, "run_id", "left_semi", "id"),
        )
        unchanged = txn.read("predictions").selectExpr("*", "false AS was_filled")
        labeled = with_ground_truth(
            pending, txn.read("processed_records"), txn.read("raw_records"), "left"
        )
        updated = txn.append(
            "predictions",
            labeled.withColumn("is_correct", F.expr("predicted_label = label_raw")),
        )
    return unchanged.union(
        updated.rows.selectExpr("*", "is_correct IS NOT NULL AS was_filled")
    )
