"""Plans for table maintenance: creation, refreshes, deletes, backfills and upserts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.functions.literals import quoted
from clinisort.jobs.history import upsert_runs
from clinisort.jobs.loading import refresh_raw
from clinisort.jobs.maintenance import delete_records, fill_correctness
from clinisort.jobs.preprocessing import process_pending, refresh_processed
from clinisort.operators.history import runs_from_reports
from clinisort.plans import DRY_RUN_TIME
from clinisort.schemas import CORE_TABLES
from clinisort.sources.deliveries import DATASET_FILE, read_validated_source_rows
from clinisort.sources.lexicon import read_lexicon
from clinisort.sources.tables import read_table, create_working_copy


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create any missing core tables and return a summary of all four.

    The warehouse starts with ``raw_records`` and ``run_history``. Creation runs twice to exercise idempotency.
    """
    warehouse = create_working_copy(spark, folder, "raw_records", "run_history")
    created_tables = warehouse.create_tables()
    warehouse.create_tables()

    def describe_table(name: str) -> DataFrame:
        table = warehouse.read(name)
        return table.selectExpr(
            f"'{name}' AS table_name",
            f"{name in created_tables} AS created",
            f"array({', '.join(map(quoted, sorted(table.columns)))}) AS column_names",
            "count(1) AS row_count",
        )

    return reduce(DataFrame.union, map(describe_table, CORE_TABLES))


def preprocess_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the processed table by cleaning all raw records and return its rows."""
    warehouse = create_working_copy(spark, folder, "raw_records")
    return refresh_processed(
        warehouse, read_lexicon(spark, folder).stop_words, DRY_RUN_TIME
    ).rows.drop("processed_at")


def resume_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Clean only the raw records missing from the processed table and return the new rows."""
    warehouse = create_working_copy(spark, folder, "raw_records", "processed_records")
    return process_pending(
        warehouse, read_lexicon(spark, folder).stop_words, DRY_RUN_TIME
    ).rows.drop("processed_at")


def refresh_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Report core table row counts before and after separate full refreshes of the raw and processed tables."""
    warehouses = {
        refresh: create_working_copy(spark, folder, *CORE_TABLES)
        for refresh in ("raw", "processed")
    }
    tables_before = {name: warehouses["raw"].read(name) for name in CORE_TABLES}
    refresh_raw(
        warehouses["raw"],
        read_validated_source_rows(spark, folder),
        DRY_RUN_TIME,
        may_empty=True,
    )
    refresh_processed(
        warehouses["processed"], read_lexicon(spark, folder).stop_words, DRY_RUN_TIME
    )

    def compare_row_counts(refresh: str, name: str) -> DataFrame:
        table = warehouses[refresh].read(name)
        return table.select(
            F.expr(f"'{refresh}' AS refresh"),
            F.expr(f"'{name}' AS table_name"),
            tables_before[name].selectExpr("count(1)").scalar().alias("rows_before"),
            F.expr("count(1) AS rows_after"),
            F.expr(
                f"CAST({'max(id)' if 'id' in table.columns else 'NULL'} AS bigint) AS max_id_after"
            ),
        )

    return reduce(
        DataFrame.union,
        [
            compare_row_counts(refresh, name)
            for refresh in warehouses
            for name in CORE_TABLES
        ],
    )


def cascade_delete(
    spark: SparkSession, folder: str, source_file: str = DATASET_FILE
) -> DataFrame:
    """Delete a source file's raw records, processed records and predictions, and return the remaining rows."""
    foreign_keys = {
        "raw_records": "NULL",
        "processed_records": "raw_record_id",
        "predictions": "processed_record_id",
    }
    warehouse = create_working_copy(spark, folder, *foreign_keys)
    delete_records(warehouse, F.col("source_file") == source_file)
    remaining_dfs = [
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name",
            "id",
            f"CAST({foreign_key} AS bigint) AS parent_id",
        )
        for name, foreign_key in foreign_keys.items()
    ]
    return reduce(DataFrame.union, remaining_dfs)


def backfill_correctness(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill null ``is_correct`` values from the ground-truth labels and return the predictions."""
    warehouse = create_working_copy(
        spark, folder, "predictions", "processed_records", "raw_records"
    )
    return fill_correctness(warehouse).select(
        "id", "run_id", "processed_record_id", "is_correct", "was_filled"
    )


def update_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate task reports to one row per run, upsert them into ``run_history`` and return the updated table."""
    warehouse = create_working_copy(spark, folder, "run_history")
    return upsert_runs(
        warehouse, runs_from_reports(read_table(spark, folder, "task_reports"))
    )
