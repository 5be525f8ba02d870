"""Tests for warehouse tables and the idempotency and atomicity of the jobs that modify them."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clinisort.jobs import maintenance
from clinisort.jobs.history import upsert_runs
from clinisort.jobs.loading import append_new_files
from clinisort.jobs.maintenance import delete_records, fill_correctness
from clinisort.jobs.preprocessing import process_pending
from clinisort.jobs.scoring import score_pending, score_run, store_outputs
from clinisort.models.files import load_model
from clinisort.operators.history import runs_from_reports
from clinisort.plans import DRY_RUN_ID
from clinisort.plans.scoring_sql import SCORE_RECORDS
from clinisort.schemas import CORE_TABLES, SCHEMAS
from clinisort.sources.deliveries import read_validated_source_rows
from clinisort.sources.files import get_uri_path
from clinisort.sources.lexicon import ENGLISH_STOP_WORDS
from clinisort.sources.tables import read_table, create_working_copy
from clinisort.sources.warehouse import ConcurrentModificationError, Warehouse
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.datasets import EDGE_CASE_TABLES, LARGE_INT, timestamp_at


@pytest.fixture
def filled(spark, awkward) -> Warehouse:
    return create_working_copy(spark, awkward, *CORE_TABLES)


def sizes(warehouse: Warehouse) -> dict[str, int]:
    return {name: warehouse.read(name).count() for name in CORE_TABLES}


INITIAL_ROW_COUNTS = {name: len(EDGE_CASE_TABLES[name]) for name in CORE_TABLES}


def test_new_tables_are_empty_with_expected_schema(warehouse):
    assert warehouse.create_tables() == []
    for name in CORE_TABLES:
        assert warehouse.read(name).dtypes == list(SCHEMAS[name].items())
        assert warehouse.read(name).isEmpty()
    with pytest.raises(FileNotFoundError, match="answers"):
        warehouse.read("answers")


def test_transaction_changes_are_isolated_until_commit(filled):
    with filled.transaction() as txn:
        txn.truncate("raw_records")
        assert txn.read("predictions").isEmpty()
        assert sizes(filled) == INITIAL_ROW_COUNTS
    assert sizes(filled) == {
        **dict.fromkeys(CORE_TABLES, 0),
        "run_history": INITIAL_ROW_COUNTS["run_history"],
    }


def test_failed_write_rolls_back_transaction(filled):
    failing_df = filled.read("run_history").withColumn(
        "status", F.expr("IF(run_id = '7', raise_error('stop'), 'x')")
    )
    with pytest.raises(PySparkException), filled.transaction() as txn:
        txn.truncate("raw_records")
        txn.replace("run_history", failing_df)
    assert sizes(filled) == INITIAL_ROW_COUNTS


def test_concurrent_writes_conflict_only_on_same_table(filled):
    with filled.transaction() as txn:
        txn.truncate("run_history")
        filled.drop_runs(["7"])
    assert (
        filled.read("run_history").isEmpty()
        and filled.read("predictions").filter("run_id = '7'").isEmpty()
    )
    with pytest.raises(ConcurrentModificationError), filled.transaction() as txn:
        txn.truncate("predictions")
        filled.drop_runs(["007"])


def test_working_copy_does_not_modify_source_warehouse(spark, filled):
    working_copy = create_working_copy(spark, filled.root, "run_history")
    assert collect_sorted_rows(working_copy.read("run_history")) == collect_sorted_rows(
        filled.read("run_history")
    )
    working_copy.truncate("run_history")
    assert sizes(filled) == INITIAL_ROW_COUNTS


def test_compaction_preserves_rows_and_deletes_no_files(warehouse, filled):
    for _ in range(2):
        warehouse.append("run_history", filled.read("run_history"))
    rows_before = collect_sorted_rows(warehouse.read("run_history"))
    warehouse.compact("run_history")
    assert collect_sorted_rows(warehouse.read("run_history")) == rows_before
    assert [
        Path(get_uri_path(uri)).is_dir() for uri in warehouse.superseded_folders()
    ] == [True, True]


def test_rescoring_overwrites_only_target_run(spark, awkward, filled):
    model = load_model(spark, awkward)
    other_run_rows = collect_sorted_rows(
        filled.read("predictions").filter("run_id != '007'")
    )
    first_result, second_result = (
        score_run(filled, model, ENGLISH_STOP_WORDS, "007", timestamp_at(9))
        for _ in range(2)
    )
    predictions_df = filled.read("predictions")
    assert (
        first_result.figures
        == second_result.figures
        == {"rows_predicted": 11, "accuracy": 0.3636}
    )
    assert (
        collect_sorted_rows(predictions_df.filter("run_id != '007'")) == other_run_rows
    )
    assert collect_sorted_rows(
        predictions_df.filter("run_id = '007'").drop("id")
    ) == collect_sorted_rows(first_result.rows.drop("id"))
    assert predictions_df.select("id").distinct().count() == len(other_run_rows) + 11


def test_records_with_and_without_stored_clean_text_are_scored_together(
    spark, awkward, filled
):
    added_count = process_pending(filled, ENGLISH_STOP_WORDS, timestamp_at(8)).figures[
        "rows_processed"
    ]
    result = score_run(
        filled,
        load_model(spark, awkward),
        ENGLISH_STOP_WORDS,
        DRY_RUN_ID,
        timestamp_at(9),
    )
    assert added_count and result.figures["rows_predicted"] == 11 + added_count
    existing_scored_df = result.rows.filter(f"processed_record_id <= {LARGE_INT}").drop(
        "id", "predicted_at"
    )
    assert_matches_sql(existing_scored_df, awkward, SCORE_RECORDS)


IDEMPOTENT_JOBS = {
    "append": lambda warehouse, data_dir: append_new_files(
        warehouse, read_validated_source_rows(warehouse.spark, data_dir)
    ),
    "clean": lambda warehouse, data_dir: process_pending(
        warehouse, ENGLISH_STOP_WORDS, timestamp_at(9)
    ),
    "score": lambda warehouse, data_dir: score_pending(
        warehouse,
        load_model(warehouse.spark, data_dir),
        ENGLISH_STOP_WORDS,
        timestamp_at(9),
    ),
    "outputs": lambda warehouse, data_dir: store_outputs(
        warehouse,
        read_table(warehouse.spark, data_dir, "model_outputs"),
        timestamp_at(9),
    ),
    "delete": lambda warehouse, data_dir: delete_records(
        warehouse, F.expr("nullif(label_raw, 1) = 0")
    ),
    "compare": lambda warehouse, data_dir: fill_correctness(warehouse),
    "history": lambda warehouse, data_dir: upsert_runs(
        warehouse,
        runs_from_reports(read_table(warehouse.spark, data_dir, "task_reports")),
    ),
}


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS)
def test_job_is_idempotent(awkward, filled, job):
    def snapshot_tables() -> list:
        tables = {name: filled.read(name) for name in CORE_TABLES}
        return [
            collect_sorted_rows(df.drop("id") if name == "predictions" else df)
            for name, df in tables.items()
        ]

    initial_snapshot = snapshot_tables()
    IDEMPOTENT_JOBS[job](filled, awkward)
    first_run_snapshot = snapshot_tables()
    IDEMPOTENT_JOBS[job](filled, awkward)
    assert initial_snapshot != first_run_snapshot == snapshot_tables()


def test_upsert_rejects_duplicate_run_ids(filled):
    run_df = filled.read("run_history").filter("run_id = '007'")
    with pytest.raises(ValueError, match="007"):
        upsert_runs(filled, run_df.union(run_df))
    assert sizes(filled) == INITIAL_ROW_COUNTS


@pytest.mark.parametrize("most_dropped", [0, 1_000])
def test_prediction_ids_of_removed_runs_are_not_reused(
    filled, monkeypatch, most_dropped
):
    monkeypatch.setattr(maintenance, "MAX_DROPPED_RUNS", most_dropped)
    maintenance.remove_runs(
        filled, filled.read("predictions").select("run_id").distinct()
    )
    assert filled.read("predictions").isEmpty()
    assert filled.last_id("predictions") == max(
        row[0] for row in EDGE_CASE_TABLES["predictions"]
    )
