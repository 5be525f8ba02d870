"""Test that streaming results match batch results regardless of arrival order or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clinisort.jobs.loading import refresh_raw
from clinisort.models.files import load_model
from clinisort.plans.common_sql import ANSWERS, LABELED_PREDICTIONS
from clinisort.plans.upkeep_sql import UPDATE_RUN_HISTORY
from clinisort.sources import warehouse as warehouses
from clinisort.sources.deliveries import read_validated_csv
from clinisort.sources.files import get_uri_path
from clinisort.sources.lexicon import ENGLISH_STOP_WORDS
from clinisort.sources.objects import list_path_objects
from clinisort.sources.scratch import get_checkpoint_folder
from clinisort.sources.tables import read_tables, create_working_copy
from clinisort.sources.warehouse import Warehouse
from clinisort.streaming.batches import start_stream, read_table_stream
from clinisort.streaming.deliveries import start_ingest, start_scored_ingest
from clinisort.streaming.requests import start_classification
from clinisort.streaming.runs import start_confusion, start_run_history
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.datasets import EDGE_CASE_TABLES, HEADER, timestamp_at, table, write_files


@pytest.fixture
def stop_once(monkeypatch):
    """Run a stream and inject a failure just before or just after it publishes its first micro-batch."""

    def run(start_query, after_publishing: bool):
        original_publish = Warehouse._publish

        def publish_with_failure(self, before, after):
            is_batch_commit = after["marks"] != before["marks"]
            if after_publishing or not is_batch_commit:
                original_publish(self, before, after)
            if is_batch_commit:
                raise RuntimeError("made-up crash")

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patched.setattr(Warehouse, "_publish", publish_with_failure)
            start_query().awaitTermination()

    return run


@pytest.fixture
def replay(spark, tmp_path, stop_once):
    """Stream rows as three out-of-order files, failing once after a commit and once before a commit."""

    def run(table_name, rows, start_query):
        def resume_query():
            return start_query(read_table_stream(spark, str(input_dir), table_name))

        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        chunk_size = len(rows) // 3
        pq.write_table(
            table(table_name, rows[chunk_size : 2 * chunk_size]),
            input_dir / "1.parquet",
        )
        stop_once(resume_query, after_publishing=True)
        pq.write_table(table(table_name, rows[:chunk_size]), input_dir / "2.parquet")
        stop_once(resume_query, after_publishing=False)
        pq.write_table(
            table(table_name, rows[2 * chunk_size :]), input_dir / "3.parquet"
        )
        resume_query().awaitTermination()

    return run


def test_requests_are_classified_and_counted_exactly_once(
    spark, awkward, warehouse, replay
):
    model = load_model(spark, awkward)

    def start_query(requests_df):
        return start_classification(warehouse, requests_df, model, ENGLISH_STOP_WORDS)

    replay("text_requests", EDGE_CASE_TABLES["text_requests"], start_query)
    max_probability_sql = "greatest(p_thyroid, p_colon, p_lung)"
    answers_sql = f"SELECT request_id, submitted_at, predicted_label, 100 * {max_probability_sql} AS confidence FROM {ANSWERS}"
    assert_matches_sql(
        warehouse.read("answers").drop("predicted_name"), awkward, answers_sql
    )
    hourly_sql = f"""
        SELECT date_trunc('hour', submitted_at) AS hour_start, predicted_label, count(*) AS requests,
               avg({max_probability_sql}) AS mean_confidence
        FROM {ANSWERS} WHERE submitted_at IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(warehouse.read("hourly_requests"), awkward, hourly_sql)


def test_run_history_matches_batch_with_late_and_duplicate_reports(
    spark, awkward, replay
):
    warehouse = create_working_copy(spark, awkward, "run_history")
    replay(
        "task_reports",
        EDGE_CASE_TABLES["task_reports"],
        lambda reports_df: start_run_history(warehouse, reports_df),
    )
    assert_matches_sql(warehouse.read("run_history"), awkward, UPDATE_RUN_HISTORY)


def test_streaming_confusion_counts_match_batch(
    spark, awkward, warehouse, replay, nothing_is_small
):
    record_dfs = read_tables(spark, awkward, "processed_records", "raw_records")
    replay(
        "predictions",
        EDGE_CASE_TABLES["predictions"],
        lambda predictions_df: start_confusion(warehouse, predictions_df, *record_dfs),
    )
    counts_sql = f"""
        SELECT run_id, label_name AS actual, predicted_name AS predicted, count(*) AS prediction_count,
               max(predicted_at) AS last_predicted_at
        FROM {LABELED_PREDICTIONS} GROUP BY ALL"""
    assert_matches_sql(warehouse.read("run_confusion"), awkward, counts_sql)


def test_numbered_files_preserve_ids_and_load_exactly_once(
    tmp_path, warehouse, stop_once
):
    def write_input_file(file_name, record):
        write_files(
            tmp_path / "in box", {file_name: b"row_id,arrived_at," + HEADER + record}
        )

    def start_query():
        return start_ingest(warehouse, str(tmp_path / "in box"), numbered=True)

    write_input_file("new 100%.csv", b"70,2026-01-31T23:00:00Z, gland ,0\n")
    stop_once(start_query, after_publishing=True)
    write_input_file("deep/late.csv", b"3,2026-01-31T22:00:00Z,cough,2\n")
    for _ in range(2):
        start_query().awaitTermination()
    assert collect_sorted_rows(warehouse.read("raw_records")) == [
        (3, "deep/late.csv", "cough", 2, "Lung Cancer", timestamp_at(0)),
        (70, "new 100%.csv", "gland", 0, "Thyroid Cancer", timestamp_at(1)),
    ]


def test_ingested_files_are_scored_with_linked_ids_and_logged(
    spark, tmp_path, awkward, warehouse
):
    file_batches = [
        {
            "b.csv": HEADER + b"gland,0\ncough,1\nNA,1\n",
            "bad.csv": HEADER + b"gland,0\ngland,9\n",
        },
        {"a.csv": HEADER + b"bowel,1\n", "none.csv": HEADER},
    ]
    for files in file_batches:
        landing_dir = write_files(tmp_path / "landing", files)
        start_scored_ingest(
            warehouse, landing_dir, load_model(spark, awkward)
        ).awaitTermination()
    assert collect_sorted_rows(warehouse.read("scoring_log")) == [
        ("a.csv", False, 1, 1, 1.0),
        ("b.csv", False, 2, 1, 0.5),
        ("bad.csv", True, 0, 0, None),
        ("none.csv", False, 0, 0, None),
    ]
    processed = collect_sorted_rows(
        warehouse.read("processed_records"), "id", "raw_record_id", "clean_text"
    )
    assert processed == [(1, 1, "gland"), (2, 2, "cough"), (3, 3, "bowel")]
    predictions = collect_sorted_rows(
        warehouse.read("predictions"), "id", "processed_record_id", "predicted_label"
    )
    assert predictions == [(1, 1, 0), (2, 2, 2), (3, 3, 1)]


def test_edge_case_files_are_loaded_or_rejected_without_failing_stream(
    tmp_path, warehouse
):
    def build_numbered_csv(*row_ids: int) -> bytes:
        return (
            b"row_id,arrived_at,"
            + HEADER
            + b"".join(b"%d,,gland,0\n" % row_id for row_id in row_ids)
        )

    file_batches = [
        {
            "_b.csv": build_numbered_csv(1),
            "empty.csv": b"",
            "big.csv/part-0.csv": build_numbered_csv(2),
            "c.csv": build_numbered_csv(3),
        },
        {
            "big.csv/part-1.csv": build_numbered_csv(4),
            "taken.csv": build_numbered_csv(3, 5),
            "twice.csv": build_numbered_csv(6, 6),
        },
        {
            "d.csv": build_numbered_csv(7),
            "e.csv": build_numbered_csv(7, 8),
            "f.csv": build_numbered_csv(5),
        },
    ]
    for files in file_batches:
        start_ingest(
            warehouse, write_files(tmp_path / "landing", files), numbered=True
        ).awaitTermination()
    loaded = [(1, "_b.csv"), (2, "big.csv"), (3, "c.csv"), (5, "f.csv"), (7, "d.csv")]
    assert (
        collect_sorted_rows(warehouse.read("raw_records"), "id", "source_file")
        == loaded
    )
    rejected = [("big.csv", "late_part"), ("empty.csv", "unreadable")]
    rejected += [(name, "repeated_id") for name in ("taken.csv", "twice.csv", "e.csv")]
    log_rows = collect_sorted_rows(
        warehouse.read("delivery_log"), "source_file", "verdict"
    )
    assert log_rows == sorted([(name, "ok") for _, name in loaded] + rejected)


def test_micro_batches_avoid_rewriting_history_and_limit_folder_count(
    spark, tmp_path, awkward, monkeypatch
):
    monkeypatch.setattr(warehouses, "MERGED_FOLDERS", 3)
    warehouse = create_working_copy(spark, awkward, "run_history")
    input_dir = write_files(tmp_path / "inbox", {})
    for batch_index in range(8):
        pq.write_table(
            table("task_reports", EDGE_CASE_TABLES["task_reports"][batch_index::8]),
            f"{input_dir}/{batch_index}.parquet",
        )

    def list_scratch_files() -> set[Path]:
        files = Path(get_uri_path(get_checkpoint_folder(spark))).rglob("part-*")
        return {
            path
            for path in files
            if not path.is_relative_to(get_uri_path(warehouse.root))
        }

    scratch_before, (initial_folder,) = (
        list_scratch_files(),
        warehouse.folders()["run_history"],
    )
    start_run_history(
        warehouse,
        read_table_stream(spark, input_dir, "task_reports", files_per_batch=1),
    ).awaitTermination()
    assert_matches_sql(warehouse.read("run_history"), awkward, UPDATE_RUN_HISTORY)
    assert (
        initial_folder in warehouse.folders()["run_history"]
        and max(map(len, warehouse.folders().values())) <= 6
    )
    assert list_scratch_files() <= scratch_before


def test_batch_loaded_files_are_skipped_without_reading_raw_table(
    spark, tmp_path, warehouse, monkeypatch
):
    landing_dir = write_files(tmp_path / "landing", {"old.csv": HEADER + b"gland,0\n"})
    refresh_raw(
        warehouse,
        read_validated_csv(list_path_objects(spark, landing_dir)),
        timestamp_at(0),
    )
    write_files(tmp_path / "landing", {"new.csv": HEADER + b"cough,2\n"})
    original_read, tables_read = Warehouse.read, []
    monkeypatch.setattr(
        Warehouse,
        "read",
        lambda self, name: tables_read.append(name) or original_read(self, name),
    )
    start_ingest(warehouse, landing_dir).awaitTermination()
    assert "raw_records" not in tables_read
    assert collect_sorted_rows(warehouse.read("raw_records"), "id", "source_file") == [
        (1, "old.csv"),
        (2, "new.csv"),
    ]


def test_stateless_micro_batches_use_adaptive_query_execution(
    spark, tmp_path, warehouse
):
    def record_aqe_setting(txn, batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    aqe_settings = []
    input_dir = write_files(tmp_path / "inbox", {})
    for name in "ab":
        pq.write_table(
            table("text_requests", EDGE_CASE_TABLES["text_requests"]),
            f"{input_dir}/{name}.parquet",
        )
    requests_df = read_table_stream(
        spark, input_dir, "text_requests", files_per_batch=1
    )
    start_stream(warehouse, "probe", requests_df, record_aqe_setting).awaitTermination()
    assert aqe_settings == ["true", "true"]
