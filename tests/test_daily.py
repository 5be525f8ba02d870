"""End-to-end tests for the daily job."""

from dataclasses import dataclass
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clinisort.jobs.daily import run_daily
from clinisort.jobs.loading import RejectedFileError
from clinisort.models.classifier import Classifier
from clinisort.models.files import load_model, save_model
from clinisort.plans.storage import check_run_snapshots
from clinisort.schemas import CORE_TABLES
from clinisort.sources.snapshots import read_snapshot
from clinisort.sources.tables import read_table, read_tables
from tests.comparison import collect_sorted_rows
from tests.datasets import HEADER, timestamp_at, write_files, build_zip

RUN_ID = "scheduled__2026-02-01T00:00:00+00:00"
DATASET = HEADER + b'The gland,0\n"Bowel,\nbowel",1\nA cough,1\nNA,2\n'


@dataclass
class FailingModel:
    """Model wrapper that raises on one record while predictions are being written."""

    model: Classifier

    def score(self, df):
        label = F.expr(
            "IF(processed_record_id = 2, raise_error('stop'), predicted_label)"
        )
        return self.model.score(df).withColumn("predicted_label", label)


def history(spark, base_dir):
    return collect_sorted_rows(
        read_table(spark, base_dir, "run_history").drop("finished_at")
    )


def test_cloud_mode_extracts_backs_up_fetches_model_and_uploads(
    spark, tmp_path, awkward
):
    base_dir = write_files(
        tmp_path / "base",
        {"downloads/today/data.zip": build_zip({"export.csv": DATASET})},
    )
    remote_dir = str(tmp_path / "remote")
    save_model(spark, load_model(spark, awkward), f"{remote_dir}/models")

    metrics = run_daily(spark, RUN_ID, timestamp_at(0), base_dir, remote=remote_dir)

    assert metrics["upload_raw"] == metrics["upload_snapshot"] == {"uploaded": True}
    assert metrics["preprocess_text"] == {"rows_processed": 3, "avg_token_count": 1.33}
    assert history(spark, base_dir) == [
        (
            RUN_ID,
            "abstracts[cloud]",
            "success",
            3,
            3,
            3,
            Decimal("0.6667"),
            timestamp_at(0),
        )
    ]
    assert (
        tmp_path / "remote/data/raw/today/clinical_text.csv"
    ).read_bytes() == DATASET
    assert collect_sorted_rows(
        read_snapshot(spark, remote_dir, RUN_ID)
    ) == collect_sorted_rows(read_table(spark, base_dir, "processed_records"))
    assert collect_sorted_rows(
        check_run_snapshots(spark, base_dir), "snapshot_exists"
    ) == [(True,)]
    predictions = collect_sorted_rows(
        read_table(spark, base_dir, "predictions"),
        "processed_record_id",
        "predicted_name",
        "is_correct",
    )
    assert predictions == [
        (1, "Thyroid Cancer", True),
        (2, "Colon Cancer", True),
        (3, "Lung Cancer", False),
    ]


def test_restart_resumes_from_failed_task_and_matches_uninterrupted_run(
    spark, tmp_path, awkward
):
    model = load_model(spark, awkward)
    interrupted_dir, baseline_dir = (
        write_files(tmp_path / name, {"landing/a.csv": DATASET}) for name in "ab"
    )
    run_daily(spark, RUN_ID, timestamp_at(0), baseline_dir, model=model)

    with pytest.raises(FileNotFoundError, match="no model"):
        run_daily(spark, RUN_ID, timestamp_at(0), interrupted_dir)
    with pytest.raises(PySparkException, match="stop"):
        run_daily(
            spark, RUN_ID, timestamp_at(0), interrupted_dir, model=FailingModel(model)
        )
    assert history(spark, interrupted_dir) == [
        (RUN_ID, "abstracts[local]", "failed", 3, 3, None, None, timestamp_at(0))
    ]
    assert read_table(spark, interrupted_dir, "predictions").isEmpty()

    def collect_core_tables(base_dir):
        return [
            collect_sorted_rows(df.drop("finished_at"))
            for df in read_tables(spark, base_dir, *CORE_TABLES)
        ]

    for expected_load_count in (1, 2):
        run_daily(spark, RUN_ID, timestamp_at(0), interrupted_dir, model=model)
        assert len(list((tmp_path / "a/raw_records").iterdir())) == expected_load_count
        assert collect_core_tables(interrupted_dir) == collect_core_tables(baseline_dir)


def test_run_succeeds_despite_failed_uploads_and_empty_input(spark, tmp_path, awkward):
    base_dir = write_files(tmp_path / "base", {"landing/a.csv": HEADER})
    remote_dir = write_files(tmp_path / "remote", {"data": b"blocks a folder"})
    metrics = run_daily(
        spark,
        "007",
        timestamp_at(0),
        base_dir,
        remote=remote_dir,
        model=load_model(spark, awkward),
    )
    assert metrics["upload_raw"] == metrics["upload_snapshot"] == {"uploaded": False}
    assert history(spark, base_dir) == [
        ("007", "abstracts[cloud]", "success", 0, 0, 0, None, timestamp_at(0))
    ]


@pytest.mark.parametrize("files", [{}, {"landing/notes.txt": b"no data today"}])
def test_missing_input_fails_run_and_is_recorded_in_history(spark, tmp_path, files):
    with pytest.raises(FileNotFoundError, match="landing"):
        run_daily(spark, RUN_ID, timestamp_at(0), write_files(tmp_path, files))
    assert history(spark, str(tmp_path)) == [
        (RUN_ID, "abstracts[local]", "failed", None, None, None, None, timestamp_at(0))
    ]


def test_fully_rejected_input_fails_run_and_leaves_tables_unchanged(
    spark, tmp_path, awkward
):
    base_dir = write_files(tmp_path, {"landing/a.csv": DATASET})
    model = load_model(spark, awkward)
    run_daily(spark, "good", timestamp_at(0), base_dir, model=model)
    tables_before = [
        collect_sorted_rows(df) for df in read_tables(spark, base_dir, *CORE_TABLES[:3])
    ]
    write_files(tmp_path, {"landing/a.csv": DATASET + b"A lump,99\n"})
    with pytest.raises(RejectedFileError, match='a.csv: unexpected label value "99"'):
        run_daily(spark, "refused", timestamp_at(1), base_dir, model=model)
    assert (
        all(tables_before)
        and [
            collect_sorted_rows(df)
            for df in read_tables(spark, base_dir, *CORE_TABLES[:3])
        ]
        == tables_before
    )
    assert [(row[0], row[2]) for row in history(spark, base_dir)] == [
        ("good", "success"),
        ("refused", "failed"),
    ]
