"""End-to-end CLI tests, starting from an empty directory."""

import json

import pyarrow.parquet as pq

from clinisort.cli import main
from clinisort.models.files import load_model
from clinisort.models.recurrent import Recurrent
from tests.datasets import HEADER, write_files


def test_workflow_from_setup_to_reports(spark, tmp_path, capsys):
    def run_cli(command, *args):
        main([command, str(tmp_path / "base"), *args])
        return capsys.readouterr().out

    assert len(json.loads(run_cli("setup"))["created"]) == 4
    run_cli("generate", "--per-class", "40")
    write_files(
        tmp_path / "base/landing", {"extra.csv": HEADER + b"A thyroid lump,0\n"}
    )
    train_result = json.loads(
        run_cli(
            "train",
            "--epochs",
            "2",
            "--batch-size",
            "8",
            "--remote",
            str(tmp_path / "store"),
        )
    )
    assert train_result["test"]["accuracy"] >= 0.9 and all(
        train_result["published"].values()
    )
    assert (
        json.loads(run_cli("daily", "--run-id", "first"))["run_predictions"][
            "rows_predicted"
        ]
        == 121
    )

    assert "Lung Cancer" in run_cli(
        "classify", "A shadow on the chest film, and a cough"
    )
    assert "extra.csv" in run_cli("report", "vocabulary_coverage")
    assert set(json.loads(run_cli("withdraw", "extra.csv"))["rows_kept"].values()) == {
        120
    }
    compacted_tables = [
        path.split("/")[-2] for path in json.loads(run_cli("compact"))["superseded"]
    ]
    assert compacted_tables == [
        "predictions",
        "processed_records",
        "raw_records",
        "seen_files",
    ]
    assert json.loads(run_cli("catch-up"))["rows_predicted"] == 0
    statement = "SELECT count(*) AS n FROM predictions WHERE run_id = :run"
    run_cli(
        "sql", statement, "--param", "run=first", "--output", str(tmp_path / "result")
    )
    assert pq.read_table(tmp_path / "result").to_pylist() == [{"n": 120}]

    assert json.loads(run_cli("append"))["rows_inserted"] == 1
    assert json.loads(run_cli("catch-up"))["rows_predicted"] == 1


def test_lstm_train_publish_fetch_and_predict(spark, tmp_path, capsys):
    def run_cli(base_dir, command, *args):
        main([command, str(tmp_path / base_dir), *args])
        return capsys.readouterr().out

    remote_dir = str(tmp_path / "store")
    dataset = HEADER + b"gland,0\nbowel,1\ncough,2\n" * 10
    write_files(
        tmp_path, {"trainer/landing/a.csv": dataset, "worker/landing/a.csv": dataset}
    )
    fast_train_args = "--epochs", "1", "--syncs-per-epoch", "1"
    run_cli("worker", "train", *fast_train_args)
    run_cli(
        "trainer",
        "train",
        *fast_train_args,
        "--model",
        "lstm",
        "--widths",
        "4",
        "4",
        "2",
        "4",
        "--sequence-length",
        "7"
    )
    assert all(
        json.loads(run_cli("trainer", "publish", remote_dir))["uploaded"].values()
    )
    assert not any(
        json.loads(run_cli("worker", "fetch", remote_dir))["downloaded"].values()
    )
    assert all(
        json.loads(run_cli("worker", "fetch", remote_dir, "--force"))[
            "downloaded"
        ].values()
    )

    assert load_model(spark, str(tmp_path / "worker")).architecture == Recurrent(
        4, 4, 2, 4, sequence_length=7
    )
    assert (
        json.loads(run_cli("worker", "daily"))["run_predictions"]["rows_predicted"]
        == 30
    )
    worker_output = run_cli("worker", "classify", "gland")
    assert (
        run_cli("trainer", "classify", "gland")
        == worker_output
        != run_cli("worker", "classify", "gland", "--sequence-length", "1")
    )
