"""Daily pipeline: ingest CSV files, export a snapshot, score the records and update the run history."""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clinisort.jobs.backup import back_up_source_files
from clinisort.jobs.downloads import extract_datasets
from clinisort.jobs.history import log_run
from clinisort.jobs.loading import refresh_raw
from clinisort.jobs.preprocessing import refresh_processed
from clinisort.jobs.scoring import score_run
from clinisort.models.classifier import Classifier
from clinisort.models.files import load_model
from clinisort.operators.history import (
    CLEAN_TASK,
    CLOUD_TAG,
    FAILED,
    LOAD_TASK,
    LOCAL_TAG,
    SCORE_TASK,
    SUCCESS,
)
from clinisort.sources.csv_records import MISSING_COLUMNS
from clinisort.sources.deliveries import read_validated_csv, list_delivered_files
from clinisort.sources.files import exists, qualify_path
from clinisort.sources.lexicon import DEFAULT_LEXICON, Lexicon
from clinisort.sources.objects import list_path_objects
from clinisort.sources.snapshots import upload_snapshot, write_snapshot
from clinisort.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

JOB_NAME = "abstracts"
# Subdirectories of the base directory, alongside the warehouse tables.
DOWNLOADS = "downloads"
LANDING = "landing"
MODELS = "models"

_PROGRESS_NAME = "daily_run"


def manual_run_id(run_time: datetime) -> str:
    """Build an ID for a run that has no scheduler-assigned ID."""
    return f"manual__{run_time.isoformat()}"


def run_daily(
    spark: SparkSession,
    run_id: str,
    run_time: datetime,
    base_dir: str,
    *,
    remote: str | None = None,
    lexicon: Lexicon = DEFAULT_LEXICON,
    numbered: bool = False,
    fail_on: Collection[str] = (MISSING_COLUMNS,),
    model: Classifier | None = None,
    sequence_length: int | None = None,
) -> dict[str, dict]:
    """Run the daily job on the warehouse at ``base_dir`` and return the metrics for each task.

    Loads ``base_dir/landing`` as a full refresh, cleans it, exports a snapshot and scores with ``model``
    (default: the model in ``base_dir/models``). A ``remote`` store enables cloud mode: source files and the
    snapshot are uploaded to it, and a missing model is fetched from it. A validation error listed in ``fail_on``
    fails the run. Files with other errors are rejected and reported, unless that would empty a populated warehouse.
    ``sequence_length`` overrides the value saved with the model.

    Each task's progress is checkpointed in the transaction that commits its tables. Failures are logged in the
    run history. Reusing a run ID resumes a failed run at the failed task, or reruns a successful one from the start.
    """
    start_time = time.monotonic()
    base_dir = qualify_path(spark, base_dir)
    tasks = _DailyTasks(
        spark,
        run_id,
        run_time,
        base_dir,
        remote,
        lexicon,
        numbered,
        fail_on,
        model,
        sequence_length,
    )
    warehouse = Warehouse(spark, base_dir)
    warehouse.create_tables()
    progress = warehouse.mark(_PROGRESS_NAME) or {}
    metrics = progress["figures"] if progress.get("run_id") == run_id else {}

    def log_run_status(status: str, target_warehouse: Warehouse) -> None:
        finished_at = run_time + timedelta(seconds=time.monotonic() - start_time)
        log_run(
            target_warehouse,
            run_id,
            JOB_NAME + (CLOUD_TAG if remote else LOCAL_TAG),
            status,
            metrics,
            run_time,
            finished_at,
        )

    try:
        for name, task in tasks.in_order().items():
            if name in metrics:
                log.info("%s of %s is already done", name, run_id)
                continue
            with warehouse.transaction() as txn:
                updated_metrics = {**metrics, name: task(txn)}
                txn.set_mark(
                    _PROGRESS_NAME, {"run_id": run_id, "figures": updated_metrics}
                )
            metrics = updated_metrics
    except Exception:
        log_run_status(FAILED, warehouse)
        raise
    with warehouse.transaction() as txn:
        log_run_status(SUCCESS, txn)
        txn.set_mark(_PROGRESS_NAME, None)
    return metrics


@dataclass
class _DailyTasks:
    """Tasks for a single daily run. Each takes the warehouse to update and returns its metrics."""

    spark: SparkSession
    run_id: str
    run_time: datetime
    base: str
    remote: str | None
    lexicon: Lexicon
    numbered: bool
    fail_on: Collection[str]
    model: Classifier | None
    sequence_length: int | None

    def in_order(self) -> dict[str, Callable[[Warehouse], dict]]:
        has_downloads = exists(f"{self.base}/{DOWNLOADS}")
        is_cloud_mode = bool(self.remote)
        tasks = [
            ("download_dataset", self.unpack, has_downloads),
            ("upload_raw", self.back_up, is_cloud_mode),
            (LOAD_TASK, self.load, True),
            (CLEAN_TASK, self.clean, True),
            ("export_snapshot", self.export, True),
            ("upload_snapshot", self.upload, is_cloud_mode),
            (SCORE_TASK, self.score, True),
        ]
        return {name: task for name, task, enabled in tasks if enabled}

    @cached_property
    def delivered(self) -> DataFrame:
        return list_delivered_files(self.spark, f"{self.base}/{LANDING}")

    def unpack(self, _: Warehouse) -> dict:
        outcomes_df = extract_datasets(
            list_path_objects(self.spark, f"{self.base}/{DOWNLOADS}"),
            f"{self.base}/{LANDING}",
        )
        return dict(outcomes_df.groupBy("outcome").count().collect())

    def back_up(self, _: Warehouse) -> dict:
        raw_zone_df = back_up_source_files(self.delivered, self.remote)
        return {
            "uploaded": raw_zone_df is not None
            and raw_zone_df.filter("action = 'failed'").isEmpty()
        }

    def load(self, warehouse: Warehouse) -> dict:
        validated_df = read_validated_csv(self.delivered, self.lexicon, self.numbered)
        return refresh_raw(warehouse, validated_df, self.run_time, self.fail_on).figures

    def clean(self, warehouse: Warehouse) -> dict:
        return refresh_processed(
            warehouse, self.lexicon.stop_words, self.run_time
        ).figures

    def export(self, warehouse: Warehouse) -> dict:
        write_snapshot(warehouse.read("processed_records"), self.base, self.run_id)
        return {}

    def upload(self, _: Warehouse) -> dict:
        return {
            "uploaded": upload_snapshot(self.spark, self.base, self.remote, self.run_id)
        }

    def score(self, warehouse: Warehouse) -> dict:
        model = self.model or load_model(
            self.spark, f"{self.base}/{MODELS}", self.remote
        )
        if self.sequence_length:
            model = model.with_sequence_length(self.sequence_length)
        return score_run(
            warehouse, model, self.lexicon.stop_words, self.run_id, self.run_time
        ).figures
