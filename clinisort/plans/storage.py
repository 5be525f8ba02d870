"""Plans for the object store: listings, backups, model files and snapshots."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.jobs.backup import back_up_source_files, fetch_published_model
from clinisort.operators.cleaning import with_clean_text
from clinisort.operators.lineage import with_raw_columns
from clinisort.operators.sizing import ensure_parallelism
from clinisort.operators.snapshot_diff import compare_snapshots
from clinisort.plans import DRY_RUN_ID
from clinisort.sources.lexicon import read_lexicon
from clinisort.sources.objects import (
    LANDING_PREFIX,
    MODEL_PREFIX,
    PROCESSED_PREFIX,
    RAW_PREFIX,
    copy_objects,
    digests,
    scope_to_prefix,
    filter_by_key,
    list_store_objects,
    with_prefix,
)
from clinisort.sources.scratch import new_scratch_folder
from clinisort.sources.snapshots import (
    read_snapshot,
    select_snapshot_files,
    snapshot_folder,
    snapshot_key,
    write_snapshot,
)
from clinisort.sources.tables import read_table, read_tables

UPLOAD_PREFIXES = (RAW_PREFIX, PROCESSED_PREFIX, MODEL_PREFIX)
# Store prefix that mirrors a worker's local model files.
WORKER_MODEL_PREFIX = "local/models/"


def list_objects(
    spark: SparkSession, folder: str | None, prefixes: Sequence[str] = UPLOAD_PREFIXES
) -> DataFrame:
    """List the objects under ``prefixes`` to verify uploads. Returns no rows if there is no store or no match."""
    objects = list_store_objects(spark, folder, os.path.commonprefix(list(prefixes)))
    return with_prefix(objects, prefixes).select(
        "object_key", "prefix", "size_bytes", "modified_at"
    )


def backup_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Back up all delivered CSV files and report each file in the raw zone as created, replaced or kept."""
    store = new_scratch_folder(spark, "store")
    copy_objects(list_store_objects(spark, folder, RAW_PREFIX), store)
    raw_zone = back_up_source_files(
        scope_to_prefix(
            list_store_objects(spark, folder, LANDING_PREFIX), LANDING_PREFIX
        ),
        store,
    )
    return raw_zone.selectExpr(
        f"concat('{RAW_PREFIX}', object_key) AS object_key",
        "action",
        "size_bytes",
        "sha256",
    )


def verify_backups(spark: SparkSession, folder: str) -> DataFrame:
    """Verify backups against the delivered CSV files by checksum, marking each current, stale, missing or orphaned."""

    def compute_checksums(prefix: str, alias: str) -> DataFrame:
        files = scope_to_prefix(
            filter_by_key(list_store_objects(spark, folder, prefix), suffix=".csv"),
            prefix,
        )
        return digests(files).selectExpr(
            "object_key AS file", f"true AS has_{alias}", f"sha256 AS {alias}_sha256"
        )

    state_expr = """
        CASE WHEN has_backup IS NULL THEN 'missing'
             WHEN has_original IS NULL THEN 'orphaned'
             WHEN original_sha256 = backup_sha256 THEN 'current'
             ELSE 'stale'
        END"""
    joined = compute_checksums(LANDING_PREFIX, "original").join(
        compute_checksums(RAW_PREFIX, "backup"), "file", "full"
    )
    return joined.selectExpr(
        "file", f"{state_expr} AS state", "original_sha256", "backup_sha256"
    )


def fetch_model_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a worker's model files after fetching the published model, in both missing-only and ``forced`` mode."""
    published_files = list_store_objects(spark, folder, MODEL_PREFIX)
    worker_files = scope_to_prefix(
        list_store_objects(spark, folder, WORKER_MODEL_PREFIX), WORKER_MODEL_PREFIX
    )

    def simulate_fetch(force: bool) -> DataFrame:
        worker_folder = new_scratch_folder(spark, "worker")
        copy_objects(worker_files, worker_folder)
        return fetch_published_model(published_files, worker_folder, force).selectExpr(
            f"{force} AS forced",
            "object_key AS model_file",
            "action IN ('created', 'replaced') AS downloaded",
            "size_bytes",
            "sha256",
        )

    return simulate_fetch(False).union(simulate_fetch(True))


def export_processed_snapshot(
    spark: SparkSession, folder: str, run_id: str = DRY_RUN_ID
) -> DataFrame:
    """Export the processed records, with freshly cleaned texts, as a run's CSV snapshot and read it back."""
    processed, raw = read_tables(spark, folder, "processed_records", "raw_records")
    texts = ensure_parallelism(raw.select("id", "original_text"), "id")
    cleaned = with_clean_text(
        texts, "original_text", read_lexicon(spark, folder).stop_words
    )
    store = new_scratch_folder(spark, "store")
    records = with_raw_columns(
        processed.drop("clean_text", "token_count"),
        cleaned,
        "clean_text",
        "token_count",
    )
    write_snapshot(records, store, run_id)
    return read_snapshot(spark, store, run_id).withColumn(
        "snapshot_folder", F.lit(snapshot_folder(run_id))
    )


def check_run_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each run in ``run_history`` has a stored snapshot and when it was last modified."""
    files = select_snapshot_files(list_store_objects(spark, folder, PROCESSED_PREFIX))
    snapshots = files.groupBy("snapshot_key").agg(
        F.expr("max(modified_at) AS modified_at")
    )
    return (
        read_table(spark, folder, "run_history")
        .withColumn("snapshot_key", snapshot_key("run_id"))
        .join(snapshots, "snapshot_key", "left")
        .selectExpr(
            "run_id",
            "status",
            "snapshot_key",
            "modified_at IS NOT NULL AS snapshot_exists",
            "modified_at",
        )
    )


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records added, removed and changed between consecutive snapshots, to help explain drift."""
    return compare_snapshots(list_store_objects(spark, folder, PROCESSED_PREFIX))
