"""Load validated source files into the raw table, as a full refresh or an append.

Every load records its files in ``seen_files``, so later loads need not scan the raw table for file names.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinisort.functions.literals import sql_in_condition
from clinisort.jobs.outcome import StepResult
from clinisort.labels import LABEL_NAMES
from clinisort.operators.numbering import with_serial_id
from clinisort.operators.sizing import broadcast_if_small, filter_by_ids, lookup_join
from clinisort.operators.validation import (
    LATE_PART,
    REPEATED_ID,
    get_accepted_records,
    summarize_validation,
    with_fault,
)
from clinisort.reporting import MAX_LOGGED_ROWS, log_row_warnings
from clinisort.sources.scratch import eager_checkpoint
from clinisort.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Truncate the detail in messages, since it may quote an entire cell.
_REJECTION_FORMAT = "%(source_file)s: %(detail).300s"


class RejectedFileError(ValueError):
    """Raised when a rejected source file fails the whole load. No table is modified."""


@dataclass(frozen=True)
class ValidationResult:
    """The validated rows, their ``summarize_validation`` summary, and the records accepted for loading."""

    checked: DataFrame
    found: DataFrame
    rows: DataFrame


def enforce_validation(
    validated: DataFrame, fail_on: Collection[str] = ()
) -> ValidationResult:
    """Log each rejected file with its reason, and raise ``RejectedFileError`` if any fault is in ``fail_on``."""
    summary = eager_checkpoint(summarize_validation(validated))
    if (
        log_row_warnings(
            log, f"Refused {_REJECTION_FORMAT}", summary.filter("fault IS NOT NULL")
        )
        and fail_on
    ):
        _raise_if_rejected(summary.filter(sql_in_condition("fault", fail_on)))
    return ValidationResult(
        validated, summary, get_accepted_records(validated, summary)
    )


def append_records(
    warehouse: Warehouse,
    validated: DataFrame,
    loaded_at: datetime | None = None,
    fail_on: Collection[str] = (),
    keep_row_ids: bool = False,
) -> StepResult:
    """Atomically append the accepted records, timestamped with ``loaded_at`` or, by default, their arrival time.

    Ids are assigned in record order, continuing from the table's last id. With ``keep_row_ids``, the source
    ``row_id`` is used instead, and a duplicate or already stored id is an error.
    """
    with warehouse.transaction() as txn:
        if keep_row_ids:
            validated, fail_on = _reject_duplicate_ids(txn, validated), [
                *fail_on,
                REPEATED_ID,
            ]
        return _write_accepted_records(
            txn, enforce_validation(validated, fail_on), loaded_at, keep_row_ids
        )


def refresh_raw(
    warehouse: Warehouse,
    validated: DataFrame,
    loaded_at: datetime,
    fail_on: Collection[str] = (),
    may_empty: bool = False,
) -> StepResult:
    """Overwrite the raw table, restarting ids at 1, and truncate its dependent tables in the same transaction.

    Unless ``may_empty`` is set, the load fails if files are rejected and no records remain to replace existing ones.
    """
    validation = enforce_validation(validated, fail_on)
    with warehouse.transaction() as txn:
        txn.create_tables(["raw_records"])
        previous_records = txn.read("raw_records")
        for table in ("raw_records", "seen_files"):
            txn.truncate(table)
        result = _write_accepted_records(txn, validation, loaded_at)
        if not (
            result.figures["rows_inserted"] or may_empty or previous_records.isEmpty()
        ):
            _raise_if_rejected(validation.found.filter("fault IS NOT NULL"))
    return result


def append_new_files(warehouse: Warehouse, validated: DataFrame) -> StepResult:
    """Append only the source files whose names are not yet in the raw table, making the load idempotent."""
    with warehouse.transaction() as txn:
        loaded_files = (
            _find_already_seen_files(txn, validated)
            .filter("loaded")
            .select("source_file")
            .distinct()
        )
        return append_records(txn, _skip_loaded_files(validated, loaded_files))


def append_stream_batch(
    txn: Warehouse, validated: DataFrame, keep_row_ids: bool
) -> tuple[DataFrame, DataFrame]:
    """Append a streaming micro-batch, rejecting files that cannot be loaded instead of failing.

    A new part of a source file that was already accepted or rejected is rejected as late. Returns the written records
    and the validated rows that were not skipped, with their final faults.
    """
    seen = _find_already_seen_files(txn, validated)
    if not seen.isEmpty():
        files = (
            validated.select("source_file", "object_key")
            .distinct()
            .join(seen, "source_file", "left_semi")
        )
        untracked_parts = files.join(
            seen.filter("object_key IS NULL"), "source_file", "left_semi"
        )
        loaded = (
            seen.filter("loaded")
            .select("object_key")
            .union(untracked_parts.select("object_key"))
        )
        late = files.join(
            loaded.union(seen.select("object_key")), "object_key", "left_anti"
        )
        late = late.selectExpr(
            "object_key",
            "concat(object_key, ' came after the rest of its delivery') AS detail",
        )
        validated = _skip_loaded_files(
            validated,
            files.select("object_key").join(loaded, "object_key", "left_semi"),
        )
        validated = with_fault(validated, late, "object_key", LATE_PART)
    if keep_row_ids:
        validated = _reject_duplicate_ids(txn, validated)
    return (
        _write_accepted_records(
            txn, enforce_validation(validated), keep_row_ids=keep_row_ids
        ).rows,
        validated,
    )


def seen_files(txn: Warehouse) -> DataFrame:
    """Return the files seen by previous loads. For an externally created raw table, backfill the file names only."""
    if txn.create_tables(["seen_files"]) and not txn.read("raw_records").isEmpty():
        file_names = txn.read("raw_records").select("source_file").distinct()
        txn.append(
            "seen_files",
            file_names.selectExpr(
                "source_file", "NULL AS object_key", "true AS loaded"
            ),
        )
    return txn.read("seen_files")


def _find_already_seen_files(txn: Warehouse, validated: DataFrame) -> DataFrame:
    file_names = broadcast_if_small(validated.select("source_file").distinct())
    return eager_checkpoint(
        seen_files(txn).join(file_names, "source_file", "left_semi")
    )


def _skip_loaded_files(validated: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Log and filter out ``loaded_files``, a single column of distinct file names or object keys."""
    (join_key,) = loaded_files.columns
    if not log_row_warnings(
        log, f"Skipped %({join_key})s: already loaded", loaded_files
    ):
        return validated
    return lookup_join(validated, loaded_files, join_key, "left_anti", "row_id")


def _reject_duplicate_ids(txn: Warehouse, validated: DataFrame) -> DataFrame:
    """Reject otherwise valid files with a duplicate ``row_id``.

    An id is a duplicate if it repeats within the file, is already stored, or is in a valid file whose name sorts first.
    """
    invalid_files = (
        validated.filter("fault IS NOT NULL").select("source_file").distinct()
    )
    valid_rows = lookup_join(
        validated.filter("is_read"), invalid_files, "source_file", "left_anti", "row_id"
    )
    id_counts = valid_rows.groupBy(F.col("row_id").alias("id"), "source_file").count()
    existing_ids = filter_by_ids(
        txn.read("raw_records").select("id"),
        id_counts.select("id").distinct(),
        "left_semi",
    )
    id_sources = id_counts.select("id", "source_file").union(
        existing_ids.withColumn("source_file", F.lit(""))
    )
    owners = id_sources.groupBy("id").agg(F.min("source_file").alias("owner"))
    duplicates = (
        id_counts.join(owners, "id")
        .filter("count > 1 OR source_file != owner")
        .groupBy("source_file")
    )
    details = duplicates.agg(
        F.expr("concat('the row_id ', min(id), ' is already taken') AS detail")
    )
    return with_fault(validated, details, "source_file", REPEATED_ID)


def _raise_if_rejected(rejected_files: DataFrame) -> None:
    if errors := rejected_files.take(MAX_LOGGED_ROWS):
        raise RejectedFileError(
            "; ".join(_REJECTION_FORMAT % row.asDict() for row in sorted(errors))
        )


def _write_accepted_records(
    txn: Warehouse,
    validation: ValidationResult,
    loaded_at: datetime | None = None,
    keep_row_ids: bool = False,
) -> StepResult:
    seen_files(txn)
    statuses = validation.found.groupBy("source_file").agg(
        F.expr("count(fault) = 0 AND sum(rows_read) > 0 AS loaded")
    )
    files = validation.checked.select("source_file", "object_key").distinct()
    txn.append("seen_files", files.join(statuses, "source_file"))

    records = validation.rows.withColumn(
        "ingested_at", F.lit(loaded_at) if loaded_at else F.col("arrived_at")
    )
    if keep_row_ids:
        records = records.withColumnRenamed("row_id", "id")
    else:
        records = with_serial_id(
            records, "row_id", major=["part"], after=txn.last_id("raw_records")
        )
    label_count_exprs = {
        name: F.expr(f"count_if(label_raw = {label})")
        for label, name in enumerate(LABEL_NAMES)
    }
    written = txn.append("raw_records", records, **label_count_exprs)
    label_counts = {name: count for name, count in written.figures.items() if count}
    total_exprs = [
        f"coalesce(sum({name}), 0) AS {name}" for name in ("rows_dropped", "rows_read")
    ]
    metrics = validation.found.selectExpr(*total_exprs).first().asDict()
    metrics |= {"rows_inserted": written.count, "label_counts": label_counts}
    log.info("Loaded raw records: %s", metrics)
    for table in ("raw_records", "seen_files"):
        txn.merge_small_folders(table)
    return StepResult(written.rows, metrics)
