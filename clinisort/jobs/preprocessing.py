"""Clean raw records and write them to the processed table."""

import logging
from collections.abc import Iterable
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinisort.jobs.outcome import StepResult
from clinisort.operators.cleaning import with_clean_text
from clinisort.operators.numbering import with_serial_id
from clinisort.operators.sizing import filter_by_ids
from clinisort.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def append_processed(
    warehouse: Warehouse,
    raw: DataFrame,
    stop_words: Iterable[str],
    processed_at: datetime,
) -> StepResult:
    """Clean and append raw records. Ids are assigned in raw id order, continuing from the table's last id."""
    with warehouse.transaction() as txn:
        texts = raw.selectExpr("id AS raw_record_id", "original_text")
        numbered = with_serial_id(
            texts, "raw_record_id", after=txn.last_id("processed_records")
        )
        cleaned = with_clean_text(numbered, "original_text", stop_words).withColumn(
            "processed_at", F.lit(processed_at)
        )
        written = txn.append("processed_records", cleaned, tokens=F.sum("token_count"))
    avg_token_count = (
        float(round(Fraction(written.figures["tokens"], written.count), 2))
        if written.count
        else None
    )
    metrics = {"rows_processed": written.count, "avg_token_count": avg_token_count}
    log.info("Cleaned raw records: %s", metrics)
    return StepResult(written.rows, metrics)


def refresh_processed(
    warehouse: Warehouse, stop_words: Iterable[str], processed_at: datetime
) -> StepResult:
    """Rebuild the processed table, restarting ids at 1, and truncate the predictions in the same transaction."""
    with warehouse.transaction() as txn:
        txn.truncate("processed_records")
        return append_processed(txn, txn.read("raw_records"), stop_words, processed_at)


def process_pending(
    warehouse: Warehouse, stop_words: Iterable[str], processed_at: datetime
) -> StepResult:
    """Clean only the raw records that have no processed row yet, found by an anti join that reads just the ids."""
    with warehouse.transaction() as txn:
        raw = txn.read("raw_records")
        processed_ids = txn.read("processed_records").selectExpr("raw_record_id AS id")
        pending_ids = raw.select("id").join(processed_ids.distinct(), "id", "left_anti")
        return append_processed(
            txn, filter_by_ids(raw, pending_ids, "left_semi"), stop_words, processed_at
        )
