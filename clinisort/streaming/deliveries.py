"""Incremental ingestion of CSV deliveries, as an alternative to the daily full refresh.

Files must appear in the landing folder atomically, for example via a rename. Each is loaded, skipped because a batch
job already loaded it, or logged as rejected. The same applies to a part that arrives a batch later than the rest of
its delivery. Spark's file source ignores empty and hidden files, so those are listed explicitly on every startup.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinisort.jobs.loading import append_stream_batch, seen_files
from clinisort.jobs.preprocessing import append_processed
from clinisort.jobs.scoring import append_predictions
from clinisort.models.classifier import Classifier
from clinisort.operators.lineage import select_record_keys, with_raw_columns
from clinisort.operators.validation import build_file_report
from clinisort.sources.deliveries import read_validated_csv
from clinisort.sources.files import get_uri_path, qualify_path
from clinisort.sources.lexicon import DEFAULT_LEXICON, Lexicon
from clinisort.sources.objects import list_folder_objects, filter_by_key
from clinisort.sources.scratch import eager_checkpoint, passing_scratch
from clinisort.sources.warehouse import Warehouse
from clinisort.streaming.batches import start_stream

STREAM_RUN_ID = "stream"
# Files that Spark's file source skips. A leading underscore marks a name as hidden, except for partition folders.
_IGNORED_BY_FILE_SOURCE = "size_bytes = 0 OR object_key RLIKE '(^|/)([.]|_[^/=]*(/|$))'"


def read_landing_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream object metadata for the CSV files that arrive in a folder, without reading their contents."""
    landing_dir = qualify_path(spark, landing_dir)
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        # By default the source ignores a file that is a week older than the newest it has seen.
        .options(pathGlobFilter="*.csv", recursiveFileLookup=True, maxFileAge="36500d")
        .load(landing_dir)
        .selectExpr(
            f"substr(regexp_replace(path, '^[^/]*(//[^/]*)?', ''), {len(get_uri_path(landing_dir)) + 2}) AS object_key",
            "length AS size_bytes",
            "modificationTime AS modified_at",
            "path AS uri",
        )
    )


def _append_deliveries(
    txn: Warehouse, validated_df: DataFrame, keep_row_ids: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Append the new deliveries' records and their log entries; return both as stored."""
    records_df, validation_results_df = append_stream_batch(
        txn, validated_df, keep_row_ids
    )
    return (
        records_df,
        txn.append("delivery_log", build_file_report(validation_results_df)).rows,
    )


def _start_landing_stream(
    warehouse: Warehouse,
    name: str,
    landing_dir: str,
    write_batch: Callable[[Warehouse, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    with passing_scratch(warehouse.spark), warehouse.transaction() as txn:
        ignored_df = filter_by_key(
            list_folder_objects(warehouse.spark, landing_dir), suffix=".csv"
        ).filter(_IGNORED_BY_FILE_SOURCE)
        unprocessed_df = ignored_df.join(seen_files(txn), "object_key", "left_anti")
        if not unprocessed_df.isEmpty():
            write_batch(txn, eager_checkpoint(unprocessed_df))
    stream_df = read_landing_stream(warehouse.spark, landing_dir).filter(
        f"NOT ({_IGNORED_BY_FILE_SOURCE})"
    )
    return start_stream(warehouse, name, stream_df, write_batch, every)


def start_ingest(
    warehouse: Warehouse,
    landing_dir: str,
    lexicon: Lexicon = DEFAULT_LEXICON,
    numbered: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new delivery to ``raw_records`` and its validation status to ``delivery_log``.

    Records from ``numbered`` deliveries keep their ``row_id`` as their id, regardless of arrival order.
    """
    warehouse.create_tables(["raw_records", "delivery_log"])

    def write_batch(txn: Warehouse, files_df: DataFrame) -> None:
        _append_deliveries(
            txn, read_validated_csv(files_df, lexicon, numbered), keep_row_ids=numbered
        )

    return _start_landing_stream(warehouse, "ingest", landing_dir, write_batch, every)


def start_scored_ingest(
    warehouse: Warehouse,
    landing_dir: str,
    model: Classifier,
    lexicon: Lexicon = DEFAULT_LEXICON,
    numbered: bool = False,
    run_id: str = STREAM_RUN_ID,
    every: str | None = None,
) -> StreamingQuery:
    """Load, clean and score each new delivery, and add its accuracy to ``scoring_log``.

    Each batch processes only its own rows, regardless of table size, and updates all tables atomically.
    """
    warehouse.create_tables(
        [
            "raw_records",
            "processed_records",
            "predictions",
            "delivery_log",
            "scoring_log",
        ]
    )

    def write_batch(txn: Warehouse, files_df: DataFrame) -> None:
        now = datetime.now(UTC)
        raw_df, deliveries_df = _append_deliveries(
            txn, read_validated_csv(files_df, lexicon, numbered)
        )
        processed_df = append_processed(txn, raw_df, lexicon.stop_words, now).rows
        predictions_df = append_predictions(
            txn, processed_df, raw_df, model, lexicon.stop_words, run_id, now
        ).rows
        file_stats_df = (
            with_raw_columns(
                predictions_df.join(
                    select_record_keys(processed_df), "processed_record_id"
                ),
                raw_df,
                "source_file",
            )
            .groupBy("source_file")
            .agg(
                F.expr("count(1) AS records_predicted"),
                F.expr("count_if(is_correct) AS correct"),
            )
        )
        log_df = deliveries_df.join(file_stats_df, "source_file", "left").fillna(
            0, ["records_predicted", "correct"]
        )
        txn.append(
            "scoring_log",
            log_df.withColumn("accuracy", F.try_divide("correct", "records_predicted")),
        )

    return _start_landing_stream(
        warehouse, "scored_ingest", landing_dir, write_batch, every
    )
