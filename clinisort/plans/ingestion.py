"""Validate source files before loading and append new ones to the raw table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.functions.cells import is_number
from clinisort.jobs.downloads import extract_datasets
from clinisort.jobs.loading import append_new_files
from clinisort.operators.validation import (
    BAD_LABEL,
    validate_records,
    build_file_report,
    markers_to_null,
    get_rejection_reasons,
)
from clinisort.reporting import log_row_warnings
from clinisort.schemas import LABEL_COLUMN, TEXT_COLUMN
from clinisort.sources.csv_records import (
    read_csv_headers,
    read_csv_records,
    drop_invalid_files,
)
from clinisort.sources.deliveries import (
    read_validated_source_rows,
    read_csv_deliveries,
    split_deliveries_by_file,
)
from clinisort.sources.lexicon import DEFAULT_LEXICON, Lexicon, read_lexicon
from clinisort.sources.objects import (
    LANDING_PREFIX,
    scope_to_prefix,
    filter_by_key,
    list_path_objects,
    list_store_objects,
)
from clinisort.sources.scratch import new_scratch_folder, materialize_as_parquet
from clinisort.sources.tables import create_working_copy

log = logging.getLogger(__name__)


def read_csv_cells(
    spark: SparkSession, path: str, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Read the text and label columns by name from a CSV file or folder, converting null markers to nulls.

    Files that are malformed or missing a column are logged and skipped. Labels are not validated.
    """
    columns = [TEXT_COLUMN, LABEL_COLUMN]
    records_df = materialize_as_parquet(
        read_csv_records(
            filter_by_key(list_path_objects(spark, path), suffix=".csv"), columns
        ),
        "cells",
    )
    log_row_warnings(
        log,
        "Left out %(object_key)s: %(detail)s",
        records_df.filter("fault IS NOT NULL"),
    )
    valid_df = drop_invalid_files(records_df, "object_key")
    return markers_to_null(valid_df, lexicon.null_markers).select(
        "object_key", "record_no", *columns
    )


def check_csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header columns and missing required columns of each CSV file in the landing zone."""
    csv_files = filter_by_key(
        list_store_objects(spark, folder, LANDING_PREFIX), suffix=".csv"
    )
    return read_csv_headers(csv_files, [TEXT_COLUMN, LABEL_COLUMN]).selectExpr(
        "*", "size(missing_columns) = 0 AS has_required"
    )


def _validate_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    landing_df = split_deliveries_by_file(
        read_csv_deliveries(list_store_objects(spark, folder, LANDING_PREFIX))
    )
    return validate_records(landing_df, read_lexicon(spark, folder).null_markers)


def validate_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landing CSV file's validation status and, if it is readable, its read and dropped row counts."""
    is_readable = f"verdict IN ('ok', '{BAD_LABEL}')"
    return build_file_report(_validate_landing_files(spark, folder)).selectExpr(
        "source_file AS object_key",
        "verdict",
        f"IF({is_readable}, rows_read, NULL) AS rows_read",
        f"IF({is_readable}, rows_dropped, NULL) AS rows_dropped",
    )


def refusal_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rejected CSV file's errors for its sender: malformed content, missing columns or invalid labels."""
    return get_rejection_reasons(
        _validate_landing_files(spark, folder)
    ).withColumnRenamed("source_file", "object_key")


def ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ingestion metrics per source file: rows dropped, read and inserted, and counts per class."""
    report_df = build_file_report(read_validated_source_rows(spark, folder))
    return report_df.select(
        "source_file",
        "rows_dropped",
        "rows_read",
        "rows_inserted",
        "refused",
        "label_counts",
    )


def invalid_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label values that cause files to be rejected, with their row count and first row ID."""
    return (
        read_validated_source_rows(spark, folder)
        .filter("is_read AND label_raw IS NULL")
        .groupBy("source_file", LABEL_COLUMN)
        .agg(
            F.when(is_number(LABEL_COLUMN), "out_of_range")
            .otherwise("not_a_number")
            .alias("reason"),
            F.expr("count(1) AS row_count"),
            F.expr("min(row_id) AS first_row_id"),
        )
    )


def append_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Append source files that are not yet loaded to a working copy of the raw table and return the result."""
    warehouse = create_working_copy(spark, folder, "raw_records")
    append_new_files(warehouse, read_validated_source_rows(spark, folder))
    return warehouse.read("raw_records")


def fetch_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the dataset file from each landing zone download to a scratch folder and return an extraction report."""
    downloads = scope_to_prefix(
        list_store_objects(spark, folder, LANDING_PREFIX), LANDING_PREFIX
    )
    return extract_datasets(downloads, new_scratch_folder(spark, "datasets"))
