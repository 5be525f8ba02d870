"""Schemas of all tables that the library reads or writes."""

from clinisort.labels import CONFIDENCE_COLUMNS, PROBABILITY_COLUMNS

TEXT_COLUMN = "medical_abstract"
LABEL_COLUMN = "condition_label"

CORE_TABLES = ("raw_records", "processed_records", "predictions", "run_history")

# Maps each table to the tables that reference its ids, directly or transitively.
DEPENDENT_TABLES = {
    "raw_records": ("processed_records", "predictions"),
    "processed_records": ("predictions",),
}

SCHEMAS: dict[str, dict[str, str]] = {
    # The four core tables of the daily job.
    "raw_records": {
        "id": "bigint",
        "source_file": "string",
        "original_text": "string",
        "label_raw": "int",
        "label_name": "string",
        "ingested_at": "timestamp",
    },
    "processed_records": {
        "id": "bigint",
        "raw_record_id": "bigint",
        "clean_text": "string",
        "token_count": "int",
        "processed_at": "timestamp",
    },
    "predictions": {
        "id": "bigint",
        "processed_record_id": "bigint",
        "run_id": "string",
        "predicted_label": "int",
        "predicted_name": "string",
        **dict.fromkeys(CONFIDENCE_COLUMNS, "decimal(6,4)"),
        "is_correct": "boolean",
        "predicted_at": "timestamp",
    },
    "run_history": {
        "run_id": "string",
        "dag_id": "string",
        "status": "string",
        "records_ingested": "bigint",
        "records_processed": "bigint",
        "records_predicted": "bigint",
        "accuracy": "decimal(6,4)",
        "started_at": "timestamp",
        "finished_at": "timestamp",
    },
    # One row per file seen during ingestion. ``loaded`` is true if its delivery's records are in the raw table.
    "seen_files": {
        "source_file": "string",
        "object_key": "string",
        "loaded": "boolean",
    },
    # Tables maintained by the streaming jobs.
    "delivery_log": {
        "source_file": "string",
        "verdict": "string",
        "refused": "boolean",
        "rows_dropped": "bigint",
        "rows_read": "bigint",
        "rows_inserted": "bigint",
    },
    "scoring_log": {
        "source_file": "string",
        "refused": "boolean",
        "records_predicted": "bigint",
        "correct": "bigint",
        "accuracy": "double",
    },
    "answers": {
        "request_id": "bigint",
        "submitted_at": "timestamp",
        "predicted_label": "int",
        "predicted_name": "string",
        "confidence": "double",
    },
    "hourly_requests": {
        "hour_start": "timestamp",
        "predicted_label": "int",
        "requests": "bigint",
        "mean_confidence": "double",
    },
    "streamed_runs": {"run_id": "string"},
    "run_confusion": {
        "run_id": "string",
        "actual": "string",
        "predicted": "string",
        "prediction_count": "bigint",
        "last_predicted_at": "timestamp",
    },
    # Inputs from upstream systems.
    "source_rows": {
        "row_id": "bigint",
        "source_file": "string",
        TEXT_COLUMN: "string",
        LABEL_COLUMN: "string",
        "arrived_at": "timestamp",
    },
    "stored_objects": {
        "object_key": "string",
        "content": "binary",
        "modified_at": "timestamp",
    },
    "model_outputs": {
        "output_id": "bigint",
        "run_id": "string",
        "processed_record_id": "bigint",
        **dict.fromkeys(PROBABILITY_COLUMNS, "double"),
    },
    "task_reports": {
        "report_id": "bigint",
        "run_id": "string",
        "dag_id": "string",
        "cloud_mode": "boolean",
        "task_id": "string",
        "try_number": "int",
        "payload": "string",
        "reported_at": "timestamp",
    },
    "text_requests": {
        "request_id": "bigint",
        "user_text": "string",
        "submitted_at": "timestamp",
    },
    "documents": {"doc_id": "bigint", "text": "string"},
}


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )
