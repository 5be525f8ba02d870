"""DuckDB SQL equivalents of the plans in ``upkeep``."""

from clinisort.plans.common_sql import ACCEPTED_ROWS, TOKENIZED_RECORDS, GROUND_TRUTH

CREATE_TABLES = """
SELECT table_name, created, list_sort(string_split(names, ' ')) AS column_names, row_count
FROM (VALUES
    ('raw_records', false, 'id source_file original_text label_raw label_name ingested_at',
     (SELECT count(*) FROM raw_records)),
    ('processed_records', true, 'id raw_record_id clean_text token_count processed_at', 0),
    ('predictions', true, 'id processed_record_id run_id predicted_label predicted_name confidence_thyroid '
                          || 'confidence_colon confidence_lung is_correct predicted_at', 0),
    ('run_history', false, 'run_id dag_id status records_ingested records_processed records_predicted accuracy '
                           || 'started_at finished_at', (SELECT count(*) FROM run_history))
) tables(table_name, created, names, row_count)"""

PREPROCESS_RECORDS = f"""
SELECT row_number() OVER (ORDER BY r.id) AS id, r.id AS raw_record_id, clean_text, token_count
FROM {TOKENIZED_RECORDS} r"""

RESUME_PREPROCESSING = f"""
SELECT (SELECT coalesce(max(id), 0) FROM processed_records) + row_number() OVER (ORDER BY r.id) AS id,
       r.id AS raw_record_id, clean_text, token_count
FROM {TOKENIZED_RECORDS} r WHERE r.id NOT IN (SELECT raw_record_id FROM processed_records)"""

REFRESH_CASCADE = f"""
WITH sizes AS (
    SELECT 'raw_records' AS table_name, count(*) AS rows_before, max(id) AS max_id FROM raw_records
    UNION ALL SELECT 'processed_records', count(*), max(id) FROM processed_records
    UNION ALL SELECT 'predictions', count(*), max(id) FROM predictions
    UNION ALL SELECT 'run_history', count(*), NULL FROM run_history),
rebuilt(refresh, table_name, size) AS (VALUES
    ('raw', 'raw_records', (SELECT count(*) FROM {ACCEPTED_ROWS})),
    ('raw', 'processed_records', 0), ('raw', 'predictions', 0),
    ('processed', 'processed_records', (SELECT count(*) FROM raw_records)), ('processed', 'predictions', 0))
SELECT refresh, table_name, rows_before, coalesce(size, rows_before) AS rows_after,
       IF(size IS NULL, max_id, nullif(size, 0)) AS max_id_after
FROM (SELECT *, unnest(['raw', 'processed']) AS refresh FROM sizes) LEFT JOIN rebuilt USING (refresh, table_name)"""

CASCADE_DELETE = f"""
WITH withdrawn AS (SELECT processed_record_id FROM {GROUND_TRUTH} WHERE source_file = 'clinical_text.csv')
SELECT 'raw_records' AS table_name, id, CAST(NULL AS BIGINT) AS parent_id
FROM raw_records WHERE source_file != 'clinical_text.csv'
UNION ALL SELECT 'processed_records', id, raw_record_id FROM processed_records WHERE id NOT IN (FROM withdrawn)
UNION ALL SELECT 'predictions', id, processed_record_id
FROM predictions WHERE processed_record_id NOT IN (FROM withdrawn)"""

BACKFILL_CORRECTNESS = f"""
SELECT id, run_id, processed_record_id, coalesce(p.is_correct, predicted_label = label_raw) AS is_correct,
       p.is_correct IS NULL AND label_raw IS NOT NULL AS was_filled
FROM predictions p LEFT JOIN {GROUND_TRUTH} USING (processed_record_id)"""


def _reported_metric_sql(task_id: str, field: str) -> str:
    numeric_value = f"IF(json_type(body, '{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), body ->> '{field}', NULL)"
    return f"max(TRY_CAST({numeric_value} AS DECIMAL(38,18))) FILTER (task_id = '{task_id}')"


def _reported_count_sql(task_id: str, field: str) -> str:
    return f"IF({_reported_metric_sql(task_id, field)} % 1 = 0, TRY_CAST({_reported_metric_sql(task_id, field)} AS BIGINT), NULL)"


UPDATE_RUN_HISTORY = f"""
WITH latest AS (
    SELECT *, IF(json_valid(payload), payload, NULL) AS body FROM task_reports
    QUALIFY row_number() OVER (
        PARTITION BY run_id, task_id ORDER BY reported_at DESC, try_number DESC, report_id DESC) = 1),
runs AS (
    SELECT run_id,
           last(dag_id || IF(cloud_mode, '[cloud]', '[local]') ORDER BY reported_at, try_number, report_id) AS dag_id,
           {_reported_count_sql("load_raw_data", "rows_inserted")} AS records_ingested,
           {_reported_count_sql("preprocess_text", "rows_processed")} AS records_processed,
           {_reported_count_sql("run_predictions", "rows_predicted")} AS records_predicted,
           TRY_CAST({_reported_metric_sql("run_predictions", "accuracy")} AS DECIMAL(6,4)) AS accuracy,
           max(reported_at) AS finished_at
    FROM latest GROUP BY run_id)
SELECT run_id, coalesce(h.dag_id, r.dag_id) AS dag_id, 'success' AS status, r.records_ingested, r.records_processed,
       r.records_predicted, r.accuracy, coalesce(h.started_at, r.finished_at) AS started_at, r.finished_at
FROM runs r LEFT JOIN run_history h USING (run_id)
UNION ALL BY NAME
SELECT * FROM run_history WHERE run_id NOT IN (SELECT run_id FROM runs)"""
