"""DuckDB SQL reference queries for ``audits``."""

ORPHAN_RECORDS = """
SELECT 'processed_records' AS child_table, raw_record_id AS missing_id, count(*) AS child_rows
FROM processed_records WHERE raw_record_id NOT IN (SELECT id FROM raw_records) GROUP BY raw_record_id
UNION ALL
SELECT 'predictions', processed_record_id, count(*)
FROM predictions WHERE processed_record_id NOT IN (SELECT id FROM processed_records) GROUP BY processed_record_id
UNION ALL
SELECT 'model_outputs', processed_record_id, count(*)
FROM model_outputs WHERE processed_record_id NOT IN (SELECT id FROM processed_records) GROUP BY processed_record_id"""

REPEATED_PREDICTION_KEYS = """
SELECT table_name, run_id, processed_record_id, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       max(id) AS newest_id
FROM (SELECT 'predictions' AS table_name, run_id, processed_record_id, id FROM predictions
      UNION ALL SELECT 'model_outputs', run_id, processed_record_id, output_id FROM model_outputs)
GROUP BY ALL HAVING count(*) > 1"""

RUN_RECONCILIATION = """
SELECT run_id, max(records_predicted) AS logged_rows, count(id) AS stored_rows, max(accuracy) AS logged_accuracy,
       avg(CAST(is_correct AS INT)) AS stored_accuracy,
       CASE WHEN count(status) = 0 THEN 'no_history' WHEN stored_rows = 0 THEN 'no_predictions'
            WHEN logged_rows IS NULL THEN 'not_logged' WHEN logged_rows != stored_rows THEN 'count_differs'
            ELSE 'count_matches' END AS finding
FROM run_history FULL JOIN predictions USING (run_id) GROUP BY run_id"""

RUN_HEALTH = """
SELECT dag_id, CAST(date_trunc('month', make_timestamp(epoch_us(started_at))) AS DATE) AS run_month, count(*) AS runs,
       count(*) FILTER (status = 'success') AS succeeded,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'running') AS running,
       count(*) FILTER (status = 'success'
           AND (records_ingested = records_processed AND records_ingested = records_predicted) IS NOT TRUE
       ) AS incomplete,
       avg(epoch_us(finished_at) - epoch_us(started_at)) FILTER (finished_at >= started_at) / 1e6 AS mean_seconds,
       max(epoch_us(finished_at) - epoch_us(started_at)) FILTER (finished_at >= started_at) / 1e6 AS max_seconds
FROM run_history GROUP BY ALL"""
