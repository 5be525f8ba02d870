"""DuckDB reference queries for the ``dashboard`` plans."""

from clinisort.plans.common_sql import (
    CLASS_NAMES,
    LABELED_PREDICTIONS,
    LATEST_RUN,
    HAS_VALID_PROBABILITIES,
    divide_half_even_sql,
)

OVERVIEW_KPIS = """
SELECT (SELECT count(*) FROM raw_records) AS total_records,
       (SELECT count(*) FROM processed_records) AS processed_records,
       (SELECT count(*) FROM run_history) AS total_runs,
       CAST(CASE WHEN NOT EXISTS (FROM run_history WHERE status = 'success') THEN 0
                 ELSE (SELECT 100 * accuracy FROM run_history WHERE status = 'success'
                       ORDER BY finished_at DESC NULLS FIRST, run_id DESC LIMIT 1)
            END AS DECIMAL(6,2)) AS latest_accuracy_pct"""

LABEL_DISTRIBUTION = """
SELECT label_name, count(*) AS record_count, count(*) / (SELECT count(*) FROM raw_records) AS share
FROM raw_records GROUP BY label_name"""

RECENT_RUNS = """
SELECT run_id, CAST(row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS INT) AS position, status,
       records_ingested, records_processed, records_predicted,
       CAST(100 * accuracy AS DECIMAL(6,2)) AS accuracy_pct, started_at, finished_at
FROM run_history QUALIFY position <= 10"""

SCORED_RUN_IDS = "SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS position FROM predictions GROUP BY run_id"

RUN_PREDICTIONS_VIEW = f"""
SELECT id AS prediction_id, original_text, label_name AS true_label, predicted_name, is_correct,
       CAST(100 * confidence_thyroid AS DECIMAL(6,2)) AS thyroid_pct,
       CAST(100 * confidence_colon AS DECIMAL(6,2)) AS colon_pct,
       CAST(100 * confidence_lung AS DECIMAL(6,2)) AS lung_pct
FROM {LABELED_PREDICTIONS} WHERE run_id = {LATEST_RUN} AND list_contains({CLASS_NAMES}, predicted_name)"""

RUN_ACCURACY_SUMMARY = f"""
SELECT run_id, left(run_id, 30) AS run_label, count(*) FILTER (is_correct) AS correct, count(id) AS total,
       {divide_half_even_sql("100 * correct", "total", 5, 2)} AS accuracy_pct
FROM (SELECT DISTINCT run_id FROM predictions)
LEFT JOIN (FROM {LABELED_PREDICTIONS} WHERE predicted_name IN ('Colon Cancer', 'Lung Cancer')) USING (run_id)
GROUP BY run_id"""

ACCURACY_TREND = """
SELECT run_id, row_number() OVER (ORDER BY finished_at NULLS LAST, run_id) AS position,
       CAST(make_timestamp(epoch_us(finished_at)) AS DATE) AS run_date,
       CAST(100 * accuracy AS DECIMAL(6,2)) AS accuracy_pct, records_predicted
FROM run_history WHERE status = 'success' AND accuracy IS NOT NULL"""

CONFUSION_COUNTS = f"""
SELECT label_name AS actual, predicted_name AS predicted, count(*) AS prediction_count
FROM {LABELED_PREDICTIONS} WHERE run_id = {LATEST_RUN} GROUP BY ALL"""

CONFUSION_MATRIX = f"""
SELECT label_name AS actual,
       count(*) FILTER (predicted_name = 'Thyroid Cancer') AS predicted_thyroid,
       count(*) FILTER (predicted_name = 'Colon Cancer') AS predicted_colon,
       count(*) FILTER (predicted_name = 'Lung Cancer') AS predicted_lung
FROM {LABELED_PREDICTIONS} WHERE run_id = {LATEST_RUN} GROUP BY ALL"""

CLASS_PROBABILITY_RANKING = f"""
SELECT output_id, {CLASS_NAMES}[label + 1] AS class_name,
       CAST(round_even(100 * p, 2) AS DECIMAL(5,2)) AS confidence_pct,
       CAST(row_number() OVER (PARTITION BY output_id ORDER BY confidence_pct, label) AS INT) AS position
FROM (SELECT output_id, unnest([0, 1, 2]) AS label, unnest([p_thyroid, p_colon, p_lung]) AS p
      FROM (SELECT DISTINCT * FROM model_outputs WHERE {HAS_VALID_PROBABILITIES}))"""

ACCURACY_BY_FILE = f"""
SELECT source_file, label_name, count(*) AS prediction_count, count(DISTINCT run_id) AS runs,
       count(*) FILTER (predicted_label = label_raw) AS correct, correct / prediction_count AS accuracy
FROM {LABELED_PREDICTIONS} JOIN run_history USING (run_id)
WHERE status = 'success' GROUP BY source_file, label_name"""
