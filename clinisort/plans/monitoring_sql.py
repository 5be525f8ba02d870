"""DuckDB SQL equivalents of the plans in ``monitoring``."""

from clinisort.plans.common_sql import (
    LABELED_PREDICTIONS,
    LATEST_RUN,
    DEDUPLICATED_OUTPUTS,
    DEDUPLICATED_PREDICTIONS,
    GROUND_TRUTH,
    HAS_VALID_PROBABILITIES,
    ARGMAX_LABEL,
)

_WITH_CONFIDENCE = f"""(
    SELECT *, CASE predicted_label WHEN 0 THEN confidence_thyroid WHEN 1 THEN confidence_colon
                                   WHEN 2 THEN confidence_lung END AS confidence
    FROM {LABELED_PREDICTIONS})"""

_PREDICTION_HISTORY = f"""(
    SELECT *, row_number() OVER w AS step, predicted_label != lag(predicted_label) OVER w AS flipped,
           (abs(confidence_thyroid - lag(confidence_thyroid) OVER w)
            + abs(confidence_colon - lag(confidence_colon) OVER w)
            + abs(confidence_lung - lag(confidence_lung) OVER w)) / 2 AS shift
    FROM {DEDUPLICATED_PREDICTIONS} WINDOW w AS (PARTITION BY processed_record_id ORDER BY predicted_at, id))"""

CLASS_METRICS = f"""
SELECT run_id, class_label,
       count(*) FILTER (label_raw = class_label) AS actual_count,
       count(*) FILTER (predicted_label = class_label) AS predicted_count,
       count(*) FILTER (label_raw = class_label AND predicted_label = class_label) AS true_positives,
       true_positives / nullif(predicted_count, 0) AS precision,
       true_positives / nullif(actual_count, 0) AS recall,
       2 * true_positives / nullif(actual_count + predicted_count, 0) AS f1
FROM (SELECT *, unnest([0, 1, 2]) AS class_label FROM {LABELED_PREDICTIONS}) GROUP BY run_id, class_label"""

CONFIDENCE_CALIBRATION = f"""
SELECT predicted_label, CAST(least(floor(10 * confidence), 9) AS INT) AS bin, count(*) AS prediction_count,
       avg(confidence) AS mean_confidence, avg(CAST(predicted_label = label_raw AS INT)) AS accuracy
FROM {_WITH_CONFIDENCE} WHERE confidence BETWEEN 0 AND 1 GROUP BY ALL"""

CONFIDENT_ERRORS = f"""
SELECT id AS prediction_id, label_raw AS true_label,
       CAST(row_number() OVER (PARTITION BY label_raw ORDER BY confidence DESC, id) AS INT) AS position,
       raw_record_id, predicted_label, confidence, left(original_text, 80) AS preview
FROM {_WITH_CONFIDENCE}
WHERE run_id = {LATEST_RUN} AND predicted_label != label_raw AND confidence IS NOT NULL QUALIFY position <= 20"""

LATEST_PREDICTIONS = f"""
SELECT r.id AS raw_record_id, r.label_name, count(p.id) OVER (PARTITION BY r.id) AS prediction_count,
       p.id AS prediction_id, p.run_id, p.predicted_name, p.predicted_at
FROM raw_records r LEFT JOIN {LABELED_PREDICTIONS} p ON p.raw_record_id = r.id
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.predicted_at DESC, p.id DESC) = 1"""

PREDICTION_DRIFT = f"""
SELECT run_id, count(*) AS records, count(flipped) AS compared, count(*) FILTER (flipped) AS changed,
       changed / nullif(compared, 0) AS change_rate, avg(shift) AS mean_shift
FROM {_PREDICTION_HISTORY} GROUP BY run_id"""

UNSTABLE_RECORDS = f"""
SELECT processed_record_id, count(*) AS runs, count(*) FILTER (flipped) AS flips,
       CAST(count(DISTINCT predicted_label) AS INT) AS distinct_labels,
       arg_min(predicted_label, step) AS first_label, arg_max(predicted_label, step) AS last_label,
       arg_max(run_id, step) FILTER (flipped) AS last_flip_run_id
FROM {_PREDICTION_HISTORY} GROUP BY processed_record_id HAVING flips > 0"""

EVALUATE_OUTPUTS = f"""
SELECT run_id, count(p) AS evaluated, count(*) - count(p) AS skipped,
       avg(CAST({ARGMAX_LABEL} = label_raw AS INT)) FILTER (p IS NOT NULL) AS accuracy,
       avg(-ln(least(greatest(p, 1e-7), 0.9999999))) FILTER (p IS NOT NULL) AS loss
FROM (SELECT *, CASE WHEN {HAS_VALID_PROBABILITIES} AND label_raw IN (0, 1, 2) THEN [p_thyroid, p_colon, p_lung][label_raw + 1] END AS p
      FROM {DEDUPLICATED_OUTPUTS} LEFT JOIN {GROUND_TRUTH} USING (processed_record_id))
GROUP BY run_id"""

COMPARE_RESCORED_RUNS = f"""
SELECT run_id, predicted_label AS stored_label, new_label, count(*) AS records,
       count(*) FILTER (predicted_label = label_raw) AS stored_correct,
       count(*) FILTER (new_label = label_raw) AS new_correct
FROM (SELECT *, {ARGMAX_LABEL} AS new_label FROM {DEDUPLICATED_OUTPUTS} WHERE {HAS_VALID_PROBABILITIES})
JOIN {DEDUPLICATED_PREDICTIONS} USING (run_id, processed_record_id) JOIN {GROUND_TRUTH} USING (processed_record_id)
GROUP BY ALL"""
