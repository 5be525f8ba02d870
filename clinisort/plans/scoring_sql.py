"""DuckDB SQL equivalents of the plans in ``scoring``, except those that use the neural network."""

from clinisort.plans.common_sql import (
    ANSWERS,
    CLASS_NAMES,
    CONFIDENCES,
    LATEST_RUN,
    DEDUPLICATED_OUTPUTS,
    GROUND_TRUTH,
    HAS_VALID_PROBABILITIES,
    ARGMAX_LABEL,
    WORDS,
    score_sql,
    tokenize_sql,
)

SCORE_RECORDS = f"""
SELECT processed_record_id, 'manual__2026-07-01T06:00:00+00:00' AS run_id, predicted_label,
       {CLASS_NAMES}[predicted_label + 1] AS predicted_name, {CONFIDENCES}, predicted_label = label_raw AS is_correct
FROM {score_sql(GROUND_TRUTH, "processed_record_id")}"""

RESUME_SCORING = f"""
SELECT processed_record_id, {LATEST_RUN} AS run_id, predicted_label, {CONFIDENCES},
       predicted_label = label_raw AS is_correct
FROM {score_sql(GROUND_TRUTH, "processed_record_id")}
WHERE EXISTS (FROM predictions)
  AND processed_record_id NOT IN (SELECT processed_record_id FROM predictions WHERE run_id = {LATEST_RUN})"""

REPLACE_RUN_PREDICTIONS = f"""
SELECT * EXCLUDE (predicted_at) FROM predictions WHERE run_id NOT IN (SELECT run_id FROM model_outputs)
UNION ALL BY NAME
SELECT (SELECT coalesce(max(id), 0) FROM predictions) + row_number() OVER (ORDER BY run_id, processed_record_id) AS id,
       processed_record_id, run_id, {ARGMAX_LABEL} AS predicted_label, {CLASS_NAMES}[predicted_label + 1] AS predicted_name,
       {CONFIDENCES}, predicted_label = label_raw AS is_correct
FROM {DEDUPLICATED_OUTPUTS} JOIN {GROUND_TRUTH} USING (processed_record_id) WHERE {HAS_VALID_PROBABILITIES}"""

CLASSIFY_TEXTS = f"""
SELECT request_id, predicted_label, {CLASS_NAMES}[predicted_label + 1] AS predicted_name,
       100 * greatest(p_thyroid, p_colon, p_lung) AS confidence,
       CAST(round_even(100 * p_thyroid, 2) AS DECIMAL(5,2)) AS thyroid_pct,
       CAST(round_even(100 * p_colon, 2) AS DECIMAL(5,2)) AS colon_pct,
       CAST(round_even(100 * p_lung, 2) AS DECIMAL(5,2)) AS lung_pct
FROM {ANSWERS}"""


def _class_score_sql(label: int) -> str:
    smoothed_token_count = (
        f"(SELECT sum(occurrences[{label + 1}]) + count(*) FROM counts)"
    )
    prior = f"(SELECT nullif(avg(CAST(label_raw = {label} AS INT)), 0) FROM raw_records WHERE label_raw IN (0, 1, 2))"
    return f"ln({prior}) + coalesce(sum(ln((occurrences[{label + 1}] + 1) / {smoothed_token_count})), 0)"


NAIVE_BAYES_SCORES = f"""
WITH counts AS (
    SELECT word, [count_if(label_raw = 0), count_if(label_raw = 1), count_if(label_raw = 2)] AS occurrences
    FROM {WORDS} WHERE label_raw IN (0, 1, 2) GROUP BY word),
texts AS (FROM {tokenize_sql("source_rows", "medical_abstract")} WHERE medical_abstract IS NOT NULL),
scores AS (
    SELECT row_id, [{_class_score_sql(0)}, {_class_score_sql(1)}, {_class_score_sql(2)}] AS s
    FROM texts LEFT JOIN ((SELECT row_id, unnest(tokens) AS word FROM texts) JOIN counts USING (word)) USING (row_id)
    GROUP BY row_id)
SELECT row_id, CAST(list_position(s, list_max(s)) - 1 AS INT) AS predicted_label,
       1 / list_sum(list_transform(s, lambda score: exp(score - list_max(s)))) AS confidence,
       s[1] AS score_thyroid, s[2] AS score_colon, s[3] AS score_lung
FROM scores"""
