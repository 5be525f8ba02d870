"""DuckDB reference queries for the ``features`` plans that involve no randomness."""

from clinisort.plans.common_sql import TOKENIZED_RECORDS, GROUND_TRUTH, WORDS


def _ranked_words_sql(condition: str = "true") -> str:
    return f"""(
    SELECT word, CAST(row_number() OVER (ORDER BY count(*) DESC, min([id, place])) + 1 AS INT) AS word_index,
           count(*) AS occurrences, count(*) OVER () AS unique_words
    FROM {WORDS} WHERE {condition} GROUP BY word)"""


def _sequences_sql(vocabulary: str) -> str:
    return f"""(
    SELECT id AS raw_record_id, label_raw,
           list_resize(CAST([] AS INT[]), 500 - coalesce(len(indexes), 0), 0) || coalesce(indexes, []) AS token_ids
    FROM raw_records LEFT JOIN (
        SELECT id, list(coalesce(word_index, 1) ORDER BY place) AS indexes
        FROM {WORDS} LEFT JOIN (FROM {vocabulary} WHERE word_index < 20000) USING (word)
        WHERE place > token_count - 500 GROUP BY id) USING (id))"""


FIT_VOCABULARY = f"SELECT * FROM {_ranked_words_sql()} WHERE word_index < 20000"

ENCODE_SEQUENCES = f"""
SELECT processed_record_id, s.label_raw AS true_label, token_ids
FROM {GROUND_TRUTH} JOIN {_sequences_sql("model_terms")} s USING (raw_record_id)"""

BUILD_TRAINING_SET = f"""
SELECT raw_record_id AS id, token_ids, CAST([label_raw = 0, label_raw = 1, label_raw = 2] AS INT[]) AS label_one_hot
FROM {_sequences_sql(_ranked_words_sql("label_raw IN (0, 1, 2)"))} WHERE label_raw IN (0, 1, 2)"""

VOCABULARY_COVERAGE = f"""
SELECT source_file, count(*) AS records, CAST(sum(token_count) AS BIGINT) AS tokens,
       CAST(coalesce(sum(unknown), 0) AS BIGINT) AS unknown_tokens,
       unknown_tokens / nullif(sum(token_count), 0) AS unknown_share,
       count(*) FILTER (token_count > 500) AS truncated_records, count(*) FILTER (token_count = 0) AS empty_records
FROM {TOKENIZED_RECORDS}
LEFT JOIN (SELECT id, count(*) AS unknown FROM {WORDS} ANTI JOIN model_terms USING (word) GROUP BY id) USING (id)
GROUP BY source_file"""

VOCABULARY_CHANGES = f"""
SELECT word, stored.word_index AS old_index, IF(fresh.word_index < 20000, fresh.word_index, NULL) AS new_index,
       CASE WHEN old_index IS NULL THEN 'added' WHEN new_index IS NULL THEN 'dropped' ELSE 'kept' END AS change,
       coalesce(occurrences, 0) AS occurrences
FROM model_terms stored FULL JOIN {_ranked_words_sql()} fresh USING (word)
WHERE stored.word_index IS NOT NULL OR fresh.word_index < 20000"""
