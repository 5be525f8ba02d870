"""DuckDB reference queries for the ``corpus`` plans that have exact results."""

from clinisort.plans.common_sql import (
    TOKENIZED_RECORDS,
    WORDS,
    divide_half_even_sql,
    tokenize_sql,
)

CLEAN_TEXTS = (
    f"SELECT doc_id, clean_text, token_count FROM {tokenize_sql('documents', 'text')}"
)

PREPROCESS_METRICS = f"""
SELECT count(*) AS rows_processed, CAST(coalesce(sum(token_count), 0) AS BIGINT) AS total_tokens,
       {divide_half_even_sql("total_tokens", "rows_processed", 12, 2)} AS avg_token_count
FROM {TOKENIZED_RECORDS}"""

WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT id) AS records, count(*) FILTER (label_raw = 0) AS in_thyroid,
       count(*) FILTER (label_raw = 1) AS in_colon, count(*) FILTER (label_raw = 2) AS in_lung
FROM {WORDS} GROUP BY word"""

FIRST_RECORD_PER_CLASS = f"""
SELECT label_raw, id, label_name, original_text, left(clean_text, 80) AS clean_preview
FROM {TOKENIZED_RECORDS} QUALIFY row_number() OVER (PARTITION BY label_raw ORDER BY id) = 1"""
