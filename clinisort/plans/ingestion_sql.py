"""DuckDB reference queries for the ``ingestion`` plans."""

from clinisort.plans.common_sql import ACCEPTED_ROWS, PARSED_ROWS, REJECTED_FILES

INGEST_METRICS = f"""
SELECT s.source_file, count(*) - count(r.row_id) AS rows_dropped, count(r.row_id) AS rows_read,
       count(k.row_id) AS rows_inserted, s.source_file IN {REJECTED_FILES} AS refused,
       CAST(coalesce(histogram(k.label_name), MAP {{}}) AS MAP(VARCHAR, BIGINT)) AS label_counts
FROM source_rows s LEFT JOIN {PARSED_ROWS} r ON r.row_id = s.row_id LEFT JOIN {ACCEPTED_ROWS} k ON k.row_id = s.row_id
GROUP BY s.source_file"""

INVALID_LABELS = f"""
SELECT source_file, condition_label, IF(number IS NULL, 'not_a_number', 'out_of_range') AS reason,
       count(*) AS row_count, min(row_id) AS first_row_id
FROM {PARSED_ROWS} WHERE label_raw IS NULL GROUP BY ALL"""

APPEND_RAW_RECORDS = f"""
SELECT id, source_file, original_text, label_raw, label_name, ingested_at FROM raw_records
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM raw_records) + row_number() OVER (ORDER BY row_id),
       source_file, original_text, label_raw, label_name, arrived_at
FROM {ACCEPTED_ROWS} WHERE source_file NOT IN (SELECT source_file FROM raw_records)"""
