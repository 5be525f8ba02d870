"""DuckDB SQL equivalents of the plans in ``storage``."""

from clinisort.plans.common_sql import TOKENIZED_RECORDS


def _objects_under_prefix_sql(prefix: str) -> str:
    return f"""(
    SELECT substr(object_key, {len(prefix) + 1}) AS rest, content
    FROM stored_objects WHERE starts_with(object_key, '{prefix}'))"""


LIST_OBJECTS = """
SELECT object_key, regexp_extract(object_key, '^(data/raw/|data/processed/|models/)') AS prefix,
       octet_length(content) AS size_bytes, modified_at
FROM stored_objects WHERE prefix != ''"""

BACKUP_RAW_FILES = f"""
SELECT 'data/raw/' || rest AS object_key,
       CASE WHEN backup.content IS NULL THEN 'created' WHEN original.content IS NULL THEN 'kept'
            ELSE 'replaced' END AS action,
       octet_length(coalesce(original.content, backup.content)) AS size_bytes,
       sha256(coalesce(original.content, backup.content)) AS sha256
FROM (FROM {_objects_under_prefix_sql("landing/")} WHERE ends_with(rest, '.csv')) original
FULL JOIN {_objects_under_prefix_sql("data/raw/")} backup USING (rest)"""

VERIFY_BACKUPS = f"""
SELECT rest AS file,
       CASE WHEN backup.content IS NULL THEN 'missing' WHEN original.content IS NULL THEN 'orphaned'
            WHEN original.content = backup.content THEN 'current' ELSE 'stale' END AS state,
       sha256(original.content) AS original_sha256, sha256(backup.content) AS backup_sha256
FROM {_objects_under_prefix_sql("landing/")} original FULL JOIN {_objects_under_prefix_sql("data/raw/")} backup USING (rest)
WHERE ends_with(rest, '.csv')"""

FETCH_MODEL_FILES = f"""
SELECT forced, rest AS model_file, published IS NOT NULL AND (forced OR held IS NULL) AS downloaded,
       octet_length(IF(downloaded, published, held)) AS size_bytes, sha256(IF(downloaded, published, held)) AS sha256
FROM (SELECT rest, store.content AS published, worker.content AS held, unnest([false, true]) AS forced
      FROM {_objects_under_prefix_sql("models/")} store FULL JOIN {_objects_under_prefix_sql("local/models/")} worker USING (rest))"""

EXPORT_PROCESSED_SNAPSHOT = f"""
SELECT c.id, c.raw_record_id, r.clean_text, r.token_count, c.processed_at,
       'data/processed/manual__2026-07-01T06-00-00-00-00' AS snapshot_folder
FROM processed_records c JOIN {TOKENIZED_RECORDS} r ON r.id = c.raw_record_id"""

CHECK_RUN_SNAPSHOTS = """
SELECT run_id, status, snapshot_key, object_key IS NOT NULL AS snapshot_exists, modified_at
FROM (SELECT *, 'data/processed/' || regexp_replace(run_id, '[:+]', '-', 'g') || '/processed.csv' AS snapshot_key
      FROM run_history)
LEFT JOIN stored_objects ON object_key = snapshot_key"""
