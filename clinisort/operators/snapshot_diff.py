"""Diff consecutive snapshots of the processed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinisort.operators.numbering import with_row_number
from clinisort.operators.sizing import lookup_join
from clinisort.sources.csv_records import read_csv_records, drop_invalid_files
from clinisort.sources.scratch import materialize_as_parquet
from clinisort.sources.snapshots import select_snapshot_files

_CHANGE_CONDITIONS = {
    "added": "before IS NULL",
    "removed": "after IS NULL",
    "changed": "before != after",
    "unchanged": "before = after",
}


def compare_snapshots(objects: DataFrame) -> DataFrame:
    """Return each snapshot's ``previous_key`` and its counts of added, removed, changed and unchanged records.

    Each record is exploded into two comparisons, its own snapshot's and the next one's, and matched by id.
    No snapshot is gathered into a single task, and SHA-256 digests are shuffled instead of the full text.
    """
    files = select_snapshot_files(objects)
    snapshots = files.groupBy("snapshot_key").agg(
        F.expr("max(modified_at) AS modified_at")
    )
    snapshot_positions = with_row_number(
        snapshots, ["modified_at", "snapshot_key"]
    ).select("snapshot_key", "position")
    file_positions = files.join(snapshot_positions, "snapshot_key").select(
        "object_key", "position"
    )
    digests = read_csv_records(files, ["raw_record_id", "clean_text"]).selectExpr(
        "object_key",
        "record_no",
        "fault",
        "coalesce(raw_record_id, '') AS record",
        "unhex(sha2(coalesce(clean_text, ''), 256)) AS digest",
    )
    records = lookup_join(
        materialize_as_parquet(digests, "digests"),
        file_positions,
        "object_key",
        "inner",
        "record_no",
    )
    first_digest_sql = (
        "min(IF(ahead = {}, struct(object_key, record_no, digest), NULL)).digest"
    )
    change_counts = (
        drop_invalid_files(records, "position")
        .selectExpr("*", "explode(array(0, 1)) AS ahead")
        .groupBy(F.expr("position + ahead AS position"), "record")
        .agg(
            F.expr(f"{first_digest_sql.format(0)} AS after"),
            F.expr(f"{first_digest_sql.format(1)} AS before"),
        )
        .groupBy("position")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {change}")
                for change, condition in _CHANGE_CONDITIONS.items()
            )
        )
    )
    previous_snapshots = snapshot_positions.selectExpr(
        "position + 1 AS position", "snapshot_key AS previous_key"
    )
    return (
        snapshot_positions.join(previous_snapshots, "position", "left")
        .join(change_counts, "position", "left")
        .selectExpr(
            "snapshot_key AS object_key",
            "previous_key",
            *(f"coalesce({c}, 0) AS {c}" for c in _CHANGE_CONDITIONS),
        )
    )
