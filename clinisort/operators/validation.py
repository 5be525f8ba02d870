"""Validation rules applied to incoming records before loading.

A record with a missing text or label is dropped without affecting the rest of its file. An invalid label
on any remaining record indicates a problem with the file itself, so the whole file is rejected.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinisort.functions.cells import label_name, marker_to_null, parse_label
from clinisort.functions.literals import sql_in_condition, quoted
from clinisort.functions.text import strip_whitespace
from clinisort.labels import LABEL_NAMES, LABELS
from clinisort.operators.sizing import lookup_join
from clinisort.schemas import LABEL_COLUMN, TEXT_COLUMN
from clinisort.sources.csv_records import CORRUPTION_CHECKS, MISSING_COLUMNS, UNREADABLE
from clinisort.sources.scratch import eager_checkpoint

BAD_LABEL = "bad_label"
LATE_PART = "late_part"
REPEATED_ID = "repeated_id"
# File rejection reasons in priority order; the first match becomes the file's verdict.
FAULTS = (UNREADABLE, MISSING_COLUMNS, BAD_LABEL, LATE_PART, REPEATED_ID)
# A malformed file is treated as having no records, even if some of its blocks could be parsed.
_IS_MALFORMED = (
    f"coalesce({sql_in_condition('fault', [UNREADABLE, MISSING_COLUMNS])}, false)"
)


def markers_to_null(records: DataFrame, null_markers: Iterable[str]) -> DataFrame:
    """Replace missing-value markers in the text and label columns with nulls."""
    return records.withColumns(
        {
            column: marker_to_null(column, null_markers)
            for column in (TEXT_COLUMN, LABEL_COLUMN)
        }
    )


def validate_records(records: DataFrame, null_markers: Iterable[str]) -> DataFrame:
    """Add ``is_read``, ``is_dropped`` and ``label_raw``, and set ``fault`` and ``detail`` for invalid labels."""
    is_complete = f"({TEXT_COLUMN} IS NOT NULL AND {LABEL_COLUMN} IS NOT NULL)"
    has_invalid_label = "is_read AND label_raw IS NULL"
    error_message = f"""concat('unexpected label value "', {LABEL_COLUMN}, '"')"""
    return (
        markers_to_null(records, null_markers)
        .withColumns(
            {
                "is_read": F.expr(is_complete),
                "is_dropped": F.expr(f"row_id IS NOT NULL AND NOT {is_complete}"),
                "label_raw": parse_label(LABEL_COLUMN),
            }
        )
        .withColumns(
            {
                "fault": F.expr(
                    f"coalesce(fault, IF({has_invalid_label}, '{BAD_LABEL}', NULL))"
                ),
                "detail": F.expr(
                    f"coalesce(detail, IF({has_invalid_label}, {error_message}, NULL))"
                ),
            }
        )
    )


def summarize_validation(validated: DataFrame) -> DataFrame:
    """Count ``rows_dropped`` and ``rows_read`` per file, ``fault`` and ``detail``.

    A malformed file gets its most severe fault and zero counts, regardless of how it was split into blocks.
    """
    counts = F.expr("count_if(is_dropped) AS rows_dropped"), F.expr(
        "count_if(is_read) AS rows_read"
    )
    summary = eager_checkpoint(
        validated.groupBy("source_file", "fault", "detail").agg(*counts)
    )
    severity = f"array_position(array({', '.join(map(quoted, reversed(CORRUPTION_CHECKS)))}), detail)"
    most_severe_fault = F.expr(
        f"max(struct(fault = '{UNREADABLE}', {severity}, fault, detail)) AS gravest"
    )
    malformed = (
        summary.filter(_IS_MALFORMED).groupBy("source_file").agg(most_severe_fault)
    )
    well_formed = summary.join(malformed, "source_file", "left_anti")
    return well_formed.union(
        malformed.selectExpr(
            "source_file", "gravest.fault", "gravest.detail", "0L", "0L"
        )
    )


def get_accepted_records(validated: DataFrame, summary: DataFrame) -> DataFrame:
    """Return complete records from files with no faults in ``summary``, with trimmed text and the label name."""
    rejected_files = (
        summary.filter("fault IS NOT NULL").select("source_file").distinct()
    )
    return (
        lookup_join(
            validated.filter("is_read"),
            rejected_files,
            "source_file",
            "left_anti",
            "row_id",
        )
        .withColumns(
            {
                "original_text": strip_whitespace(TEXT_COLUMN),
                "label_name": label_name("label_raw"),
            }
        )
        .select(
            "source_file",
            "part",
            "row_id",
            "original_text",
            "label_raw",
            "label_name",
            "arrived_at",
        )
    )


def get_rejection_reasons(validated: DataFrame) -> DataFrame:
    """Return file rejection reasons, one row per ``source_file``, ``fault`` and ``detail``."""
    return summarize_validation(validated.filter("fault IS NOT NULL")).select(
        "source_file", "fault", "detail"
    )


def with_fault(
    validated: DataFrame, details: DataFrame, join_key: str, fault: str
) -> DataFrame:
    """Set ``fault`` on rows that match ``details``, preserving any existing fault.

    ``details`` must have one ``detail`` per value of ``join_key``.
    """
    joined = lookup_join(
        validated,
        details.selectExpr(join_key, "detail AS _detail"),
        join_key,
        "left",
        "row_id",
    )
    updated_fault = F.expr(f"coalesce(fault, IF(_detail IS NULL, NULL, '{fault}'))")
    return joined.withColumns(
        {"fault": updated_fault, "detail": F.coalesce("detail", "_detail")}
    ).drop("_detail")


def build_file_report(validated: DataFrame) -> DataFrame:
    """Return each file's ``verdict``, its dropped, read and inserted row counts, and its counts per label name."""
    verdict_cases = " ".join(
        f"WHEN bool_or(fault = '{fault}') THEN '{fault}'" for fault in FAULTS
    )
    label_count_entries = ", ".join(
        f"{quoted(name)}, count_if(is_read AND label_raw = {label})"
        for label, name in zip(LABELS, LABEL_NAMES)
    )
    return (
        validated.groupBy("source_file")
        .agg(
            F.expr(f"CASE {verdict_cases} ELSE 'ok' END AS verdict"),
            F.expr("count(fault) > 0 AS refused"),
            F.expr(
                f"IF(bool_or({_IS_MALFORMED}), 0, count_if(is_dropped)) AS rows_dropped"
            ),
            F.expr(f"IF(bool_or({_IS_MALFORMED}), 0, count_if(is_read)) AS rows_read"),
            F.expr(f"map({label_count_entries}) AS label_counts"),
        )
        .withColumns(
            {
                "rows_inserted": F.expr("IF(refused, 0, rows_read)"),
                "label_counts": F.expr(
                    "map_filter(label_counts, (name, rows) -> rows > 0 AND NOT refused)"
                ),
            }
        )
    )
