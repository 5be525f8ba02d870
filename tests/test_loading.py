"""Tests for loading CSV files into the raw table."""

from collections import Counter

import pytest

from clinisort.jobs.loading import RejectedFileError, append_records, refresh_raw
from clinisort.labels import LABEL_NAMES
from clinisort.operators.validation import (
    FAULTS,
    build_file_report,
    get_rejection_reasons,
)
from clinisort.schemas import CORE_TABLES
from clinisort.sources import csv_blocks
from clinisort.sources.deliveries import read_validated_csv
from clinisort.sources.objects import list_path_objects
from clinisort.sources.tables import create_working_copy
from tests import brute_force
from tests.comparison import collect_sorted_rows
from tests.datasets import (
    EDGE_CASE_TABLES,
    CSV_FILES,
    HEADER,
    timestamp_at,
    write_files,
)


def checked(spark, tmp_path, files):
    return read_validated_csv(
        list_path_objects(spark, write_files(tmp_path / "landing", files))
    )


def test_loads_valid_files_in_key_order_and_reports_rejected_files(
    spark, tmp_path, warehouse, caplog
):
    reference_loads = {
        key: brute_force.load(CSV_FILES[key])
        for key in sorted(CSV_FILES)
        if key.endswith(".csv")
    }
    valid_rows = [
        (key, text.strip(), label, LABEL_NAMES[label], timestamp_at(0))
        for key, (status, records, _) in reference_loads.items()
        if status == "ok"
        for text, label in records
    ]
    metrics = refresh_raw(
        warehouse, checked(spark, tmp_path, CSV_FILES), timestamp_at(0)
    ).figures
    assert collect_sorted_rows(warehouse.read("raw_records")) == [
        (row_id, *row) for row_id, row in enumerate(valid_rows, 1)
    ]
    assert metrics == {
        "rows_dropped": sum(dropped or 0 for _, _, dropped in reference_loads.values()),
        "rows_read": sum(
            len(records or []) for _, records, _ in reference_loads.values()
        ),
        "rows_inserted": len(valid_rows),
        "label_counts": Counter(row[3] for row in valid_rows),
    }
    assert all(
        f"Refused {key}:" in caplog.text
        for key, (status, _, _) in reference_loads.items()
        if status != "ok"
    )


def test_report_lists_all_rejected_files_when_log_is_truncated(
    spark, tmp_path, warehouse, caplog
):
    files = {f"{label}.csv": HEADER + b"gland,%d\n" % label for label in range(3, 50)}
    refresh_raw(warehouse, checked(spark, tmp_path, files), timestamp_at(0))
    report_df = spark.read.json(caplog.text.split("all are listed in ")[1].split()[0])
    assert dict(collect_sorted_rows(report_df, "source_file", "detail")) == {
        f"{label}.csv": f'unexpected label value "{label}"' for label in range(3, 50)
    }


def test_invalid_label_in_one_part_file_rejects_all_parts(spark, tmp_path, warehouse):
    files = {
        "big.csv/part-0.csv": HEADER + b"fine,0\n",
        "big.csv/part-1.csv": HEADER + b"not fine,9\n",
    }
    assert (
        refresh_raw(
            warehouse, checked(spark, tmp_path, files), timestamp_at(0)
        ).figures["rows_inserted"]
        == 0
    )


@pytest.mark.parametrize(
    "name, message",
    [
        (
            "misnamed.csv",
            'missing required columns .*"medical_abstract".*available columns .*"Medical_Abstract"',
        ),
        ("bad label.csv", 'unexpected label value "3"'),
        ("latin.csv", "invalid UTF-8"),
    ],
)
def test_fatal_validation_error_raises_and_leaves_tables_unchanged(
    spark, tmp_path, awkward, name, message
):
    warehouse = create_working_copy(spark, awkward, *CORE_TABLES)
    with pytest.raises(RejectedFileError, match=message):
        refresh_raw(
            warehouse,
            checked(spark, tmp_path, {name: CSV_FILES[name]}),
            timestamp_at(0),
            fail_on=FAULTS,
        )
    assert warehouse.read("predictions").count() == len(EDGE_CASE_TABLES["predictions"])


def test_load_fails_when_source_row_id_already_exists(spark, tmp_path, awkward):
    warehouse = create_working_copy(spark, awkward, "raw_records")
    landing = write_files(
        tmp_path,
        {"new.csv": b"row_id,arrived_at," + HEADER + b"1,,gland,0\n2,,cough,2\n"},
    )
    with pytest.raises(RejectedFileError, match="row_id 2"):
        append_records(
            warehouse,
            read_validated_csv(list_path_objects(spark, landing), numbered=True),
            keep_row_ids=True,
        )


@pytest.mark.parametrize("block_bytes", [64, csv_blocks.BLOCK_BYTES])
def test_malformed_file_reports_are_independent_of_block_size(
    spark, tmp_path, warehouse, monkeypatch, block_bytes
):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", block_bytes)
    # Synthetic corruption: an invalid label comes first, and the more severe errors only many blocks later.
    prefix = HEADER + b"gland,9\nNA,1\n" + b"cough,2\n" * 30
    long_label = "x" * 100
    files = {
        "cells.csv": prefix + b"a,1,surplus\n",
        "bytes.csv": prefix + b"a,1,surplus\n" + prefix + b"\xe9,1\n",
        "quote.csv": prefix + b'\xe9,1\n"open,1\n' + prefix + b"\xe9,1\n",
        "labels.csv": HEADER + f"a,{long_label}1\nb,{long_label}2\n".encode(),
    }
    validated_df = checked(spark, tmp_path, files)
    assert collect_sorted_rows(
        get_rejection_reasons(validated_df), "source_file", "detail"
    ) == [
        ("bytes.csv", "invalid UTF-8"),
        ("cells.csv", "more cells than the header"),
        *(("labels.csv", f'unexpected label value "{long_label}{n}"') for n in (1, 2)),
        ("quote.csv", "unclosed quote"),
    ]
    assert collect_sorted_rows(
        build_file_report(validated_df), "rows_read", "rows_dropped"
    ) == [(0, 0)] * 3 + [(2, 0)]
    metrics = refresh_raw(warehouse, validated_df, timestamp_at(0)).figures
    assert (metrics["rows_read"], metrics["rows_dropped"]) == (2, 0)
