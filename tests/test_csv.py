"""Tests for CSV parsing and validation against a character-by-character reference parser."""

import random

import pytest

from clinisort.operators.validation import markers_to_null
from clinisort.plans.ingestion import (
    check_csv_headers,
    read_csv_cells,
    refusal_reasons,
    validate_csv_files,
)
from clinisort.sources import csv_blocks
from clinisort.sources.csv_records import read_csv_records, drop_invalid_files
from clinisort.sources.deliveries import read_csv_deliveries
from clinisort.sources.lexicon import NULL_MARKERS
from clinisort.sources.objects import list_path_objects
from tests import brute_force
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.datasets import CSV_FILES, HEADER, timestamp_at, table, write_files


def expected_cells(files: dict[str, bytes]) -> list[tuple]:
    parsed = {
        key: brute_force.extract_columns(content)
        for key, content in files.items()
        if key.endswith(".csv")
    }
    return [
        (key, record_no, *(None if cell in NULL_MARKERS else cell for cell in cells))
        for key, records in parsed.items()
        if not isinstance(records, str)
        for record_no, cells in enumerate(records, 1)
    ]


def generate_fuzzed_csv_files(count: int) -> dict[str, bytes]:
    """Generate CSV files with random quotes, delimiters and line endings; many are malformed."""
    rng = random.Random(3)
    cells = [
        "",
        "a",
        'x"y',
        '"a,b"',
        '"\n"',
        '"""\r\n\n,"',
        '"q\n""\n"',
        "\r",
        "\N{MICRO SIGN}" * 9,
        '"\n\n"z',
    ]

    def generate_line() -> str:
        noise = rng.choice(['"', ",,"]) if rng.random() < 0.04 else ""
        return (
            noise
            + ",".join(rng.choices(cells, k=rng.choice([0, 1, 2, 2, 2])))
            + rng.choice(["\n", "\r\n"])
        )

    prefixes = [b"", b"\n" * 30, b"\xef\xbb\xbf"]
    bodies = [
        "".join(generate_line() for _ in range(rng.randrange(14))) + rng.choice(cells)
        for _ in range(count)
    ]
    return {
        f"{n % 40}/{n}.csv": rng.choice(prefixes) + HEADER + body.encode()
        for n, body in enumerate(bodies)
    }


def test_header_check_matches_reference(spark, folder):
    files = brute_force.read_stored_files(folder, "landing/", ".csv")
    headers = {key: brute_force.parse_header(content) for key, content in files.items()}
    missing = {
        key: sorted(set(brute_force.REQUIRED_COLUMNS) - set(header))
        for key, header in headers.items()
    }
    expected = [
        (key, header, missing[key], not missing[key]) for key, header in headers.items()
    ]
    assert_same_rows(collect_sorted_rows(check_csv_headers(spark, folder)), expected)


def test_validation_matches_reference(spark, folder):
    files = brute_force.read_stored_files(folder, "landing/", ".csv")
    load_results = [(key, *brute_force.load(content)) for key, content in files.items()]
    expected = [
        (key, status, None if records is None else len(records), dropped)
        for key, status, records, dropped in load_results
    ]
    assert_same_rows(collect_sorted_rows(validate_csv_files(spark, folder)), expected)


def test_reports_reason_for_every_rejected_file(spark, awkward):
    reasons = collect_sorted_rows(refusal_reasons(spark, awkward))
    rejected_df = validate_csv_files(spark, awkward).filter("verdict != 'ok'")
    assert [row[:2] for row in reasons] == collect_sorted_rows(
        rejected_df, "object_key", "verdict"
    )
    details = {key.removeprefix("landing/csv/"): detail for key, _, detail in reasons}
    assert details["bad label.csv"] == 'unexpected label value "3"'
    assert details["overlong.csv"] == "more cells than the header"
    assert details["blank.csv"] == "no header"


@pytest.mark.parametrize("block_bytes", [3, 16, 41, csv_blocks.BLOCK_BYTES])
def test_parsed_cells_are_independent_of_block_size(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", block_bytes)
    files = CSV_FILES | generate_fuzzed_csv_files(200)
    expected = expected_cells(files)
    assert len(expected) > 500
    assert_same_rows(
        collect_sorted_rows(read_csv_cells(spark, write_files(tmp_path, files))),
        expected,
    )


def test_validates_multi_block_files_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 10)
    files = {
        f"landing/{key}": content
        for key, content in CSV_FILES.items()
        if key.endswith(".csv")
    }
    statuses = collect_sorted_rows(
        validate_csv_files(spark, write_files(tmp_path, files)), "object_key", "verdict"
    )
    assert dict(statuses) == {
        key: brute_force.load(content)[0] for key, content in files.items()
    }


@pytest.mark.parametrize("block_records", [1, 3])
def test_stored_object_records_are_independent_of_block_size(
    spark, monkeypatch, nothing_is_small, block_records
):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 4)
    monkeypatch.setattr(csv_blocks, "BLOCK_RECORDS", block_records)
    files = {
        key: content
        for key, content in (CSV_FILES | generate_fuzzed_csv_files(100)).items()
        if key.endswith(".csv")
    }
    objects_df = spark.createDataFrame(
        table("stored_objects", [(*file, timestamp_at(0)) for file in files.items()])
    )
    records_df = markers_to_null(
        drop_invalid_files(
            read_csv_records(objects_df, brute_force.REQUIRED_COLUMNS), "object_key"
        ),
        NULL_MARKERS,
    )
    assert_same_rows(
        collect_sorted_rows(
            records_df, "object_key", "record_no", *brute_force.REQUIRED_COLUMNS
        ),
        expected_cells(files),
    )


def test_reads_headers_from_files_on_disk(spark, tmp_path):
    files = {
        f"landing/{key}": content
        for key, content in CSV_FILES.items()
        if key.endswith(".csv")
    }
    headers = collect_sorted_rows(
        check_csv_headers(spark, write_files(tmp_path, files)),
        "object_key",
        "available_columns",
    )
    assert dict(headers) == {
        key: brute_force.parse_header(content) for key, content in files.items()
    }


def test_block_size_is_bounded_even_after_unclosed_quote(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 1000)
    files = {
        "sound.csv": HEADER + b'"two\nlines",1\n' * 2000,
        "open.csv": HEADER + b'"open,1\n' + b"text,1\n" * 4000,
    }
    blocks_df = csv_blocks.read_csv_blocks(
        list_path_objects(spark, write_files(tmp_path, files))
    )
    assert blocks_df.selectExpr("max(length(content))").first()[0] < 1100


def test_skipped_files_are_logged(spark, tmp_path, caplog):
    write_files(tmp_path, CSV_FILES)
    assert read_csv_cells(spark, str(tmp_path / "open.csv")).isEmpty()
    assert "open.csv: unclosed quote" in caplog.text


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_csv_cells(spark, str(tmp_path / "absent.csv"))


def test_part_files_share_source_file_and_preserve_row_ids(spark, tmp_path):
    csv_template = (
        b"row_id,arrived_at," + HEADER + b"%s,2026-01-31T23:00:00+01:00,text,1\n"
    )
    files = {
        "big.csv/part-0.csv": csv_template % b"7",
        "big.csv/part-1.csv": csv_template % b"5",
        "source_file=a%3Ab+c/part-0.csv": csv_template % b"9",
        "odd.csv": csv_template % b"x",
    }
    deliveries_df = read_csv_deliveries(
        list_path_objects(spark, write_files(tmp_path, files)), numbered=True
    )
    assert collect_sorted_rows(
        deliveries_df, "source_file", "row_id", "arrived_at", "fault"
    ) == [
        ("a:b+c", 9, timestamp_at(0), None),
        ("big.csv", 5, timestamp_at(0), None),
        ("big.csv", 7, timestamp_at(0), None),
        ("odd.csv", None, timestamp_at(0), "unreadable"),
    ]
