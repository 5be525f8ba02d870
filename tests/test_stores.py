"""Tests for object listing, copying, downloads and snapshots on a real file system."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clinisort.jobs.backup import back_up_source_files, fetch_published_model
from clinisort.jobs.downloads import extract_datasets
from clinisort.plans.ingestion import fetch_dataset
from clinisort.plans.storage import list_objects, snapshot_changes
from clinisort.sources import objects as object_sources
from clinisort.sources.files import (
    create_file,
    list_entries,
    iter_entry_pages,
    read_bytes,
    write_bytes,
)
from clinisort.sources.objects import copy_objects, list_folder_objects
from clinisort.sources.snapshots import read_snapshot, upload_snapshot, write_snapshot
from tests import brute_force
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.datasets import (
    CSV_FILES,
    DOWNLOADS,
    timestamp_at,
    read_rows,
    table,
    write_files,
)


def read_files(folder) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_lists_store_objects_by_prefix(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(object_sources, "PAGE_ENTRIES", 7)
    expected_files = {f"data/raw/{n}/deep/_{n}:.csv": b"x" * n for n in range(50)} | {
        "models/.hidden": b"x"
    }
    store = write_files(
        tmp_path, expected_files | {"data/raw_notes/a": b"", "local/models/a": b""}
    )
    listing = collect_sorted_rows(
        list_objects(spark, store), "object_key", "size_bytes"
    )
    assert dict(listing) == {
        key: len(content) for key, content in expected_files.items()
    }
    assert collect_sorted_rows(
        list_objects(spark, store, ["data/raw_"]), "object_key"
    ) == [("data/raw_notes/a",)]
    for store_path, prefix in [
        (None, "models/"),
        (store, "data/r%"),
        (store, "models/.hidden/"),
        (f"{store}/no", ""),
    ]:
        assert list_objects(spark, store_path, [prefix]).isEmpty()


def test_flat_folder_listing_is_paginated(tmp_path):
    folder = write_files(tmp_path, {str(n): b"" for n in range(10)})
    assert [len(page) for page in iter_entry_pages(f"file://{folder}", 4)] == [4, 4, 2]


def test_backup_copies_bytes_and_continues_after_failed_copy(spark, tmp_path, caplog):
    landing = write_files(tmp_path / "landing", CSV_FILES)
    store = write_files(
        tmp_path / "store",
        {"data/raw/plain.csv": b"stale", "data/raw/_hidden": b"blocks a folder"},
    )
    actions = dict(
        collect_sorted_rows(
            back_up_source_files(list_folder_objects(spark, landing), store),
            "object_key",
            "action",
        )
    )
    copied_files = {
        key: content
        for key, content in CSV_FILES.items()
        if key not in ("upper.CSV", "_hidden/a:b.csv")
    }
    assert read_files(tmp_path / "store/data/raw") == copied_files | {
        "_hidden": b"blocks a folder"
    }
    assert read_files(tmp_path / "landing") == CSV_FILES
    action_overrides = {
        "plain.csv": "replaced",
        "_hidden": "kept",
        "_hidden/a:b.csv": "failed",
    }
    assert actions == dict.fromkeys(copied_files, "created") | action_overrides
    assert "Could not copy _hidden/a:b.csv" in caplog.text


def test_backup_without_a_store_is_skipped(spark, tmp_path, caplog):
    assert back_up_source_files(list_folder_objects(spark, str(tmp_path)), None) is None
    assert "no store is set" in caplog.text


def test_copy_rejects_path_traversal_in_object_keys(spark, tmp_path):
    objects_df = spark.createDataFrame(
        table(
            "stored_objects",
            [("../outside", b"x", timestamp_at(0)), ("/root", b"x", timestamp_at(0))],
        )
    )
    assert (
        copy_objects(objects_df, str(tmp_path / "target"))
        .filter("error IS NULL")
        .isEmpty()
    )
    assert read_files(tmp_path) == {}


def test_interrupted_write_preserves_existing_file(tmp_path):
    write_files(tmp_path, {"file": b"old"})
    with pytest.raises(KeyError), create_file(f"file://{tmp_path}/file") as stream:
        stream.write(b"half")
        raise KeyError
    assert read_files(tmp_path) == {"file": b"old"}


def test_file_operations_on_non_local_file_system():
    for content in (b"old", b"new"):
        write_bytes("mock:///store/deep/file", content)
    assert read_bytes("mock:///store/deep/file") == b"new"
    assert [name for name, _ in list_entries("mock:///store/", recursive=True)] == [
        "deep",
        "deep/file",
    ]


def test_fetch_reports_files_missing_from_store(spark, tmp_path, caplog):
    store = write_files(tmp_path / "store", {"models/v1/a": b"a"})
    fetch_published_model(
        list_folder_objects(spark, store),
        str(tmp_path / "worker"),
        expected=["v1/a", "v1/b"],
    )
    assert read_files(tmp_path / "worker") == {"v1/a": b"a"}
    assert "v1/b is missing" in caplog.text and "v1/a" not in caplog.text


def expected_datasets(files: dict[str, bytes]) -> list[tuple]:
    downloads = defaultdict(dict)
    for key, content in files.items():
        name, _, relative_path = key.removeprefix("landing/").partition("/")
        if relative_path:
            downloads[name][relative_path] = content
    return [
        (name, *brute_force.find_dataset(contents))
        for name, contents in downloads.items()
    ]


def test_fetch_dataset_matches_reference_for_each_download(spark, folder):
    expected = expected_datasets(brute_force.read_stored_files(folder, "landing/"))
    assert_same_rows(collect_sorted_rows(fetch_dataset(spark, folder)), expected)


def test_extracts_datasets_from_downloaded_files(
    spark, tmp_path, caplog, nothing_is_small
):
    downloads_df = list_folder_objects(
        spark, write_files(tmp_path / "downloads", DOWNLOADS)
    )
    results = collect_sorted_rows(
        extract_datasets(downloads_df, str(tmp_path / "work"))
    )
    assert_same_rows(results, expected_datasets(DOWNLOADS))
    checksums = {
        key: sha256(content).hexdigest()
        for key, content in read_files(tmp_path / "work").items()
    }
    assert checksums == {
        f"{row[0]}/clinical_text.csv": row[4] for row in results if row[4]
    }
    assert "candidate is a.csv" in caplog.text and "candidate is b.csv" in caplog.text


def test_changes_between_snapshots(spark, folder):
    modified_times = {
        row["object_key"]: row["modified_at"]
        for row in read_rows(folder, "stored_objects")
    }
    files = brute_force.read_stored_files(folder, "data/processed/", ".csv")
    expected, previous_key, previous = [], None, {}
    for key in sorted(files, key=lambda key: (modified_times[key], key)):
        rows = brute_force.extract_columns(files[key], ["raw_record_id", "clean_text"])
        current = {} if isinstance(rows, str) else dict(reversed(rows))
        text_matches = [
            previous[record_id] == current[record_id]
            for record_id in current.keys() & previous.keys()
        ]
        counts = (
            len(current) - len(text_matches),
            len(previous) - len(text_matches),
            text_matches.count(False),
            text_matches.count(True),
        )
        expected.append((key, previous_key, *counts))
        previous_key, previous = key, current
    assert_same_rows(collect_sorted_rows(snapshot_changes(spark, folder)), expected)


def test_reexport_overwrites_only_the_target_snapshot(spark, tmp_path):
    records = [
        (1, 5, "", 0, timestamp_at(1e-6)),
        (2, 6, "null", 1, timestamp_at(1)),
        (3, 7, "gland scan", 2, timestamp_at(2)),
    ]
    store = write_files(
        tmp_path / "store",
        {"data/processed/other/processed.csv": b"an older snapshot in one file"},
    )
    for run_id, rows in [
        ("other", records),
        ("other", records[:1]),
        ("a:b+[c]", records),
        ("a:b+[c]", records[:2]),
    ]:
        write_snapshot(
            spark.createDataFrame(table("processed_records", rows)), store, run_id
        )
    failing_df = spark.createDataFrame(table("processed_records", records)).repartition(
        2
    )
    with pytest.raises(PySparkException, match="stop"):
        write_snapshot(
            failing_df.withColumn("id", F.expr("IF(id = 3, raise_error('stop'), id)")),
            store,
            "a:b+[c]",
        )

    assert collect_sorted_rows(
        spark.read.csv(f"{store}/data/processed/other/processed.csv", header=True), "id"
    ) == [("1",)]
    assert (
        spark.read.csv(
            f"{store}/data/processed", header=True, recursiveFileLookup=True
        ).count()
        == 3
    )
    assert collect_sorted_rows(read_snapshot(spark, store, "a:b+[c]")) == records[:2]
    assert collect_sorted_rows(read_snapshot(spark, store, "other")) == records[:1]
    part_file = next((tmp_path / "store/data/processed/other").rglob("part-*.csv"))
    assert (
        part_file.read_text().splitlines()[0]
        == "id,raw_record_id,clean_text,token_count,processed_at"
    )
    assert collect_sorted_rows(
        snapshot_changes(spark, store), "object_key", "added", "removed", "unchanged"
    ) == [
        ("data/processed/a-b-[c]/processed.csv", 1, 0, 1),
        ("data/processed/other/processed.csv", 1, 0, 0),
    ]
    assert not upload_snapshot(
        spark,
        store,
        write_files(tmp_path / "remote", {"data": b"blocks a folder"}),
        "other",
    )
    with pytest.raises(ValueError, match="not a relative path"):
        read_snapshot(spark, store, "..")
