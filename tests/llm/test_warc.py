"""Tests for writing WARC archives and reading them through the index. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from clinisort.llm import queries, warc
from clinisort.llm.warc_format import decode_record, encode_record, iter_gzip_members
from tests.comparison import collect_sorted_rows, run_sql
from tests.llm.corpora import with_conflicting_columns

CAPTURED_AT = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
PAGE_SCHEMA = "page_id long, url string, html string"
PAGES = [
    *(
        (n, f"http://example.com/{n}", "<p>común</p>" if n % 3 == 0 else f"<p>{n}</p>")
        for n in range(30)
    ),
    (40, None, None),
    (41, "http://example.com/empty", ""),
    (42, "http://example.com/long", "\r\n\r\nWARC/1.1\r\n😀" * 100_000),
    (None, "http://example.com/no-id", "<p>1</p>"),
    (27, "http://example.com/27", "<p>común</p>"),
]


def expected_record_metadata(pages: list[tuple], min_revisit_bytes: int = 0) -> Counter:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        latest_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        refers_to = (
            latest_id
            if latest_id != page_id and len(payload) >= min_revisit_bytes
            else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append(
            (
                page_id,
                len(payload),
                digest,
                "response" if refers_to is None else "revisit",
                refers_to,
            )
        )
    return Counter(rows)


def collect_record_metadata(records_df) -> Counter:
    return Counter(
        collect_sorted_rows(
            records_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
    )


def write(spark, output_dir, pages=PAGES, **options):
    df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGE_SCHEMA), "payload", "offset", "page"
    )
    return warc.write_archives(df, str(output_dir), CAPTURED_AT, **options)


def test_archived_pages_returns_metadata_for_every_page(spark, sample):
    pages = collect_sorted_rows(run_sql(sample, "SELECT page_id, url, html FROM pages"))
    assert collect_record_metadata(
        queries.archived_pages(spark, sample)
    ) == expected_record_metadata(pages)


def test_round_trip_across_multiple_archives(
    spark, tmp_path, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2_000)
    monkeypatch.setattr(warc, "STRETCH_BYTES", 700)
    index_df = write(spark, tmp_path)
    assert collect_record_metadata(
        warc.read_records(index_df, str(tmp_path))
    ) == expected_record_metadata(PAGES)
    assert Counter(
        collect_sorted_rows(warc.read_pages(index_df, str(tmp_path)))
    ) == Counter((page_id, url, html or "") for page_id, url, html in PAGES)
    assert collect_sorted_rows(
        warc.read_pages(index_df.filter("page_id = 3"), str(tmp_path))
    ) == [PAGES[3]]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    index_df = write(spark, tmp_path, min_revisit_bytes=10)
    assert collect_record_metadata(
        warc.read_records(index_df, str(tmp_path))
    ) == expected_record_metadata(PAGES, 10)


def test_archives_can_be_parsed_sequentially_without_index(spark, tmp_path):
    write(spark, tmp_path)
    headers = []
    for archive in (tmp_path / "archives").iterdir():
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            length = int(headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert len(headers) == len(PAGES) and {
        header["WARC-Date"] for header in headers
    } == {"2026-01-02T03:04:05Z"}
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } < response_ids


def test_read_records_requires_only_selected_byte_ranges(spark, tmp_path):
    selected_df = write(spark, tmp_path).filter("page_id = 7")
    entry = selected_df.first()
    for archive in (tmp_path / "archives").iterdir():
        record_bytes = archive.read_bytes()[entry.offset : entry.offset + entry.length]
        archive.write_bytes(
            bytes(entry.offset) + record_bytes
            if entry.archive.endswith(archive.name)
            else b""
        )
    assert collect_sorted_rows(
        warc.read_records(selected_df, str(tmp_path)), "payload"
    ) == [(b"<p>7</p>",)]


def test_nearby_ranges_are_coalesced_into_one_request():
    distant_offset = 50 + warc.MAX_GAP_BYTES + 1
    nearby_ranges = [(0, 10), (0, 10), (10, 5), (40, 10)]
    assert warc.coalesce_ranges([*nearby_ranges, (distant_offset, 5)]) == [
        (0, 50, nearby_ranges),
        (distant_offset, distant_offset + 5, [(distant_offset, 5)]),
    ]


def test_detects_corrupt_records_and_prevents_url_header_injection():
    page = {"page_id": 1, "url": "http://example.com/a b\r\nPage-ID: 2"}
    digest = warc.payload_digest(b"text")
    record = encode_record(page, b"text", digest, None, "date", 1)
    assert decode_record(record)["url"] == "http://example.com/a%20b%0D%0APage-ID:%202"
    for corrupt_record in (
        record[:-3],
        encode_record(page, b"other", digest, None, "date", 1),
    ):
        with pytest.raises(ValueError):
            decode_record(corrupt_record)


def test_scan_archives_matches_written_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2_000)
    written_index = Counter(collect_sorted_rows(write(spark, tmp_path)))
    assert (
        Counter(collect_sorted_rows(warc.scan_archives(spark, str(tmp_path))))
        == written_index
    )


def build_crawler_record(
    record_type: str,
    url: str,
    block: bytes,
    digest: str = "",
    content_type: str = "application/http",
) -> bytes:
    """Build a synthetic crawler-style record: WARC 1.0, a URL in angle brackets and no page ID."""
    fields = [
        f"WARC-Type: {record_type}",
        f"WARC-Target-URI: <{url}>",
        f"content-type: {content_type}",
    ]
    fields += [f"WARC-Payload-Digest: {digest}"] if digest else []
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}"])
    return gzip.compress(b"\r\n\r\n".join([header.encode(), block, b""]))


def test_indexes_and_reads_crawler_archives(spark, tmp_path):
    header = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n"
    sha256 = f"sha256:{hashlib.sha256(b'<p>a</p>').hexdigest()}"
    chunked_header = header + b"Transfer-Encoding: chunked\r\n\r\n"
    records = [
        build_crawler_record(
            "warcinfo", "", b"software: none", content_type="application/warc-fields"
        ),
        build_crawler_record("request", "http://a/", b"GET / HTTP/1.1\r\n\r\n"),
        build_crawler_record(
            "response",
            "http://a/",
            chunked_header + b"3\r\n<p>\r\n5;last\r\na</p>\r\n0\r\n\r\n",
            sha256,
        ),
        build_crawler_record(
            "response", "http://b/", chunked_header + b"<p>joined already</p>"
        ),
        build_crawler_record(
            "response", "dns:b", b"b. IN A\r\n\r\n192.0.2.1", content_type="text/dns"
        ),
        build_crawler_record("revisit", "http://c/", b"", sha256),
        build_crawler_record(
            "revisit",
            "http://d/",
            header + b"\r\n",
            f"sha1:{warc.payload_digest(b'elsewhere')}",
        ),
    ]
    (tmp_path / "segment").mkdir()
    (tmp_path / "segment" / "first.warc.gz").write_bytes(b"".join(records[:4]))
    (tmp_path / "second.warc.gz").write_bytes(b"".join(records[4:]))
    (tmp_path / "empty.warc.gz").touch()
    pages_df = warc.read_pages(warc.index_archives(spark, str(tmp_path)), str(tmp_path))
    assert collect_sorted_rows(pages_df, "url", "html") == [
        ("dns:b", "b. IN A\r\n\r\n192.0.2.1"),
        ("http://a/", "<p>a</p>"),
        ("http://b/", "<p>joined already</p>"),
        ("http://c/", "<p>a</p>"),
        ("http://d/", None),
    ]


def test_iter_gzip_members_handles_read_boundaries():
    contents = [
        random.Random(size).randbytes(size) for size in (2**16 - 23, 0, 5, 200_000, 1)
    ]
    members = [gzip.compress(content, 0) for content in contents]
    archive = b"".join(members)
    actual = [
        (archive[offset : offset + length], content)
        for offset, length, content in iter_gzip_members(io.BytesIO(archive))
    ]
    assert actual == list(zip(members, contents))
    for corrupt_archive in (archive[:-1], archive + b"not gzip"):
        with pytest.raises(ValueError, match="at byte"):
            list(iter_gzip_members(io.BytesIO(corrupt_archive)))


def test_multi_record_gzip_member_raises_error_with_archive_name(spark, tmp_path):
    record = gzip.decompress(
        build_crawler_record("response", "http://a/", b"HTTP/1.1 200 OK\r\n\r\na")
    )
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(record * 2))
    with pytest.raises(PythonException, match="Cannot index solid.warc.gz"):
        warc.scan_archives(spark, str(tmp_path)).count()


def test_empty_directory_produces_empty_index(spark, tmp_path):
    assert warc.index_archives(spark, str(tmp_path)).isEmpty()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.read_records(write(spark, tmp_path, []), str(tmp_path)).isEmpty()
