"""Read and write indexed WARC web archives.

Writing produces ``.warc.gz`` files and a Parquet index with each record's file, offset, length, URL and digest. Reading
takes any subset of index rows, sorts their byte ranges and coalesces nearby ranges into one request, skipping the rest
of the archives. Archives written by an external crawler can be indexed the same way in a single pass.
"""

import hashlib
import io
import math
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clinisort.llm.documents import text_or_empty
from clinisort.llm.warc_format import (
    RESPONSE,
    REVISIT,
    decode_record,
    encode_record,
    iter_gzip_members,
    parse_record,
    payload_digest,
)
from clinisort.operators.sizing import TASK_BYTES, lookup_join, get_task_slots
from clinisort.sources.files import safe_join_uri, open_file, qualify_path, write_bytes
from clinisort.sources.objects import iter_rows, filter_by_key, list_path_objects
from clinisort.sources.scratch import materialize_as_parquet

# Roll over to a new archive at this size. Each task buffers one archive in memory.
ARCHIVE_BYTES = 64 * 2**20
# Input split size. One task reads all records that start in the same split, which also limits the request size.
STRETCH_BYTES = 4 * 2**20
# Coalesce ranges separated by at most this many bytes, since reading the gap is cheaper than another request.
MAX_GAP_BYTES = 64 * 2**10
_BATCH_BYTES = 16 * 2**20
_BATCH_ENTRIES = 10_000

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    {
        **_METADATA_FIELDS,
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        **_METADATA_FIELDS,
        "payload_bytes": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into a new folder, and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id (nulls lowest,
    ties broken by largest URL) is written as a response and the others as revisits. Exact duplicates of that row are
    also responses. A null ``html`` becomes an empty payload, and empty input yields an empty index. Fails if the folder
    already has an index.

    Archives are content-addressed and written atomically, so task retries are idempotent. The index is committed
    last and is the source of truth for which archives belong to the collection.
    """
    spark = pages.sparkSession
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    folder = qualify_path(spark, folder)
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
    )
    rows = pages.select(
        page.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = (
        duplicates.agg(F.max("page").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    rows = lookup_join(
        rows,
        materialize_as_parquet(duplicates, "copied-payloads"),
        "content",
        "left",
        "page.page_id",
    )
    rows = rows.select(
        "page", "payload", F.nullif("original", "page").alias("original")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, entries = bytearray(), []
        for row in (row for batch in batches for row in zip(*batch.columns)):
            metadata, payload, original = (value.as_py() for value in row)
            digest = payload_digest(payload)
            record = encode_record(
                metadata, payload, digest, original, date, compression_level
            )
            location = {"offset": len(content), "length": len(record)}
            entries.append(
                {
                    **metadata,
                    "record_type": REVISIT if original else RESPONSE,
                    "payload_digest": digest,
                    **location,
                }
            )
            content += record
            if len(content) >= ARCHIVE_BYTES:
                yield _write_archive(folder, content, entries)
                content, entries = bytearray(), []
        if entries:
            yield _write_archive(folder, content, entries)

    rows.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build index rows for the responses and revisits in all ``.warc.gz`` files under a folder, from any WARC writer.

    Each record must be a separate gzip member. Tasks stream each archive, holding one record in memory at a time.
    ``page_id`` is null for records without one. A folder with no archives yields no rows, and a corrupt archive fails
    the job.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for file in iter_rows(batches)
            for entry in _iter_index_entries(file["uri"], file["object_key"])
        )
        while entry_batch := list(islice(entries, _BATCH_ENTRIES)):
            yield pa.RecordBatch.from_pylist(entry_batch, _INDEX_SCHEMA)

    files = filter_by_key(list_path_objects(spark, folder), suffix=".warc.gz")
    file_count, total_bytes = files.selectExpr(
        "count(1)", "coalesce(sum(size_bytes), 0)"
    ).first()
    num_partitions = max(
        get_task_slots(spark), min(file_count, math.ceil(total_bytes / TASK_BYTES))
    )
    return files.repartition(num_partitions).mapInArrow(
        scan_partition, from_arrow_schema(_INDEX_SCHEMA)
    )


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the result of ``scan_archives`` as the folder's index and return it. Fails if an index already exists."""
    scan_archives(spark, folder).write.parquet(f"{qualify_path(spark, folder)}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which has one row per record. Filter or join it to select what ``read_records`` fetches."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{qualify_path(spark, folder)}/index"
    )


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Fetch and parse the record for each index row, verifying it against its digest.

    A revisit has the size and digest of the full payload, the response's id as ``refers_to``, and a null ``payload``.
    A corrupt record fails the job.
    """
    spark = index_df.sparkSession
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        records, buffered_bytes = [], 0
        for (archive, _), rows in groupby(entries, key=lambda row: row[:2]):
            for member in _fetch_ranges(
                safe_join_uri(folder, archive), [row[2:] for row in rows]
            ):
                records.append(decode_record(member))
                buffered_bytes += len(records[-1]["payload"] or member)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    locations = index_df.select(
        "archive",
        F.floor(F.col("offset") / STRETCH_BYTES).alias("stretch"),
        "offset",
        "length",
    )
    # Index rows are tiny compared with the records they point to, so AQE must not coalesce these partitions.
    num_partitions = max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    locations = locations.repartition(
        num_partitions, "archive", "stretch"
    ).sortWithinPartitions("archive", "offset")
    return locations.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the given index rows, fetching each payload once from its response.

    A revisit whose response is in another collection has a null ``html``.
    """
    responses = read_index(index_df.sparkSession, folder).where(
        F.col("record_type") == RESPONSE
    )
    matched_responses = responses.join(
        index_df.select("payload_digest").distinct(), "payload_digest", "semi"
    )
    payloads = read_records(
        matched_responses.dropDuplicates(["payload_digest"]), folder
    ).select("payload_digest", "payload")
    pages = index_df.select("page_id", "url", "payload_digest").join(
        payloads.hint("merge"), "payload_digest", "left"
    )
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """Coalesce sorted (offset, length) pairs into read requests of the form (start, end, covered pairs)."""
    requests = []
    for offset, length in ranges:
        if requests and offset - requests[-1][1] <= MAX_GAP_BYTES:
            start, end, covered = requests.pop()
        else:
            start, end, covered = offset, offset, []
        covered.append((offset, length))
        requests.append((start, max(end, offset + length), covered))
    return requests


def _iter_index_entries(uri: str, archive: str) -> Iterator[dict]:
    with io.BufferedReader(open_file(uri), STRETCH_BYTES) as stream:
        try:
            for offset, length, content in iter_gzip_members(stream):
                record = parse_record(content)
                if record["record_type"] in (RESPONSE, REVISIT):
                    location = {"archive": archive, "offset": offset, "length": length}
                    yield {name: record[name] for name in _METADATA_FIELDS} | location
        except ValueError as error:
            raise ValueError(f"Cannot index {archive}: {error}") from error


def _fetch_ranges(uri: str, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
    with open_file(uri) as archive:
        for start, end, covered in coalesce_ranges(ranges):
            content = archive.read_at(end - start, start)
            yield from (
                content[offset - start : offset - start + length]
                for offset, length in covered
            )


def _write_archive(
    folder: str, content: bytearray, entries: list[dict]
) -> pa.RecordBatch:
    archive = f"archives/{hashlib.sha256(content).hexdigest()[:32]}.warc.gz"
    write_bytes(safe_join_uri(folder, archive), content)
    return pa.RecordBatch.from_pylist(
        [{**entry, "archive": archive} for entry in entries], _INDEX_SCHEMA
    )
