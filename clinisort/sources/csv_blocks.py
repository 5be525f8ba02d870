"""Split CSV files into blocks of bounded size so that a single large file can be read in parallel.

Quoted fields may contain line breaks, so a reader that starts mid-file cannot know whether it is inside quotes.
Each byte range is therefore scanned under both assumptions. A window over the file's ranges then resolves
the actual quote state, which determines the record boundaries and the number of preceding records.
"""

import codecs
import io
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clinisort.functions.literals import quoted
from clinisort.operators.sizing import (
    TASK_BYTES,
    fills_all_slots,
    ensure_parallelism,
    get_task_slots,
)
from clinisort.sources.csv_grammar import (
    BOM,
    NEXT_RECORD_PATTERN,
    RECORD_PATTERN,
    WITHOUT_BOM,
)
from clinisort.sources.files import open_file
from clinisort.sources.objects import iter_rows, source_column

BLOCK_BYTES = 4 * 2**20
# Objects stored inline in a table are split by record count instead of by size.
BLOCK_RECORDS = 2_000

_RECORD_REGEX = re.compile(RECORD_PATTERN.encode())
_FILE_FIELDS = [("object_key", pa.string()), ("modified_at", pa.timestamp("us", "UTC"))]
_SCAN_RESULT_TYPE = pa.struct(
    [("first_record", pa.int64()), ("records", pa.int64()), ("ends_quoted", pa.bool_())]
)
_SCANNED_RANGE_SCHEMA = pa.schema(
    [
        *_FILE_FIELDS,
        ("uri", pa.string()),
        ("size_bytes", pa.int64()),
        ("start", pa.int64()),
        ("stop", pa.int64()),
        ("unquoted", _SCAN_RESULT_TYPE),
        ("quoted", _SCAN_RESULT_TYPE),
    ]
)
_BLOCK_SCHEMA = pa.schema(
    [*_FILE_FIELDS, ("records_before", pa.int64()), ("content", pa.binary())]
)


def read_csv_blocks(objects: DataFrame) -> DataFrame:
    """Read each object as one or more blocks: ``object_key``, ``modified_at``, ``records_before`` and ``content``.

    Each block's content is a standalone CSV: the file's header followed by consecutive complete records.
    ``records_before`` includes the header, so it is 0 only for a file's first block.
    """
    task_slots = get_task_slots(objects.sparkSession)
    if source_column(objects) == "content":
        # Inline content is limited to 2 GB per value, so it only causes a straggler task if the table is small.
        blocks = _split_contents(objects)
        return (
            blocks
            if fills_all_slots(objects)
            else blocks.repartition(task_slots, "object_key", "records_before")
        )
    total_bytes, max_file_bytes = objects.selectExpr(
        "coalesce(sum(size_bytes), 0)", "coalesce(max(size_bytes), 0)"
    ).first()
    num_partitions = max(task_slots, math.ceil(total_bytes / TASK_BYTES))
    spans = objects.where(f"size_bytes <= {BLOCK_BYTES}").selectExpr(
        "object_key",
        "modified_at",
        "uri",
        "0L AS start",
        "size_bytes AS stop",
        "0L AS records_before",
    )
    if max_file_bytes > BLOCK_BYTES:
        scanned_ranges = _scan_ranges(
            objects.where(f"size_bytes > {BLOCK_BYTES}"), BLOCK_BYTES, num_partitions
        )
        spans = spans.unionByName(_compute_record_spans(scanned_ranges))
    return _read_spans(spans.repartition(num_partitions, "object_key", "start"))


def read_csv_header_bytes(objects: DataFrame) -> DataFrame:
    """Return each object with at least its header in ``content``. For file-backed objects, only the header is read."""
    if source_column(objects) == "content":
        return objects
    return _read_spans(
        ensure_parallelism(objects, "object_key").selectExpr(
            "*", "0 AS start", "0 AS stop", "1 AS records_before"
        )
    )


def _split_contents(objects: DataFrame) -> DataFrame:
    """Split large inline content at record boundaries, decoding it as Latin-1 to preserve every byte."""
    is_large = f"length(content) > {BLOCK_BYTES}"
    block_pattern = quoted(rf"\G(?:{RECORD_PATTERN}){{1,{BLOCK_RECORDS}}}+")
    block_expr = f"concat({BOM}, encode(concat(IF(number = 0, '', header), records), 'ISO-8859-1'))"
    return (
        objects.selectExpr(
            "object_key",
            "modified_at",
            f"IF({is_large}, X'', content) AS whole",
            f"IF({is_large}, decode({WITHOUT_BOM}, 'ISO-8859-1'), NULL) AS text",
        )
        .selectExpr("*", f"regexp_extract(text, {NEXT_RECORD_PATTERN}, 0) AS header")
        .selectExpr(
            "*",
            f"posexplode_outer(regexp_extract_all(text, {block_pattern}, 0)) AS (number, records)",
        )
        .selectExpr(
            "object_key",
            "modified_at",
            f"coalesce(number, 0) * {BLOCK_RECORDS}L AS records_before",
            f"coalesce({block_expr}, whole) AS content",
        )
    )


def _read_spans(spans: DataFrame) -> DataFrame:
    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, buffered_bytes = [], 0
        for span in iter_rows(batches):
            blocks.append({**span, "content": _read_span(span)})
            buffered_bytes += len(blocks[-1]["content"])
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)
                blocks, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)

    return spans.mapInArrow(read_partition, from_arrow_schema(_BLOCK_SCHEMA))


def _scan_ranges(files: DataFrame, block_bytes: int, num_partitions: int) -> DataFrame:
    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            offset, lines = _read_lines_in_range(
                row["uri"], row["start"], row["start"] + block_bytes
            )
            scan_results = {
                "unquoted": _scan(lines, offset, False),
                "quoted": _scan(lines, offset, True),
            }
            yield pa.RecordBatch.from_pylist(
                [{**row, **scan_results, "stop": offset + len(lines)}],
                _SCANNED_RANGE_SCHEMA,
            )

    ranges = files.withColumn(
        "start", F.expr(f"explode(sequence(0L, size_bytes - 1, {block_bytes}L))")
    )
    return ranges.repartition(num_partitions, "object_key", "start").mapInArrow(
        scan_partition, from_arrow_schema(_SCANNED_RANGE_SCHEMA)
    )


def _compute_record_spans(scanned_ranges: DataFrame) -> DataFrame:
    """Compute the byte spans between the first records of consecutive scanned ranges.

    A range either ends in the same quote state under both assumptions, which resolves the state, or it preserves
    or flips its initial state. The state after any range is thus the last resolved state plus the flips since then.
    """
    cumulative_window = (
        "OVER (PARTITION BY object_key ORDER BY start ROWS UNBOUNDED PRECEDING)"
    )
    ordered_window = "OVER (PARTITION BY object_key ORDER BY start)"
    resolved_state = "IF(unquoted.ends_quoted = quoted.ends_quoted, int(quoted.ends_quoted) + flips, NULL)"
    return (
        scanned_ranges.selectExpr(
            "*",
            f"count_if(unquoted.ends_quoted AND NOT quoted.ends_quoted) {cumulative_window} AS flips",
        )
        .selectExpr(
            "*",
            f"(coalesce(last({resolved_state}, true) {cumulative_window}, 0) + flips) % 2 = 1 AS ends_quoted",
        )
        .selectExpr(
            "*", f"IF(lag(ends_quoted) {ordered_window}, quoted, unquoted) AS actual"
        )
        .selectExpr(
            "*",
            f"sum(actual.records) {cumulative_window} - actual.records AS records_before",
            "max_by(ends_quoted, start) OVER (PARTITION BY object_key) AS never_closed",
        )
        .where("start = 0 OR (actual.records > 0 AND records_before > 0)")
        .withColumn("start", F.expr("IF(start = 0, 0, actual.first_record)"))
        # An unclosed quote is detectable within its own range, so the rest of the file can be skipped.
        .withColumn(
            "stop",
            F.expr(
                f"coalesce(lead(start) {ordered_window}, IF(never_closed, stop, size_bytes))"
            ),
        )
        .select("object_key", "modified_at", "uri", "start", "stop", "records_before")
    )


def _read_lines_in_range(uri: str, start: int, stop: int) -> tuple[int, bytes]:
    """Read the complete lines that start in a byte range. Returns the first line's offset and the lines."""
    with io.BufferedReader(open_file(uri)) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline(stop - start + 1)
        offset = stream.tell()
        lines = stream.read(stop - offset)
        if lines and not lines.endswith(b"\n"):
            lines += stream.readline()
    if not start and lines.startswith(codecs.BOM_UTF8):
        return len(codecs.BOM_UTF8), lines.removeprefix(codecs.BOM_UTF8)
    return offset, lines


def _scan(lines: bytes, offset: int, starts_quoted: bool) -> dict:
    """Return the first offset and count of records starting in ``lines``, and whether the lines end inside quotes."""
    text = b'"' + lines if starts_quoted else lines
    record_offsets = []
    position = 0
    ends_quoted = False
    while record := _RECORD_REGEX.match(text, position):
        record_offsets.append(offset + position - starts_quoted)
        position = record.end()
        ends_quoted = record.start(1) < 0
    if starts_quoted:
        del record_offsets[0]
    return {
        "first_record": record_offsets[0] if record_offsets else None,
        "records": len(record_offsets),
        "ends_quoted": ends_quoted,
    }


def _read_span(span: dict) -> bytes:
    with io.BufferedReader(open_file(span["uri"])) as stream:
        header = b"".join(_read_header_lines(stream)) if span["records_before"] else b""
        stream.seek(span["start"])
        return header + stream.read(span["stop"] - span["start"])


def _read_header_lines(stream: Iterable[bytes]) -> Iterator[bytes]:
    """Yield a file's lines up to the end of its first record."""
    record_count, in_quotes = 0, False
    for line_index, line in enumerate(stream):
        yield line
        scan_result = _scan(
            line if line_index else line.removeprefix(codecs.BOM_UTF8), 0, in_quotes
        )
        record_count = record_count + scan_result["records"]
        in_quotes = scan_result["ends_quoted"]
        if record_count and not in_quotes:
            return
