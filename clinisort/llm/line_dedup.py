"""Exact and near-duplicate line removal by edit distance, using only built-in Spark functions.

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` of it contains one of them unchanged
at nearly the same position. Segments are indexed by line length and segment number, and each line probes that index
with the few substrings that could match (Pass-Join: Li, Deng, Wang and Feng, 2011). Lines that share a key form a
bucket of candidates, which are verified with a banded bit-parallel edit distance.

Exact duplicates are aggregated before the join. One earlier match is enough to remove a line, so each line is first
compared with the earliest line in its bucket, which resolves large clusters of near-duplicates in linear time. Only
unmatched lines are compared with the rest of the bucket, in tiles of bounded size. Lookup tables are materialized
before they are joined, so that adaptive query execution can split partitions skewed by a hot line or bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinisort.llm.documents import DOCUMENT_KEY, key_columns, pack_rows, unpack_rows
from clinisort.llm.edit_distance import banded_distance, may_be_within, pair_parities
from clinisort.operators.sizing import filter_by_ids, get_task_slots
from clinisort.sources.scratch import passing_scratch, materialize_as_parquet

# Target number of lines on each side of a tile within a bucket.
TILE_LINES = 2_000

# A line is identified by two hashes. The first is used on its own only for candidate generation.
_LINE_KEY = ["line_id", "line_check"]


def dedup_lines(
    documents: DataFrame, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Remove duplicate lines from ``text``, adding the original line count ``n_lines`` and ``removed_lines``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last, ties broken by a hash of the text), then by
    zero-based line number. A line is removed if it equals an earlier line, or if both have at least ``min_length`` code
    points and are at most ``max_edits`` edits apart. The earlier line may be in any document and may itself be removed.

    Blank lines are always kept. Null text stays null and has no lines, and text with all lines removed becomes "".
    Rows with the same id and text count as one document and get the same result. Lines are compared without truncation.
    """
    if min_length <= max_edits:
        raise ValueError(
            "min_length must exceed max_edits, or a segment would be empty"
        )
    with passing_scratch(documents.sparkSession) as persist_result:
        occurrences = _explode_lines(documents)
        line_counts = occurrences.groupBy("line").agg(
            F.min("place").alias("first"), F.count("*").alias("count")
        )
        lines = materialize_as_parquet(
            line_counts.select(*_line_hashes(), F.length("line").alias("length"), "*"),
            "lines",
        )
        near_duplicates = _find_near_duplicate_lines(
            lines.filter(F.col("length") >= min_length), max_edits
        )
        exact_duplicates = (
            lines.filter("count > 1")
            .select(*_LINE_KEY, F.col("first").alias("spared"))
            .join(near_duplicates, _LINE_KEY, "anti")
        )
        duplicates = materialize_as_parquet(
            exact_duplicates.unionByName(near_duplicates, allowMissingColumns=True),
            "repeated-lines",
        )
        to_remove = occurrences.select(*_line_hashes(), "place").join(
            duplicates, _LINE_KEY
        )
        to_remove = to_remove.filter(
            ~F.col("place").eqNullSafe(F.col("spared"))
        ).select("place.*")
        removed = persist_result(
            to_remove.groupBy(DOCUMENT_KEY).agg(
                F.sort_array(F.collect_set("number")).alias("removed")
            ),
            "removed-lines",
        )

    rows = pack_rows(documents, *key_columns()).join(removed, DOCUMENT_KEY, "left")
    rows = rows.select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        F.coalesce("removed", F.array()).alias("gone"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), F.col("gone")
    )
    return unpack_rows(
        rows,
        text=F.array_join(
            F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
        ),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        removed_lines=F.col("gone"),
    )


def with_segment_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add index ``keys`` and extra ``probes`` for lines of equal or shorter length, given ``line`` and ``length``.

    Among the unedited segments, at least one has no more edits before it than segments before it, and likewise
    after it. This bounds its shift, giving 3 keys and 9 extra probes for two edits.

    Locating a code point in UTF-8 requires a linear scan. The byte offset of an anchor is therefore computed once per
    segment boundary, and nearby offsets are found by scanning a few bytes from that anchor.
    """
    num_segments = max_edits + 1
    margin = 2 * max_edits
    boundaries = range(1, num_segments)

    def boundary_sql(boundary: int, length_diff: int) -> str:
        return f"int((length - {length_diff}) * {boundary}L DIV {num_segments})"

    def byte_offset_sql(boundary: int, length_diff: int, shift: int) -> str:
        if boundary not in boundaries:
            return "octet_length(line)" if boundary else "0"
        chars_from_anchor = (
            f"{boundary_sql(boundary, length_diff)} + {shift} - anchor_{boundary}"
        )
        return f"(offset_{boundary} + octet_length(left(near_{boundary}, {chars_from_anchor})))"

    def hash_segment(length_diff: int, segment: int, shift: int) -> Column:
        start = byte_offset_sql(segment, length_diff, shift)
        end = byte_offset_sql(segment + 1, length_diff, shift)
        return F.expr(
            f"xxhash64(length - {length_diff}, {segment}, substring(bytes, {start} + 1, {end} - {start}))"
        )

    probes = [
        hash_segment(length_diff, segment, shift)
        for length_diff in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
        and (length_diff, shift) != (0, 0)
    ]
    anchored = (
        lines.withColumn("bytes", F.col("line").cast("binary"))
        .withColumns(
            {
                f"anchor_{n}": F.expr(f"greatest({boundary_sql(n, 0)} - {margin}, 0)")
                for n in boundaries
            }
        )
        .withColumns(
            {
                f"offset_{n}": F.expr(f"octet_length(left(line, anchor_{n}))")
                for n in boundaries
            }
        )
        .withColumns(
            {
                f"near_{n}": F.expr(
                    f"string(substring(bytes, offset_{n} + 1, {8 * margin}))"
                )
                for n in boundaries
            }
        )
    )
    keys = F.array(*(hash_segment(0, segment, 0) for segment in range(num_segments)))
    return anchored.select(
        *lines.columns,
        keys.alias("keys"),
        F.array(*probes).cast("array<long>").alias("probes"),
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    keyed = documents.select(*key_columns(), "text")
    lines = keyed.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return lines.filter(F.col("line").rlike(r"\S")).select(
        "line", F.struct(*DOCUMENT_KEY, "number").alias("place")
    )


def _line_hashes() -> list[Column]:
    return [F.xxhash64(F.lit(name), "line").alias(name) for name in _LINE_KEY]


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of distinct lines within ``max_edits`` of a line whose first occurrence is earlier."""
    members = _bucket_members(lines, max_edits)
    candidate_lines = filter_by_ids(
        lines, members.select("line_id").distinct(), "left_semi"
    )
    candidate_lines = materialize_as_parquet(
        candidate_lines.withColumn("parities", pair_parities(F.col("line"))),
        "involved-lines",
    )
    members = members.join(
        candidate_lines.select("line_id", "first", "parities"), "line_id"
    )
    members = members.select(
        "key", F.struct("first", "line_id", "parities", "indexed").alias("later")
    )
    members = materialize_as_parquet(members, "bucket-members")
    buckets = members.groupBy("key").agg(
        F.min("later").alias("earlier"), F.count("*").alias("size")
    )
    members = members.join(materialize_as_parquet(buckets, "buckets"), "key")

    matched = _verify_candidate_pairs(members, candidate_lines, max_edits)
    later_members = members.filter("size > 2 AND later != earlier").select(
        "key", "size", "later"
    )
    unmatched = later_members.join(
        matched, F.col("later.first") == F.col("first"), "anti"
    )
    tiles = _replicate_across_tiles(unmatched, "later", "row", "column").join(
        _replicate_across_tiles(
            later_members.withColumnRenamed("later", "earlier"),
            "earlier",
            "column",
            "row",
        ),
        ["key", "row", "column"],
    )
    return matched.union(
        _verify_candidate_pairs(tiles, candidate_lines, max_edits)
    ).select(_LINE_KEY)


def _bucket_members(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``key``, ``line_id`` and whether the line is ``indexed`` under it, for keys shared by different lines."""
    keyed = with_segment_keys(lines, max_edits)
    index = keyed.select("line_id", F.explode_outer("keys").alias("key"))
    index = index.groupBy("key").agg(
        F.when(F.count("*") == 1, F.min("line_id")).alias("alone")
    )
    probes = keyed.select(
        "line_id", F.posexplode(F.concat("keys", "probes")).alias("probe", "key")
    )
    probes = probes.select(
        "key", "line_id", (F.col("probe") <= max_edits).alias("indexed")
    )
    hits = probes.join(materialize_as_parquet(index, "segments"), "key").filter(
        ~F.col("line_id").eqNullSafe(F.col("alone"))
    )
    pair_members = F.expr(
        "array(struct(line_id, indexed), struct(alone AS line_id, true AS indexed))"
    )
    return materialize_as_parquet(
        hits.select("key", F.inline(pair_members))
        .filter("line_id IS NOT NULL")
        .distinct(),
        "segment-hits",
    )


def _replicate_across_tiles(
    members: DataFrame, side: str, partition_axis: str, replication_axis: str
) -> DataFrame:
    """Assign each member to a block on one axis of its bucket's tile grid and replicate it along the other."""
    num_blocks = F.ceil(F.col("size") / TILE_LINES)
    return members.select(
        "key",
        side,
        F.pmod(F.col(side)["line_id"], num_blocks).alias(partition_axis),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias(replication_axis),
    ).repartition(get_task_slots(members.sparkSession), "key", "row", "column")


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return ``later`` lines within ``max_edits`` of an ``earlier`` line. Text is joined only after prefiltering."""
    candidates = pairs.filter(
        "earlier.first < later.first AND (earlier.indexed OR later.indexed)"
    )
    candidates = candidates.filter(
        may_be_within(F.col("earlier.parities"), F.col("later.parities"), max_edits)
    )
    id_pairs = candidates.select(
        "later.line_id", F.col("earlier.line_id").alias("other_id")
    ).distinct()
    other_lines = lines.selectExpr(
        "line_id AS other_id", "line AS other", "first AS other_first"
    )
    text_pairs = (
        id_pairs.join(other_lines, "other_id")
        .join(lines, "line_id")
        .filter("other_first < first")
    )
    matches = text_pairs.filter(
        banded_distance(F.col("line"), F.col("other"), max_edits) <= max_edits
    )
    return materialize_as_parquet(
        matches.select(*_LINE_KEY, "first").distinct(), "line-variants"
    )
