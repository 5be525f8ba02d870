"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Uses adaptive prefix filtering (Wang, Li and Feng, 2012). With shingles globally ordered by ascending frequency, two
similar sets share a shingle within short prefixes, and share ``m`` shingles within prefixes that are ``m - 1`` longer.
Longer prefixes need more index entries but leave fewer candidates to verify, so each set uses the ``m`` with the
lowest estimated cost for its shingle frequencies.

1. Deduplicate documents with identical shingle sets, keeping a count of the copies.
2. Prune sets that have too many unique shingles to reach the threshold. This removes most sets.
3. Sort each remaining set's shingles by frequency and choose its ``m``. Sets of equal size that differ only in unique
   shingles, such as documents generated from a template, share a ``shape`` key and are deduplicated on it.
4. Assign each prefix shingle to a ``cell``, keyed by the first set whose prefix contains it. Each set is shuffled once
   per cell, which is far less than once per prefix shingle. Large cells are split into tiles of bounded size.
5. In each tile, count prefix matches and verify the candidates whose first common shingle belongs to that tile, so
   each pair is verified once. Verification compares only the differences from the tile's majority set. Tiles emit
   link counts and a spanning forest, never the individual pairs.

Lookup tables are materialized before joins so that adaptive query execution can split partitions skewed by hot keys.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinisort.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from clinisort.llm.components import connected_components
from clinisort.llm.documents import DOCUMENT_KEY, key_columns, pack_rows, unpack_rows
from clinisort.llm.shingles import shingle_set
from clinisort.operators.sizing import filter_by_ids, lookup_join, get_task_slots
from clinisort.sources.scratch import passing_scratch, materialize_as_parquet

MAX_MATCHES = 16
# A tile has two blocks, each limited to roughly this many sets or shingles, whichever is reached first.
BLOCK_SETS = 500
BLOCK_SHINGLES = 500_000
# Fraction of the hash space sampled in step 2, as a multiple of the allowed unique fraction (1 - threshold). Unique
# shingles outside the sample are not counted, which can delay pruning a set but never drops a link.
SCREENING_SURPLUS = 2

_NODE_TYPE = "struct<id: long, text_key: long, doc_id: long>"


def link_documents(
    documents: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their ``shingle_set`` is at least ``threshold``, in exact
    arithmetic. ``component_id`` is the smallest id in the row's connected component, and is null only if all ids in
    it are null. Duplicate rows are linked like any other copies. Null or blank text has no shingles and no links.
    """
    components_df = _build_components(documents, threshold, width)
    return components_df.selectExpr(
        "doc_id", "n_shingles", "root.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each ``link_documents`` component, preserving all columns."""
    roots_df = (
        _build_components(documents, threshold, width)
        .select("root.id", "root.text_key")
        .distinct()
    )
    deduped_df = (
        pack_rows(documents, *key_columns())
        .dropDuplicates(DOCUMENT_KEY)
        .join(roots_df, DOCUMENT_KEY, "semi")
    )
    return unpack_rows(deduped_df)


def _build_components(documents: DataFrame, threshold: float, width: int) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must lie in (0, 1] and width must be at least 1")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.select(*key_columns(), F.col("doc_id").cast("long"), "text")
    with passing_scratch(documents.sparkSession) as materialize_result:
        members_df = texts.select(
            F.struct(*DOCUMENT_KEY, "doc_id").alias("own"),
            shingle_set(width, share=0).alias("set"),
        )
        members_df = materialize_as_parquet(
            members_df.select("own", "set.digest", "set.n_shingles"), "set-members"
        )
        sets_df = members_df.filter("n_shingles > 0").groupBy("digest", "n_shingles")
        sets_df = sets_df.agg(F.min("own").alias("node"), F.count("*").alias("copies"))
        sets_df = materialize_as_parquet(
            sets_df.withColumn("number", F.monotonically_increasing_id()), "sets"
        )

        ordered_df = _order_shingles_by_frequency(
            texts,
            _prefilter_sets(texts, sets_df, min_jaccard, width),
            min_jaccard,
            width,
        )
        shapes_df = ordered_df.select("number", "shape").join(
            _link_shapes(ordered_df, min_jaccard), "shape"
        )
        results_df = sets_df.join(shapes_df, "number", "left")
        results_df = results_df.withColumn(
            "links",
            F.expr("coalesce(links + IF(is_clique, shape_copies - copies, 0), 0)"),
        )
        results_df = results_df.selectExpr(
            "digest", "IF(links > 0, root, node) AS root", "links + copies - 1 AS links"
        )
        linked_df = members_df.join(
            materialize_as_parquet(results_df, "set-results"), "digest", "left"
        )
        output_cols = (
            "own.doc_id",
            "n_shingles",
            "coalesce(root, own) AS root",
            "coalesce(links, 0) AS n_links",
        )
        return materialize_result(
            linked_df.selectExpr(*output_cols), "linked-documents"
        )


def _min_overlap(min_jaccard: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to reach ``min_jaccard``."""
    return F.expr(
        f"(n_shingles * {min_jaccard.numerator} + {min_jaccard.denominator - 1}) DIV {min_jaccard.denominator}"
    )


def _prefilter_sets(
    texts: DataFrame, sets_df: DataFrame, min_jaccard: Fraction, width: int
) -> DataFrame:
    """Drop sets whose sampled shingles already include too many unique ones to reach ``min_jaccard``."""
    sampled_df = texts.select(
        shingle_set(width, float(SCREENING_SURPLUS * (1 - min_jaccard))).alias("set")
    )
    postings_df = sampled_df.select(
        F.xxhash64("set.digest").alias("owner"), "set.shingles"
    )
    by_shingle = postings_df.select(
        "owner", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles_df = by_shingle.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    ).filter("owner = last")
    unique_counts_df = unique_shingles_df.groupBy("owner").agg(
        F.count("*").alias("unique")
    )
    with_counts_df = sets_df.withColumn("owner", F.xxhash64("digest")).join(
        unique_counts_df, "owner", "left"
    )
    candidates_df = with_counts_df.filter(
        F.col("n_shingles") - F.coalesce("unique", F.lit(0))
        >= _min_overlap(min_jaccard)
    )
    return materialize_as_parquet(
        candidates_df.select(sets_df.columns), "screened-sets"
    )


def _order_shingles_by_frequency(
    texts: DataFrame, sets_df: DataFrame, min_jaccard: Fraction, width: int
) -> DataFrame:
    """Sort each set's shared ``shingles`` rarest first, and add its minimum ``prefix`` length and required ``matches``.

    Shingles unique to one set in ``sets_df`` would sort first and never match, so they are counted but not stored.
    """
    shingled_df = filter_by_ids(
        texts, sets_df.select("node.id").distinct(), "left_semi"
    ).select(shingle_set(width).alias("set"))
    shingled_df = (
        shingled_df.select("set.digest", "set.shingles")
        .dropDuplicates(["digest"])
        .join(sets_df, "digest")
    )
    postings_df = materialize_as_parquet(
        shingled_df.select("number", "shingles"), "shingles"
    )
    postings_df = postings_df.select("number", F.explode("shingles").alias("shingle"))
    frequencies_df = (
        postings_df.groupBy("shingle")
        .agg((F.count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    shared_by_set = postings_df.join(
        materialize_as_parquet(frequencies_df, "frequencies"), "shingle"
    ).groupBy("number")
    ordered_df = shared_by_set.agg(
        F.sort_array(F.collect_list(F.struct("others", "shingle"))).alias("shared")
    )
    ordered_df = ordered_df.join(sets_df, "number").select(
        *(name for name in sets_df.columns if name != "digest"),
        (F.size("shared") - _min_overlap(min_jaccard) + 1).cast("int").alias("prefix"),
        F.col("shared.shingle").alias("shingles"),
        F.col("shared.others").alias("others"),
    )
    match_count = optimal_match_count(F.col("others"), F.col("prefix"))
    shape_key = F.struct(
        *(
            F.xxhash64(F.lit(half), "n_shingles", "shingles").alias(half)
            for half in ("high", "low")
        )
    )
    ordered_df = ordered_df.filter("prefix > 0").withColumns(
        {"matches": match_count, "shape": shape_key}
    )
    return materialize_as_parquet(ordered_df.drop("others"), "ordered-sets")


def optimal_match_count(frequencies: Column, prefix: Column) -> Column:
    """Choose the number of required prefix matches that minimizes the estimated cost.

    ``frequencies`` holds the number of other sets containing each shingle, in ascending order. Requiring m matches
    scans the index entries of ``prefix + m - 1`` shingles. This yields at most one candidate per m entries, and
    the cost of verifying a candidate is roughly the length of the probing set.
    """

    def count_entries(length: Column) -> Column:
        return F.aggregate(
            F.slice(frequencies, 1, length), F.lit(0.0), lambda acc, count: acc + count
        )

    def extend_prefix(best: Column, match_count: Column) -> Column:
        n_entries = best["entries"] + F.element_at(
            frequencies, prefix + match_count - 1
        )
        cost = n_entries + n_entries / match_count * F.size(frequencies)
        best_count = F.when(cost < best["cost"], match_count).otherwise(best["matches"])
        return F.struct(
            n_entries.alias("entries"),
            F.least(cost, best["cost"]).alias("cost"),
            best_count.alias("matches"),
        )

    initial_state = F.struct(
        count_entries(prefix - 1).alias("entries"),
        F.lit(float("inf")).alias("cost"),
        F.lit(1).alias("matches"),
    )
    match_counts = F.sequence(
        F.lit(1), F.least(F.lit(MAX_MATCHES), F.size(frequencies) - prefix + 1)
    )
    return F.aggregate(match_counts, initial_state, extend_prefix)["matches"]


def _link_shapes(ordered_df: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return each shape's ``root``, its count of ``links`` to rows of other shapes, and whether it is a clique."""
    representative = F.min_by(
        F.struct(*ordered_df.drop("shape", "copies").columns), "node"
    ).alias("first")
    shapes_df = ordered_df.groupBy("shape").agg(
        representative, F.sum("copies").alias("copies")
    )
    shapes_df = materialize_as_parquet(
        shapes_df.select("shape", "copies", "first.*"), "shapes"
    )
    forest_df = materialize_as_parquet(
        _join_tiles(shapes_df.drop("shape"), min_jaccard), "forest"
    )
    link_counts_df = forest_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = shapes_df.join(link_counts_df, "node", "left").join(
        connected_components(forest_df.drop("links")), "node", "left"
    )
    overlap = F.size("shingles").cast("long")
    linked_df = linked_df.select(
        "shape",
        F.coalesce("root", "node").alias("root"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.col("copies").alias("shape_copies"),
        (
            overlap * min_jaccard.denominator
            >= (2 * F.col("n_shingles") - overlap) * min_jaccard.numerator
        ).alias("is_clique"),
    )
    return materialize_as_parquet(linked_df, "linked-shapes")


def _join_tiles(ordered_df: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Join sets within each tile, returning each linked ``node`` with its tile-local ``root`` and ``links`` count."""
    prefixes_df = ordered_df.select(
        "number",
        "n_shingles",
        F.posexplode(F.slice("shingles", 1, F.col("prefix"))).alias(
            "position", "shingle"
        ),
    )
    cells_df = (
        prefixes_df.groupBy("shingle")
        .agg(F.min("number").alias("cell"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    assignments_df = prefixes_df.join(
        materialize_as_parquet(cells_df, "cells"), "shingle"
    ).groupBy("cell", "number", "n_shingles")
    assignments_df = materialize_as_parquet(
        assignments_df.agg(F.collect_list("position").alias("owned")), "visits"
    )
    n_blocks = F.ceil(
        F.greatest(
            F.count("*") / BLOCK_SETS,
            F.least(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*")),
        )
    )
    large_cells_df = (
        assignments_df.groupBy("cell")
        .agg(n_blocks.alias("blocks"))
        .filter("blocks > 1")
    )
    assignments_df = lookup_join(
        assignments_df.drop("n_shingles"), large_cells_df, "cell", "left", "number"
    ).fillna(1, "blocks")

    tiled_df = assignments_df.join(ordered_df, "number").withColumn(
        "block", F.pmod(F.xxhash64("number"), F.col("blocks"))
    )
    tiled_df = tiled_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tiled_df = tiled_df.withColumns(
        {"probing": F.least("block", "other"), "indexed": F.greatest("block", "other")}
    )
    spark = ordered_df.sparkSession
    tile_key = ["cell", "probing", "indexed"]
    n_partitions = max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    by_tile = (
        tiled_df.drop("blocks", "other", "number")
        .repartition(n_partitions, *tile_key)
        .groupBy(tile_key)
    )
    return by_tile.applyInArrow(
        lambda tile: _join_tile(tile, min_jaccard),
        f"node {_NODE_TYPE}, root {_NODE_TYPE}, links long",
    )


def _join_tile(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    tile = tile.take(pc.sort_indices(pc.struct_field(tile["node"], "id")))
    copies = tile["copies"].to_numpy()
    roots = np.arange(tile.num_rows)
    link_counts = np.zeros(tile.num_rows, np.int64)
    for probe_idx, neighbours in _TileIndex(tile, min_jaccard).links():
        link_counts[probe_idx] += copies[neighbours].sum()
        link_counts[neighbours] += copies[probe_idx]
        roots_to_merge = np.unique(roots[np.append(neighbours, probe_idx)])
        if len(roots_to_merge) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table(
        {"node": tile["node"], "root": tile["node"].take(roots), "links": link_counts}
    ).filter(link_counts > 0)


def _diff_from_majority(
    shingles: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference from the majority set, as flattened shingles and per-set counts.

    The majority set holds the shingles found in more than half of the sets. Near-duplicates have small differences,
    and the total size of all differences never exceeds the input size.
    """
    set_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    majority_mask = 2 * np.bincount(shingles) > len(lengths)
    majority_shingles = np.flatnonzero(majority_mask).astype(shingles.dtype)
    in_majority = majority_mask[shingles]
    is_missing = np.ones((len(lengths), len(majority_shingles)), bool)
    is_missing[
        set_ids[in_majority], np.searchsorted(majority_shingles, shingles[in_majority])
    ] = False
    missing_set_ids, missing_shingle_idx = np.nonzero(is_missing)
    deviation_set_ids = np.concatenate([set_ids[~in_majority], missing_set_ids])
    deviations = np.concatenate(
        [shingles[~in_majority], majority_shingles[missing_shingle_idx]]
    )
    return deviations[np.argsort(deviation_set_ids, kind="stable")], np.bincount(
        deviation_set_ids, minlength=len(lengths)
    )


class _TileIndex:
    """Inverted index over one block's longest prefixes, probed by the other block.

    An entry's level is the smallest match count m whose prefix includes that entry.
    """

    def __init__(self, tile: pa.Table, min_jaccard: Fraction):
        self.least = min_jaccard
        self.owned = tile["owned"].to_numpy()
        self.sizes = tile["n_shingles"].to_numpy()
        self.prefixes = tile["prefix"].to_numpy()
        self.matches = tile["matches"].to_numpy()
        self.probing, self.indexed = (
            pc.equal(tile["block"], tile[side]).to_numpy()
            for side in ("probing", "indexed")
        )
        shingle_lists = tile["shingles"].combine_chunks()
        encoded = shingle_lists.flatten().dictionary_encode()
        self.shingles = encoded.indices.to_numpy()
        self.lengths = shingle_lists.value_lengths().to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self.marks = np.zeros(len(encoded.dictionary), np.int32)
        self.deviations, self.deviation_counts = _diff_from_majority(
            self.shingles, self.lengths
        )
        self.deviation_starts = lengths_to_offsets(self.deviation_counts)

        max_prefix_lengths = (
            np.minimum(self.prefixes + self.matches.max() - 1, self.lengths)
            * self.indexed
        )
        entries = concat_ranges(self.offsets[:-1], max_prefix_lengths)
        set_ids = np.repeat(np.arange(tile.num_rows), max_prefix_lengths)
        sort_order = np.argsort(self.shingles[entries])
        self.entry_owners = set_ids[sort_order]
        self.entry_levels = (
            entries - self.offsets[set_ids] - self.prefixes[set_ids] + 2
        )[sort_order]
        self.list_lengths = np.bincount(
            self.shingles[entries], minlength=len(self.marks)
        )
        self.list_starts = lengths_to_offsets(self.list_lengths)

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        for probe_idx in np.flatnonzero(self.probing):
            shingles = self.shingles[
                self.offsets[probe_idx] : self.offsets[probe_idx + 1]
            ]
            candidates = self._candidates(
                probe_idx,
                shingles[: self.prefixes[probe_idx] + self.matches[probe_idx] - 1],
            )
            if len(candidates):
                overlaps = self._overlaps(probe_idx, candidates)
                yield probe_idx, candidates[
                    self._reaches(
                        overlaps,
                        self.sizes[probe_idx] + self.sizes[candidates] - overlaps,
                    )
                ]

    def _candidates(self, probe_idx: int, prefix: np.ndarray) -> np.ndarray:
        entries = concat_ranges(self.list_starts[prefix], self.list_lengths[prefix])
        in_prefix = self.entry_levels[entries] <= self.matches[probe_idx]
        matched_set_ids = self.entry_owners[entries[in_prefix]]
        positions = np.repeat(np.arange(len(prefix)), self.list_lengths[prefix])
        first_match_pos = np.full(len(self.sizes), len(prefix))
        np.minimum.at(first_match_pos, matched_set_ids, positions[in_prefix])
        is_owned = np.zeros(len(prefix) + 1, bool)
        is_owned[self.owned[probe_idx]] = True
        is_candidate = is_owned[first_match_pos] & (
            np.bincount(matched_set_ids, minlength=len(self.sizes))
            >= self.matches[probe_idx]
        )
        is_candidate &= self._reaches(
            np.minimum(self.sizes, self.sizes[probe_idx]),
            np.maximum(self.sizes, self.sizes[probe_idx]),
        )
        return np.flatnonzero(
            is_candidate[:probe_idx] if self.indexed[probe_idx] else is_candidate
        )

    def _overlaps(self, probe_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of the probing set with each candidate.

        Two sets differ in a shingle if and only if exactly one of them deviates from the majority set on it.
        """
        starts = self.deviation_starts
        counts = self.deviation_counts
        probe_deviations = self.deviations[starts[probe_idx] : starts[probe_idx + 1]]
        self.marks[probe_deviations] = 1
        candidate_deviations = self.deviations[
            concat_ranges(starts[candidates], counts[candidates])
        ]
        diff_sizes = (
            counts[probe_idx]
            + counts[candidates]
            - 2
            * segment_sums(
                self.marks[candidate_deviations], lengths_to_offsets(counts[candidates])
            )
        )
        self.marks[probe_deviations] = 0
        return (self.lengths[probe_idx] + self.lengths[candidates] - diff_sizes) // 2

    def _reaches(self, overlaps: np.ndarray, union_sizes: np.ndarray) -> np.ndarray:
        return overlaps * self.least.denominator >= union_sizes * self.least.numerator
