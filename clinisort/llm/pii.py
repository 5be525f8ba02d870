"""Pseudonymize PII with surrogates that preserve readability and referential integrity.

Each entity maps to one unique surrogate across the corpus, regardless of formatting. Candidate surrogates are
generated from a key for each distinct entity, and rejected if they collide with a real value in the corpus or with
another entity's surrogate. Unassigned entities are retried until all have a surrogate.
"""

import hashlib
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinisort.llm.arrays import apply_text_udf
from clinisort.llm.documents import DOCUMENT_KEY, key_columns, pack_rows, unpack_rows
from clinisort.llm.pii_detection import PII_PREFILTER_PATTERN, find_mentions
from clinisort.llm.surrogates import generate_surrogate, format_surrogate
from clinisort.sources.scratch import passing_scratch, materialize_as_parquet

# Number of candidate surrogates generated per entity in each retry round.
RETRY_BATCH_SIZE = 8

_SPAN_ARROW_FIELDS = {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
_SPAN_DDL = "start: int, end: int, kind: string"


def replace_pii(documents: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace PII throughout ``text`` with surrogates, adding their kinds and code point spans as ``entities``.

    Detects e-mail addresses, phone, card, bank account and social security numbers, IP addresses, access keys,
    password and token assignments, and person names that follow a title or start with a common given name.

    The same ``key`` maps an entity to the same surrogate in every corpus, barring collisions. The default key is a
    digest of all detected entities, so reruns are deterministic and reproducing the key requires knowing them all.

    Null text and text without PII are unchanged and have empty ``entities``. Duplicate rows get the same result.
    Scratch tables containing real values are deleted before this function returns.
    """
    with passing_scratch(documents.sparkSession) as persist_result:
        detected = apply_text_udf(
            _detect_mentions,
            f"array<struct<{_SPAN_DDL}, value: string, gender: string>>",
        )
        mentions = documents.select(*key_columns(), detected.alias("found")).select(
            *DOCUMENT_KEY, F.inline("found")
        )
        mentions = materialize_as_parquet(mentions, "mentions")
        entities = materialize_as_parquet(
            mentions.groupBy("kind", "value").agg(F.min("gender").alias("gender")),
            "entities",
        )
        surrogates = assign_surrogates(
            entities, _derive_key(entities) if key is None else key
        )
        edits = F.sort_array(
            F.collect_set(F.struct(*_SPAN_ARROW_FIELDS, "surrogate"))
        ).alias("edits")
        edits = persist_result(
            mentions.join(surrogates, ["kind", "value"])
            .groupBy(DOCUMENT_KEY)
            .agg(edits),
            "surrogate-edits",
        )

    # A cheap prefilter rules out most rows, which skip the shuffle. Only the rest are joined with their edits.
    rows = pack_rows(
        documents,
        *key_columns(),
        apply_text_udf(_may_contain_pii, "boolean").alias("suspicious"),
    )
    joined = rows.filter("suspicious").join(edits, DOCUMENT_KEY, "left")
    text_to_edit = F.when(F.col("edits").isNotNull(), F.make_valid_utf8("row.text"))
    edited = joined.select(
        "row", _rewrite_text(text_to_edit, F.col("edits")).alias("new")
    )
    combined = edited.unionByName(
        rows.filter("NOT suspicious").select("row"), allowMissingColumns=True
    )
    return unpack_rows(
        combined,
        text=F.coalesce("new.text", "row.text"),
        entities=F.coalesce("new.entities", F.array()),
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return each entity's ``kind`` and ``value`` with a unique ``surrogate`` that matches no real value."""

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, genders: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(column.to_pylist() for column in (kinds, values, genders, attempts))
        )
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    pending = entities
    reserved = entities.select(F.col("value").alias("surrogate"))
    assignments = []
    for last_attempt in count(0, RETRY_BATCH_SIZE):
        attempts = F.explode(
            F.sequence(
                F.lit(max(last_attempt - RETRY_BATCH_SIZE + 1, 0)), F.lit(last_attempt)
            )
        )
        candidates = pending.withColumn("attempt", attempts)
        candidates = candidates.withColumn(
            "surrogate", generate_candidates("kind", "value", "gender", "attempt")
        )
        available = materialize_as_parquet(candidates, "proposals").join(
            reserved, "surrogate", "anti"
        )
        deduplicated = available.groupBy("surrogate").agg(
            F.min(F.struct("attempt", "kind", "value")).alias("claim")
        )
        accepted = deduplicated.groupBy("claim.kind", "claim.value").agg(
            F.min_by("surrogate", "claim.attempt").alias("surrogate")
        )
        assignments.append(materialize_as_parquet(accepted, "surrogates"))
        reserved = reserved.union(assignments[-1].select("surrogate"))
        pending = materialize_as_parquet(
            pending.join(assignments[-1], ["kind", "value"], "anti"), "refused-entities"
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)


def _may_contain_pii(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)


def _detect_mentions(texts: pa.Array) -> pa.Array:
    mentions = [[] for _ in range(len(texts))]
    candidate_indices = np.flatnonzero(_may_contain_pii(texts))
    for i, text in zip(candidate_indices, texts.take(candidate_indices).to_pylist()):
        mentions[i] = find_mentions(text)
    return pa.array(
        mentions,
        pa.list_(
            pa.struct(
                {**_SPAN_ARROW_FIELDS, "value": pa.string(), "gender": pa.string()}
            )
        ),
    )


def _derive_key(entities: DataFrame) -> bytes:
    hashes = [F.bit_xor(F.xxhash64(F.lit(salt), "kind", "value")) for salt in range(4)]
    return hashlib.sha256(repr(tuple(entities.agg(*hashes).first())).encode()).digest()


def _rewrite_text(text: Column, edits: Column) -> Column:
    @F.arrow_udf(f"text string, entities array<struct<{_SPAN_DDL}>>")
    def rewrite(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        results = [
            _apply_edits(*row) if row[1] else (None, [])
            for row in zip(texts.to_pylist(), edit_lists.to_pylist())
        ]
        return pa.array(
            results,
            pa.struct(
                {
                    "text": pa.string(),
                    "entities": pa.list_(pa.struct(_SPAN_ARROW_FIELDS)),
                }
            ),
        )

    return rewrite(text, edits)


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    pieces, spans, cursor, offset = [], [], 0, 0
    for edit in edits:
        start, end = edit["start"], edit["end"]
        replacement = format_surrogate(edit["surrogate"], edit["kind"], text[start:end])
        pieces += [text[cursor:start], replacement]
        spans.append((start + offset, start + offset + len(replacement), edit["kind"]))
        cursor = end
        offset = offset + len(replacement) - (end - start)
    return "".join([*pieces, text[cursor:]]), spans
