"""Tests for fingerprints based on a homomorphic multiset hash."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinisort.llm import fingerprints as fp
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    build_edge_case_documents,
    collect_records,
    with_conflicting_columns,
)


def compute_reference_fingerprint(text: str | None) -> str:
    lanes = np.zeros(fp.LANES, np.int64)
    for paragraph in filter(None, re.split("[\r\n]", text or "")):
        digests = b"".join(
            hashlib.sha512(f"{salt}:{paragraph}".encode()).digest() for salt in range(2)
        )
        lanes += np.frombuffer(digests, ">u2").astype(np.int64) - 2**15
    return (lanes % 2**32).astype(">u4").tobytes().hex()


def test_edge_case_fingerprints_match_reference(spark):
    rows = build_edge_case_documents()
    result_df = fp.fingerprint_documents(
        with_conflicting_columns(create_documents_df(spark, rows), "fingerprint")
    )
    actual = collect_records(result_df)
    assert Counter((row["doc_id"], row["fingerprint"]) for row in actual) == Counter(
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    )
    assert_extra_columns_preserved(actual)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert fp.fingerprint_documents(create_documents_df(spark, [])).isEmpty()


def test_fingerprint_ignores_paragraph_order_but_not_multiplicity(spark):
    texts = ["one\ntwo", "two\r\n\r\none\n", "one\ntwo\ntwo", "one two"]
    actual = collect_sorted_rows(
        fp.fingerprint_documents(create_documents_df(spark, list(enumerate(texts)))),
        "doc_id",
        "fingerprint",
    )
    assert (
        actual[0][1] == actual[1][1]
        and len({fingerprint for _, fingerprint in actual}) == 3
    )


def test_updates_stored_fingerprint_incrementally(spark):
    stored = fp.from_hex(F.lit(compute_reference_fingerprint("a\nb\nb\nc")))
    updated = fp.delete_paragraphs(
        fp.insert_paragraphs(stored, F.lit(["d", None])), F.lit(["b", "a"])
    )
    assert spark.range(1).select(fp.to_hex(updated)).first()[
        0
    ] == compute_reference_fingerprint("d\nc\nb")


def test_group_fingerprint_ignores_document_boundaries(spark):
    rows = [
        (1, "a\nb", None, "x"),
        (2, "c", None, "x"),
        (3, "c\nb\na", None, None),
        (4, None, None, None),
    ]
    groups_df = fp.fingerprint_groups(create_documents_df(spark, rows), "source")
    assert dict(collect_sorted_rows(groups_df)) == dict.fromkeys(
        ["x", None], compute_reference_fingerprint("a\nb\nc")
    )


def test_similarity_approximates_paragraph_overlap(spark):
    def build_text(trial: int, start: int) -> str:
        return "\n".join(f"paragraph {n} of {trial}" for n in range(start, start + 20))

    pairs = [
        (shift, build_text(trial, 0), build_text(trial, shift))
        for shift in (0, 5, 10, 20)
        for trial in range(25)
    ]
    df = spark.createDataFrame(
        [*pairs, (-1, None, ""), (-2, "", "a")], "shift int, text string, own string"
    )
    mean_similarity = dict(
        collect_sorted_rows(
            fp.compare_versions(df, new="own").groupBy("shift").agg(F.avg("near_new"))
        )
    )
    assert (mean_similarity[0], mean_similarity[-1], mean_similarity[-2]) == (1, 1, 0)
    assert [
        mean_similarity[5],
        mean_similarity[10],
        mean_similarity[20],
    ] == pytest.approx([0.75, 0.5, 0], abs=0.08)
