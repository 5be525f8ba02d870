"""Tests that BPE encoding via the word table matches running the tokenizer on full texts."""

import hashlib
import os
import random
import struct
from collections import Counter

import pytest

from clinisort.llm import bpe, queries
from tests.comparison import collect_sorted_rows, run_sql
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    build_edge_case_documents,
    collect_records,
    with_conflicting_columns,
)
from tests.sessions import configured

# Synthetic texts that exercise edge cases in whitespace splitting.
EDGE_CASE_TEXTS = [
    "It's 12.50, isn't it?  THEY'LL\tsee\r\n\vthe\fend ",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endof text|>",
    "é e ́ İstanbul. ΟΔΟΣ ΟΔΟΣ. ǅ ﬁ",
    "no break line　wide\x85next\x1cfile​zero",
    "漢字かな 한글 👩‍👩‍👧 " + "z" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.load_production_tokenizer(spark)


def test_token_digests_match_tokenizer(spark, sample, tokenizer):
    expected = []
    for doc_id, text in collect_sorted_rows(
        run_sql(sample, "SELECT doc_id, text FROM documents")
    ):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(queries.token_digests(spark, sample)) == expected


@pytest.mark.parametrize("common_words", [0, 40])
def test_edge_cases_match_tokenizer_with_shuffle_and_small_batches(
    spark, tokenizer, monkeypatch, common_words
):
    monkeypatch.setattr(bpe, "JOINED_AT_ONCE", 50)
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices("".join(EDGE_CASE_TEXTS)[:200], k=40)) for _ in range(60)
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + random_texts), *build_edge_case_documents()]
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "ids", "rare", "decoded"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        encoded_df = bpe.encode(df, tokenizer, common_words)
        actual = collect_records(
            bpe.decode(encoded_df.selectExpr("*", "ids AS kept_ids"), tokenizer)
        )
    expected = [
        (doc_id, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids))
        for doc_id, text in rows
    ]
    assert Counter(
        (row["doc_id"], tuple(row["kept_ids"])) for row in actual
    ) == Counter(expected)
    for row in actual:
        assert row["decoded"] == tokenizer.decode(
            row["kept_ids"], skip_special_tokens=False
        )
        assert row["packed_ids"] == struct.pack(
            f"<{len(row['kept_ids'])}I", *row["kept_ids"]
        )
    assert_extra_columns_preserved(actual)


def test_word_table_has_one_row_per_word(spark, tokenizer):
    word_table_df = bpe.build_word_table(
        create_documents_df(spark, [(1, "to be or"), (2, "not to be")]), tokenizer
    )
    assert collect_sorted_rows(word_table_df, "word", "count") == [
        ("be", 2),
        ("not", 1),
        ("or", 1),
        ("to", 2),
    ]


def test_decode_skips_unknown_and_null_ids(spark, tokenizer):
    encoded_df = spark.createDataFrame(
        [(1, [320, None, 10**6, 49407]), (2, None), (3, [])],
        "doc_id long, ids array<int>",
    )
    assert collect_sorted_rows(bpe.decode(encoded_df, tokenizer)) == [
        (1, "a</w> <|endoftext|>"),
        (2, ""),
        (3, ""),
    ]


def test_handles_empty_input(spark, tokenizer):
    assert bpe.decode(
        bpe.encode(create_documents_df(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="end-of-word suffix"):
        bpe.load_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
