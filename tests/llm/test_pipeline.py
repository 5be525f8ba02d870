"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clinisort.sources.scratch import materialize_as_parquet
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    build_edge_case_documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

RESULT_COLUMNS = (
    "score",
    "lang_pred",
    "size",
    "target",
    "copies",
    "copy",
    "n_lines",
    "document",
)


def build_corpus() -> list[tuple]:
    rng = random.Random(11)
    rows = [
        (n, generate_text(rng, 120, lang), lang, f"s{n % 4}")
        for n, lang in enumerate(["aa", "bb", "cc"] * 10)
    ]
    boilerplate = "kamo shira toki mira sato riko"
    return [
        *rows,
        (100, rows[0][1], "aa", "s0"),
        (101, f"{rows[1][1]} ungver lichach", "bb", "s1"),
        (102, f"{boilerplate}\n{generate_text(rng, 20)}", None, None),
        (103, f"{generate_text(rng, 20)}\n{boilerplate}!", "aa", "s2"),
        *build_edge_case_documents(),
    ]


def test_each_stage_produces_expected_output(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, build_corpus()), *RESULT_COLUMNS
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize_as_parquet(stage(spark, docs_df, ""), name)
        rows_by_stage[name] = collect_records(docs_df)
        assert name == "bpe" or docs_df.dtypes == input_df.dtypes
        assert_extra_columns_preserved(rows_by_stage[name])
        assert {
            row[column] for row in rows_by_stage[name] for column in RESULT_COLUMNS
        } == {"extra"}
    id_counts = {
        name: Counter(row["doc_id"] for row in rows)
        for name, rows in rows_by_stage.items()
    }

    assert Counter(row[0] for row in build_corpus()) - id_counts[
        "language_id"
    ] == Counter([9000, 9001, 9002, 9005, 9006, None])
    assert [
        row["lang"] for row in rows_by_stage["language_id"] if row["doc_id"] == 102
    ] == ["aa"]
    assert id_counts["language_id"] - id_counts["line_dedup"] == Counter([100])
    assert all(
        row["n_chars"] == len(row["text"]) and not row["text"].endswith("!")
        for row in rows_by_stage["line_dedup"]
    )
    assert id_counts["line_dedup"] - id_counts["near_duplicates"] == Counter(
        [101, 9004]
    )
    word_counts = {
        name: sum(
            len(brute_force.WORD_PATTERN.findall(row["text"]))
            for row in rows_by_stage[name]
        )
        for name in list(rows_by_stage)[2:4]
    }
    assert (
        max(id_counts["source_mix"].values()) >= 2
        and word_counts["near_duplicates"] < word_counts["source_mix"]
    )
    assert id_counts["bpe"] == id_counts["source_mix"]
    assert all(
        len(row["packed_ids"]) == 4 * row["n_tokens"] == 4 * len(row["decoded"].split())
        for row in rows_by_stage["bpe"]
    )


def test_language_stage_drops_unknown_languages(spark):
    rng = random.Random(12)
    labelled_rows = build_corpus()[:30]
    # The gibberish text and the token value are synthetic test data.
    unknown_language_texts = [
        "Η γρήγορη καφέ αλεπού πηδά πάνω από τον σκύλο",
        "Nopea ruskea kettu hyppää laiskan koiran yli ja juoksee metsään. " * 5,
        " ".join("".join(rng.choices("kmrshtaio", k=6)) for _ in range(100)),
    ]
    known_language_texts = [
        generate_text(rng, word_count, lang)
        for lang in ("aa", "bb", "cc")
        for word_count in (1, 5, 500)
    ]
    known_language_texts += [
        generate_text(rng, 300).upper(),
        f"{generate_text(rng, 15)} token=0123456789abcdef",
    ]
    docs_df = create_documents_df(
        spark,
        [
            *labelled_rows,
            *enumerate(unknown_language_texts + known_language_texts, 100),
        ],
    )
    actual = collect_records(corpus_pipeline.keep_known_languages(spark, docs_df, ""))
    assert Counter(row["text"] for row in actual) == Counter(
        [row[1] for row in labelled_rows] + known_language_texts
    )


@pytest.mark.parametrize(
    ("name", "copies_of_repeated_row"),
    [("line_dedup", 2), ("near_duplicates", 1), ("bpe", 2)],
)
def test_downstream_stage_preserves_edge_case_rows(spark, name, copies_of_repeated_row):
    docs_df = create_documents_df(spark, build_edge_case_documents()).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    id_counts = Counter(
        row["doc_id"]
        for row in collect_records(
            dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
        )
    )
    assert id_counts == Counter(
        dict.fromkeys(range(9000, 9007), 1)
        | {9004: 1 + copies_of_repeated_row, None: 2}
    )


def test_mix_stage_emits_null_source_edge_case_rows_once_or_twice(spark):
    input_counts = Counter(build_edge_case_documents())
    mixed_df = corpus_pipeline.mix_to_target_weights(
        spark, create_documents_df(spark, build_edge_case_documents()), ""
    )
    output_counts = Counter(
        (row["doc_id"], row["text"]) for row in collect_records(mixed_df)
    )
    assert input_counts <= output_counts <= input_counts + input_counts


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and {"doc_id", "packed_ids", "n_tokens"} <= set(
        result_df.columns
    )
