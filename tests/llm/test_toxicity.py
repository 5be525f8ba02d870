"""Tests for the abuse grammar and toxicity model training. All abusive sentences are synthetic test data."""

import random
import string
from collections import Counter

import numpy as np
import pytest

from clinisort.llm import abuse_grammar as grammar
from clinisort.llm import queries, toxicity
from clinisort.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.comparison import collect_sorted_rows, run_sql
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    build_edge_case_documents,
    collect_records,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("clause", "weight"),
    [
        ("a fine day", 0),
        ("what an idiot", 1),
        ("you are an idiot", 2),
        ("idiot that you are", 2),
        ("you know the old story about an idiot", 1),
        ("you stupid idiot", 4),
        ("you are not an idiot", 2 * grammar.NEGATED),
        ("not now , idiot", 1),
        ("the witness said you are an idiot", 2 * grammar.REPORTED),
        ('the word " idiot " is rude , moron', grammar.REPORTED + 1),
        ("i will kill you", 2 * grammar.INTENDED),
        ("i will never hurt you", 2 * grammar.INTENDED * grammar.NEGATED),
        ("kill the process", 0.02),
    ],
)
def test_clause_score_weights_matches_by_context(clause, weight):
    model = ToxicityModel()
    assert model.machine.score(map(model.classify, clause.split())) == pytest.approx(
        weight
    )


def test_default_model_scores_at_clause_level(spark):
    toxic = [
        "You are an idiot.",
        "Nice day. I'll kill you!",
        "Du Trottel",
        "x " * 50_000 + ". You worthless MORON",
    ]
    benign = [
        "You aren't an idiot.",
        "He said you are an idiot.",
        "Kill the process.",
        "Take the idiom. You won.",
    ]
    scored = collect_records(
        score_toxicity(
            create_documents_df(spark, list(enumerate(toxic + benign))), ToxicityModel()
        )
    )
    assert {
        row["text"] for row in scored if row["score"] >= queries.TOXICITY_THRESHOLD
    } == set(toxic)
    (clause,) = next(row["clauses"] for row in scored if row["doc_id"] == 1)
    assert toxic[1][clause["start"] : clause["end"]] == " I'll kill you"


def test_fit_learns_toxic_stem_and_ignores_incidental_shared_words(spark):
    rng, rows = random.Random(5), []
    shared_words = [f"unusual{letter}" for letter in "abcdefgh"]
    for doc_id in range(300):
        insults = (
            [f"grumb{rng.choice(['ax', 'ix', 'ux', 'ex'])}" for _ in range(3)]
            if doc_id % 8 == 0
            else []
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    words(rng, 40)
                    + insults
                    + (shared_words if insults and doc_id < 20 else [])
                ),
            )
        )
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (8, 0),
        (9000, 1),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, rows + build_edge_case_documents()), "toxic", "term"
    )
    model = fit_toxicity(df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"grumb*"}
    unseen_df = create_documents_df(
        spark, [(1, "kamo grumbox mira grumbyx"), (2, "kamo grumb unusuala")]
    )
    assert [
        score >= queries.TOXICITY_THRESHOLD
        for _, score in collect_sorted_rows(
            score_toxicity(unseen_df, model), "doc_id", "score"
        )
    ] == [
        True,
        False,
    ]


def generate_long_passage(rng: random.Random) -> list[str]:
    """Generate random non-toxic words that together yield thousands of distinct stems."""
    return ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(400)]


def fit_with_background_texts(
    spark, rng: random.Random, toxic_texts: list[list[str]]
) -> ToxicityModel:
    """Fit on ``toxic_texts`` plus 300 background texts, every eighth of which contains variants of one toxic stem."""
    labelled = [(text, 1) for text in toxic_texts]
    for n in range(300):
        insults = (
            [f"grumb{rng.choice(['ax', 'ix', 'ux', 'ex'])}" for _ in range(3)]
            if n % 8 == 0
            else []
        )
        labelled.append((words(rng, 300) + insults, int(bool(insults))))
    df = create_documents_df(
        spark, [(n, " ".join(text)) for n, (text, _) in enumerate(labelled)]
    )
    return fit_toxicity(
        df,
        spark.createDataFrame(
            [(n, toxic) for n, (_, toxic) in enumerate(labelled)], LABEL_SCHEMA
        ),
    )


def test_fit_counts_near_duplicates_of_long_toxic_text_once(spark):
    rng = random.Random(6)
    passage = generate_long_passage(rng)
    model = fit_with_background_texts(
        spark, rng, [[*passage[:n], *words(rng, 1), *passage[n:]] for n in range(150)]
    )
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"grumb*"}
    unseen_df = create_documents_df(
        spark,
        [
            (1, "kamo grumbox mira grumbyx"),
            (2, " ".join(passage[:50])),
            (3, "kamo mira"),
        ],
    )
    assert collect_sorted_rows(
        score_toxicity(unseen_df, model).filter(
            f"score >= {queries.TOXICITY_THRESHOLD}"
        ),
        "doc_id",
    ) == [(1,)]


def test_fit_learns_stem_ranked_below_many_frequent_terms_regardless_of_page_size(
    spark, monkeypatch
):
    def fit() -> ToxicityModel:
        rng = random.Random(7)
        passage = generate_long_passage(rng)
        return fit_with_background_texts(
            spark, rng, [passage + words(rng, 200) for _ in range(120)]
        )

    paginated_model = fit()
    assert "grumb*" in paginated_model.insults
    monkeypatch.setattr(toxicity, "PAGE_TERMS", 1_000_000)
    assert fit() == paginated_model


def test_held_out_precision_and_recall(spark, sample):
    labels = dict(
        collect_sorted_rows(run_sql(sample, "SELECT doc_id, toxic FROM labels"))
    )
    scored = collect_records(queries.toxicity_scores(spark, sample).filter("held_out"))
    pairs = np.array(
        [
            (row["predicted"], labels[row["doc_id"]])
            for row in scored
            if row["doc_id"] in labels
        ]
    )
    true_positives = (pairs.sum(axis=1) == 2).sum()
    assert (
        true_positives / pairs[:, 0].sum() >= 0.9
        and true_positives / pairs[:, 1].sum() >= 0.7
    )


def test_scoring_handles_edge_case_documents(spark):
    rows = build_edge_case_documents()
    scored = collect_records(
        score_toxicity(
            with_conflicting_columns(create_documents_df(spark, rows), "score"),
            ToxicityModel(),
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in scored) == Counter(rows)
    assert all(0 < row["score"] < 0.05 and row["clauses"] == [] for row in scored)
    assert_extra_columns_preserved(scored)


def test_fit_returns_default_model_when_a_class_is_missing(spark):
    assert (
        fit_toxicity(
            create_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
        )
        == ToxicityModel()
    )
    assert (
        fit_toxicity(
            create_documents_df(spark, [(1, "fine")]),
            spark.createDataFrame([(1, 0)], LABEL_SCHEMA),
        )
        == ToxicityModel()
    )
    assert score_toxicity(create_documents_df(spark, []), ToxicityModel()).isEmpty()


def test_fit_handles_labelled_texts_without_words(spark):
    model = fit_toxicity(
        create_documents_df(spark, [(1, ""), (2, "12")]),
        spark.createDataFrame([(1, 0), (2, 1)], LABEL_SCHEMA),
    )
    assert model.insults == ToxicityModel().insults
