"""Toxicity scoring with a weighted finite-state grammar of abusive clauses.

Each text is split into clauses, a lexicon maps their words to classes, and the composed automaton from
``abuse_grammar`` scores each clause. Labels adapt the model to a corpus in three ways: they add insult words and stems
missing from the built-in lists, set each insult's strength, and calibrate the summed clause weights to a probability.
"""

import re
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinisort.llm.abuse_grammar import (
    INSULT,
    VIOLENCE,
    WORD,
    WeightedAutomaton,
    build_abuse_automaton,
)
from clinisort.llm.abuse_words import WORD_CLASSES
from clinisort.llm.arrays import lengths_to_offsets, apply_text_udf, segment_sums
from clinisort.llm.documents import DOCUMENT_KEY, key_columns, pack_rows, unpack_rows
from clinisort.llm.jaccard_join import link_documents
from clinisort.operators.sizing import broadcast_if_small
from clinisort.sources.scratch import passing_scratch, materialize_as_parquet

# A term is either a word or a stem followed by this wildcard, which matches one or more letters.
SUFFIX_WILDCARD = "*"
STEM_LENGTHS = range(3, 10)
# Thresholds for learning a term: its fraction of uses in toxic documents, and its log-likelihood ratio against chance.
MIN_PRECISION, MIN_EVIDENCE = 0.7, 11.0
# Number of candidate terms collected to the driver at a time. Does not affect the learned lexicon.
PAGE_TERMS = 500

# Maximum number of forms of a stem counted as evidence per document. A single document is never sufficient.
_COUNTED_FORMS = 5
# Discount factor applied to a document's evidence weight once a selected term covers it.
_EXPLAINED = 0.25
_CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+")
_TOKEN_PATTERN = re.compile(r"['’]t\b|[^\W\d_]+|[\"“”„«»,()]")
_MATCHES_SCHEMA = "weight double, n_words long, clauses array<struct<start: int, end: int, weight: double>>"
_CLAUSES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "weight": pa.float64()})
)


def _built_in_insults() -> dict[str, float]:
    return {
        word: 1.0 for word, word_class in WORD_CLASSES.items() if word_class == INSULT
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Insult term strengths and logistic coefficients for ``_build_features``. The defaults work without training."""

    insults: dict[str, float] = field(default_factory=_built_in_insults)
    coefficients: tuple[float, ...] = (-4.0, 3.0, 3.0)

    @cached_property
    def machine(self) -> WeightedAutomaton:
        return build_abuse_automaton()

    def classify(self, word: str) -> tuple[int, float]:
        """Return a lowercase word's class and strength, preferring an exact match, then the longest matching stem."""
        if WORD_CLASSES.get(word, INSULT) != INSULT:
            return WORD_CLASSES[word], 1.0
        stems = (
            word[:length] + SUFFIX_WILDCARD
            for length in reversed(STEM_LENGTHS)
            if length < len(word)
        )
        return next(
            (
                (INSULT, self.insults[term])
                for term in (word, *stems)
                if term in self.insults
            ),
            (WORD, 1.0),
        )

    def trigger_pattern(self) -> str:
        """Build a prefilter regex for all insult and violence terms. The automaton accepts no clause without one."""
        terms = [
            *self.insults,
            *(
                word
                for word, word_class in WORD_CLASSES.items()
                if word_class == VIOLENCE
            ),
        ]
        alternatives = (
            term[:-1] if term.endswith(SUFFIX_WILDCARD) else f"{term}(?:[^a-z]|$)"
            for term in terms
        )
        return f"(?:^|[^a-z])(?:{'|'.join(alternatives)})"


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 30_000
) -> ToxicityModel:
    """Fit the model on at most ``sample_rows`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Null ids, labels and texts are ignored, and a document with
    conflicting labels is toxic. Near-duplicates with the same label count as one document containing the union of
    their words. Returns the default model unless both classes are present.
    """
    with passing_scratch(documents.sparkSession):
        sample = materialize_as_parquet(
            _sample_labelled_documents(documents, labels, sample_rows),
            "labelled-sample",
        )
        if sample.select("toxic").distinct().count() < 2:
            return ToxicityModel()
        groups = link_documents(sample.selectExpr("id AS doc_id", "text"))
        sample = sample.join(
            F.broadcast(groups.selectExpr("doc_id AS id", "component_id AS group")),
            "id",
        )
        model = ToxicityModel(_learn_insults(sample))
        scored = sample.select(
            "group", "toxic", _clause_matches_column(sample, model).alias("found")
        )
        table = scored.select(
            "group", F.col("toxic").cast("long"), *_build_features(F.col("found"))
        ).toArrow()
    group, toxic, *features = (column.to_numpy() for column in table.columns)
    _, inverse, counts = np.unique(
        np.column_stack([group, toxic]), axis=0, return_inverse=True, return_counts=True
    )
    coefficients = _fit_logistic_regression(
        np.column_stack(features),
        toxic,
        1 / counts[inverse],
        np.array(model.coefficients),
    )
    return replace(model, coefficients=coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the matched ``clauses`` (code point spans and weights) to every row.

    The score depends only on the full text, so duplicate rows get identical scores. A null or empty text gets the
    same score as any text without a matched clause.
    """
    rows = pack_rows(documents, _clause_matches_column(documents, model).alias("found"))
    logit = sum(
        weight * feature
        for weight, feature in zip(model.coefficients, _build_features(F.col("found")))
    )
    return unpack_rows(
        rows, score=1 / (1 + F.exp(-logit)), clauses=F.col("found.clauses")
    )


def _build_features(matches: Column) -> list[Column]:
    """Build the regression features: intercept, log-scaled total clause weight, and abuse density."""
    weight = matches["weight"]
    return [
        F.lit(1.0),
        F.log1p(weight),
        weight / (weight + 1 + matches["n_words"] / 50),
    ]


def _clause_matches_column(rows: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: _match_clauses(texts, broadcast_model.value), _MATCHES_SCHEMA
    )


def _match_clauses(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    pattern, class_cache = model.trigger_pattern(), {}

    def find_candidate_indices(strings: pa.Array) -> np.ndarray:
        return np.flatnonzero(pc.match_substring_regex(pc.utf8_lower(strings), pattern))

    rows = find_candidate_indices(texts)
    spans = [
        (row, clause)
        for row in rows
        for clause in _CLAUSE_PATTERN.finditer(texts[row].as_py())
    ]
    weights = np.zeros(len(texts))
    clauses = [[] for _ in range(len(texts))]
    for span_index in find_candidate_indices(
        pa.array([clause[0] for _, clause in spans], pa.string())
    ):
        row, clause = spans[span_index]
        words = _TOKEN_PATTERN.findall(clause[0].lower())
        class_cache.update(
            (word, model.classify(word)) for word in words if word not in class_cache
        )
        if weight := model.machine.score(class_cache[word] for word in words):
            weights[row] += weight
            clauses[row].append((*clause.span(), weight))
    n_words = pc.add(pc.count_substring(texts, " ").cast(pa.int64()), 1)
    return pa.StructArray.from_arrays(
        [weights, n_words, pa.array(clauses, _CLAUSES_TYPE)],
        ["weight", "n_words", "clauses"],
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample labelled documents, keeping one text per id and deduplicating identical texts."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    ordered_labels = (
        valid_labels.groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
    )
    texts = documents.select("doc_id", *key_columns(), "text").dropna()
    labelled = texts.join(F.broadcast(ordered_labels.limit(sample_rows)), "doc_id")
    per_id = labelled.groupBy("id", "toxic").agg(F.min("text_key").alias("text_key"))
    per_text = per_id.groupBy("text_key").agg(
        F.min("id").alias("id"), F.max("toxic").alias("toxic")
    )
    return (
        texts.join(F.broadcast(per_text), DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
        .select("id", "toxic", "text")
    )


def _word_and_stems(word: Column) -> Column:
    """Return a word and its stems. Built-in insults are not stemmed, so "pathetic" does not flag "pathology"."""
    stems = [
        F.when(
            F.length(word) > n, F.concat(F.left(word, F.lit(n)), F.lit(SUFFIX_WILDCARD))
        )
        for n in STEM_LENGTHS
    ]
    return F.when(word.isin(*WORD_CLASSES), F.array(word)).otherwise(
        F.array_compact(F.array(word, *stems))
    )


def _learn_insults(sample: DataFrame) -> dict[str, float]:
    """Learn insult terms and strengths. Spark counts all terms, and the driver collects candidates page by page."""
    grammar_words = [
        word for word, word_class in WORD_CLASSES.items() if word_class != INSULT
    ]
    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    )
    occurrences = sample.select(
        "group", "toxic", F.explode(distinct_words).alias("word")
    )
    occurrences = materialize_as_parquet(
        occurrences.filter(~F.col("word").isin(grammar_words)).distinct(), "word-uses"
    )
    words = occurrences.groupBy("word").agg(
        F.count_if("toxic").alias("hits"), F.count("*").alias("uses")
    )
    words = materialize_as_parquet(words, "word-labels")
    base_rate = words.agg((F.sum("hits") + 1) / (F.sum("uses") + 2)).first()[0] or 0.5

    candidates = materialize_as_parquet(
        _candidates(occurrences, words), "candidate-terms"
    )
    selector = _GreedyTermSelector(
        np.unique(sample.filter("toxic").select("group").toArrow()["group"].to_numpy()),
        base_rate,
    )
    for built_in in (
        candidates.filter(F.col("term").isin(*WORD_CLASSES))
        .toArrow()
        .sort_by("term")
        .to_pylist()
    ):
        selector.pick(built_in)
    while True:
        page = selector.best_open(candidates)
        selector.pick_from(page)
        if page.num_rows < PAGE_TERMS:
            return _built_in_insults() | selector.picked


def _candidates(occurrences: DataFrame, words: DataFrame) -> DataFrame:
    """Return each built-in or high-precision ``term`` with ``strength``, ``misses`` and ``hits`` per toxic document."""
    is_built_in = F.col("term").isin(*WORD_CLASSES)
    forms = words.withColumn("term", F.explode(_word_and_stems(F.col("word"))))
    terms = forms.groupBy("term").agg(
        F.sum("hits").alias("hits"), F.sum("uses").alias("uses")
    )
    eligible_terms = terms.filter(
        is_built_in
        | ((F.col("hits") > 1) & (F.col("hits") >= MIN_PRECISION * F.col("uses")))
    )
    forms = materialize_as_parquet(
        forms.join(eligible_terms, "term", "semi").select("word", "term"),
        "candidate-forms",
    )
    form_counts = occurrences.join(broadcast_if_small(forms), "word").groupBy(
        "term", "group", "toxic"
    )
    form_counts = form_counts.agg(
        F.least(F.count("*"), F.lit(_COUNTED_FORMS)).alias("forms")
    )
    term_stats = form_counts.groupBy("term").agg(
        F.expr("(sum(IF(toxic, forms, 0)) + 1) / (sum(forms) + 1) AS strength"),
        F.expr("sum(IF(toxic, 0, forms)) AS misses"),
        F.sort_array(
            F.collect_list(F.when(F.col("toxic"), F.struct("group", "forms")))
        ).alias("hits"),
    )
    return term_stats.filter(
        is_built_in | ((F.size("hits") > 1) & (F.col("strength") >= MIN_PRECISION))
    )


class _GreedyTermSelector:
    """Greedily selects terms by their evidence in toxic documents, discounting documents covered by earlier terms.

    This excludes harmless words from passages shared by several toxic texts. When two overlapping stems have equal
    evidence, the longer one is selected and the other is excluded.
    """

    def __init__(self, toxic_groups: np.ndarray, base_rate: float):
        self.groups = toxic_groups
        self.base_rate = base_rate
        self.worth = np.ones(len(toxic_groups))
        self.picked: dict[str, float] = {}

    def pick(self, candidate: dict) -> None:
        self.picked[candidate["term"]] = candidate["strength"]
        covered_indices = np.searchsorted(
            self.groups, [hit["group"] for hit in candidate["hits"]]
        )
        self.worth[covered_indices] *= _EXPLAINED ** candidate["strength"]

    def best_open(self, candidates: DataFrame) -> pa.Table:
        """Rescore all candidates in Spark and collect the top page of eligible terms, by descending evidence."""

        @F.arrow_udf("double")
        def score_eligible_terms(
            terms: pa.Array, hits: pa.Array, misses: pa.Array
        ) -> pa.Array:
            is_eligible = [
                not any(_terms_overlap(term, other) for other in self.picked)
                for term in terms.to_pylist()
            ]
            return pa.array(self._evidence(hits, misses) * is_eligible)

        scored = candidates.withColumn(
            "evidence",
            score_eligible_terms.asNondeterministic()("term", "hits", "misses"),
        )
        ranked = scored.filter(F.col("evidence") >= MIN_EVIDENCE).orderBy(
            F.desc("evidence"), F.desc("term")
        )
        return ranked.limit(PAGE_TERMS).toArrow()

    def pick_from(self, page: pa.Table) -> None:
        """Select terms while the page's best term is guaranteed to be the global best.

        Selection never increases evidence, so the initial score of a full page's last term bounds all terms outside it.
        """
        if not page.num_rows:
            return
        terms = page["term"].to_pylist()
        evidence = page["evidence"].to_numpy()
        hits = page["hits"].combine_chunks()
        misses = page["misses"].combine_chunks()
        bound = (
            (evidence[-1], terms[-1])
            if page.num_rows == PAGE_TERMS
            else (MIN_EVIDENCE, "")
        )
        is_eligible = np.ones(page.num_rows, bool)
        while (best := max(zip(evidence, terms))) >= bound:
            self.pick(*page.slice(terms.index(best[1]), 1).to_pylist())
            is_eligible[[_terms_overlap(best[1], other) for other in terms]] = False
            evidence = self._evidence(hits, misses) * is_eligible

    def _evidence(self, hit_lists: pa.Array, miss_counts: pa.Array) -> np.ndarray:
        group, form_counts = (
            column.to_numpy() for column in hit_lists.flatten().flatten()
        )
        discounted = form_counts * self.worth[np.searchsorted(self.groups, group)]
        hits = segment_sums(
            discounted, lengths_to_offsets(hit_lists.value_lengths().to_numpy())
        )
        misses = miss_counts.to_numpy()
        rate = np.clip(hits / np.maximum(hits + misses, 1e-9), self.base_rate, 1 - 1e-9)
        return hits * np.log(rate / self.base_rate) + misses * np.log(
            (1 - rate) / (1 - self.base_rate)
        )


def _terms_overlap(left: str, right: str) -> bool:
    """Return whether a word can match both terms."""
    return left == right or any(
        a.endswith(SUFFIX_WILDCARD) and b.startswith(a[:-1])
        for a, b in ((left, right), (right, left))
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float = 0.2,
) -> tuple[float, ...]:
    """Fit a weighted logistic regression with damped Newton steps and L2 regularisation towards the prior.

    All coefficients except the intercept are constrained to be non-negative, so more abuse never lowers a score.
    """
    order = np.lexsort([weights, labels, *features.T])
    features = features[order]
    labels = labels[order]
    weights = weights[order]
    coefficients = prior.copy()
    for _ in range(100):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (weights * (predicted - labels)) + l2_penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(len(prior))
        free_indices = np.flatnonzero(
            (coefficients > 0) | (gradient < 0) | (np.arange(len(prior)) == 0)
        )
        step = np.linalg.solve(
            hessian[np.ix_(free_indices, free_indices)], gradient[free_indices]
        )
        coefficients[free_indices] -= step / max(1.0, np.abs(step).max())
        coefficients[1:] = np.maximum(coefficients[1:], 0)
    return tuple(coefficients.tolist())
