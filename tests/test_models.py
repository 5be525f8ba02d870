"""Tests for the classifiers' numerical correctness and model persistence."""

import shutil
import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from clinisort.models import files
from clinisort.models.classifier import Classifier
from clinisort.models.files import (
    MODEL_FILES,
    WEIGHTS_FILE,
    get_current_version_path,
    fetch_model,
    load_model,
    load_network,
    publish_model,
    save_model,
    save_vocabulary,
)
from clinisort.models.linear import Linear
from clinisort.models.naive_bayes import NaiveBayes
from clinisort.models.recurrent import Recurrent
from clinisort.models.vocabulary import Vocabulary
from clinisort.plans.common_sql import score_sql
from clinisort.plans.corpus import read_tokenized_records
from clinisort.plans.scoring import (
    classify_texts,
    compare_sequence_lengths,
    evaluate_stored_models,
    score_with_network,
)
from tests import brute_force
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.datasets import EDGE_CASE_TABLES, read_rows, write_data_folder

TINY_NETWORK = Recurrent(embedding=3, first_units=4, second_units=2, dense_units=6)
SHORT_NETWORK = replace(TINY_NETWORK, sequence_length=2)


@pytest.fixture
def folder(tmp_path, sample):
    """Return a data folder with the edge-case records and the sample network weights."""
    shutil.copyfile(
        f"{sample}/network_weights.parquet", tmp_path / "network_weights.parquet"
    )
    return write_data_folder(
        tmp_path,
        raw_records=EDGE_CASE_TABLES["raw_records"],
        text_requests=EDGE_CASE_TABLES["text_requests"],
    )


def test_stored_models_are_evaluated_per_class(spark, folder):
    labels = {
        record["id"]: record["label_raw"] for record in read_rows(folder, "raw_records")
    }
    linear_sql = f"SELECT id, predicted_label, p_thyroid, p_colon, p_lung FROM {score_sql('raw_records', 'id')}"
    expected = []
    for model, predictions in {
        "linear": run_sql(folder, linear_sql),
        "network": score_with_network(spark, folder),
    }.items():
        rows = collect_sorted_rows(predictions)
        for label in range(3):
            class_rows = np.array([row[1:] for row in rows if labels[row[0]] == label])
            loss = -np.log(class_rows[:, 1 + label].clip(1e-7, 1 - 1e-7)).mean()
            expected.append(
                (
                    model,
                    label,
                    len(class_rows),
                    float(np.mean(class_rows[:, 0] == label)),
                    float(loss),
                )
            )
    assert_same_rows(
        collect_sorted_rows(evaluate_stored_models(spark, folder)), expected
    )


@pytest.mark.parametrize("batch_size", [3, 64])
def test_stored_network_matches_reference_implementation(spark, folder, batch_size):
    network = brute_force.load_reference_network(folder)
    expected = []
    for record in read_rows(folder, "raw_records"):
        probabilities = network(record["original_text"])
        expected.append(
            (record["id"], int(probabilities.argmax()), *probabilities.tolist())
        )
    assert_same_rows(
        collect_sorted_rows(score_with_network(spark, folder, batch_size)), expected
    )


@pytest.mark.parametrize(
    "architecture", [Linear(), TINY_NETWORK], ids=["linear", "lstm"]
)
def test_gradients_match_finite_differences(architecture):
    rng = np.random.default_rng(5)
    shapes = {
        name: matrix.shape
        for name, matrix in architecture.initial_weights(9, rng).items()
    }
    weights = {name: rng.normal(0, 0.5, shape) for name, shape in shapes.items()}
    sequences = pa.array(
        [[2, 8, 2], [], rng.integers(1, 9, 500).tolist(), [1]], pa.list_(pa.int32())
    )
    labels = np.array([0, 2, 1, 1])

    def compute_loss_and_gradients(params):
        probabilities, gradients = architecture.gradients(
            params, sequences, labels, np.random.default_rng(6)
        )
        return -np.log(probabilities[np.arange(4), labels]).mean(), gradients

    for name, gradient in compute_loss_and_gradients(weights)[1].items():
        step = 1e-6 * rng.normal(size=shapes[name])
        loss_plus, loss_minus = (
            compute_loss_and_gradients(weights | {name: weights[name] + sign * step})[0]
            for sign in (1, -1)
        )
        assert loss_plus != loss_minus
        assert np.sum(gradient * step) == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4, abs=1e-14
        )


def test_full_size_training_step_uses_under_12_mb_per_text():
    network = Recurrent()
    rng = np.random.default_rng(5)
    weights = network.initial_weights(9, rng)
    sequences = pa.array([[2, 8, 2]] * 8, pa.list_(pa.int32()))
    tracemalloc.start()
    try:
        network.gradients(weights, sequences, np.arange(8) % 3, rng)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 12e6 * len(sequences)


def test_gradients_do_not_depend_on_the_number_of_cores():
    weights = TINY_NETWORK.initial_weights(9, np.random.default_rng(5))
    sequences = pa.array([[2, 8, 2], [], [1]], pa.list_(pa.int32()))
    labels = np.arange(3)
    single_core, multi_core = (
        TINY_NETWORK.gradients(weights, sequences, labels, np.random.default_rng(6), n)
        for n in (1, 2)
    )
    np.testing.assert_equal(multi_core, single_core)


def test_sequence_length_comparison_matches_reference_implementation(spark, folder):
    records = [
        record
        for record in read_rows(folder, "raw_records")
        if record["label_raw"] in (0, 1, 2)
    ]
    network = brute_force.load_reference_network(folder)
    labels = [record["label_raw"] for record in records]
    scores = {
        n: np.array([network(record["original_text"], n) for record in records])
        for n in (50, 100, 500, 1000)
    }
    expected = [
        (
            length,
            len(records),
            sum(
                len(brute_force.tokens(record["original_text"])) > length
                for record in records
            ),
            float(np.mean(p.argmax(axis=1) == labels)),
            float(np.mean(p.argmax(axis=1) == scores[500].argmax(axis=1))),
            float(
                -np.log(p[np.arange(len(labels)), labels].clip(1e-7, 1 - 1e-7)).mean()
            ),
        )
        for length, p in scores.items()
    ]
    assert_same_rows(
        collect_sorted_rows(compare_sequence_lengths(spark, folder)), expected
    )
    write_data_folder(Path(folder), raw_records=[])
    assert collect_sorted_rows(compare_sequence_lengths(spark, folder, [7])) == [
        (7, 0, 0, None, None, None)
    ]


@pytest.mark.parametrize(
    "architecture",
    [Linear(), replace(TINY_NETWORK, batch_size=2)],
    ids=["linear", "lstm"],
)
def test_batched_multi_length_scoring_matches_individual_scoring(architecture):
    rng = np.random.default_rng(5)
    lengths = [1, 6, 30]
    weights = {
        name: rng.normal(0, 0.5, m.shape)
        for name, m in architecture.initial_weights(9, rng).items()
    }
    texts = [rng.integers(1, 9, size).tolist() for size in (4, 30, 0, 6, 0, 7, 1, 5)]

    def predict_single(token_ids):
        if isinstance(architecture, Linear):
            return architecture.predict(
                weights, pa.array([list(filter(None, token_ids))], pa.list_(pa.int32()))
            )[0]
        return brute_force.network_probabilities(weights, token_ids)

    expected = [
        [predict_single(([0] * length + text)[-length:]) for text in texts[1:]]
        for length in lengths
    ]
    batched = architecture.predict_lengths(
        weights, pa.array(texts, pa.list_(pa.int32()))[1:], lengths
    )
    np.testing.assert_allclose(batched, expected, rtol=1e-12)


def test_shared_padding_is_processed_once_in_forward_direction(monkeypatch):
    weights = TINY_NETWORK.initial_weights(9, np.random.default_rng(5))
    activation_sizes = []
    tanh = np.tanh
    monkeypatch.setattr(
        np,
        "tanh",
        lambda values, **kwargs: activation_sizes.append(values.size)
        or tanh(values, **kwargs),
    )
    TINY_NETWORK.predict(weights, pa.array([[2, 8, 2]] * 64, pa.list_(pa.int32())))
    short_text_activations = sum(activation_sizes)
    TINY_NETWORK.predict(weights, pa.array([[2] * 500] * 64, pa.list_(pa.int32())))
    assert (
        0
        < short_text_activations
        < 0.7 * (sum(activation_sizes) - short_text_activations)
    )


def test_all_sequence_lengths_are_scored_in_one_udf(spark, folder, capsys):
    compare_sequence_lengths(spark, folder).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == plan.count("class_probabilities(") == 1


@pytest.mark.parametrize("writer", ["transfer", "write_small_table"])
def test_failure_between_model_file_writes_preserves_old_model(
    spark, tmp_path, awkward, monkeypatch, writer
):
    old_model = load_model(spark, awkward)
    original_write = getattr(files, writer)
    new_model = replace(
        old_model, vocabulary=Vocabulary(old_model.vocabulary.table.slice(1))
    )
    trainer_dir = str(tmp_path / "trainer")
    store = str(tmp_path / "store")
    save_model(spark, old_model, f"{store}/models")
    save_model(spark, new_model, trainer_dir)

    def fail_on_weights_file(*args):
        if any(isinstance(arg, str) and arg.endswith(WEIGHTS_FILE) for arg in args):
            raise RuntimeError("made-up stop")
        original_write(*args)

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patched.setattr(files, writer, fail_on_weights_file)
        (
            publish_model(spark, trainer_dir, store)
            if writer == "transfer"
            else save_model(spark, new_model, f"{store}/models")
        )
    assert (
        load_model(spark, str(tmp_path / "worker"), store).vocabulary.fingerprint()
        == old_model.vocabulary.fingerprint()
    )


def test_capped_vocabulary_ranks_by_frequency_then_first_occurrence(spark):
    tokens = [["a", "b", "c"], ["z", "c", "b", "z", "z"], ["a"]]
    records_df = spark.createDataFrame(
        pa.table({"id": [9, 4, 5], "label_raw": [0, 0, 0], "tokens": tokens})
    )
    vocabulary = Vocabulary.fit(records_df, size=5)
    assert collect_sorted_rows(
        vocabulary.table, "word_index", "word", "unique_words"
    ) == [(2, "z", 4), (3, "c", 4), (4, "b", 4)]
    texts_df = spark.createDataFrame(pa.table({"clean_text": ["", "a", "z z c a b"]}))
    assert collect_sorted_rows(vocabulary.encode(texts_df, 3)) == [
        ("", []),
        ("a", [1]),
        ("z z c a b", [3, 1, 4]),
    ]


def test_naive_bayes_scores_are_unchanged_when_only_frequent_words_are_broadcast(
    spark, sample
):
    records_df = read_tokenized_records(spark, sample)
    model = NaiveBayes.fit(records_df)
    assert_same_rows(
        collect_sorted_rows(model.score(records_df, "id", broadcast_words=500)),
        collect_sorted_rows(model.score(records_df, "id")),
    )


def test_network_round_trips_through_save_publish_and_fetch(spark, tmp_path, awkward):
    vocabulary = load_model(spark, awkward).vocabulary
    weights = SHORT_NETWORK.initial_weights(vocabulary.size, np.random.default_rng(7))
    model = Classifier(SHORT_NETWORK, vocabulary, weights)
    trainer_dir, store, worker_dir = (
        str(tmp_path / name) for name in ("trainer", "store", "worker")
    )
    save_model(spark, model, trainer_dir)
    assert publish_model(spark, trainer_dir, store) == dict.fromkeys(MODEL_FILES, True)
    texts_df = spark.createDataFrame(
        pa.table({"clean_text": ["", "bowel unknown gland"]})
    )
    assert_same_rows(
        collect_sorted_rows(load_model(spark, worker_dir, store).score(texts_df)),
        collect_sorted_rows(model.score(texts_df)),
    )


def test_local_copies_are_reused_unless_forced(spark, tmp_path, awkward):
    old_model = load_model(spark, awkward)
    new_model = replace(
        old_model, weights=old_model.weights | {"bias": np.ones((1, 3))}
    )
    store = str(tmp_path / "store")
    worker_dir = str(tmp_path / "worker")
    save_model(spark, old_model, worker_dir)
    save_model(spark, new_model, f"{store}/models")
    assert fetch_model(spark, store, worker_dir) == dict.fromkeys(MODEL_FILES, False)
    assert load_model(spark, worker_dir, store).weights["bias"].sum() == 0
    assert load_model(spark, worker_dir, store, force=True).weights["bias"].sum() == 3


def test_missing_mismatched_and_oversized_models_raise_clear_errors(
    spark, tmp_path, awkward, monkeypatch
):
    with pytest.raises(FileNotFoundError, match="no model in .* or in the store"):
        load_model(spark, str(tmp_path), remote=str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError, match="network_weights"):
        load_network(spark, awkward)
    model = load_model(spark, awkward)
    save_model(spark, model, str(tmp_path))
    save_vocabulary(
        spark,
        Vocabulary(model.vocabulary.table.slice(1)),
        get_current_version_path(spark, str(tmp_path)),
    )
    with pytest.raises(ValueError, match="another vocabulary"):
        load_model(spark, str(tmp_path))
    monkeypatch.setattr("clinisort.models.files.MAX_MODEL_ROWS", 3)
    with pytest.raises(ValueError, match="at most 3"):
        load_model(spark, awkward)
