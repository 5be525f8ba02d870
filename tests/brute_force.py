"""Naive reference implementations of logic that SQL cannot express, independent of the library's algorithms."""

import io
import re
import tempfile
import zipfile
from hashlib import sha256
from pathlib import Path

import numpy as np

from clinisort.sources.lexicon import ENGLISH_STOP_WORDS, NULL_MARKERS
from tests.datasets import read_rows, write_files

REQUIRED_COLUMNS = ("medical_abstract", "condition_label")


def tokens(text: str | None) -> list[str]:
    return [
        word
        for word in re.findall("[a-z]+", (text or "").lower())
        if word not in ENGLISH_STOP_WORDS
    ]


def split_csv(content: bytes) -> tuple[list[list[str]], bool]:
    """Return the complete records and whether a quote is unterminated. Invalid bytes become lone surrogates."""
    records, cells, cell, state = [], [], "", "start"
    for character in [
        *re.findall(r"(?s)\r\n|.", content.decode("utf-8-sig", "surrogateescape")),
        "\n",
    ]:
        if state == "quoted":
            state, cell = (
                ("after quote", cell) if character == '"' else (state, cell + character)
            )
        elif character == '"' and state != "plain":
            state, cell = "quoted", cell + '"' * (state == "after quote")
        elif character == ",":
            cells, cell, state = [*cells, cell], "", "start"
        elif character in ("\n", "\r\n"):
            if cells or state != "start":
                records.append([*cells, cell])
            cells, cell, state = [], "", "start"
        else:
            state, cell = "plain", cell + character
    return records, state == "quoted"


def _has_invalid_utf8(record: list[str]) -> bool:
    return any(
        0xDC80 <= ord(character) <= 0xDCFF for cell in record for character in cell
    )


def parse_header(content: bytes) -> list[str]:
    records, _ = split_csv(content)
    return records[0] if records and not _has_invalid_utf8(records[0]) else []


def extract_columns(content: bytes, columns=REQUIRED_COLUMNS) -> list[tuple] | str:
    """Return each record's values for the given columns, or an error code if the file is invalid."""
    records, in_quote = split_csv(content)
    if (
        in_quote
        or not records
        or any(
            _has_invalid_utf8(record) or len(record) > len(records[0])
            for record in records
        )
    ):
        return "unreadable"
    if not set(columns) <= set(records[0]):
        return "missing_columns"
    indexes = [records[0].index(column) for column in columns]
    return [
        tuple(record[index] if index < len(record) else None for index in indexes)
        for record in records[1:]
    ]


def load(content: bytes) -> tuple[str, list[tuple] | None, int | None]:
    """Return a file's validation status, its complete (text, label) records and the number of dropped records."""
    rows = extract_columns(content)
    if isinstance(rows, str):
        return rows, None, None
    complete_rows = [
        (text, _parse_label(label))
        for text, label in rows
        if not {text, label} & {None, *NULL_MARKERS}
    ]
    status = (
        "ok" if all(label in (0, 1, 2) for _, label in complete_rows) else "bad_label"
    )
    return status, complete_rows, len(rows) - len(complete_rows)


def _parse_label(cell: str) -> int | None:
    try:
        return int(float(cell)) if set(cell) <= set("0123456789+-.eE ") else None
    except (ValueError, OverflowError):
        return None


def read_stored_files(folder: str, prefix: str, suffix: str = "") -> dict[str, bytes]:
    """Return the contents of matching stored objects, sorted by key in byte order."""
    contents = {
        row["object_key"]: row["content"] for row in read_rows(folder, "stored_objects")
    }
    return {
        key: contents[key]
        for key in sorted(contents)
        if key.startswith(prefix) and key.endswith(suffix)
    }


def find_dataset(files: dict[str, bytes]) -> tuple:
    """Extract a download to disk and return the outcome with the selected file's name, size and digest."""
    with tempfile.TemporaryDirectory() as tmp_dir:
        download_dir = Path(write_files(Path(tmp_dir), files))
        dataset_path = download_dir / "clinical_text.csv"
        outcome = "present" if dataset_path.exists() else "extracted"
        try:
            for archive in (
                [] if dataset_path.exists() else sorted(download_dir.glob("*.zip"))
            ):
                zipfile.ZipFile(io.BytesIO(archive.read_bytes())).extractall(
                    download_dir
                )
        except zipfile.BadZipFile:
            return "broken", None, None, None
        if not dataset_path.exists():
            candidates = list(download_dir.glob("*.csv"))
            if len(candidates) != 1:
                return "ambiguous" if candidates else "missing", None, None, None
            outcome, dataset_path = "renamed", candidates[0]
        return (
            outcome,
            dataset_path.name,
            dataset_path.stat().st_size,
            sha256(dataset_path.read_bytes()).hexdigest(),
        )


def network_probabilities(
    weights: dict[str, np.ndarray], token_ids: list[int]
) -> np.ndarray:
    """Run the bidirectional LSTM on a single sequence, one time step and direction at a time."""

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def run_lstm(layer, inputs):
        h = c = np.zeros(len(weights[f"{layer}_recurrent"]))
        for x in inputs:
            z = (
                x @ weights[f"{layer}_kernel"]
                + h @ weights[f"{layer}_recurrent"]
                + weights[f"{layer}_bias"][0]
            )
            i, f, g, o = z.reshape(4, -1)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            yield h

    embedded = weights["embedding"][token_ids]
    lstm1 = np.hstack(
        [
            list(run_lstm("lstm1_forward", embedded)),
            list(run_lstm("lstm1_backward", embedded[::-1]))[::-1],
        ]
    )
    lstm2 = np.hstack(
        [
            list(run_lstm("lstm2_forward", lstm1))[-1],
            list(run_lstm("lstm2_backward", lstm1[::-1]))[-1],
        ]
    )
    dense = np.maximum(lstm2 @ weights["dense_kernel"] + weights["dense_bias"][0], 0)
    exp_logits = np.exp(dense @ weights["output_kernel"] + weights["output_bias"][0])
    return exp_logits / exp_logits.sum()


def load_reference_network(folder: str):
    """Load the folder's network as a function mapping a text and optional sequence length to class probabilities."""
    rows = sorted(
        read_rows(folder, "network_weights"), key=lambda row: row["row_index"]
    )
    tensor_names = {row["tensor"] for row in rows}
    weights = {
        name: np.array([row["weights"] for row in rows if row["tensor"] == name])
        for name in tensor_names
    }
    vocabulary = {
        row["word"]: row["word_index"] for row in read_rows(folder, "model_terms")
    }

    def predict_proba(text: str, length: int = 500) -> np.ndarray:
        padded = [0] * length + [vocabulary.get(word, 1) for word in tokens(text)]
        return network_probabilities(weights, padded[-length:])

    return predict_proba
