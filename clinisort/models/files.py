"""Model persistence using plain Parquet tables, never pickles.

Saving, publishing and fetching each write a complete version folder before replacing the pointer file that names
the current version. If any of them is interrupted, the previous model remains loadable.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from clinisort.labels import WEIGHT_COLUMNS
from clinisort.models.classifier import Classifier, Weights
from clinisort.models.linear import Linear
from clinisort.models.recurrent import SCORING_BATCH_SIZE, Recurrent
from clinisort.models.vocabulary import Vocabulary
from clinisort.sources.files import (
    safe_join_uri,
    exists,
    open_file,
    qualify_path,
    read_bytes,
    read_small_table,
    write_bytes,
    write_small_table,
)
from clinisort.sources.objects import MODEL_PREFIX, transfer
from clinisort.sources.tables import export_path

log = logging.getLogger(__name__)

VOCABULARY_FILE = "vocabulary.parquet"
WEIGHTS_FILE = "weights.parquet"
HISTORY_FILE = "history.parquet"
CURRENT_FILE = "CURRENT"
MODEL_FILES = (VOCABULARY_FILE, WEIGHTS_FILE)
# Limit on vocabulary words or weight rows, since the model is broadcast to every task.
MAX_MODEL_ROWS = 1_000_000

_ARCHITECTURES = {
    architecture.__name__: architecture for architecture in (Linear, Recurrent)
}


def save_vocabulary(spark: SparkSession, vocabulary: Vocabulary, folder: str) -> str:
    """Write the vocabulary file, overwriting any existing one, and return its URI."""
    uri = f"{qualify_path(spark, folder)}/{VOCABULARY_FILE}"
    write_small_table(uri, vocabulary.table)
    return uri


def save_model(spark: SparkSession, model: Classifier, folder: str) -> None:
    """Write the vocabulary and a weights table with one row per matrix row: ``tensor``, ``row_index``, ``weights``."""
    tensors = [
        pa.table(
            {
                "tensor": pa.repeat(name, len(matrix)),
                "row_index": np.arange(len(matrix), dtype=np.int32),
                "weights": pa.ListArray.from_arrays(
                    np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
                ),
            }
        )
        for name, matrix in model.weights.items()
    ]
    metadata = {
        "architecture": type(model.architecture).__name__,
        "settings": asdict(model.architecture),
        "vocabulary_sha256": model.vocabulary.fingerprint(),
    }
    table = pa.concat_tables(tensors).replace_schema_metadata(
        {"model": json.dumps(metadata)}
    )
    folder = qualify_path(spark, folder)
    version = uuid.uuid4().hex
    save_vocabulary(spark, model.vocabulary, f"{folder}/{version}")
    write_small_table(f"{folder}/{version}/{WEIGHTS_FILE}", table)
    write_bytes(f"{folder}/{CURRENT_FILE}", version.encode())


def save_history(spark: SparkSession, rows: Sequence[dict], folder: str) -> None:
    """Write the metrics for each epoch, iteration or candidate to the model folder."""
    write_small_table(
        f"{qualify_path(spark, folder)}/{HISTORY_FILE}", pa.Table.from_pylist(rows)
    )


def _resolve_model_folder(spark: SparkSession, folder: str) -> str:
    """Resolve a store or base folder to its model zone, falling back to the folder itself."""
    zone = f"{qualify_path(spark, folder)}/{MODEL_PREFIX}"
    return qualify_path(
        spark,
        (
            zone
            if exists(zone + CURRENT_FILE) or exists(zone + VOCABULARY_FILE)
            else folder
        ),
    )


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current model version, or the folder itself if it has no pointer file."""
    folder = qualify_path(spark, folder)
    pointer_path = f"{folder}/{CURRENT_FILE}"
    return (
        safe_join_uri(folder, read_bytes(pointer_path).decode().strip())
        if exists(pointer_path)
        else folder
    )


def has_model(spark: SparkSession, folder: str) -> bool:
    version_path = get_current_version_path(spark, folder)
    return all(exists(f"{version_path}/{name}") for name in MODEL_FILES)


def load_vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Load the folder's vocabulary file, falling back to its ``model_terms`` table."""
    folder = _resolve_model_folder(spark, folder)
    for uri in (
        f"{get_current_version_path(spark, folder)}/{VOCABULARY_FILE}",
        export_path(spark, folder, "model_terms"),
    ):
        if exists(uri):
            return Vocabulary(read_small_table(uri, MAX_MODEL_ROWS))
    raise FileNotFoundError(
        f"There is no vocabulary in {folder}: neither {VOCABULARY_FILE} nor model_terms"
    )


def load_model(
    spark: SparkSession, folder: str, remote: str | None = None, force: bool = False
) -> Classifier:
    """Load a model from the folder's saved files, falling back to its ``model_terms`` table of word weights.

    If a ``remote`` store is given, fetch its model first when the folder has none or ``force`` is set.
    """
    folder = _resolve_model_folder(spark, folder)
    terms_path = export_path(spark, folder, "model_terms")
    if remote and (force or not exists(terms_path)):
        fetch_model(spark, remote, folder, force)
    if has_model(spark, folder):
        return _load_saved_model(get_current_version_path(spark, folder))
    if exists(terms_path):
        return _build_model_from_terms(read_small_table(terms_path, MAX_MODEL_ROWS))
    remote_suffix = f" or in the store {remote}" if remote else ""
    raise FileNotFoundError(
        f"There is no model in {folder}{remote_suffix}. Train one, or publish one to a store."
    )


def load_network(
    spark: SparkSession, folder: str, batch_size: int = SCORING_BATCH_SIZE
) -> Classifier:
    """Load the LSTM from a data folder's ``network_weights`` table in double precision."""
    stored_weights = _table_to_weights(
        read_small_table(export_path(spark, folder, "network_weights"), MAX_MODEL_ROWS)
    )
    weights = {
        name: matrix.astype(np.float64) for name, matrix in stored_weights.items()
    }
    return Classifier(
        Recurrent(batch_size=batch_size), load_vocabulary(spark, folder), weights
    )


def _load_saved_model(folder: str) -> Classifier:
    vocabulary = Vocabulary(
        read_small_table(f"{folder}/{VOCABULARY_FILE}", MAX_MODEL_ROWS)
    )
    table = read_small_table(f"{folder}/{WEIGHTS_FILE}", MAX_MODEL_ROWS)
    metadata = json.loads(table.schema.metadata[b"model"])
    if metadata["vocabulary_sha256"] != vocabulary.fingerprint():
        raise ValueError(
            f"The weights in {folder} were trained with another vocabulary. Fetch or train both again."
        )
    architecture = _ARCHITECTURES[metadata["architecture"]](**metadata["settings"])
    return Classifier(architecture, vocabulary, _table_to_weights(table))


def _build_model_from_terms(terms: pa.Table) -> Classifier:
    vocabulary = Vocabulary(terms.select(["word", "word_index"]))
    weights = Linear().initial_weights(vocabulary.size)
    weights["words"][terms["word_index"].to_numpy()] = np.column_stack(
        [terms[name] for name in WEIGHT_COLUMNS]
    )
    return Classifier(Linear(), vocabulary, weights)


def _table_to_weights(table: pa.Table) -> Weights:
    matrices = {}
    for name in pc.unique(table["tensor"]).to_pylist():
        rows = table.filter(pc.equal(table["tensor"], name)).sort_by("row_index")[
            "weights"
        ]
        matrices[name] = pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)
    return matrices


def publish_model(spark: SparkSession, folder: str, remote: str) -> dict[str, bool]:
    """Upload the folder's model to a store's model zone. Return an uploaded flag per file (all or none)."""
    if not has_model(spark, folder):
        raise FileNotFoundError(f"There is no model in {folder} to publish")
    return dict.fromkeys(
        MODEL_FILES,
        _copy_model(spark, folder, f"{qualify_path(spark, remote)}/{MODEL_PREFIX}"),
    )


def fetch_model(
    spark: SparkSession, remote: str, folder: str, force: bool = False
) -> dict[str, bool]:
    """Download the store's model if ``folder`` has none or ``force`` is set. Return a downloaded flag per file (all or none)."""
    needs_fetch = force or not has_model(spark, folder)
    return dict.fromkeys(
        MODEL_FILES,
        needs_fetch
        and _copy_model(spark, f"{qualify_path(spark, remote)}/{MODEL_PREFIX}", folder),
    )


def _copy_model(spark: SparkSession, source: str, target: str) -> bool:
    target = qualify_path(spark, target)
    version = uuid.uuid4().hex
    try:
        source_version_path = get_current_version_path(spark, source)
        for name in MODEL_FILES:
            with open_file(f"{source_version_path}/{name}") as stream:
                transfer(stream, f"{target}/{version}/{name}")
        write_bytes(f"{target}/{CURRENT_FILE}", version.encode())
    except OSError as error:
        log.warning("Could not copy the model from %s to %s: %s", source, target, error)
        return False
    return True
