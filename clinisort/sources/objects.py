"""Represent a file store as a DataFrame of objects, with distributed listing and copying.

An object has ``object_key``, ``size_bytes`` and ``modified_at``, plus either ``content`` (table-backed
stores) or ``uri`` (file-backed stores). Every job that takes objects accepts both kinds.
"""

import hashlib
import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import nullcontext
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clinisort.functions.literals import quoted
from clinisort.operators.sizing import ensure_parallelism, get_task_slots
from clinisort.reporting import log_row_warnings
from clinisort.sources.files import (
    safe_join_uri,
    create_file,
    get_file_info,
    iter_entry_pages,
    exists,
    is_incomplete_write,
    open_file,
    qualify_path,
)
from clinisort.sources.scratch import eager_checkpoint, materialize_as_parquet
from clinisort.sources.tables import export_path, read_table

log = logging.getLogger(__name__)

# Key prefixes of the storage zones.
LANDING_PREFIX = "landing/"
RAW_PREFIX = "data/raw/"
PROCESSED_PREFIX = "data/processed/"
MODEL_PREFIX = "models/"

# Switch to parallel listing once a level of the directory tree has more folders than this.
PARALLEL_LISTING_FOLDERS = 32
PAGE_ENTRIES = 10_000
_CHUNK_BYTES = 8 * 2**20
_LISTING_SCHEMA = pa.schema(
    [
        ("object_key", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("uri", pa.string()),
    ]
)
_COPY_RESULT_SCHEMA = pa.schema(
    [
        ("object_key", pa.string()),
        ("size_bytes", pa.int64()),
        ("sha256", pa.string()),
        ("error", pa.string()),
    ]
)


def list_store_objects(
    spark: SparkSession, folder: str | None, prefix: str = ""
) -> DataFrame:
    """List objects under ``prefix`` from a data folder's ``stored_objects`` table if present, else from its files."""
    if folder is None or not exists(export_path(spark, folder, "stored_objects")):
        return list_folder_objects(spark, folder, prefix)
    objects_df = filter_by_key(read_table(spark, folder, "stored_objects"), prefix)
    return objects_df.selectExpr("*", "CAST(length(content) AS bigint) AS size_bytes")


def list_folder_objects(
    spark: SparkSession, store: str | None, prefix: str = ""
) -> DataFrame:
    """Eagerly list a folder's files under ``prefix``, including empty files. Return no rows if ``store`` is unset.

    A single task traverses the tree breadth-first until it fans out, then the remaining folders are listed in
    parallel. Entries are streamed in pages.
    """
    start_folder = prefix[: prefix.rfind("/") + 1]
    store = store and qualify_path(spark, store)
    if not store or not exists(f"{store}/{start_folder}"):
        return spark.createDataFrame(_LISTING_SCHEMA.empty_table())

    def list_top_levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders = [row["folder"] for row in iter_rows(batches)]
        while 0 < len(folders) <= PARALLEL_LISTING_FOLDERS:
            current_level, folders = folders, []
            for page in (
                page
                for folder in current_level
                for page in _iter_listing_pages(store, folder)
            ):
                matching_entries = [
                    entry for entry in page if entry[0].startswith(prefix)
                ]
                yield from _build_listing_table(store, matching_entries).to_batches()
                folders += [
                    f"{key}/"
                    for key, info in matching_entries
                    if info.type == fs.FileType.Directory
                ]
                yield _build_pending_folders_batch(
                    folders[PARALLEL_LISTING_FOLDERS + 1 :]
                )
                del folders[PARALLEL_LISTING_FOLDERS + 1 :]
        yield _build_pending_folders_batch(folders)

    def list_pending_folders(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["uri"].is_valid()).cast(_LISTING_SCHEMA)
            for folder in (
                batch["object_key"].filter(batch["uri"].is_null()).to_pylist()
            ):
                for page in _iter_listing_pages(store, folder, recursive=True):
                    yield from _build_listing_table(store, page).to_batches()

    schema = from_arrow_schema(_LISTING_SCHEMA)
    top_levels_df = spark.sql(
        "SELECT :top AS folder", {"top": start_folder}
    ).mapInArrow(list_top_levels, schema)
    listing_df = top_levels_df.repartition(
        get_task_slots(spark), "object_key"
    ).mapInArrow(list_pending_folders, schema)
    return materialize_as_parquet(listing_df, "listing")


def list_path_objects(spark: SparkSession, path: str) -> DataFrame:
    """List the files in a folder, or the single file at ``path``. Raise if the path does not exist."""
    uri = qualify_path(spark, path)
    info = get_file_info(uri)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"There is no file or folder at {uri}")
    if info.type == fs.FileType.Directory:
        return list_folder_objects(spark, uri)
    folder, _, file_name = uri.rpartition("/")
    return spark.createDataFrame(_build_listing_table(folder, [(file_name, info)]))


def _iter_listing_pages(
    store: str, folder: str, recursive: bool = False
) -> Iterator[list[tuple[str, fs.FileInfo]]]:
    for page in iter_entry_pages(f"{store}/{folder}", PAGE_ENTRIES, recursive):
        yield [(folder + relative_path, info) for relative_path, info in page]


def _build_pending_folders_batch(folders: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"object_key": folder} for folder in folders], _LISTING_SCHEMA
    )


def _build_listing_table(
    store: str, entries: list[tuple[str, fs.FileInfo]]
) -> pa.Table:
    rows = [
        {
            "object_key": key,
            "size_bytes": info.size,
            "modified_at": info.mtime,
            "uri": f"{store}/{key}",
        }
        for key, info in entries
        if info.is_file and not is_incomplete_write(info.base_name)
    ]
    return pa.Table.from_pylist(rows, _LISTING_SCHEMA)


def source_column(objects_df: DataFrame) -> str:
    """Return the name of the column used to read the objects' bytes: ``content`` or ``uri``."""
    return "content" if "content" in objects_df.columns else "uri"


def filter_by_key(
    objects_df: DataFrame, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Filter objects by a literal key prefix and suffix."""
    return objects_df.where(
        f"startswith(object_key, {quoted(prefix)}) AND endswith(object_key, {quoted(suffix)})"
    )


def scope_to_prefix(objects_df: DataFrame, prefix: str) -> DataFrame:
    """Return the objects under ``prefix``, with the prefix stripped from their keys."""
    return filter_by_key(objects_df, prefix).withColumn(
        "object_key", F.expr(f"substr(object_key, {len(prefix) + 1})")
    )


def with_prefix(objects_df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Keep the objects under any of ``prefixes`` and add the first match as a ``prefix`` column."""
    predicates = {
        prefix: f"startswith(object_key, {quoted(prefix)})" for prefix in prefixes
    }
    match_exprs = [
        f"IF({predicate}, {quoted(prefix)}, NULL)"
        for prefix, predicate in predicates.items()
    ]
    first_match = F.expr(
        f"coalesce({', '.join([*match_exprs, 'CAST(NULL AS string)'])})"
    )
    return objects_df.where(" OR ".join(predicates.values()) or "false").withColumn(
        "prefix", first_match
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of a task's Arrow batches as dicts."""
    for batch in batches:
        yield from batch.to_pylist()


def open_object(row: dict) -> pa.NativeFile:
    """Open an object as a seekable binary input stream."""
    return (
        pa.BufferReader(row["content"]) if "content" in row else open_file(row["uri"])
    )


def transfer(source: BinaryIO, target: str | None) -> dict:
    """Stream ``source`` into the file ``target``, if one is given, and return its size and SHA-256."""
    digest, size_bytes = hashlib.sha256(), 0
    with create_file(target) if target else nullcontext() as sink:
        while chunk := source.read(_CHUNK_BYTES):
            digest.update(chunk)
            size_bytes += len(chunk)
            if sink is not None:
                sink.write(chunk)
    return {"size_bytes": size_bytes, "sha256": digest.hexdigest()}


def copy_objects(
    objects_df: DataFrame, target_folder: str, opener=open_object
) -> DataFrame:
    """Eagerly copy each object to its key under ``target_folder``, overwriting any existing file.

    Returns ``object_key``, ``size_bytes``, ``sha256`` and ``error``; one failed copy doesn't stop the rest.
    ``opener`` returns the input stream for a row.
    """
    target_folder = qualify_path(objects_df.sparkSession, target_folder)
    return eager_checkpoint(_transfer_objects(objects_df, target_folder, opener))


def _transfer_objects(
    objects_df: DataFrame, target_folder: str | None, opener=open_object
) -> DataFrame:
    def try_transfer(row: dict) -> dict:
        key = row["object_key"]
        try:
            with opener(row) as source:
                return {
                    "object_key": key,
                    **transfer(
                        source, target_folder and safe_join_uri(target_folder, key)
                    ),
                }
        except (OSError, ValueError) as error:
            return {"object_key": key, "error": str(error)}

    def transfer_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [try_transfer(row) for row in batch.to_pylist()], _COPY_RESULT_SCHEMA
            )

    return ensure_parallelism(objects_df, "object_key").mapInArrow(
        transfer_partition, from_arrow_schema(_COPY_RESULT_SCHEMA)
    )


def digests(objects_df: DataFrame) -> DataFrame:
    """Return ``object_key``, ``size_bytes`` and ``sha256`` for each object, or an ``error`` if it is unreadable."""
    if source_column(objects_df) == "uri":
        return _transfer_objects(objects_df.select("object_key", "uri"), None)
    return objects_df.selectExpr(
        "object_key",
        "size_bytes",
        "sha2(content, 256) AS sha256",
        "string(NULL) AS error",
    )


def mirror_objects(
    objects_df: DataFrame, target_folder: str, replace: bool
) -> DataFrame:
    """Copy objects into ``target_folder``, overwriting existing files only if ``replace`` is set.

    Returns one row per target file, with the ``copy_objects`` columns and an ``action``: created, replaced,
    kept or failed.
    """
    existing_df = list_folder_objects(objects_df.sparkSession, target_folder).select(
        "object_key", "uri"
    )
    source_df = objects_df.select("object_key", source_column(objects_df))
    results_df = copy_objects(
        (
            source_df
            if replace
            else source_df.join(existing_df, "object_key", "left_anti")
        ),
        target_folder,
    )
    log_row_warnings(
        log,
        "Could not copy %(object_key)s: %(error)s",
        results_df.where("error IS NOT NULL"),
    )
    action_sql = "CASE WHEN error IS NOT NULL THEN 'failed' WHEN uri IS NULL THEN 'created' ELSE 'replaced' END"
    copied_df = results_df.join(existing_df, "object_key", "left").selectExpr(
        *results_df.columns, f"{action_sql} AS action"
    )
    unchanged_df = digests(existing_df.join(results_df, "object_key", "left_anti"))
    return copied_df.union(unchanged_df.selectExpr("*", "'kept' AS action"))
