"""Locate and extract each download's dataset file, which may be zipped or misnamed."""

import logging
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clinisort.operators.sizing import broadcast_if_small, ensure_parallelism
from clinisort.reporting import log_row_warnings
from clinisort.sources.deliveries import DATASET_FILE
from clinisort.sources.objects import copy_objects, open_object, source_column
from clinisort.sources.scratch import eager_checkpoint

log = logging.getLogger(__name__)

# Exceptions raised when reading a corrupt, encrypted or unsupported archive.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_ENTRY_SCHEMA = pa.schema(
    [
        ("folder", pa.string()),
        ("name", pa.string()),
        ("object_key", pa.string()),
        ("member", pa.int32()),
        ("broken", pa.bool_()),
    ]
)
_OUTCOME_SQL = f"""
    CASE WHEN bool_or(name = '{DATASET_FILE}' AND NOT source.packed) THEN 'present'
         WHEN bool_or(broken) THEN 'broken'
         WHEN bool_or(name = '{DATASET_FILE}') THEN 'extracted'
         WHEN count(name) = 1 THEN 'renamed'
         WHEN count(name) > 1 THEN 'ambiguous'
         ELSE 'missing'
    END"""


def extract_datasets(downloads_df: DataFrame, target_dir: str) -> DataFrame:
    """Write the dataset of each top-level folder among the objects as ``target/FOLDER/clinical_text.csv``.

    A file of that name is taken as it is. Otherwise the folder's archives are unpacked in name order, and
    that name, or else a lone CSV file, is accepted. Returns per ``folder`` its ``outcome`` and the
    ``chosen_file`` with ``size_bytes`` and ``sha256``. Only names are grouped, never contents.
    """
    files_df = downloads_df.where("contains(object_key, '/')").selectExpr(
        "object_key",
        source_column(downloads_df),
        "substring_index(object_key, '/', 1) AS folder",
        "substr(object_key, instr(object_key, '/') + 1) AS name",
    )
    candidates_df = eager_checkpoint(_candidates(files_df))
    outcomes_df = eager_checkpoint(
        candidates_df.groupBy("folder")
        .agg(
            F.expr(f"{_OUTCOME_SQL} AS outcome"),
            F.expr(f"max_by(struct(name, source), name = '{DATASET_FILE}') AS chosen"),
        )
        .withColumn(
            "chosen",
            F.expr("IF(outcome IN ('present', 'extracted', 'renamed'), chosen, NULL)"),
        )
    )
    ambiguous_df = candidates_df.where("name IS NOT NULL").join(
        outcomes_df.where("outcome = 'ambiguous'"), "folder", "left_semi"
    )
    log_row_warnings(
        log, "%(folder)s has several CSV files; one candidate is %(name)s", ambiguous_df
    )

    selected_df = outcomes_df.where("chosen IS NOT NULL").selectExpr(
        "chosen.source.object_key", "chosen.source.member"
    )
    sources_df = files_df.join(broadcast_if_small(selected_df), "object_key")
    target_key = F.expr(f"concat(folder, '/{DATASET_FILE}')")
    copy_results_df = copy_objects(
        sources_df.withColumn("object_key", target_key), target_dir, _open_member
    )
    log_row_warnings(
        log,
        "Could not deliver %(object_key)s: %(error)s",
        copy_results_df.where("error IS NOT NULL"),
    )
    return (
        outcomes_df.withColumn("object_key", target_key)
        .join(copy_results_df, "object_key", "left")
        .selectExpr(
            "folder", "outcome", "chosen.name AS chosen_file", "size_bytes", "sha256"
        )
    )


def _candidates(files_df: DataFrame) -> DataFrame:
    """Return the last ``source`` in extraction order per folder and CSV name. Other entries have a null name."""
    folders_with_dataset_df = files_df.where(f"name = '{DATASET_FILE}'").select(
        "folder"
    )
    archives_df = files_df.where(
        "endswith(name, '.zip') AND NOT contains(name, '/')"
    ).join(broadcast_if_small(folders_with_dataset_df), "folder", "left_anti")

    def list_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    entry
                    for row in batch.to_pylist()
                    for entry in _list_archive_members(row)
                ],
                _ENTRY_SCHEMA,
            )

    standalone_df = files_df.selectExpr(
        "folder", "name", "object_key", "CAST(NULL AS int) AS member", "false AS broken"
    )
    return (
        standalone_df.union(
            ensure_parallelism(archives_df, "object_key").mapInArrow(
                list_members, from_arrow_schema(_ENTRY_SCHEMA)
            )
        )
        .withColumn(
            "name",
            F.expr(
                "IF(endswith(name, '.csv') AND NOT contains(name, '/'), name, NULL)"
            ),
        )
        .groupBy("folder", "name")
        .agg(
            F.expr(
                "max(struct(member IS NOT NULL AS packed, object_key, member)) AS source"
            ),
            F.expr("bool_or(broken) AS broken"),
        )
    )


def _list_archive_members(archive: dict) -> list[dict]:
    """List an archive's files by extraction path, or return a single ``broken`` entry if it is unreadable."""
    with open_object(archive) as stream:
        try:
            with zipfile.ZipFile(stream) as zip_file:
                members = None if zip_file.testzip() else zip_file.infolist()
        except _ARCHIVE_ERRORS:
            members = None
    if members is None:
        return [{**archive, "broken": True}]
    return [
        {
            **archive,
            "name": _sanitize_member_path(member.filename),
            "member": index,
            "broken": False,
        }
        for index, member in enumerate(members)
        if not member.is_dir()
    ]


def _sanitize_member_path(path: str) -> str:
    return "/".join(part for part in path.split("/") if part not in ("", ".", ".."))


@contextmanager
def _open_member(row: dict) -> Iterator[BinaryIO]:
    with open_object(row) as stream:
        if row["member"] is None:
            yield stream
        else:
            with zipfile.ZipFile(stream) as archive, archive.open(
                archive.infolist()[row["member"]]
            ) as member:
                yield member
