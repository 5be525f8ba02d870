"""CSV snapshots of the processed table, one per run, under ``data/processed/RUN/processed.csv``.

A snapshot is either a single file of that name or, as written here, a folder of part files that any CSV reader can
open. An export is written elsewhere and renamed into place when it is complete, so one that stopped midway is never
read. The snapshot that it replaces is not deleted, but set aside under ``data/exports/``.
"""

import logging
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinisort.functions.literals import quoted
from clinisort.reporting import log_row_warnings
from clinisort.schemas import SCHEMAS, get_schema_ddl
from clinisort.sources.files import safe_join_uri, exists, qualify_path, write_bytes
from clinisort.sources.objects import (
    PROCESSED_PREFIX,
    copy_objects,
    list_folder_objects,
    filter_by_key,
    source_column,
)

log = logging.getLogger(__name__)

SNAPSHOT_FILE = "processed.csv"
EXPORTS_PREFIX = "data/exports/"
_SUCCESS_MARKER = "_SUCCESS"
_UNSAFE, _SAFE = ":+", "--"
_CSV_OPTIONS = {
    "header": True,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}
_EXPORTED_FILE = quoted(rf"(?s)^(.*/{re.escape(SNAPSHOT_FILE)})/part-[^/]*\z")


def snapshot_folder(run_id: str) -> str:
    """Return the key of a run's folder. Colons and plus signs, which are special in paths and URLs, become dashes."""
    return PROCESSED_PREFIX + run_id.translate(str.maketrans(_UNSAFE, _SAFE))


def snapshot_key(run_id_col: str) -> Column:
    """Build a column expression for the snapshot key of the run ID in ``run_id_col``."""
    return F.expr(
        f"concat('{PROCESSED_PREFIX}', translate({run_id_col}, '{_UNSAFE}', '{_SAFE}'), '/{SNAPSHOT_FILE}')"
    )


def _snapshot_uri(spark: SparkSession, store: str, run_id: str) -> str:
    return safe_join_uri(
        qualify_path(spark, store), f"{snapshot_folder(run_id)}/{SNAPSHOT_FILE}"
    )


def _new_export_uri(spark: SparkSession, store: str) -> str:
    return f"{qualify_path(spark, store)}/{EXPORTS_PREFIX}{uuid.uuid4().hex}"


def _commit_snapshot(spark: SparkSession, staging_uri: str, snapshot_uri: str) -> None:
    write_bytes(f"{staging_uri}/{_SUCCESS_MARKER}", b"")
    staging_path, target_path, archive_path = map(
        spark._jvm.org.apache.hadoop.fs.Path,
        (staging_uri, snapshot_uri, f"{staging_uri}-replaced"),
    )
    try:
        filesystem = target_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        is_target_ready = (
            filesystem.rename(target_path, archive_path)
            if filesystem.exists(target_path)
            else filesystem.mkdirs(target_path.getParent())
        )
        if not (is_target_ready and filesystem.rename(staging_path, target_path)):
            raise OSError(f"Could not rename {staging_uri} to {snapshot_uri}")
    except Py4JJavaError as error:
        raise OSError(
            f"Could not rename {staging_uri} to {snapshot_uri}: {error.java_exception}"
        ) from error


def write_snapshot(processed_df: DataFrame, store: str, run_id: str) -> None:
    """Export processed records as the run's snapshot, replacing any existing one. Other runs are unaffected."""
    spark = processed_df.sparkSession
    snapshot_uri = _snapshot_uri(spark, store, run_id)
    staging_uri = _new_export_uri(spark, store)
    processed_df.select(*SCHEMAS["processed_records"]).write.options(
        **_CSV_OPTIONS
    ).csv(staging_uri)
    _commit_snapshot(spark, staging_uri, snapshot_uri)


def _resolve_stored_snapshot(spark: SparkSession, store: str, run_id: str) -> str:
    snapshot_uri = _snapshot_uri(spark, store, run_id)
    if not exists(snapshot_uri):
        raise FileNotFoundError(f"There is no snapshot at {snapshot_uri}")
    return snapshot_uri


def read_snapshot(spark: SparkSession, store: str, run_id: str) -> DataFrame:
    """Read the processed records from a snapshot written by ``write_snapshot``."""
    escaped_path = re.sub(
        r"[][{}*?\\]", r"\\\g<0>", _resolve_stored_snapshot(spark, store, run_id)
    )
    reader = spark.read.schema(get_schema_ddl("processed_records")).options(
        **_CSV_OPTIONS, mode="FAILFAST"
    )
    return reader.csv(escaped_path).fillna({"clean_text": ""})


def upload_snapshot(
    spark: SparkSession, store: str, remote_store: str, run_id: str
) -> bool:
    """Copy a run's snapshot to another store. Log a warning and return False if the upload fails."""
    part_files_df = filter_by_key(
        list_folder_objects(spark, _resolve_stored_snapshot(spark, store, run_id)),
        "part-",
        ".csv",
    )
    try:
        staging_uri = _new_export_uri(spark, remote_store)
        failed_df = copy_objects(part_files_df, staging_uri).filter("error IS NOT NULL")
        if log_row_warnings(
            log, "Could not upload %(object_key)s: %(error)s", failed_df
        ):
            return False
        _commit_snapshot(spark, staging_uri, _snapshot_uri(spark, remote_store, run_id))
    except OSError as error:
        log.warning("Could not upload the snapshot of %s: %s", run_id, error)
        return False
    return True


def select_snapshot_files(objects_df: DataFrame) -> DataFrame:
    """Select the CSV objects that make up a store's snapshots and add each one's ``snapshot_key``."""
    folder_sql = f"nullif(regexp_extract(object_key, {_EXPORTED_FILE}, 1), '')"
    key_sql = (
        f"coalesce({folder_sql}, object_key)"
        if source_column(objects_df) == "uri"
        else "object_key"
    )
    return filter_by_key(objects_df, PROCESSED_PREFIX, ".csv").selectExpr(
        "*", f"{key_sql} AS snapshot_key"
    )
