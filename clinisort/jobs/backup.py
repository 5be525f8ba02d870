"""Copy files between storage zones to back up source files and fetch published models."""

import logging
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame

from clinisort.reporting import log_row_warnings
from clinisort.sources.objects import (
    MODEL_PREFIX,
    RAW_PREFIX,
    scope_to_prefix,
    filter_by_key,
    mirror_objects,
)

log = logging.getLogger(__name__)


def back_up_source_files(files_df: DataFrame, store: str | None) -> DataFrame | None:
    """Copy the CSV files in ``files_df``, byte for byte, to the store's raw zone.

    Returns the updated raw zone listing from ``mirror_objects``. The backup is best-effort: if the store is
    unset or unreachable, it logs a warning and returns None instead of failing the calling job.
    """
    if store is None:
        log.warning("Backup skipped: no store is set")
        return None
    try:
        return mirror_objects(
            filter_by_key(files_df, suffix=".csv"),
            f"{store}/{RAW_PREFIX}",
            replace=True,
        )
    except OSError as error:
        log.warning("Backup failed: %s", error)
        return None


def fetch_published_model(
    objects_df: DataFrame,
    model_dir: str,
    force: bool = False,
    expected: Collection[str] = (),
) -> DataFrame:
    """Download the store's model zone to ``model_dir``, overwriting existing files only if ``force`` is set.

    Returns the updated directory listing from ``mirror_objects``. Files that are ``expected`` or exist locally
    but are missing from the store are logged and left unchanged.
    """
    published_df = scope_to_prefix(objects_df, MODEL_PREFIX)
    local_df = mirror_objects(published_df, model_dir, replace=force)
    expected_df = objects_df.sparkSession.createDataFrame(
        pa.table({"object_key": pa.array(list(expected), pa.string())})
    )
    unpublished_df = (
        local_df.select("object_key")
        .union(expected_df)
        .join(published_df, "object_key", "left_anti")
    )
    log_row_warnings(log, "%(object_key)s is missing from the store", unpublished_df)
    return local_df
