"""Materialize intermediate results on shared storage so that they survive executor loss."""

import logging
import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from clinisort.session import is_local
from clinisort.sources.files import qualify_path

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Thread-local Spark property that holds the name of the innermost ``passing_scratch`` scope.
_SCOPE_KEY = "clinisort.scratch.scope"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="clinisort-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    folder = qualify_path(spark, folder)
    if folder.startswith("file:") and not is_local(spark):
        warnings.warn(
            f"spark.checkpoint.dir is {folder}, which works only if every machine mounts it",
            stacklevel=1,
        )
    return folder


def new_scratch_folder(spark: SparkSession, name_prefix: str) -> str:
    """Return a unique folder URI under the checkpoint folder, in the current scratch scope."""
    return _new_folder(
        spark, spark.sparkContext.getLocalProperty(_SCOPE_KEY), name_prefix
    )


def new_persistent_folder(spark: SparkSession, name_prefix: str) -> str:
    """Like ``new_scratch_folder``, but exempt from scratch cleanup so it can be inspected after the job ends."""
    return _new_folder(spark, None, name_prefix)


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame once and return it with its lineage truncated."""
    if df.sparkSession.sparkContext.getLocalProperty(_SCOPE_KEY):
        return materialize_as_parquet(df, "checkpoint")
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, name_prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``eager_checkpoint``, but write Parquet so later reads get column pruning and accurate size statistics.

    A checkpoint keeps Spark's earlier size estimate, so rows expanded from a few file names would look
    small enough to broadcast. Upstream shuffle files are cleaned up as soon as the table is written.
    """
    return _write_and_read_back(
        df, new_scratch_folder(df.sparkSession, name_prefix), partition_by
    )


@contextmanager
def passing_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a scope whose scratch data goes to a new temporary folder that is deleted on exit.

    Yields a function of ``(df, name_prefix)`` that writes a scratch table to the parent scope, so the table
    outlives this one.
    """
    sc = spark.sparkContext
    parent_scope = sc.getLocalProperty(_SCOPE_KEY)
    scope = f"passing-{uuid.uuid4().hex}"
    scope_path = spark._jvm.org.apache.hadoop.fs.Path(_scope_folder(spark, scope))
    sc.setLocalProperty(_SCOPE_KEY, scope)
    try:
        yield lambda df, name_prefix: _write_and_read_back(
            df, _new_folder(spark, parent_scope, name_prefix)
        )
    finally:
        sc.setLocalProperty(_SCOPE_KEY, parent_scope)
        try:
            scope_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
                scope_path, True
            )
        except Py4JJavaError:
            log.warning("Could not remove the scratch folder %s", scope_path)


def _scope_folder(spark: SparkSession, scope: str | None) -> str:
    return f"{get_checkpoint_folder(spark)}/clinisort/{spark.sparkContext.applicationId}/{scope or 'kept'}"


def _new_folder(spark: SparkSession, scope: str | None, name_prefix: str) -> str:
    return f"{_scope_folder(spark, scope)}/{name_prefix}-{uuid.uuid4().hex}"


def _write_and_read_back(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.partitionBy(*partition_by).parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)
