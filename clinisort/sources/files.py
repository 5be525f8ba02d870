"""Single-file I/O by URI that works on both the driver and the executors.

Spark's own file sources skip empty and hidden files and cannot write a file under a chosen name, so
backups, model files and the warehouse state go through Arrow's file systems.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class _FileSystemCache(dict):
    """Cache of file systems keyed by root URI. They are process-local, so the cache pickles as an empty dict."""

    def __reduce__(self):
        return dict, ()


_filesystem_cache = _FileSystemCache()


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return ``path`` as a fully qualified URI, using Spark's default file system if it has no scheme."""
    path = os.fspath(path).rstrip("/")
    if _URI.fullmatch(path):
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path or a URI on {default_fs}")
    return default_fs.rstrip("/") + path


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI.fullmatch(uri).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _filesystem_cache[root_uri]
    return filesystem, base_path.rstrip("/") + path


def get_uri_path(uri: str) -> str:
    """Return the path component of a URI, without its scheme and authority."""
    return _URI.fullmatch(uri).group(3) or ""


def safe_join_uri(folder: str, key: str) -> str:
    """Return the URI of ``key`` inside ``folder``. Keys come from input data, so path traversal is rejected."""
    if any(segment in ("", ".", "..") for segment in key.split("/")):
        raise ValueError(f"{key!r} is not a relative path inside {folder}")
    return f"{folder}/{key}"


def get_file_info(uri: str) -> fs.FileInfo:
    """Return the type, size and modification time of a path. The path does not have to exist."""
    filesystem, path = _resolve(uri)
    return filesystem.get_file_info(path)


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at the URI."""
    return get_file_info(uri).type != fs.FileType.NotFound


def list_entries(folder: str, recursive: bool = False) -> list[tuple[str, fs.FileInfo]]:
    """List files and subfolders as (relative path, file info) pairs. A missing folder returns an empty list."""
    filesystem, path = _resolve(folder)
    file_infos = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return [(info.path[len(path) :].lstrip("/"), info) for info in file_infos]


def iter_entry_pages(
    folder: str, page_size: int, recursive: bool = False
) -> Iterator[list[tuple[str, fs.FileInfo]]]:
    """Yield a folder's entries in pages. Mounted folders are listed lazily; Arrow lists other stores in one call."""
    filesystem, path = _resolve(folder)
    is_mounted = isinstance(filesystem, fs.LocalFileSystem)
    entries = (
        _walk(filesystem, path, "", recursive)
        if is_mounted
        else iter(list_entries(folder, recursive))
    )
    while page := list(islice(entries, page_size)):
        yield page


def _walk(
    filesystem: fs.FileSystem, path: str, prefix: str, recursive: bool
) -> Iterator[tuple[str, fs.FileInfo]]:
    if os.path.isdir(path):
        with os.scandir(path) as entries:
            for entry in entries:
                yield prefix + entry.name, filesystem.get_file_info(entry.path)
                if recursive and entry.is_dir():
                    yield from _walk(
                        filesystem, entry.path, f"{prefix}{entry.name}/", recursive
                    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file as a seekable binary input stream."""
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that is atomically committed to ``uri`` only if the block exits without error.

    A failed or repeated task attempt therefore never leaves a partial file under the final name.
    """
    filesystem, path = _resolve(uri)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def is_incomplete_write(file_name: str) -> bool:
    """Return whether ``file_name`` is the temporary file of an in-progress or interrupted write."""
    return file_name.startswith(".") and file_name.endswith(".unfinished")


def read_bytes(uri: str) -> bytes:
    """Read a small file into memory."""
    with open_file(uri) as stream:
        return stream.read()


def write_bytes(uri: str, content: bytes) -> None:
    """Atomically create or overwrite a small file."""
    with create_file(uri) as stream:
        stream.write(content)


def read_small_table(uri: str, max_rows: int) -> pa.Table:
    """Read a Parquet file or folder of settings or model weights. Raise if it exceeds ``max_rows``."""
    if not exists(uri):
        raise FileNotFoundError(f"There is no table at {uri}")
    filesystem, path = _resolve(uri)
    dataset = pq.ParquetDataset(path, filesystem=filesystem)
    row_count = sum(fragment.count_rows() for fragment in dataset.fragments)
    if row_count > max_rows:
        raise ValueError(
            f"{uri} has {row_count:,} rows, but at most {max_rows:,} can be sent to every task"
        )
    return dataset.read()


def write_small_table(uri: str, table: pa.Table) -> None:
    """Atomically create or overwrite a single Parquet file."""
    with create_file(uri) as stream:
        pq.write_table(table, stream)
