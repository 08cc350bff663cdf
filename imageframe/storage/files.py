"""File system utilities that work on both the driver and executors.

Locations use Spark's path format (``file:/data/a b.tar``, ``hdfs://host/data``), without
percent-encoding. Call :func:`qualify` on user-supplied paths before passing them to tasks.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 8 << 20

_LOCATION = re.compile(r"(?:([a-z][a-z0-9+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL)
# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, resolved using Spark's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


@lru_cache(maxsize=32)
def _get_filesystem(
    scheme: str | None, authority: str | None
) -> tuple[fs.FileSystem, str]:
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), ""
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    file_system, root = fs.FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return file_system, root.rstrip("/")


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _LOCATION.fullmatch(location).groups()
    file_system, root = _get_filesystem(scheme, authority)
    return file_system, root + path


def stat(location: str) -> fs.FileInfo:
    """Return the type, size and modification time of the entry at ``location``."""
    file_system, path = _resolve(location)
    return file_system.get_file_info(path)


def exists(location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    return stat(location).type != fs.FileType.NotFound


def list_folder(location: str) -> list[fs.FileInfo]:
    """List a folder non-recursively, returning an empty list if it does not exist."""
    file_system, path = _resolve(location)
    return file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))


def iter_folder(location: str) -> Iterator[fs.FileInfo]:
    """Iterate over a folder's entries non-recursively.

    Local or mounted folders use constant memory. For other storage, PyArrow loads the full listing.
    """
    file_system, path = _resolve(location)
    if isinstance(file_system, fs.LocalFileSystem) and exists(location):
        with os.scandir(path) as entries:
            yield from (file_system.get_file_info(entry.path) for entry in entries)
    else:
        yield from list_folder(location)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = _resolve(location)
    return file_system.open_input_file(path)


def read_bytes(location: str) -> bytes:
    """Read an entire file into memory."""
    with open_file(location) as source:
        return source.read()


def parquet_dataset(location: str) -> dataset.Dataset:
    """Open a Parquet file or folder as a PyArrow dataset for in-process reading."""
    file_system, path = _resolve(location)
    return dataset.dataset(path, format="parquet", filesystem=file_system)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that is committed to ``location`` atomically on success.

    Each attempt writes to its own hidden temporary file, so retried and speculative tasks do not
    conflict.
    """
    file_system, path = _resolve(location)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(folder)
    sink = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with sink:
            yield sink
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def write_bytes(location: str, content: bytes) -> None:
    """Atomically write ``content`` to a file."""
    with create_file(location) as sink:
        sink.write(content)


def copy_into(sink: pa.NativeFile, location: str) -> None:
    """Append a file of any size to ``sink`` in chunks."""
    with open_file(location) as source:
        while chunk := source.read_buffer(min(_COPY_BUFFER_BYTES, source.size())):
            sink.write(chunk)


@contextmanager
def working_folder(parent: str) -> Iterator[str]:
    """Create a hidden temporary folder under ``parent`` and delete it recursively on exit."""
    location = f"{parent}/_work-{uuid.uuid4().hex}"
    file_system, path = _resolve(location)
    file_system.create_dir(path)
    try:
        yield location
    finally:
        file_system.delete_dir(path)
