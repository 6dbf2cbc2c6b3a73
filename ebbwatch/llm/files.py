"""Stream binary files to and from a shared file system in Spark tasks, using PyArrow."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from ebbwatch.sources import storage

_BUFFER_BYTES = 2**20


def to_uri(spark: SparkSession, path: str) -> str:
    """Resolve a Spark path to a fully qualified URI that is unambiguous across machines."""
    file_system, location = storage.locate(spark, path)
    return file_system.makeQualified(location).toUri().toASCIIString()


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    A failed task never exposes a partial file to readers, and a retry overwrites any completed
    file.
    """
    file_system, path = _resolve_filesystem(uri)
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(directory)
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        yield file
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
