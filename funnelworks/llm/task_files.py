"""Streaming binary file I/O for Spark tasks, in a directory shared by all executors.

Tasks use PyArrow, which supports mounted filesystems, HDFS, S3, GCS and Azure.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from funnelworks.sources.files import Folder, resolve_hadoop_path


def claim_folder(spark: SparkSession, folder: str) -> str:
    """Create an output directory and return its fully qualified URI. Raise if it is not empty."""
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return qualify_uri(spark, folder)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, using Spark's default scheme and working directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``uri`` only once it is complete.

    A failed task attempt leaves at most a hidden temporary file, and retries are idempotent.
    """
    file_system, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
