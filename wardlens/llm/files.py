"""Direct file I/O from tasks on any filesystem that Arrow supports: shared disks, HDFS, S3 or GCS."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from wardlens.sinks.files import hadoop_path, list_names


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to an Arrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that it resolves identically in every task."""
    filesystem, location = hadoop_path(spark, path)
    return filesystem.makeQualified(location).toString()


def create_empty_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI. Raise ``FileExistsError`` if it is not empty."""
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    filesystem, location = hadoop_path(spark, path)
    filesystem.mkdirs(location)
    return qualify_path(spark, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


@contextmanager
def publish_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it to ``uri`` on success. A failed task leaves at most the temp file."""
    filesystem, path = locate(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
