"""Direct file I/O from Spark tasks, on any file system that Arrow supports."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from dailybars.errors import InputError
from dailybars.runtime import folders
from dailybars.runtime.shipping import ship_library


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Prepare a folder for task output and return its URI. Reject a non-empty folder to avoid mixing runs."""
    if folders.list_children(spark, folder):
        raise InputError(f"The output folder {folder} is not empty")
    folders.mkdirs(spark, folder)
    ship_library(spark)
    return folders.qualify_path(spark, folder)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def publish_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so a failed or retried task leaves no partial output."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path. Hadoop URIs are unescaped and use `s3a:` for S3."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
