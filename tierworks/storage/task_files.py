"""Direct file I/O from Spark tasks, on storage shared by all executors."""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path.

    Paths without a scheme are rejected: Spark would resolve them on the cluster's file system, but Arrow on the
    executor's local disk. Use ``FileSystemClient.qualified`` to add the scheme.
    """
    scheme = urlsplit(uri).scheme
    if not scheme:
        raise ValueError(f"{uri} does not say which file system it is on")
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def publishing(uri: str, modified_micros: int | None = None) -> Iterator[pa.NativeFile]:
    """Write to a hidden staging file and then move it into place, so task retries are safe.

    The modification time, if given, is only set on local file systems.
    """
    filesystem, path = resolve_filesystem(uri)
    staging_path = f"{os.path.dirname(path)}/.{uuid.uuid4().hex}"
    filesystem.create_dir(os.path.dirname(path))
    with filesystem.open_output_stream(staging_path, compression=None) as stream:
        yield stream
    if modified_micros is not None and isinstance(filesystem, fs.LocalFileSystem):
        os.utime(staging_path, ns=(modified_micros * 1000,) * 2)
    filesystem.move(staging_path, path)
