"""Utilities for small files and folders on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


def encode_folder_name(name: str) -> str:
    """Encode a name as one path segment that Spark will not treat as hidden or as a glob. Decode with ``unquote``."""
    escaped = quote(name, safe="")
    return (
        f"%{ord(escaped[0]):X}{escaped[1:]}"
        if escaped.startswith((".", "_"))
        else escaped
    )


def resolve_path(root: str, path: str) -> str:
    """Resolve a relative path against a root folder. Absolute paths and URIs are returned unchanged."""
    return (
        path if path.startswith("/") or ":/" in path else f"{root.rstrip('/')}/{path}"
    )


class FileSystemClient:
    """A wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return bool(self._system.globStatus(self._path(pattern)))

    def names_in(self, folder: str) -> list[str]:
        """List the names of a folder's direct children. Return an empty list if the folder does not exist."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(f"{folder}/*")) or ()
        ]

    def measure(self, folder: str) -> tuple[int, int]:
        """Return a folder's recursive file count and total size in bytes."""
        summary = self._system.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file. The file must not already exist."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a small file atomically."""
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_text(staging_path, text)
        self.rename(staging_path, path)

    def rename(self, source: str, target: str) -> bool:
        """Rename a file or folder without overwriting. Return False if the target exists or the rename fails."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            return False
        # If the target folder was created concurrently, the file system moves the source into it and reports success.
        return not self.exists(f"{target}/{source.rsplit('/', 1)[1]}")

    def remove(self, folder: str) -> None:
        """Delete a folder recursively. Callers must only pass folders they created."""
        self._system.delete(self._path(folder), True)

    def remove_at_exit(self, folder: str) -> None:
        """Mark a folder the caller just created for deletion when the application exits."""
        self._system.deleteOnExit(self._path(folder))
