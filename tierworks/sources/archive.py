"""Replay archived files by restoring a table with one row per file into a drop zone.

The archive has the columns ``file_path``, ``file_modification_time``, ``arrived_at`` and ``file_content``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import or_
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_replace,
    split,
    substring_index,
    timestamp_micros,
    unix_micros,
    url_decode,
)

from tierworks.config.specs import BronzeSpec
from tierworks.runtime import new_work_folder
from tierworks.sources.dropzone import DropZone, filter_non_blank_lines
from tierworks.storage.task_files import publishing

# Pickle the file-writing functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def belongs_to_feeds(*feeds: BronzeSpec) -> Column:
    """Return a predicate matching archived files that belong to any of the feeds."""
    return reduce(
        or_, (col("file_path").startswith(feed.source_path) for feed in feeds)
    )


def explode_archive_lines(archive: DataFrame) -> DataFrame:
    """Explode archived files into non-blank lines with columns (file, position, line, arrived_at)."""
    content = regexp_replace("file_content", "^\ufeff", "")
    lines = archive.select(
        "file_path", posexplode(split(content, "\n")).alias("row", "line"), "arrived_at"
    )
    position_expr = "struct(0 AS block, row) AS position"
    return filter_non_blank_lines(
        lines.selectExpr("file_path AS file", position_expr, "line", "arrived_at")
    )


class ArchivedDropZone(DropZone):
    """A new drop zone populated from an archive. Records keep the archived file's path and modification time.

    Not all file systems support setting the modification time, so it is also appended to each restored file's name.
    """

    def __init__(self, archive: DataFrame) -> None:
        super().__init__(
            archive.sparkSession, new_work_folder(archive.sparkSession, "drop")
        )
        self.archive = archive
        self._arrived: Column | None = None

    def restore(self, condition: Column | None = None) -> ArchivedDropZone:
        """Restore archived files matching ``condition`` (all by default), skipping those already restored."""
        is_requested = lit(True) if condition is None else condition
        is_restored = lit(False) if self._arrived is None else self._arrived
        files_df = self.archive.filter(is_requested & ~is_restored).select(
            "file_path",
            unix_micros("file_modification_time"),
            col("file_content").cast("binary"),
        )
        written_df = files_df.mapInArrow(
            partial(_write_files, self.root), "file_path string"
        )
        written_df.write.format("noop").mode("overwrite").save()
        self._arrived = is_restored | is_requested
        return self

    def location(self, source_path: str) -> str:
        """Return the folder or glob for restored files whose archived path starts with ``source_path``."""
        return f"{self.root}/{_escape_path(source_path)}{'' if source_path.endswith('/') else '*'}"

    def delivered_path(self, file_path: Column) -> Column:
        """Map a restored file's path back to its path in the archive."""
        relative_path = substring_index(
            file_path, f"/{self.root.rsplit('/', 1)[1]}/", -1
        )
        # Decode twice: the path is URL-encoded once as a file name and again as part of a URI.
        return url_decode(url_decode(substring_index(relative_path, "@", 1)))

    def describe(self, metadata: Column) -> Column:
        """Return the file metadata with the original path, name and modification time."""
        path = self.delivered_path(metadata["file_path"])
        modified_at = timestamp_micros(
            substring_index(metadata["file_name"], "@", -1).cast("long")
        )
        return (
            metadata.withField("file_path", path)
            .withField("file_name", substring_index(path, "/", -1))
            .withField("file_modification_time", modified_at)
        )

    def earliest_files(self, source_path: str, limit: int) -> list[str]:
        """Return a feed's earliest restored files by arrival time. Before any restore, search the whole archive."""
        files_df = self._feed_files(source_path).select("arrived_at", "file_path")
        return [
            row.file_path
            for row in files_df.orderBy("arrived_at", "file_path").take(limit)
        ]

    def lines(self, paths: Sequence[str]) -> DataFrame:
        """Read the non-blank lines of the given files directly from the archive."""
        return explode_archive_lines(self.archive.filter(col("file_path").isin(*paths)))

    def feed_lines(self, source_path: str) -> DataFrame:
        """Read the non-blank lines of all files considered by ``earliest_files``."""
        return explode_archive_lines(self._feed_files(source_path))

    def _feed_files(self, source_path: str) -> DataFrame:
        files_df = (
            self.archive
            if self._arrived is None
            else self.archive.filter(self._arrived)
        )
        return files_df.filter(col("file_path").startswith(source_path))


def _escape_path(path: str) -> str:
    """URL-encode a path as a relative path with no directory traversal, hidden segments or glob characters."""
    return (
        f"/{quote(path)}".replace("/.", "/%2E")
        .replace("/_", "/%5F")
        .replace("//", "/%2F")[1:]
    )


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, mtime_us, content in zip(*batch.columns):
            with publishing(
                f"{root}/{_escape_path(path.as_py())}@{mtime_us.as_py()}",
                mtime_us.as_py(),
            ) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["file_path"])
