"""Drop zones: landing folders for files delivered by source systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, when
from pyspark.sql.streaming import DataStreamReader

from tierworks.runtime import UNLIMITED_FILE_AGE
from tierworks.storage.files import FileSystemClient, resolve_path

# Use only LF as the line separator, so a lone CR inside a value does not split the record.
_TEXT_OPTIONS = {"lineSep": "\n"}
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def filter_non_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop rows whose ``line`` is blank and strip the trailing CR left by CRLF line endings."""
    line = col("line")
    without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return lines.filter(line.rlike(r"(?U)\S")).withColumn("line", without_cr)


def with_line_positions(text_df: DataFrame) -> DataFrame:
    """Convert a text scan with a ``metadata`` column into non-blank lines as (file, position, line, metadata).

    Large files are split into blocks read by different tasks. ``position`` orders a file's lines across blocks and
    is stable across evaluations of the same scan.
    """
    position = "struct(metadata.file_block_start AS block, monotonically_increasing_id() AS row) AS position"
    return filter_non_blank_lines(
        text_df.selectExpr(
            "metadata.file_path AS file", position, "value AS line", "metadata"
        )
    )


class DropZone:
    """The landing folder against which relative source paths are resolved."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, source_path: str) -> str:
        """Return the folder or glob pattern for a feed's files."""
        return resolve_path(self.root, source_path)

    def has_folder(self, source_path: str) -> bool:
        """Return whether a feed's location matches any existing path."""
        location = self.location(source_path)
        return FileSystemClient(self.spark, location).has_match(location)

    def delivered_path(self, file_path: Column) -> Column:
        """Map the path a file was read from to the source path to record."""
        return file_path

    def describe(self, metadata: Column) -> Column:
        """Map an input file's metadata to the source metadata stored with each record."""
        return metadata

    def stream_text(self, source_path: str, max_files: int) -> DataFrame:
        """Stream each line of each file once, as (value, metadata)."""
        text_df = (
            self._stream_reader(max_files)
            .options(**_TEXT_OPTIONS)
            .text(self.location(source_path))
        )
        return text_df.select("value", col("_metadata").alias("metadata"))

    def stream_paths(self, source_path: str, max_files: int) -> DataFrame:
        """Stream each file's ``path`` once, without opening the files."""
        reader = (
            self._stream_reader(max_files)
            .format("binaryFile")
            .schema(_FILE_LISTING_SCHEMA)
        )
        return reader.load(self.location(source_path)).select("path")

    def earliest_files(self, source_path: str, limit: int) -> list[str]:
        """Return a feed's earliest files by modification time, since folders do not record arrival time."""
        if not self.has_folder(source_path):
            return []
        files_df = self.spark.read.load(
            self.location(source_path), "binaryFile", recursiveFileLookup=True
        )
        sorted_df = files_df.select("modificationTime", "path").orderBy(
            "modificationTime", "path"
        )
        return [row.path for row in sorted_df.take(limit)]

    def lines(self, paths: Sequence[str]) -> DataFrame:
        """Read the non-blank lines of files returned by ``earliest_files``, as (file, position, line, arrived_at)."""
        return self._lines([literal_path(path) for path in paths])

    def feed_lines(self, source_path: str) -> DataFrame:
        """Read the non-blank lines of all files currently in a feed's folder, with the same schema as ``lines``."""
        return self._lines([self.location(source_path)])

    def _lines(self, locations: list[str]) -> DataFrame:
        text_df = self.spark.read.options(**_TEXT_OPTIONS).text(
            locations, recursiveFileLookup=True
        )
        lines = with_line_positions(
            text_df.select("value", col("_metadata").alias("metadata"))
        )
        return lines.withColumn(
            "arrived_at", col("metadata.file_modification_time")
        ).drop("metadata")

    def _stream_reader(self, max_files: int) -> DataStreamReader:
        return self.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=max_files, **UNLIMITED_FILE_AGE
        )


def literal_path(path: str) -> str:
    """Escape glob characters in a path so Spark reads exactly that file."""
    return "".join(
        f"\\{character}" if character in "{}[]*?\\" else character for character in path
    )
