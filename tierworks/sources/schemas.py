"""Feed schemas, inferred once from the first file and persisted with no schema evolution."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    min_by,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from tierworks.config.specs import BronzeSpec
from tierworks.errors import ConfigError
from tierworks.operators.joins import join_using
from tierworks.runtime import materialize
from tierworks.sources.dropzone import DropZone, literal_path
from tierworks.sources.formats import (
    COLUMNAR_FORMATS,
    CSV,
    TEXT_FORMATS,
    csv_headers,
    json_names,
)
from tierworks.storage.files import FileSystemClient, encode_folder_name, resolve_path


class SchemaStore:
    """Persistent store for feed schemas. Relative and default schema locations resolve against ``root``."""

    def __init__(self, zone: DropZone, root: str) -> None:
        self.zone = zone
        self.root = root

    def path(self, spec: BronzeSpec) -> str:
        """Return the path of a feed's schema file. Feeds that share a location each get their own file."""
        folder = resolve_path(self.root, spec.schema_location or "schemas")
        return f"{folder.rstrip('/')}/{encode_folder_name(spec.target)}.json"

    def find(self, spec: BronzeSpec) -> StructType | None:
        """The stored schema, or else the one that would be stored; None while no file names a column."""
        if spec.file_format not in (*TEXT_FORMATS, *COLUMNAR_FORMATS):
            raise ConfigError(f"unknown file_format {spec.file_format!r}")
        path = self.path(spec)
        fs = FileSystemClient(self.zone.spark, path)
        if fs.exists(path):
            return StructType.fromJson(json.loads(fs.read_text(path)))
        if spec.columns:
            return _build_string_schema(spec.columns)
        return (
            self._from_text(spec)
            if spec.file_format in TEXT_FORMATS
            else self._from_footer(spec)
        )

    def pin(self, spec: BronzeSpec, schema: StructType) -> None:
        """Persist a feed's schema unless one is already stored."""
        path = self.path(spec)
        fs = FileSystemClient(self.zone.spark, path)
        if not fs.exists(path):
            fs.publish_text(path, schema.json())

    def _from_text(self, spec: BronzeSpec) -> StructType | None:
        """Infer the schema from the earliest file with columns. Scan the whole feed only if the first file has none."""
        extract_headers = csv_headers if spec.file_format == CSV else json_names

        def get_first_header(lines: DataFrame) -> Row | None:
            return (
                extract_headers(lines, "arrived_at")
                .orderBy("arrived_at", "file")
                .select("header")
                .first()
            )

        if not (paths := self.zone.earliest_files(spec.source_path, 1)):
            return None
        row = get_first_header(self.zone.lines(paths)) or get_first_header(
            self.zone.feed_lines(spec.source_path)
        )
        return row and _build_string_schema(row.header)

    def _from_footer(self, spec: BronzeSpec) -> StructType | None:
        for path in self.zone.earliest_files(spec.source_path, 1):
            return (
                self.zone.spark.read.format(spec.file_format)
                .load(literal_path(path))
                .schema
            )
        return None


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report each CSV file's added, missing or reordered columns relative to the first file to arrive in its folder.

    ``lines`` has the columns (file, position, line, arrived_at).
    """
    files_df = materialize(csv_headers(lines, "arrived_at"))
    files_df = files_df.withColumn("folder", regexp_extract("file", r"(?s)^(.*)/", 1))
    baseline_df = files_df.groupBy("folder").agg(
        min_by("header", struct("arrived_at", "file")).alias("stored")
    )
    header = col("header")
    baseline_header = col("stored")
    return join_using(files_df, baseline_df, ["folder"], outline=files_df).select(
        col("file").alias("file_path"),
        array_join(array_except(header, baseline_header), ",").alias("added_columns"),
        array_join(array_except(baseline_header, header), ",").alias("missing_columns"),
        (
            array_intersect(header, baseline_header)
            != array_intersect(baseline_header, header)
        ).alias("is_reordered"),
        "record_count",
    )


def _build_string_schema(column_names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])
