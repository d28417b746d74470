"""Bronze ingestion: load each raw file in a drop folder exactly once, with source metadata on every row."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, current_timestamp
from pyspark.sql.types import StructType

from tierworks.columns import (
    BRONZE_SYSTEM_COLUMNS,
    BRONZE_SYSTEM_SCHEMA,
    FILE_TIME,
    INGESTED_AT,
    RESCUED_DATA,
    SOURCE_METADATA,
    resolve_columns,
)
from tierworks.config.specs import BRONZE, BronzeSpec
from tierworks.errors import ConfigError
from tierworks.runtime import estimate_size_bytes
from tierworks.sources import formats
from tierworks.sources.dropzone import DropZone, with_line_positions
from tierworks.sources.schemas import SchemaStore
from tierworks.storage.catalog import Catalog, layer_properties
from tierworks.storage.table import Table
from tierworks.streaming.triggered import process_available_batches

_MAX_BROADCAST_HEADER_BYTES = 128 * 2**20


def build_record_schema(stored_schema: StructType) -> StructType:
    """Drop fields with empty, reserved or duplicate names (case-insensitive). Their values go to rescued data."""
    columns = {}
    for field in stored_schema:
        if field.name and field.name.lower() not in BRONZE_SYSTEM_COLUMNS:
            columns.setdefault(field.name.lower(), field)
    return StructType(list(columns.values()))


def build_bronze_schema(stored_schema: StructType) -> StructType:
    """Build a bronze table schema: the source columns followed by the system columns."""
    return StructType(
        [*build_record_schema(stored_schema), *StructType.fromDDL(BRONZE_SYSTEM_SCHEMA)]
    )


class BronzeFlow:
    """Ingests one feed into a bronze table and logs the record count of each source file."""

    def __init__(self, catalog: Catalog, zone: DropZone, spec: BronzeSpec) -> None:
        self.spec = spec
        self.zone = zone
        self.schemas = SchemaStore(zone, catalog.root)
        self.table = catalog[spec.target]

    def run(self, stored_schema: StructType | None = None) -> Table:
        """Ingest new files. Pass ``stored_schema`` to avoid a second schema lookup after validation."""
        spec = self.spec
        schema = stored_schema or self.schemas.find(spec)
        if schema is None:
            raise ConfigError(f"no file in {spec.source_path} names a column")
        self.schemas.pin(spec, schema)
        comment = f"Records delivered to {spec.source_path}"
        self.table.create(
            build_bronze_schema(schema),
            spec.partition_by,
            comment,
            layer_properties(BRONZE),
        )
        commit = self.table.current()
        if list(commit.partition_by) != resolve_columns(
            spec.partition_by, commit.schema.names
        ):
            raise ConfigError(
                f"{spec.target} is stored with other partition_cols; it needs a full refresh"
            )
        if not self.zone.has_folder(spec.source_path):
            return self.table

        load_batch = {formats.CSV: self._load_csv, formats.JSON: self._load_json}.get(
            spec.file_format, self._load_columnar
        )
        read_stream = (
            self.zone.stream_text
            if spec.file_format in formats.TEXT_FORMATS
            else self.zone.stream_paths
        )
        stream_df = read_stream(spec.source_path, spec.max_files_per_batch)
        process_available_batches(
            stream_df,
            self.table.checkpoint_folder,
            partial(load_batch, schema=build_record_schema(schema)),
        )
        return self.table

    def file_report(self) -> DataFrame:
        """Return the kept, dropped and rescued row counts for each non-empty ingested file."""
        ingested_df = self.table.read().select(
            col(SOURCE_METADATA)["file_path"].alias("file_path"),
            col(RESCUED_DATA).isNotNull().alias("is_rescued"),
        )
        return (
            ingested_df.unionByName(self._file_log().read(), allowMissingColumns=True)
            .groupBy("file_path")
            .agg(
                count("is_rescued").alias("kept_rows"),
                (F.sum("record_count") - count("is_rescued")).alias("dropped_rows"),
                count_if("is_rescued").alias("rescued_rows"),
            )
        )

    def _load_csv(self, text_df: DataFrame, batch_id: int, schema: StructType) -> None:
        lines_df = with_line_positions(text_df)
        headers_df = _to_single_partition(formats.csv_headers(lines_df)).persist()
        try:
            # Logging populates the cache, so the headers' size is known. Broadcasting them avoids shuffling the lines.
            self._log(headers_df, batch_id)
            header_lookup_df = (
                broadcast(headers_df)
                if estimate_size_bytes(headers_df) <= _MAX_BROADCAST_HEADER_BYTES
                else headers_df
            )
            self._append(
                formats.parse_csv_records(lines_df, header_lookup_df, schema.names),
                batch_id,
            )
        finally:
            headers_df.unpersist()

    def _load_json(self, text_df: DataFrame, batch_id: int, schema: StructType) -> None:
        self._log_and_append(
            formats.parse_json_records(with_line_positions(text_df), schema.names),
            batch_id,
        )

    def _load_columnar(
        self, files_df: DataFrame, batch_id: int, schema: StructType
    ) -> None:
        # Safe to collect: a batch contains at most max_files_per_batch paths.
        if paths := sorted(row.path for row in files_df.collect()):
            records_df = formats.read_columnar_records(
                self.table.spark, paths, self.spec.file_format, schema
            )
            self._log_and_append(records_df, batch_id)

    def _log_and_append(self, records_df: DataFrame, batch_id: int) -> None:
        grouped_by_file = records_df.groupBy(
            col(SOURCE_METADATA)["file_path"].alias("file")
        )
        self._log(grouped_by_file.agg(count("*").alias("record_count")), batch_id)
        self._append(records_df, batch_id)

    def _log(self, files_df: DataFrame, batch_id: int) -> None:
        entries_df = files_df.select(
            self.zone.delivered_path(col("file")).alias("file_path"), "record_count"
        )
        self._file_log().append(_to_single_partition(entries_df), progress=batch_id)

    def _append(self, records_df: DataFrame, batch_id: int) -> None:
        enriched_df = records_df.withColumn(
            SOURCE_METADATA, self.zone.describe(col(SOURCE_METADATA))
        )
        timestamp_columns = {
            INGESTED_AT: current_timestamp(),
            FILE_TIME: col(SOURCE_METADATA)["file_modification_time"],
        }
        self.table.append(
            enriched_df.withColumns(timestamp_columns), self.spec.rules, batch_id
        )

    def _file_log(self) -> Table:
        log_table = Table(
            self.table.spark,
            f"files of {self.table.name}",
            f"{self.table.checkpoint_folder}-files",
        )
        return log_table.create(
            StructType().add("file_path", "string").add("record_count", "long")
        )


def _to_single_partition(files_df: DataFrame) -> DataFrame:
    """Coalesce to one partition. The input has one row per file, so at most ``max_files_per_batch`` rows."""
    return files_df.coalesce(1)
