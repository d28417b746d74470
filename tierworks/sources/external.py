"""The source protocol for silver tables and marts, and externally loaded append-only Parquet tables."""

from __future__ import annotations

from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierworks.runtime import UNLIMITED_FILE_AGE
from tierworks.storage.table import Table


class Source(Protocol):
    """A source table, either managed by the warehouse or external."""

    @property
    def schema(self) -> StructType:
        """The table's schema."""

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""

    def stream(self, consumer: Table) -> DataFrame | None:
        """Return a streaming DataFrame for the consuming table, or None if the source supports only batch reads."""


class ExternalTable:
    """A Parquet file or folder that can be read in place of a bronze table."""

    def __init__(
        self, spark: SparkSession, path: str, columns: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._columns = columns

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, or the schema inferred from the files if none was declared."""
        return (
            StructType.fromDDL(self._columns)
            if self._columns
            else self.spark.read.parquet(self.path).schema
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, consumer: Table) -> DataFrame:
        """Stream each file's rows once, regardless of the consuming table."""
        parent, _, name = self.path.rpartition("/")
        # File streams accept a folder or glob but not a single file, so wrap the name in a glob.
        return (
            self.spark.readStream.schema(self.schema)
            .options(**UNLIMITED_FILE_AGE)
            .parquet(f"{parent or '.'}/{{{name}}}")
        )
