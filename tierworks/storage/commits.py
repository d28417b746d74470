"""Commit metadata stored with each write: the table definition and its active data folders."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql.types import StructField, StructType

from tierworks.columns import resolve_columns
from tierworks.errors import ConfigError
from tierworks.operators.expectations import RuleResult


@dataclass(frozen=True)
class DataFolder:
    """The count and size of one write's active Parquet files, and the paths of its ``replaced`` files."""

    file_count: int
    size_bytes: int
    replaced: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Commit:
    """The state of a table after one write.

    Attributes:
        created_in: Version that created the table; None before creation and after a drop.
        folders: Active data folders, keyed by path relative to the table root.
        progress: Last processed source offset, either a batch ID or a source table version.
        kept_rows: Number of rows in this write retained by its data quality rules; None if it had no rules.
        rule_results: Data quality results for this write.
    """

    version: int = -1
    operation: str = ""
    committed_at: str = ""
    created_in: int | None = None
    schema: StructType = field(default_factory=StructType)
    partition_by: Sequence[str] = ()
    comment: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    folders: Mapping[str, DataFolder] = field(default_factory=dict)
    progress: int = -1
    kept_rows: int | None = None
    rule_results: Sequence[RuleResult] = ()

    @property
    def file_count(self) -> int:
        """The number of active data files."""
        return sum(folder.file_count for folder in self.folders.values())

    @property
    def size_bytes(self) -> int:
        """The total size of the active data files."""
        return sum(folder.size_bytes for folder in self.folders.values())

    @property
    def replaced_files(self) -> list[str]:
        """The paths of logically deleted files that remain in active folders."""
        return [file for folder in self.folders.values() for file in folder.replaced]

    def to_json(self) -> str:
        """Serialize the commit to a single line of JSON."""
        return json.dumps(
            {**vars(self), "schema": self.schema.jsonValue()}, default=asdict
        )

    @classmethod
    def from_json(cls, text: str) -> Commit:
        """Deserialize a commit written by ``to_json``."""
        fields = json.loads(text)
        fields["schema"] = StructType.fromJson(fields["schema"])
        fields["folders"] = {
            path: DataFolder(**folder) for path, folder in fields["folders"].items()
        }
        fields["rule_results"] = [
            RuleResult(**result) for result in fields["rule_results"]
        ]
        return cls(**fields)

    def followed_by(self, operation: str, progress: int | None = None) -> Commit:
        """Prepare the table's next commit, before its data is written."""
        return replace(
            self,
            version=self.version + 1,
            operation=operation,
            progress=self.progress if progress is None else progress,
            kept_rows=None,
            rule_results=(),
        )

    def started_anew(
        self,
        operation: str,
        schema: StructType,
        partition_by: Sequence[str],
        comment: str | None,
        properties: Mapping[str, str] | None,
    ) -> Commit:
        """Prepare the next commit as the initial commit of a new, empty table."""
        return Commit(
            version=self.version + 1,
            operation=operation,
            created_in=self.version + 1,
            partition_by=resolve_columns(partition_by, schema.names),
            comment=comment,
            properties=dict(properties or {}),
        ).widened(schema)

    def widened(self, incoming_schema: StructType) -> Commit:
        """Return a copy with any new columns appended to the schema. They are read as null from older files."""
        columns = {column.name.lower(): column for column in self.schema}
        for column in incoming_schema.toNullable():
            stored_field = columns.setdefault(
                column.name.lower(), StructField(column.name, column.dataType)
            )
            stored_type = stored_field.dataType.simpleString()
            incoming_type = column.dataType.simpleString()
            if stored_type != incoming_type:
                raise ConfigError(
                    f"column {column.name} is stored as {stored_type}, not {incoming_type}; it needs a full refresh"
                )
        return replace(self, schema=StructType(list(columns.values())))

    def without(self, files: Sequence[tuple[str, str, int]]) -> Commit:
        """Return a copy that excludes the given (folder, path, size) files.

        Once most of a folder's files are replaced, the whole folder is dropped so leftover files do not accumulate.
        """
        removed_by_folder: dict[str, dict[str, int]] = defaultdict(dict)
        for folder, path, size in files:
            removed_by_folder[folder][path] = size
        retained_folders = {}
        for path, folder in self.folders.items():
            file_count = folder.file_count - len(removed_by_folder[path])
            replaced = [*folder.replaced, *removed_by_folder[path]]
            if file_count >= len(replaced):
                retained_folders[path] = DataFolder(
                    file_count,
                    folder.size_bytes - sum(removed_by_folder[path].values()),
                    replaced,
                )
        return replace(self, folders=retained_folders)
