"""A Parquet table with atomic commits.

Spark cannot safely replace Parquet files in place, so writes never modify existing files. Spark writes to a staging
folder, and a single rename publishes it as the next numbered commit::

    <table>/_commit=3/commit.json                     schema, properties, rule metrics, active folders
    <table>/_commit=3/_change=append/part-*.parquet   new rows, which streams pick up
    <table>/_commit=4/_change=rewrite/part-*.parquet  replacements for older files, which running streams skip

Like Spark's streaming checkpoints, this requires a file system with atomic folder renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierworks.columns import (
    HIDDEN_COLUMNS,
    quoted,
    require_unique_columns,
    get_visible_rows,
)
from tierworks.config.specs import Rule
from tierworks.errors import ConcurrentWrite, MissingTable, RuleViolation
from tierworks.functions.parsing import literal
from tierworks.operators.expectations import CheckedRows, RuleMetrics
from tierworks.runtime import UNLIMITED_FILE_AGE, NO_SUCCESS_MARKER, create_empty_df
from tierworks.storage import partitioning
from tierworks.storage.commits import Commit, DataFolder
from tierworks.storage.files import FileSystemClient, encode_folder_name

# Maximum number of replaced files tracked per table. A change that would exceed it triggers a full rewrite.
MAX_REPLACED_FILES = 100_000

# Every change writes new files, so use stronger compression than Spark's default unless the session sets a codec.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_DEFAULT_CODEC = "zstd"
# Row groups cannot be split across tasks, and one of Parquet's default size can decompress to gigabytes.
_SMALL_ROW_GROUPS = {"parquet.block.size": 8 * 2**20}

_FOLDER_COLUMNS = ("_commit", "_change")
_APPENDED = "_change=append"
_REWRITTEN = "_change=rewrite"

# A row's file and folder, relative to the table root. Spark uses filters on these to prune files before opening them.
_METADATA = "__metadata"
_FILE = f"concat('_commit=', substring_index({_METADATA}.file_path, '/_commit=', -1))"
_FOLDER = f"substring_index({_FILE}, '/', 2)"

Transform = Callable[[DataFrame], DataFrame]


class Table:
    """A versioned table that supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.spark = spark
        self.name = name
        self.folder = folder
        self._files = FileSystemClient(spark, folder)
        self._known = Commit()
        self._own_folders: list[str] = []

    def latest(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so an exponential search avoids listing the folder."""
        version, step = self._known.version, 1
        while step:
            if self._files.exists(self._commit_folder(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known = commit = self.commit(version)
        return commit

    def current(self) -> Commit:
        """Return the latest commit, or raise ``MissingTable`` if the table does not exist."""
        commit = self.latest()
        if commit.created_in is None:
            raise MissingTable(f"there is no table {self.name}")
        return commit

    def commit(self, version: int) -> Commit:
        """Return the commit for a version. Version -1 is the empty state before the first commit."""
        cached_commit = self._known
        if version == cached_commit.version:
            return cached_commit
        if version < 0:
            return Commit()
        return Commit.from_json(
            self._files.read_text(f"{self._commit_folder(version)}/commit.json")
        )

    def exists(self) -> bool:
        """Return whether the table has been created and not since dropped."""
        return self.latest().created_in is not None

    @property
    def schema(self) -> StructType:
        """The table schema, excluding hidden columns."""
        return StructType(
            [
                column
                for column in self.current().schema
                if column.name not in HIDDEN_COLUMNS
            ]
        )

    @property
    def checkpoint_folder(self) -> str:
        """The checkpoint location of the stream writing to this table. Recreating the table resets the stream."""
        return f"{self.folder}/_checkpoints/{self.current().created_in}"

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes do not affect the result."""
        commit = self.current() if version is None else self.commit(version)
        return get_visible_rows(self._rows(commit, commit.folders))

    def stream(self, consumer: Table) -> DataFrame:
        """Stream an initial snapshot, pinned at the consumer's first call, followed by all appended rows.

        The stream ignores later deletes, updates and compaction.
        """
        commit = self.current()
        start_version_path = (
            f"{consumer.checkpoint_folder}-start-{encode_folder_name(self.name)}"
        )
        if not consumer._files.exists(start_version_path):
            consumer._files.publish_text(start_version_path, str(commit.version))
        start_commit = self.commit(
            max(int(consumer._files.read_text(start_version_path)), commit.created_in)
        )
        patterns = [
            f"_commit=*/{_APPENDED}",
            *(path for path in start_commit.folders if path.endswith(_REWRITTEN)),
        ]
        schema = partitioning.build_storage_schema(commit.schema, commit.partition_by)
        reader = self.spark.readStream.schema(
            schema.add("_commit", "long").add("_change", "string")
        )
        df = reader.options(basePath=self.folder, **UNLIMITED_FILE_AGE).parquet(
            f"{self.folder}/{{{','.join(patterns)}}}"
        )
        in_initial_snapshot = _build_in_predicate(
            "'_commit=' || _commit || '/_change=' || _change",
            list(start_commit.folders),
        )
        df = df.filter(f"_commit > {start_commit.version} OR {in_initial_snapshot}")
        if start_commit.replaced_files:
            df = df.withColumn(_METADATA, df.metadataColumn("_metadata"))
            df = df.filter(
                f"NOT {_build_in_predicate(_FILE, start_commit.replaced_files)}"
            )
        return partitioning.decode_partition_values(df, commit.partition_by).selectExpr(
            *map(quoted, commit.schema.names)
        )

    def rows_added(self, old_version: int, new_version: int) -> DataFrame:
        """Read the rows in files added between two versions. Unchanged files are not read.

        A row copied unchanged to a new file appears in both the added and the removed rows.
        """
        old = self.commit(old_version)
        new = self.commit(new_version)
        return get_visible_rows(
            self._rows(new, new.folders.keys() - old.folders.keys())
        )

    def rows_removed(self, old_version: int, new_version: int) -> DataFrame:
        """Read the rows in files removed between two versions, using the newer version's schema."""
        old = self.commit(old_version)
        new = self.commit(new_version)
        return get_visible_rows(
            self._rows_given_up(replace(old, schema=new.schema), new)
        )

    def unused_paths(self, since_version: int) -> list[str]:
        """List the folders and files not needed by ``since_version`` or later. Deleting them is left to the owner."""
        oldest_retained = self.commit(since_version)
        written_folders = {
            folder
            for version in range(since_version)
            for folder in self.commit(version).folders
        }
        unused = [
            *(written_folders - oldest_retained.folders.keys()),
            *map(unquote, oldest_retained.replaced_files),
        ]
        return sorted(f"{self.folder}/{path}" for path in unused)

    def create(
        self,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
        or_replace: bool = False,
    ) -> Table:
        """Create an empty table. An existing table is left unchanged unless ``or_replace`` is set."""
        latest = self.latest()
        if or_replace or latest.created_in is None:
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(
                latest.started_anew(
                    "create", parsed_schema, partition_by, comment, properties
                )
            )
        return self

    def replace(
        self,
        rows: DataFrame,
        rules: Sequence[Rule] = (),
        partition_by: Sequence[str] = (),
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
        operation: str = "replace",
        progress: int = -1,
    ) -> Table:
        """Create or replace the table with the given rows."""
        commit = self.latest().started_anew(
            operation, rows.schema, partition_by, comment, properties
        )
        self._write(replace(commit, progress=progress), rows, rules, _REWRITTEN)
        return self

    def append(
        self,
        rows: DataFrame,
        rules: Sequence[Rule] = (),
        progress: int | None = None,
        gather: bool = True,
    ) -> None:
        """Append rows. If the table has already reached ``progress``, the batch is a replay and is skipped.

        Disable ``gather`` to avoid a shuffle when each task holds rows for only one table partition.
        """
        current = self.current()
        if progress is None or progress > current.progress:
            self._write(
                current.followed_by("append", progress), rows, rules, _APPENDED, gather
            )

    def rewrite(
        self,
        operation: str,
        find_matches: Transform | None,
        transform: Transform,
        progress: int | None = None,
        tally: RuleMetrics | None = None,
    ) -> None:
        """Rewrite the files matched by ``find_matches`` (all files if None), applying ``transform`` to all their rows.

        Most other files are untouched, so the cost scales with the size of the change rather than the table.
        ``progress`` works as in ``append``, and ``tally`` holds the data quality metrics for the incoming rows.
        """
        current = self.current()
        if progress is not None and progress <= current.progress:
            return
        commit = self._judged(current.followed_by(operation, progress), tally)
        pruned_commit = (
            self._without_matches(commit, find_matches)
            if find_matches and commit.folders
            else replace(commit, folders={})
        )
        self._write(
            pruned_commit,
            transform(self._rows_given_up(current, pruned_commit)),
            (),
            _REWRITTEN,
        )

    def drop(self) -> None:
        """Drop the table if it exists, and delete the data written through this instance.

        Data from earlier runs becomes unreferenced and is reported by ``unused_paths``.
        """
        latest = self.latest()
        if latest.created_in is not None:
            self._publish(Commit(latest.version + 1, "drop"))
        while self._own_folders:
            self._files.remove(self._own_folders.pop())

    def _commit_folder(self, version: int) -> str:
        return f"{self.folder}/_commit={version}"

    def _new_draft(self) -> str:
        return f"{self.folder}/.draft-{uuid.uuid4().hex}"

    def _rows(
        self,
        commit: Commit,
        folders: Iterable[str],
        condition: str | None = None,
        with_metadata: bool = False,
    ) -> DataFrame:
        """Read a commit's rows from the given folders, optionally filtering files by ``condition``."""
        paths = sorted(folders)
        if not paths:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins and unions with it.
            return create_empty_df(self.spark, commit.schema).limit(0)
        reader = self.spark.read.schema(
            partitioning.build_storage_schema(commit.schema, commit.partition_by)
        )
        df = reader.option("basePath", self.folder).parquet(
            *(f"{self.folder}/{path}" for path in paths)
        )
        replaced_files = [
            file for path in paths for file in commit.folders[path].replaced
        ]
        if replaced_files or condition or with_metadata:
            df = df.withColumn(_METADATA, df.metadataColumn("_metadata"))
            df = df.filter(
                f"NOT {_build_in_predicate(_FILE, replaced_files)} AND ({condition or 'true'})"
            )
        column_names = (
            [*commit.schema.names, _METADATA] if with_metadata else commit.schema.names
        )
        return partitioning.decode_partition_values(df, commit.partition_by).selectExpr(
            *map(quoted, column_names)
        )

    def _rows_given_up(self, old: Commit, new: Commit) -> DataFrame:
        """Read the rows in files that are active in ``old`` but not in ``new``."""
        changed_folders = [
            path
            for path, folder in old.folders.items()
            if new.folders.get(path) != folder
        ]
        removed_folders = [path for path in changed_folders if path not in new.folders]
        if removed_folders == changed_folders:
            return self._rows(old, removed_folders)
        return self._rows(
            old,
            changed_folders,
            f"{_build_in_predicate(_FOLDER, removed_folders)} OR {_build_in_predicate(_FILE, new.replaced_files)}",
        )

    def _without_matches(self, commit: Commit, find_matches: Transform) -> Commit:
        remaining_capacity = MAX_REPLACED_FILES - len(commit.replaced_files)
        matched_df = find_matches(
            self._rows(commit, commit.folders, with_metadata=True)
        )
        files = (
            matched_df.selectExpr(_FOLDER, _FILE, f"{_METADATA}.file_size")
            .distinct()
            .take(remaining_capacity + 1)
        )
        return (
            commit.without(files)
            if len(files) <= remaining_capacity
            else replace(commit, folders={})
        )

    def _write(
        self,
        commit: Commit,
        rows: DataFrame,
        rules: Sequence[Rule],
        kind: str,
        gather: bool = True,
    ) -> None:
        commit = commit.widened(rows.schema)
        require_unique_columns([*commit.schema.names, *_FOLDER_COLUMNS])
        if commit.partition_by and gather:
            # Rebalance to avoid small files and to split partitions that are too large for one task.
            rows = rows.hint("rebalance", *map(quoted, commit.partition_by))
        checked = CheckedRows(rows, rules) if rules else None
        encoded_df = partitioning.encode_partition_values(
            checked.kept if checked else rows, commit.partition_by
        )
        staging_path = self._new_draft()
        path = f"_commit={commit.version}/{kind}"
        codec = self.spark.conf.get(_CODEC_SETTING, _DEFAULT_CODEC)
        options = {**NO_SUCCESS_MARKER, **_SMALL_ROW_GROUPS, "compression": codec}
        try:
            encoded_df.write.options(**options).partitionBy(
                *commit.partition_by
            ).parquet(f"{staging_path}/{kind}")
            commit = self._judged(commit, checked and checked.tally())
            data_folder = DataFolder(*self._files.measure(f"{staging_path}/{kind}"))
            self._publish(
                replace(commit, folders={**commit.folders, path: data_folder}),
                staging_path,
            )
        except Exception:
            self._files.remove(staging_path)
            raise
        self._own_folders.append(f"{self.folder}/{path}")

    def _judged(self, commit: Commit, tally: RuleMetrics | None) -> Commit:
        """Attach rule metrics to the commit. On a fatal violation, commit only the metrics and raise an error."""
        if tally is None:
            return commit
        if fatal_results := [result for result in tally.results if result.is_fatal]:
            rejection_commit = self.commit(commit.version - 1).followed_by("refused")
            self._publish(
                replace(rejection_commit, kept_rows=0, rule_results=tally.results)
            )
            reasons = "; ".join(
                f"{result.failed_rows} rows break rule {result.rule_name}"
                for result in fatal_results
            )
            raise RuleViolation(f"{self.name} was not written: {reasons}")
        return replace(commit, kept_rows=tally.kept_rows, rule_results=tally.results)

    def _publish(self, commit: Commit, staging_path: str | None = None) -> None:
        staging_path = staging_path or self._new_draft()
        commit = replace(commit, committed_at=datetime.now(UTC).isoformat())
        self._files.write_text(f"{staging_path}/commit.json", commit.to_json())
        if not self._files.rename(staging_path, self._commit_folder(commit.version)):
            raise ConcurrentWrite(
                f"another writer has published version {commit.version} of {self.name}"
            )
        self._known = commit


def _build_in_predicate(text: str, values: Sequence[str]) -> str:
    return f"{text} IN ({', '.join(map(literal, values))})" if values else "false"
