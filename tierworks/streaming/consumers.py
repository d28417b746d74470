"""Downstream tables maintained incrementally from a source table's commits.

Each call processes pending commits and reads only changed files. Rebuilding the source also resets its consumers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tierworks.columns import SYSTEM_COLUMNS
from tierworks.operators.changes import compute_aggregate_deltas, compute_change_feed
from tierworks.runtime import union_all
from tierworks.storage import dml
from tierworks.storage.commits import Commit
from tierworks.storage.table import Table

COMMIT_VERSION = "_commit_version"
_COMMITS_PER_WRITE = 16
# The version before a table's first commit.
_NO_VERSION = -1


def publish_changes(source: Table, keys: Sequence[str], feed: Table) -> Table:
    """Append row-level changes from new source commits to a change feed partitioned by commit version.

    Only business columns are compared, so a redelivered row does not count as a change.
    """
    current = source.current()
    pending_versions = range(
        max(feed.latest().progress + 1, current.created_in), current.version + 1
    )
    for start in range(0, len(pending_versions), _COMMITS_PER_WRITE):
        versions = pending_versions[start : start + _COMMITS_PER_WRITE]
        changes_df = union_all(
            _get_commit_changes(source, version, keys) for version in versions
        )
        comment = f"Row-level changes of {source.name}"
        feed.create(
            changes_df.schema,
            [COMMIT_VERSION],
            comment,
            or_replace=_is_stale(feed, current),
        )
        feed.append(changes_df, progress=versions[-1], gather=False)
    return feed


def read_changes(feed: Table, starting_version: int = 0) -> DataFrame:
    """Read the change feed from ``starting_version`` onward. Partitions for earlier commits are pruned."""
    return feed.read().filter(col(COMMIT_VERSION) >= starting_version)


def maintain_totals(
    source: Table,
    totals: Table,
    group_exprs: Mapping[str, str],
    sum_exprs: Mapping[str, str],
) -> Table:
    """Incrementally update per-group sums by subtracting removed source rows and adding new ones.

    ``group_exprs`` and ``sum_exprs`` map output columns to expressions over a source row. Sum ``1`` to count rows.
    """
    current = source.current()
    applied_version = (
        _NO_VERSION if _is_stale(totals, current) else totals.latest().progress
    )
    latest_version = current.version
    if latest_version > applied_version:
        deltas_df = compute_aggregate_deltas(
            source.rows_removed(applied_version, latest_version),
            source.rows_added(applied_version, latest_version),
            group_exprs,
            sum_exprs,
        )
        comment = f"Running totals of {source.name}"
        totals.create(
            deltas_df.schema, comment=comment, or_replace=_is_stale(totals, current)
        )
        dml.add_to_totals(totals, deltas_df, list(group_exprs), progress=latest_version)
    return totals


def _is_stale(consumer: Table, source_commit: Commit) -> bool:
    """Return whether the consumer holds data from before its source was rebuilt."""
    return _NO_VERSION < consumer.latest().progress < source_commit.created_in


def _get_commit_changes(source: Table, version: int, keys: Sequence[str]) -> DataFrame:
    commit = source.commit(version)
    base_version = _NO_VERSION if commit.created_in == version else version - 1
    if commit.operation == dml.COMPACTION:
        # Compaction rewrites every file without changing any rows, so there is nothing to compare.
        base_version = version
    removed_df = source.rows_removed(base_version, version)
    added_df = source.rows_added(base_version, version)
    changes_df = compute_change_feed(
        removed_df.drop(*SYSTEM_COLUMNS), added_df.drop(*SYSTEM_COLUMNS), keys
    )
    return changes_df.withColumn(COMMIT_VERSION, lit(version).cast("long"))
