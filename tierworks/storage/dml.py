"""INSERT, UPDATE, DELETE and MERGE for stored tables. Each is one commit and rewrites only the files it affects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, when

from tierworks.columns import END_AT, START_AT, column, quoted, resolve_columns, without
from tierworks.operators.expectations import RuleMetrics
from tierworks.operators.joins import filter_by_keys
from tierworks.operators.ordered import position, with_running_columns
from tierworks.runtime import estimate_size_bytes, materialize, union_all
from tierworks.storage.table import Table, Transform

# Tables up to this size are fully rewritten, which is faster than finding the affected files and compacts small files.
# A batch of at least this fraction of the table's size also triggers a full rewrite. Set the size to 0 to disable both.
SMALL_TABLE_BYTES_SETTING = "spark.tierworks.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 64 * 2**20
LARGE_BATCH_FRACTION = 0.25

COMPACTION, WHOLE_MERGE = "compact", "merge all"

IDENTITY_PROPERTY = "identity"
DEFAULT_PROPERTY = "default.{column}"


def generated_column_properties(
    identity: str | None = None, defaults: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build the table properties that define the identity column and SQL defaults used by ``insert``."""
    properties = {
        DEFAULT_PROPERTY.format(column=name): value
        for name, value in (defaults or {}).items()
    }
    return {**properties, IDENTITY_PROPERTY: identity} if identity else properties


def insert(
    table: Table,
    df: DataFrame,
    order_by: Sequence[str] = (),
    unless_present: Sequence[str] = (),
) -> None:
    """Append rows that may contain only a subset of the table's columns.

    Missing columns get their default, or null. A missing identity column continues from the current maximum without
    gaps, ordered by ``order_by`` (all input columns by default). Rows that match an existing row on the
    ``unless_present`` columns are skipped, which makes the load idempotent.
    """
    commit, target_df = table.latest(), table.read()
    missing_columns = without(
        target_df.columns, resolve_columns(df.columns, target_df.columns)
    )
    if unless_present:
        df = filter_by_keys(df, target_df, unless_present, "anti")
    identity = commit.properties.get(IDENTITY_PROPERTY)
    if identity in missing_columns:
        missing_columns.remove(identity)
        max_id = target_df.agg(F.max(column(identity))).first()[0] or 0
        df = with_running_columns(
            df, [], order_by or df.columns, {identity: position()}
        )
        df = df.withColumn(identity, column(identity) + max_id)
    defaults = {
        name: commit.properties.get(DEFAULT_PROPERTY.format(column=name), "NULL")
        for name in missing_columns
    }
    filled_df = df.withColumns(
        {name: expr(default) for name, default in defaults.items()}
    )
    table.append(
        filled_df.select(
            *(column(field.name).cast(field.dataType) for field in target_df.schema)
        )
    )


def update_where(table: Table, condition: str, assignments: Mapping[str, str]) -> None:
    """Update the rows that match a condition. All assignments are evaluated against the pre-update values."""
    schema = table.schema
    updates = {
        name: when(expr(condition), expr(value).cast(schema[name].dataType)).otherwise(
            column(name)
        )
        for name, value in zip(
            resolve_columns(assignments, schema.names),
            assignments.values(),
            strict=True,
        )
    }

    def apply_updates(df: DataFrame) -> DataFrame:
        # Name the columns afterwards; with inline aliases, a lambda in one assignment would see another's result.
        return df.select(
            *(updates.get(name, column(name)) for name in df.columns)
        ).toDF(*df.columns)

    table.rewrite(
        "update",
        _skip_if_small_table(table, lambda df: df.filter(condition)),
        apply_updates,
    )


def delete_where(table: Table, condition: str) -> None:
    """Delete the rows that match a condition. Rows where it evaluates to null are kept."""
    keep_condition = ~expr(condition).eqNullSafe(True)
    find_matches = _skip_if_small_table(table, lambda df: df.filter(condition))
    table.rewrite("delete", find_matches, lambda df: df.filter(keep_condition))


def merge(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    settle: Transform,
    progress: int | None = None,
    tally: RuleMetrics | None = None,
    start: str | None = None,
) -> None:
    """Merge a batch by key. ``settle`` receives the affected target rows and returns their replacements.

    Only the key columns are scanned for matches. Other rows in the affected files are copied unchanged. Table and
    batch sizes determine which files are rewritten, but never affect the result.

    Args:
        start: For SCD Type 2 tables, the effective start of each batch row. Versions that ended before their key's
            earliest change are unaffected, so keys with a long history cost no more than others. If omitted,
            ``settle`` may also receive rows for keys outside the batch and must return them unchanged.
    """
    is_full_rewrite = _is_small(table) or _is_large_batch(table, batch_df)
    if is_full_rewrite and not (start and table.current().folders):
        table.rewrite(WHOLE_MERGE, None, settle, progress, tally)
        return

    # Materialize the keys so they are computed once and Spark knows whether they are small enough to broadcast.
    batch_keys_df = materialize(
        batch_df.groupBy(*map(quoted, keys)).agg(expr(f"min({start or 0}) AS __since"))
    )
    is_affected = f"coalesce({END_AT} >= __since, true)" if start else "true"

    def filter_affected(target_df: DataFrame) -> DataFrame:
        return filter_by_keys(target_df, batch_keys_df, keys, "semi", is_affected)

    def apply_merge(target_df: DataFrame) -> DataFrame:
        return union_all(
            [
                filter_by_keys(target_df, batch_keys_df, keys, "anti", is_affected),
                settle(filter_affected(target_df)),
            ]
        )

    if is_full_rewrite:
        table.rewrite(WHOLE_MERGE, None, apply_merge, progress, tally)
    elif table.current().operation == WHOLE_MERGE:
        # The last merge scattered adjacent keys across all files. Recluster, or each small batch would rewrite them all.
        sort_columns = [*keys, START_AT] if start else keys
        table.rewrite(
            "merge",
            None,
            lambda target_df: _range_partition_and_sort(
                apply_merge(target_df), sort_columns
            ),
            progress,
            tally,
        )
    else:
        table.rewrite("merge", filter_affected, apply_merge, progress, tally)


def add_to_totals(
    table: Table, deltas_df: DataFrame, keys: Sequence[str], progress: int | None = None
) -> None:
    """Add signed deltas to the stored totals by key, deleting rows whose totals all reach 0."""
    measures = [field for field in table.schema if field.name not in keys]
    sums = [
        F.sum(column(field.name)).cast(field.dataType).alias(field.name)
        for field in measures
    ]
    has_nonzero_total = " OR ".join(f"{quoted(field.name)} != 0" for field in measures)

    def apply_deltas(target_df: DataFrame) -> DataFrame:
        return (
            target_df.unionByName(deltas_df)
            .groupBy(*map(quoted, keys))
            .agg(*sums)
            .filter(has_nonzero_total)
        )

    find_matches = _skip_if_small_table(
        table, lambda target_df: filter_by_keys(target_df, deltas_df, keys, "semi")
    )
    table.rewrite("merge", find_matches, apply_deltas, progress)


def compact(table: Table, cluster_by: Sequence[str] = ()) -> None:
    """Rewrite the table into evenly sized files. Clustering by the merge keys lets later merges rewrite fewer files."""
    table.rewrite(
        COMPACTION,
        None,
        lambda df: (
            _range_partition_and_sort(df, cluster_by)
            if cluster_by
            else df.hint("rebalance")
        ),
    )


def _range_partition_and_sort(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows. The input partition ID acts as a salt so skewed values can be split."""
    quoted_columns = [quoted(name) for name in sort_columns]
    return df.repartitionByRange(
        *quoted_columns, spark_partition_id()
    ).sortWithinPartitions(*quoted_columns)


def _get_small_table_threshold(table: Table) -> int:
    return int(
        table.spark.conf.get(SMALL_TABLE_BYTES_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
    )


def _is_small(table: Table) -> bool:
    return table.current().size_bytes <= _get_small_table_threshold(table)


def _is_large_batch(table: Table, batch_df: DataFrame) -> bool:
    return (
        _get_small_table_threshold(table) > 0
        and estimate_size_bytes(batch_df)
        >= LARGE_BATCH_FRACTION * table.current().size_bytes
    )


def _skip_if_small_table(table: Table, find_matches: Transform) -> Transform | None:
    return None if _is_small(table) else find_matches
