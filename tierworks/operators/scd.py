"""Build slowly changing dimensions from a change log: the latest row (type 1) or full history (type 2).

Results depend only on the set of changes, not on arrival order, batching or duplicates. A stored table can therefore
be updated incrementally by running the same functions over its existing rows and the incoming ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from tierworks.columns import (
    END_AT,
    FILE_TIME,
    IS_DELETE,
    SEQUENCE,
    SILVER_PROCESSED_AT,
    START_AT,
    column,
    quoted,
    resolve_columns,
    without,
)
from tierworks.config.specs import SilverSpec
from tierworks.operators.hot_keys import find_hot_keys, is_hot_key
from tierworks.operators.ordered import (
    Running,
    Scan,
    lead_value,
    forward_fill,
    apply_per_key,
    lag_value,
)
from tierworks.operators.sizing import range_partition, sort_tasks
from tierworks.runtime import union_all

_RANK = "__rank"
_BEFORE = "__before"
_IS_STORED = "__is_stored"
_AS_STORED = "__as_stored"


def get_latest_per_key(
    changes_df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_cols``, with nulls ranked lowest.

    Large inputs are range-partitioned by key before sorting, which bounds the sort size per task. Range partitioning
    co-locates related rows, such as the lines of an order, improving compression in the shuffle and downstream. Hot
    keys are first deduplicated in parallel across all tasks. Large inputs are read more than once, so materialize
    them first if they are expensive to compute.
    """
    num_tasks = sort_tasks(changes_df)
    if num_tasks == 1:
        return _top_row_per_key(changes_df, keys, order_cols)
    key_cols = [column(key) for key in keys]
    if hot_keys := find_hot_keys(changes_df, key_cols, num_tasks):
        has_hot_key = is_hot_key(key_cols, hot_keys)
        hot_df = changes_df.filter(has_hot_key).repartition(
            num_tasks,
            *map(F.expr, _to_sortable_expressions(changes_df, order_cols)),
            spark_partition_id(),
        )
        changes_df = changes_df.filter(~has_hot_key).unionByName(
            _top_row_per_key(hot_df, keys, order_cols)
        )
    return _top_row_per_key(
        range_partition(changes_df, num_tasks, key_cols), keys, order_cols
    )


def build_version_history(
    changes_df: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    tracked_cols: Sequence[str] = (),
    notes: Mapping[str, Running] | None = None,
) -> DataFrame:
    """Build an SCD type 2 history with one version per key and ``__START_AT``, ending (``__END_AT``) at the next start.

    Changes with the same start are deduplicated, keeping the highest by ``tiebreakers``. If ``tracked_cols`` is given,
    a change opens a version only if one of those columns differs from the previous change. Starts must not be null.
    ``notes`` defines extra window columns, whose input includes stored rows superseded in a tiebreak.

    As in ``get_latest_per_key``, large inputs are range-partitioned first to bound the sort size per task.
    """
    start = column(START_AT)
    next_start = {END_AT: lead_value(start)}

    def build_versions(deduped_df: DataFrame, scan: Scan) -> DataFrame:
        if tracked_cols:
            tracked_values = struct(
                *map(F.expr, _to_sortable_expressions(deduped_df, tracked_cols))
            )
            lagged_df = scan(deduped_df, [start], {_BEFORE: lag_value(tracked_values)})
            deduped_df = lagged_df.filter(
                ~tracked_values.eqNullSafe(col(_BEFORE))
            ).drop(_BEFORE)
        return scan(deduped_df, [start], next_start)

    def process_regular_keys(df: DataFrame, scan: Scan) -> DataFrame:
        # Deduplicate and end-date in one sort: keep a row only if the next row has a different start.
        ordered_df = scan(
            df,
            [start, *map(F.expr, _to_sortable_expressions(df, tiebreakers))],
            {**next_start, **(notes or {})},
        )
        deduped_df = ordered_df.filter(f"{START_AT} IS DISTINCT FROM {END_AT}")
        return (
            build_versions(deduped_df.drop(END_AT), scan)
            if tracked_cols
            else deduped_df
        )

    def process_hot_keys(df: DataFrame, scan: Scan) -> DataFrame:
        if notes:
            return process_regular_keys(
                get_latest_per_key(df, [*keys, START_AT, _IS_STORED], tiebreakers), scan
            )
        return build_versions(
            get_latest_per_key(df, [*keys, START_AT], tiebreakers), scan
        )

    return apply_per_key(
        changes_df, keys, process_regular_keys, process_hot_keys, sort_tasks(changes_df)
    )


def get_versions_as_of(history_df: DataFrame, as_of: Column) -> DataFrame:
    """Return the versions that were valid at the given point in time."""
    return history_df.filter(
        (col(START_AT) <= as_of) & (col(END_AT).isNull() | (col(END_AT) > as_of))
    )


def build_history_view(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an audit view with ``valid_from``, ``valid_to`` and ``is_current``, sorted by key and time."""
    renamed_df = history_df.withColumnsRenamed(
        {START_AT: "valid_from", END_AT: "valid_to"}
    )
    return renamed_df.withColumn("is_current", col("valid_to").isNull()).orderBy(
        *map(quoted, keys), "valid_from"
    )


def deduplicate(
    staged: DataFrame, spec: SilverSpec, stored: DataFrame | None = None
) -> DataFrame:
    """Deduplicate staged rows by key and file time. A ``stored`` row is replaced only by a higher-ranked row."""
    candidates = _union_with_stored(staged, stored)
    deduped_df = get_latest_per_key(
        candidates,
        [*spec.keys, FILE_TIME],
        [*_get_tiebreaker_columns(staged, spec), _IS_STORED],
    )
    return deduped_df.drop(_IS_STORED)


def apply_changes(
    staged: DataFrame, spec: SilverSpec, stored: DataFrame | None = None
) -> DataFrame:
    """Merge staged changes with the ``stored`` target rows for their keys and return the resulting target rows.

    A late-arriving change splits the version it falls into, and a stored row is replaced only by a higher-ranked row.
    Deletes are processed like any other change and kept as tombstones; ``columns.get_visible_rows`` filters them out.
    """
    candidates = _union_with_stored(_to_change_records(staged, spec), stored)
    ties = [SEQUENCE, *_get_tiebreaker_columns(staged, spec), _IS_STORED]
    if spec.action_column:
        merge_with_actions = (
            _upserts_with_actions if spec.scd_type == 1 else _versions_with_actions
        )
        return merge_with_actions(candidates, spec, ties).drop(_IS_STORED)
    if spec.scd_type == 1:
        return get_latest_per_key(candidates, spec.keys, ties).drop(_IS_STORED)
    tracked_cols = (
        [*spec.track_columns, IS_DELETE]
        if spec.track_columns and spec.delete_condition
        else spec.track_columns
    )
    return build_version_history(
        candidates.drop(END_AT), spec.keys, ties, tracked_cols
    ).drop(_IS_STORED)


def get_version_starts(staged: DataFrame, spec: SilverSpec) -> DataFrame:
    """Return the latest change per key and ``__START_AT``, which is sufficient for point-in-time lookups."""
    return get_latest_per_key(
        _to_change_records(staged, spec),
        [*spec.keys, START_AT],
        [SEQUENCE, *_get_tiebreaker_columns(staged, spec)],
    )


def get_current_versions(staged: DataFrame, spec: SilverSpec) -> DataFrame:
    """Return the current target row for each key, computing the full history only if columns are tracked."""
    if spec.track_columns:
        return apply_changes(staged, spec).filter(col(END_AT).isNull())
    return _get_latest_changes(staged, spec)


def build_empty_target(staged: DataFrame, spec: SilverSpec) -> DataFrame:
    """Return an empty DataFrame with the target schema, validating the spec without running a Spark job."""
    resolve_columns(spec.track_columns, staged.columns)
    return _get_latest_changes(staged.limit(0), spec)


def _top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the highest-ranked row per key. Spark sorts and deduplicates each partition before the shuffle."""
    order_by_sql = ", ".join(
        f"{expr} DESC" for expr in _to_sortable_expressions(df, order_cols)
    )
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_by_sql})"
    return (
        df.selectExpr("*", f"{rank_sql} AS {_RANK}").filter(f"{_RANK} = 1").drop(_RANK)
    )


def _upserts_with_actions(
    candidates: DataFrame, spec: SilverSpec, ties: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, labelled inserted, updated or ignored (no incoming row outranked it).

    Keys with no incoming rows keep their stored action.
    """
    incoming_df = get_latest_per_key(
        candidates.filter(f"NOT {_IS_STORED}"), spec.keys, ties
    )
    partition_sql = f"PARTITION BY {', '.join(map(quoted, spec.keys))}"
    action_sql = f"""IF(count(*) OVER ({partition_sql}) > 1,
        IF({_IS_STORED}, 'ignored', 'updated'), IF({_IS_STORED}, {quoted(spec.action_column)}, 'inserted'))"""
    labelled_df = incoming_df.unionByName(candidates.filter(_IS_STORED)).withColumn(
        spec.action_column, F.expr(action_sql)
    )
    return _top_row_per_key(labelled_df, spec.keys, ties)


def _versions_with_actions(
    candidates: DataFrame, spec: SilverSpec, ties: Sequence[str]
) -> DataFrame:
    """Return all versions, labelled inserted (new start), closed or shortened. Other versions keep their action."""
    stored_interval = forward_fill(when(col(_IS_STORED), struct(START_AT, END_AT)))
    versions_df = build_version_history(
        candidates, spec.keys, ties, notes={_AS_STORED: stored_interval}
    )
    action_sql = f"""CASE WHEN {START_AT} IS DISTINCT FROM {_AS_STORED}.{START_AT} THEN 'inserted'
        WHEN {END_AT} IS NOT NULL AND {_AS_STORED}.{END_AT} IS NULL THEN 'closed'
        WHEN {END_AT} < {_AS_STORED}.{END_AT} THEN 'shortened' ELSE {quoted(spec.action_column)} END"""
    return versions_df.withColumn(spec.action_column, F.expr(action_sql)).drop(
        _AS_STORED
    )


def _get_latest_changes(staged: DataFrame, spec: SilverSpec) -> DataFrame:
    latest_df = get_latest_per_key(
        _to_change_records(staged, spec),
        spec.keys,
        [SEQUENCE, *_get_tiebreaker_columns(staged, spec)],
    )
    if spec.scd_type == 1:
        return latest_df
    return latest_df.withColumn(
        END_AT, lit(None).cast(latest_df.schema[START_AT].dataType)
    )


def _to_change_records(staged: DataFrame, spec: SilverSpec) -> DataFrame:
    """Convert staged rows to the target's columns, adding the sequence value that orders changes within a key."""
    sort_key = sequence = F.expr(spec.sequence)
    if spec.sequence != FILE_TIME:
        # Rows staged under a previous sequence expression may evaluate to null under the current one.
        staged = staged.filter(sequence.isNotNull())
        sort_key = struct(sequence.alias("sequence"), FILE_TIME)
    new_cols = (
        {SEQUENCE: sort_key, START_AT: sequence}
        if spec.scd_type == 2
        else {SEQUENCE: sort_key}
    )
    if spec.delete_condition:
        new_cols[IS_DELETE] = when(F.expr(spec.delete_condition), True).otherwise(False)
    if spec.action_column:
        new_cols[spec.action_column] = lit(None).cast("string")
    return staged.withColumns(new_cols).drop(
        *without((FILE_TIME, SILVER_PROCESSED_AT), spec.keys)
    )


def _get_tiebreaker_columns(staged: DataFrame, spec: SilverSpec) -> list[str]:
    return without(staged.columns, (*spec.keys, *spec.system_columns))


def _union_with_stored(incoming_df: DataFrame, stored: DataFrame | None) -> DataFrame:
    dfs = [incoming_df] if stored is None else [incoming_df, stored]
    return union_all(df.withColumn(_IS_STORED, lit(df is stored)) for df in dfs)


def _to_sortable_expressions(df: DataFrame, col_names: Sequence[str]) -> list[str]:
    """Return a sortable SQL expression for each column, casting those that contain maps or variants to strings."""
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    unsortable_cols = {
        name for name, dtype in dtypes.items() if "map<" in dtype or "variant" in dtype
    }
    return [
        f"string({quoted(name)})" if name.lower() in unsortable_cols else quoted(name)
        for name in col_names
    ]
