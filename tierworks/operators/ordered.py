"""Skew-aware window functions.

A standard window sends all rows of a key to one task, which never finishes when one account makes up a third of a
table. Here, non-skewed keys use a standard window, while hot keys are range-partitioned by their sort order. Each
range is scanned independently, and one summary row per range carries running totals and lag/lead values across
partition boundaries. Both strategies produce identical results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tierworks.columns import column
from tierworks.operators.hot_keys import find_hot_keys, is_hot_key
from tierworks.operators.sizing import range_partition
from tierworks.runtime import materialize

_GROUP, _SLICE = "__group", "__slice"


@dataclass(frozen=True)
class Running:
    """A window function that can be computed per range partition and then combined.

    Attributes:
        within: evaluates the function over a single window.
        summarise: aggregates a range, given its sort key, into the summary that other ranges need.
        carry: computes the value carried into each range from the summaries of the key's ranges.
        combine: merges the value computed within the range and the carried value into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def running_sum(value: Column) -> Running:
    """Compute the cumulative sum up to and including the current row, treating null as 0."""
    addend = coalesce(value, lit(0))
    return Running(
        within=lambda rows: F.sum(addend).over(_cumulative_frame(rows, 0)),
        summarise=lambda order: F.sum(addend),
        carry=lambda range_sum, window: F.sum(range_sum).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


def position() -> Running:
    """Compute the 1-based row number as a 64-bit integer."""
    return running_sum(lit(1))


def running_max(value: Column) -> Running:
    """Compute the cumulative maximum up to and including the current row."""
    return Running(
        within=lambda rows: F.max(value).over(_cumulative_frame(rows, 0)),
        summarise=lambda order: F.max(value),
        carry=lambda range_max, window: F.max(range_max).over(
            _cumulative_frame(window, -1)
        ),
        combine=greatest,
    )


def forward_fill(value: Column) -> Running:
    """Get the last non-null value up to and including the current row."""
    return Running(
        within=lambda rows: last(value, ignorenulls=True).over(
            _cumulative_frame(rows, 0)
        ),
        summarise=lambda order: max_by(value, when(value.isNotNull(), order)),
        carry=lambda last_value, window: last(last_value, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
    )


def lag_value(value: Column) -> Running:
    """Get the previous row's value, or null for the first row. Nullable values must be wrapped in a struct."""
    return Running(
        within=lambda rows: lag(value).over(rows),
        summarise=lambda order: max_by(value, order),
        carry=lambda last_value, window: lag(last_value).over(window),
    )


def lead_value(value: Column) -> Running:
    """Get the next row's value, or null for the last row. Nullable values must be wrapped in a struct."""
    return Running(
        within=lambda rows: lead(value).over(rows),
        summarise=lambda order: min_by(value, order),
        carry=lambda first_value, window: lead(first_value).over(window),
    )


# Adds running columns per key, ordered by the given columns ascending with nulls first.
Scan = Callable[[DataFrame, Sequence[Column], Mapping[str, Running]], DataFrame]
Job = Callable[[DataFrame, Scan], DataFrame]


def with_running_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, Running],
) -> DataFrame:
    """Add running columns per key, or over the whole DataFrame if ``keys`` is empty."""
    return apply_per_key(
        rows, keys, lambda df, scan: scan(df, [column(name) for name in order], columns)
    )


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Job,
    hot_key_transform: Job | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Apply a transform of one or more ordered scans separately to non-skewed and hot keys, and union the results.

    The input is read more than once, so materialize it first if it is expensive to compute. Rows that tie on the sort
    key cannot be split across partitions; if there may be many, ``hot_key_transform`` can reduce them before scanning.
    With ``tasks`` > 1, each sort is range-partitioned by row count; otherwise Spark partitions it by compressed size.
    """
    hot_key_transform = hot_key_transform or transform
    if not keys:
        return hot_key_transform(
            rows, partial(_scan_range_partitioned, [lit(True)], tasks)
        )
    key_columns = [column(key) for key in keys]
    window_scan = partial(_scan_with_window, key_columns)
    hot_keys = find_hot_keys(rows, key_columns, tasks if tasks > 1 else None)
    if not hot_keys:
        return transform(range_partition(rows, tasks, key_columns), window_scan)
    has_hot_key = is_hot_key(key_columns, hot_keys)
    hot_result_df = hot_key_transform(
        rows.filter(has_hot_key), partial(_scan_range_partitioned, key_columns, tasks)
    )
    return transform(
        range_partition(rows.filter(~has_hot_key), tasks, key_columns), window_scan
    ).unionByName(hot_result_df)


def _scan_with_window(
    keys: Sequence[Column],
    rows: DataFrame,
    order: Sequence[Column],
    columns: Mapping[str, Running],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: function.within(window) for name, function in columns.items()}
    )


def _scan_range_partitioned(
    keys: Sequence[Column],
    tasks: int,
    rows: DataFrame,
    order: Sequence[Column],
    columns: Mapping[str, Running],
) -> DataFrame:
    partitioned_df = (
        range_partition(rows, tasks, [*keys, *order])
        if tasks > 1
        else rows.repartitionByRange(*keys, *order)
    )
    # Range boundaries are sampled, so materialize the partition IDs to keep them consistent across both branches.
    sliced_df = materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))
    sliced_df = sliced_df.withColumn(_GROUP, struct(*keys))
    partial_df = _scan_with_window(
        [*keys, col(_SLICE)],
        range_partition(sliced_df, tasks, [col(_SLICE)]),
        order,
        columns,
    )

    summary_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    carry_names = {name: f"__carried_{index}" for index, name in enumerate(columns)}
    summary_df = sliced_df.groupBy(_GROUP, _SLICE).agg(
        *(
            function.summarise(struct(*order)).alias(carry_names[name])
            for name, function in columns.items()
        )
    )
    carry_df = summary_df.withColumns(
        {
            carry_names[name]: function.carry(col(carry_names[name]), summary_window)
            for name, function in columns.items()
        }
    )

    # Safe to broadcast: ranges are contiguous, so there is at most one row per shuffle partition plus one per hot key.
    joined_df = partial_df.join(broadcast(carry_df), [_GROUP, _SLICE])
    result_columns = {
        name: function.combine(column(name), col(carry_names[name])).cast(
            partial_df.schema[name].dataType
        )
        for name, function in columns.items()
    }
    return joined_df.withColumns(result_columns).drop(
        _GROUP, _SLICE, *carry_names.values()
    )
