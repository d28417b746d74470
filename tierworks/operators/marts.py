"""Marts: one lazy plan from a definition and its sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, current_timestamp, explode, expr

from tierworks.columns import (
    GOLD_PROCESSED_AT,
    SYSTEM_COLUMNS,
    column,
    quoted,
    require_unique_columns,
    infer_expression_type,
)
from tierworks.config.specs import GoldSpec
from tierworks.operators.cleanse import compute_columns
from tierworks.operators.joins import join
from tierworks.operators.windows import compute_with_windows


def build_mart(
    spec: GoldSpec,
    sources: Sequence[DataFrame],
    outlines: Sequence[DataFrame] = (),
    hidden: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """The rows of a mart before its rules, from one DataFrame per input. The first may be a stream.

    Filters act before the joins, so an outer join keeps a row whose partner was filtered out. After the filters, only
    the first source keeps its system columns.

    Args:
        outlines: where the hot keys of the first sources are looked for. Without any, no job runs here.
        hidden: further system columns of each source after the first.
    """
    rows, *lookups = sources
    outline, *lookup_outlines = outlines or [None]
    for condition in spec.filters:
        rows = rows.filter(condition)
    if spec.joins:
        rows, outline = (
            side and side.alias(spec.joins[0].left_alias) for side in (rows, outline)
        )
    for lookup, step, lookup_outline, names in zip_longest(
        lookups, spec.joins, lookup_outlines, hidden
    ):
        fitting = _apply_resolvable_filters(lookup, spec.filters).drop(
            *SYSTEM_COLUMNS, *names or ()
        )
        rows = join(rows, fitting, step, outline, lookup_outline)

    require_unique_columns(spec.selections)
    rows = (compute_with_windows if outlines else compute_columns)(
        rows, spec.selections
    )
    if spec.aggregations:
        totals = [
            expr(expression).alias(name)
            for name, expression in spec.aggregations.items()
        ]
        rows = rows.groupBy(*map(quoted, spec.group_by)).agg(*totals)
    elif spec.selections:
        rows = rows.select(*map(quoted, spec.selections))
    require_unique_columns(rows.columns)
    return rows.withColumn(GOLD_PROCESSED_AT, current_timestamp())


def fill_missing_periods(
    cells: DataFrame, members: DataFrame, period: str, empty_cell: Mapping[str, int]
) -> DataFrame:
    """One row for each member in each period that occurs in ``cells``, with ``empty_cell`` where it has no values.

    ``cells`` holds totals by the members' columns and a date column. The dates travel as one array, whose length the
    calendar bounds, and each member is spread over it where it lies.
    """
    periods = cells.agg(collect_set(column(period))).scalar()
    grid = members.withColumn(period, periods).withColumn(
        period, explode(column(period))
    )
    return grid.join(cells, [*members.columns, period], "left").fillna(dict(empty_cell))


def _apply_resolvable_filters(rows: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Apply the conditions that can be resolved against the rows' own columns."""
    for condition in conditions:
        if infer_expression_type(rows, condition) is not None:
            rows = rows.filter(condition)
    return rows
