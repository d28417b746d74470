"""Skew-aware evaluation of window functions in configured SQL expressions.

Spark's native windows send all rows of a key to one task. Common functions can instead be computed over ranges of a
key and then merged: ``sum``, ``count``, ``min``, ``max``, ``row_number`` and ``rank``, with a cumulative or unbounded
frame. When sampling detects a hot key, they are evaluated through ``operators.ordered``, with the same results.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    desc_nulls_first,
    desc_nulls_last,
    greatest,
    least,
    lit,
    rank,
    row_number,
)

from tierworks.columns import may_use_window, infer_expression_type
from tierworks.operators.cleanse import compute_columns
from tierworks.operators.hot_keys import find_hot_keys
from tierworks.operators.ordered import Running, apply_per_key
from tierworks.runtime import materialize

_QUOTED_PATTERN = r"'(?:[^'\\]|\\.)*+'|`[^`]*+`"
_PARENTHESIZED_PATTERN = (
    rf"\((?:{_QUOTED_PATTERN}|[^()'`]|\((?:{_QUOTED_PATTERN}|[^()'`])*+\))*+\)"
)
_TOKEN_PATTERN = rf"(?:{_QUOTED_PATTERN}|{_PARENTHESIZED_PATTERN}|(?!\b(?:ROWS|RANGE|DISTINCT)\b)[^()'`])"
_SPLITTABLE_WINDOW_RE = re.compile(
    rf"""\b(?P<function>sum|count|min|max|row_number|rank)\s*\((?P<argument>{_TOKEN_PATTERN}*)\)\s*OVER\s*\(\s*
    (?:PARTITION\s+BY\b(?P<keys>{_TOKEN_PATTERN}+?))?
    (?:\bORDER\s+BY\b(?P<order>{_TOKEN_PATTERN}+?)
        (?:\b(?P<frame>ROWS|RANGE)\s+(?:UNBOUNDED\s+PRECEDING|BETWEEN\s+UNBOUNDED\s+PRECEDING\s+AND\s+CURRENT\s+ROW))?
    )?\s*\)|{_QUOTED_PATTERN}""",
    re.IGNORECASE | re.VERBOSE,
)
_SUBQUERY_RE = re.compile(r"\bSELECT\b", re.IGNORECASE)
_LIST_ITEM_RE = re.compile(rf"(?:{_QUOTED_PATTERN}|{_PARENTHESIZED_PATTERN}|[^,])+")
_SORT_KEY_RE = re.compile(
    r"(.+?)(?:\s+(ASC|DESC))?(?:\s+NULLS\s+(FIRST|LAST))?\s*", re.IGNORECASE | re.DOTALL
)


def has_indivisible_window(text: str) -> bool:
    """Return whether the SQL text may contain a window function that cannot be split into ranges."""
    return may_use_window(
        [text if _SUBQUERY_RE.search(text) else _SPLITTABLE_WINDOW_RE.sub("", text)]
    )


def compute_with_windows(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply ``compute_columns`` with hot key handling. Each splittable window function triggers a sample of its keys."""
    pending_exprs: dict[str, str] = {}
    for name, text in expressions.items():
        matches = (
            () if _SUBQUERY_RE.search(text) else _SPLITTABLE_WINDOW_RE.finditer(text)
        )
        for call in (call for call in matches if call["function"]):
            rows = compute_columns(rows, pending_exprs)
            pending_exprs = {}
            keys = _LIST_ITEM_RE.findall(call["keys"] or "true")
            if find_hot_keys(rows, [F.expr(key) for key in keys]):
                output_col = f"__window_{len(rows.columns)}"
                rows = _with_split_window(rows, call, keys, output_col)
                text = text.replace(call[0], output_col)
        pending_exprs[name] = text
    return compute_columns(rows, pending_exprs)


def _with_split_window(
    rows: DataFrame, call: re.Match, keys: list[str], output_col: str
) -> DataFrame:
    """Add the result of a window function as ``output_col``, preserving the input's aliases."""
    sort_specs = [
        _SORT_KEY_RE.fullmatch(item).groups()
        for item in _LIST_ITEM_RE.findall(call["order"] or "")
    ]
    argument = "1" if call["argument"].strip() in ("", "*") else call["argument"]
    # Order is irrelevant for an unbounded frame, so use the row position, which splits any key evenly.
    sort_exprs = [expr for expr, _, _ in sort_specs] or [
        "monotonically_increasing_id()"
    ]
    input_df = rows.selectExpr("*", argument, *keys, *sort_exprs)
    temp_names = [f"_{index}" for index in range(len(input_df.columns))]
    original_cols, (value_col, *window_cols) = (
        temp_names[: len(rows.columns)],
        temp_names[len(rows.columns) :],
    )
    sort_keys = [
        _build_sort_column(name, *item[1:])
        for name, item in zip(window_cols[len(keys) :], sort_specs or [(None,) * 3])
    ]

    window_fn = _build_splittable_window(
        call["function"].lower(),
        col(value_col),
        bool(sort_specs),
        (call["frame"] or "").upper() == "ROWS",
    )
    materialized_df = materialize(input_df.toDF(*temp_names))
    result_df = apply_per_key(
        materialized_df,
        window_cols[: len(keys)],
        lambda df, scan: scan(df, sort_keys, {output_col: window_fn}),
    )
    dtype = infer_expression_type(rows, call[0])
    # A union takes its column names and aliases from its first input, even if that input is empty.
    template_df = rows.limit(0).withColumn(output_col, lit(None).cast(dtype))
    return template_df.union(
        result_df.select(*original_cols, col(output_col).cast(dtype))
    )


def _build_sort_column(
    name: str, direction: str | None, null_order: str | None
) -> Column:
    descending = (direction or "").upper() == "DESC"
    if (null_order or ("LAST" if descending else "FIRST")).upper() == "FIRST":
        return desc_nulls_first(name) if descending else asc_nulls_first(name)
    return desc_nulls_last(name) if descending else asc_nulls_last(name)


def _build_splittable_window(
    function_name: str, value: Column, is_cumulative: bool, is_row_frame: bool
) -> Running:
    """Build a window function that is evaluated per range. Tied rows always share a range, so frames stay correct."""
    ranking_fn = {"row_number": row_number, "rank": rank}.get(function_name)
    partial_agg = call_function("count" if ranking_fn else function_name, value)
    merge_partials, combine = {"min": (F.min, least), "max": (F.max, greatest)}.get(
        function_name, (F.sum, _null_safe_add)
    )

    def compute_within_range(rows: WindowSpec) -> Column:
        if ranking_fn:
            return ranking_fn().over(rows)
        frame_end = Window.currentRow if is_cumulative else Window.unboundedFollowing
        return partial_agg.over(
            rows
            if is_cumulative and not is_row_frame
            else rows.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def aggregate_across_ranges(
        range_summary: Column, range_window: WindowSpec
    ) -> Column:
        frame_end = -1 if is_cumulative else Window.unboundedFollowing
        return merge_partials(range_summary).over(
            range_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return Running(
        compute_within_range,
        lambda order: partial_agg,
        aggregate_across_ranges,
        combine if is_cumulative else lambda inner, carried: carried,
    )


def _null_safe_add(inner: Column, carried: Column) -> Column:
    return coalesce(inner + carried, inner, carried)
