"""Skew-aware joins that stay parallel when one key holds a large share of the rows.

No broadcast hints are used: Spark decides what to broadcast based on size. In shuffle joins, hot keys are salted: their
rows are distributed across tasks, and the other side's matching rows are replicated to each. Adaptive query execution
(AQE) handles any remaining skew. Neither technique works on the non-preserved side of an outer join, so such a join is
rewritten as a union of matched and unmatched rows. Equalities combined with OR are split into one equi-join each.

Hot keys are detected from a side's ``outline``: a proxy DataFrame that is cheap to read and has roughly the same row
count per key. A stored table is its own outline. A side without an outline is not salted. If neither side's outline has
hot keys, a standard Spark join is used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tierworks.columns import (
    START_AT,
    column,
    may_reference_column,
    quoted,
    infer_expression_type,
    without,
)
from tierworks.config.specs import Join
from tierworks.operators.hot_keys import (
    find_hot_keys,
    is_hot_key,
    get_shuffle_partitions,
)
from tierworks.operators.ordered import forward_fill, with_running_columns
from tierworks.runtime import plan_contains_operator, union_all

_PARTITION_COUNT_UPPER_BOUND = 2**24
_CANDIDATE = "__candidate"
_SALT = "__salt"
_PARTNER_SALT = "__partner_salt"

_IDENTIFIER_PATTERN = r"((?:[\w.]|`[^`]*`)+)"
_EQUALITY_CONJUNCT_RE = re.compile(
    rf"\s*{_IDENTIFIER_PATTERN}\s*(?:==?|<=>)\s*{_IDENTIFIER_PATTERN}(?:\s+AND\b|\s*$)",
    re.IGNORECASE,
)
_SINGLE_EQUALITY_RE = re.compile(
    rf"[\s(]*{_IDENTIFIER_PATTERN}\s*==?\s*{_IDENTIFIER_PATTERN}[\s)]*"
)
_OR_RE = re.compile(r"\bOR\b", re.IGNORECASE)

# A SQL condition, or a list of join key columns present on both sides.
_JoinCondition = str | list[str]


@dataclass(frozen=True)
class _JoinSide:
    """Join keys and hot key hashes for one side of a join. ``hot`` is None if the skew is unknown."""

    keys: Sequence[Column] = ()
    hot: Sequence[int] | None = None


def join(
    left: DataFrame,
    right: DataFrame,
    spec: Join,
    outline: DataFrame | None = None,
    right_outline: DataFrame | None = None,
) -> DataFrame:
    """Apply one configured join. The left side must already be aliased."""
    right, right_outline = (
        df and df.alias(spec.right_alias) for df in (right, right_outline)
    )
    if spec.using:
        return join_using(left, right, spec.using, spec.how, outline, right_outline)
    if spec.any_key:
        return _join_on_any_key(
            left, right, spec.any_key, spec.how, outline, right_outline
        )
    return join_on(left, right, spec.condition, spec.how, outline, right_outline)


def join_on(
    left: DataFrame,
    right: DataFrame,
    condition: str,
    how: str,
    outline: DataFrame | None = None,
    right_outline: DataFrame | None = None,
) -> DataFrame:
    """Join on a SQL condition. Semi and anti joins first deduplicate the right side on its join columns."""
    if key_pairs := _parse_or_equalities(left, right, condition):
        return _disjunctive_join(left, right, key_pairs, how, outline, right_outline)
    if how in ("semi", "anti"):
        return _skew_aware_join(
            left,
            _select_distinct_join_values(right, condition),
            condition,
            how,
            outline,
            None,
        )
    return _skew_aware_join(left, right, condition, how, outline, right_outline)


def join_using(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    outline: DataFrame | None = None,
    right_outline: DataFrame | None = None,
) -> DataFrame:
    """Join like ``join_on``, but on key columns present on both sides. Each key appears once in the output."""
    if how in ("semi", "anti"):
        return _skew_aware_join(
            left,
            right.select(*map(quoted, keys)).distinct(),
            list(keys),
            how,
            outline,
            None,
        )
    return _skew_aware_join(left, right, list(keys), how, outline, right_outline)


def filter_by_keys(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str,
    extra_condition: str = "true",
) -> DataFrame:
    """Return rows whose key is present (``semi``) or absent (``anti``) in ``other_df``, using null-safe equality.

    A match must also satisfy ``extra_condition``, which can reference a column of ``other_df`` only if ``df`` lacks it.
    """
    key_aliases = {key: f"__key_{index}" for index, key in enumerate(keys)}
    key_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    lookup_df = other_df.select(
        *(column(key).alias(alias) for key, alias in key_aliases.items()),
        *map(quoted, without(other_df.columns, df.columns)),
    )
    return join_on(
        df, lookup_df, f"{key_condition} AND ({extra_condition})", how, outline=df
    )


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Mapping[str, str],
    event_time: Column,
    columns: Mapping[str, str],
) -> DataFrame:
    """Enrich each fact with the latest version starting at or before ``event_time``, or nulls if there is none.

    ``keys`` maps fact columns to history columns, and ``columns`` maps output names to history columns. Facts and
    versions are sorted into one timeline per key, as a range join would pair every fact with every version of its key.
    """
    versions = history.dropna(subset=[quoted(key) for key in keys.values()]).select(
        *(column(source).alias(name) for name, source in keys.items()),
        col(START_AT).alias("__at"),
        struct(*(column(source).alias(name) for name, source in columns.items())).alias(
            "__version"
        ),
    )
    # The hash breaks timestamp ties: facts sort after versions, and tied facts can be split across partitions.
    probes = facts.withColumns(
        {"__at": event_time, "__spread": xxhash64(*map(quoted, facts.columns))}
    )
    timeline = with_running_columns(
        union_all([probes, versions]),
        list(keys),
        ["__at", "__spread"],
        {"__valid": forward_fill(col("__version"))},
    )
    return timeline.filter(col("__version").isNull()).select(
        *map(quoted, facts.columns), "__valid.*"
    )


def has_nested_loop_join(df: DataFrame) -> bool:
    """Whether the plan has a join without an equality, which Spark can only run by trying every pair of rows."""
    return plan_contains_operator(df, "BroadcastNestedLoopJoin", "CartesianProduct")


def _skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: _JoinCondition,
    how: str,
    outline: DataFrame | None,
    right_outline: DataFrame | None,
) -> DataFrame:
    """Join two DataFrames, salting if the join requires a shuffle and an outline has hot keys."""
    left_skew, right_skew = _detect_join_skew(
        left, right, on, how, outline, right_outline
    )
    if left_skew.hot == right_skew.hot == []:
        return left.join(right, expr(on) if isinstance(on, str) else on, how)
    preserves_left = how in ("left", "full")
    preserves_right = how in ("right", "full")
    join_type = (
        how
        if how in ("semi", "anti")
        else "left" if preserves_left and not right_skew.hot else "inner"
    )
    parts = [_salted_join(left, right, on, join_type, left_skew, right_skew)]
    shared_keys, join_fn = ([], join_on) if isinstance(on, str) else (on, join_using)
    if preserves_left and right_skew.hot:
        unmatched_df = join_fn(left, right, on, "anti", outline)
        parts.append(
            unmatched_df.select(
                *map(quoted, shared_keys),
                *_non_key_columns(unmatched_df, shared_keys),
                *_typed_null_columns(right.drop(*shared_keys)),
            )
        )
    if preserves_right:
        unmatched_df = join_fn(right, left, on, "anti", right_outline)
        parts.append(
            unmatched_df.select(
                *map(quoted, shared_keys),
                *_typed_null_columns(left.drop(*shared_keys)),
                *_non_key_columns(unmatched_df, shared_keys),
            )
        )
    return reduce(lambda acc, df: acc.union(df), parts)


def _detect_join_skew(
    left: DataFrame,
    right: DataFrame,
    on: _JoinCondition,
    how: str,
    *outlines: DataFrame | None,
) -> tuple[_JoinSide, _JoinSide]:
    """Detect each side's hot keys from its outline. A join that needs no shuffle has no hot keys."""
    outlined_sides = [
        (side, df, outlines[side])
        for side, df in enumerate((left, right))
        if outlines[side] is not None
    ]
    if not outlined_sides:
        return _JoinSide(), _JoinSide()
    unsalted_df = _unsalted_join(left, right, on, how)
    if not (
        unsalted_df.isStreaming
        or plan_contains_operator(unsalted_df, "SortMergeJoin", "ShuffledHashJoin")
    ):
        return _JoinSide(hot=[]), _JoinSide(hot=[])
    key_pairs = list(_extract_equi_join_keys(left, right, on))
    pairs_by_side = {
        side: [
            pair
            for pair in key_pairs
            if infer_expression_type(outline, pair[side])
            == infer_expression_type(df, pair[side])
        ]
        for side, df, outline in outlined_sides
    }
    key_pairs = max(pairs_by_side.values(), key=len)
    keys = [[expr(pair[side]) for pair in key_pairs] for side in (0, 1)]
    sides_to_sample = {
        side for side in pairs_by_side if key_pairs and pairs_by_side[side] == key_pairs
    }
    hot_keys = [
        find_hot_keys(outlines[side], keys[side]) if side in sides_to_sample else None
        for side in (0, 1)
    ]
    return _JoinSide(keys[0], hot_keys[0]), _JoinSide(keys[1], hot_keys[1])


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: _JoinCondition,
    how: str,
    left_skew: _JoinSide,
    right_skew: _JoinSide,
) -> DataFrame:
    """Join with each hot key salted on its skewed side (the left if both) and replicated on the other."""
    left_hot_keys = left_skew.hot or []
    right_hot_keys = sorted(set(right_skew.hot or ()).difference(left_hot_keys))
    if not left_hot_keys and not right_hot_keys:
        return _unsalted_join(left, right, on, how)
    num_salts = get_shuffle_partitions(left.sparkSession)
    salted_left = _with_salt(
        left,
        _SALT,
        left_skew.keys,
        num_salts,
        spread=left_hot_keys,
        copied=right_hot_keys,
    )
    right_salt_column = _SALT if isinstance(on, list) else _PARTNER_SALT
    salted_right = _with_salt(
        right,
        right_salt_column,
        right_skew.keys,
        num_salts,
        spread=right_hot_keys,
        copied=left_hot_keys,
    )
    salted_condition = (
        [*on, _SALT] if isinstance(on, list) else f"{_SALT} = {_PARTNER_SALT} AND {on}"
    )
    return _unsalted_join(salted_left, salted_right, salted_condition, how).drop(
        _SALT, _PARTNER_SALT
    )


def _with_salt(
    df: DataFrame,
    salt_column: str,
    keys: Sequence[Column],
    num_salts: int,
    spread: Sequence[int],
    copied: Sequence[int],
) -> DataFrame:
    # Salt by input partition ID because, unlike a random number, it is stable across task retries.
    salt = (
        when(is_hot_key(keys, spread), spark_partition_id() % num_salts).otherwise(0)
        if spread
        else lit(0)
    )
    salted_df = df.withColumn(salt_column, salt)
    if not copied:
        return salted_df
    max_salt = when(is_hot_key(keys, copied), num_salts - 1).otherwise(col(salt_column))
    return salted_df.withColumn(
        salt_column, explode(sequence(col(salt_column), max_salt))
    )


def _unsalted_join(
    left: DataFrame, right: DataFrame, on: _JoinCondition, how: str
) -> DataFrame:
    condition = expr(on) if isinstance(on, str) else on
    return _clear_output_partitioning(
        left.join(_clear_output_partitioning(right), condition, how)
    )


def _parse_or_equalities(
    left: DataFrame, right: DataFrame, condition: str
) -> list[tuple[str, str]]:
    """Parse a condition like ``a = b OR c = d`` into (left, right) column pairs. Return [] for any other form."""
    matches = [
        _SINGLE_EQUALITY_RE.fullmatch(disjunct) for disjunct in _OR_RE.split(condition)
    ]
    if len(matches) < 2 or not all(matches):
        return []

    def resolves_only_in(df: DataFrame, other_df: DataFrame, name: str) -> bool:
        return (
            infer_expression_type(df, name) is not None
            and infer_expression_type(other_df, name) is None
        )

    candidate_pairs = (
        pair for match in matches for pair in (match.groups(), match.groups()[::-1])
    )
    key_pairs = [
        pair
        for pair in candidate_pairs
        if resolves_only_in(left, right, pair[0])
        and resolves_only_in(right, left, pair[1])
    ]
    return key_pairs if len(key_pairs) == len(matches) else []


def _disjunctive_join(
    left: DataFrame,
    right: DataFrame,
    key_pairs: Sequence[tuple[str, str]],
    how: str,
    *outlines: DataFrame | None,
) -> DataFrame:
    """Join on equalities combined with OR. Each row pair is emitted once, by the first equality it satisfies."""
    left_names, right_names = zip(*key_pairs)
    is_single_key = (
        len(set(left_names))
        == len(
            {infer_expression_type(right, name).simpleString() for name in right_names}
        )
        == 1
    )
    if is_single_key and how not in ("right", "full"):
        return _join_on_any_key(
            left, right, [left_names[0], *right_names], how, *outlines
        )
    equalities = [" = ".join(pair) for pair in key_pairs]

    def get_unmatched_rows(
        df: DataFrame,
        other_df: DataFrame,
        conditions: Sequence[str],
        outline: DataFrame | None,
    ) -> DataFrame:
        return reduce(
            lambda acc, equality: join_on(acc, other_df, equality, "anti", outline),
            conditions,
            df,
        )

    def get_new_matches(equality: str, previous_equalities: Sequence[str]) -> DataFrame:
        if how == "semi":
            return join_on(
                get_unmatched_rows(left, right, previous_equalities, outlines[0]),
                right,
                equality,
                how,
                outlines[0],
            )
        condition = " AND ".join(
            [
                equality,
                *(f"({previous}) IS NOT TRUE" for previous in previous_equalities),
            ]
        )
        return join_on(left, right, condition, "inner", *outlines)

    if how == "anti":
        return get_unmatched_rows(left, right, equalities, outlines[0])
    parts = [
        get_new_matches(equality, equalities[:index])
        for index, equality in enumerate(equalities)
    ]
    if how in ("left", "full"):
        parts.append(
            get_unmatched_rows(left, right, equalities, outlines[0]).select(
                "*", *_typed_null_columns(right)
            )
        )
    if how in ("right", "full"):
        parts.append(
            get_unmatched_rows(right, left, equalities, outlines[1]).select(
                *_typed_null_columns(left), "*"
            )
        )
    return reduce(lambda acc, df: acc.union(df), parts)


def _join_on_any_key(
    left: DataFrame,
    right: DataFrame,
    key_names: Sequence[str],
    how: str,
    outline: DataFrame | None,
    right_outline: DataFrame | None,
) -> DataFrame:
    """Join one left key to any of several right keys by exploding each right row into one row per distinct key."""
    candidates = explode(
        array_distinct(array_compact(array(*map(expr, key_names[1:]))))
    )
    exploded_right, exploded_outline = (
        df and df.withColumn(_CANDIDATE, candidates) for df in (right, right_outline)
    )
    return join_on(
        left,
        exploded_right,
        f"{key_names[0]} = {_CANDIDATE}",
        how,
        outline,
        exploded_outline,
    ).drop(_CANDIDATE)


def _extract_equi_join_keys(
    left: DataFrame, right: DataFrame, on: _JoinCondition
) -> Iterator[tuple[str, str]]:
    """Yield (left, right) column pairs that have the same type and are guaranteed to be equal in all matched rows."""
    for pair in (
        _parse_leading_equalities(on)
        if isinstance(on, str)
        else ((quoted(key),) * 2 for key in on)
    ):
        for left_name, right_name in dict.fromkeys((pair, pair[::-1])):
            if (
                data_type := infer_expression_type(left, left_name)
            ) is not None and data_type == infer_expression_type(right, right_name):
                yield left_name, right_name
                break


def _parse_leading_equalities(condition: str) -> Iterator[tuple[str, str]]:
    """Yield column name pairs from the leading equalities of a condition like ``a = b AND c = d AND ...``."""
    if _OR_RE.search(condition):
        return
    position = 0
    while match := _EQUALITY_CONJUNCT_RE.match(condition, position):
        yield match.groups()
        position = match.end()


def _clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without changing the partitions.

    AQE splits a skewed join only if both sides come directly from the join's own shuffles and no downstream operator
    relies on their partitioning. An aggregation on the join key just before or after would silently disable this.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def _select_distinct_join_values(df: DataFrame, condition: str) -> DataFrame:
    """Select the distinct values of the columns that the condition may reference."""
    return df.drop(
        *(name for name in df.columns if not may_reference_column(condition, name))
    ).distinct()


def _non_key_columns(df: DataFrame, shared_keys: Sequence[str]) -> list[str]:
    return (
        [quoted(name) for name in without(df.columns, shared_keys)]
        if shared_keys
        else ["*"]
    )


def _typed_null_columns(df: DataFrame) -> list[Column]:
    return [lit(None).cast(field.dataType) for field in df.schema]
