"""Change detection between two table snapshots with unique, non-null keys. Value comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from tierworks.columns import quoted, without

_OLD, _NEW = "__old", "__new"


def compute_change_feed(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return changed rows with a ``_change_type`` of insert, delete, update_preimage or update_postimage."""
    old, new = col(_OLD), col(_NEW)
    values = struct(*map(quoted, without(after.columns, keys)))
    old_rows = before.select(*map(quoted, keys), values.alias(_OLD))
    joined = old_rows.join(
        after.select(*map(quoted, keys), values.alias(_NEW)), list(keys), "full"
    )
    row_images = array(
        old.withField(
            "_change_type", when(new.isNull(), "delete").otherwise("update_preimage")
        ),
        new.withField(
            "_change_type", when(old.isNull(), "insert").otherwise("update_postimage")
        ),
    )
    changes = joined.filter(~old.eqNullSafe(new)).select(
        *map(quoted, keys), inline(row_images)
    )
    return changes.filter("_change_type IS NOT NULL").select(
        *map(quoted, after.columns), "_change_type"
    )


def compute_aggregate_deltas(
    removed: DataFrame,
    added: DataFrame,
    group_exprs: Mapping[str, str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Compute the net change in each group's sums from the removed and added rows. Nulls count as 0."""
    signed = removed.withColumn("__sign", lit(-1)).unionByName(
        added.withColumn("__sign", lit(1))
    )
    return signed.groupBy(
        *(expr(expression).alias(name) for name, expression in group_exprs.items())
    ).agg(
        *(
            _signed_sum(expr(expression)).alias(name)
            for name, expression in sum_exprs.items()
        )
    )


def refresh_status(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``refresh_status`` column to ``after``: new, changed or unchanged relative to ``before``."""
    values = struct(*map(quoted, without(before.columns, keys)))
    joined = after.join(
        before.select(*map(quoted, keys), values.alias(_OLD)), list(keys), "left"
    )
    status = (
        when(col(_OLD).isNull(), "new")
        .when(values.eqNullSafe(col(_OLD)), "unchanged")
        .otherwise("changed")
    )
    return joined.withColumn("refresh_status", status).drop(_OLD)


def _signed_sum(value: Column) -> Column:
    added, removed = (
        coalesce(F.sum(when(col("__sign") == sign, value)), lit(0)) for sign in (1, -1)
    )
    return added - removed
