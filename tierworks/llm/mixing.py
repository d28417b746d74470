"""Mix sources to target weights, using a curriculum that varies the weights during training.

Each source has a target word count and a piecewise-linear schedule of sampling rates, with knots evenly spaced over
training. The integral of the schedule is the source's cumulative demand. Its documents are read in the same shuffled
order every epoch, so each copy of a document covers one interval of that demand. Inverting the integral at the
interval's midpoint gives the copy's training position, from 0 to 1, and a range sort by position interleaves the
sources. The plan is deterministic, so reruns give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from tierworks.columns import quoted, without
from tierworks.llm.frames import let, join_lookup, uniform_hash, word_count
from tierworks.operators.hot_keys import get_shuffle_partitions
from tierworks.operators.ordered import position, with_running_columns
from tierworks.runtime import materialize

# Each source starts as close to its natural share as its target allows, then ramps linearly past the target share.
ANNEALING_SCHEDULE = let(
    "first",
    "least(coalesce(try_divide(source_size, target), 1), 2)",
    "array(first, 2 - first)",
)
CONSTANT_SCHEDULE = "array(1D, 1D)"

_PLAN_COLUMNS = ("size", "source_size", "target", "taken", "positions")
_CUMULATIVE_AREAS_SQL = """aggregate(sequence(1, size(rates) - 1), array(0D),
    (areas, knot) -> array_append(areas, areas[knot - 1] + (rates[knot - 1] + rates[knot]) / 2))"""


def source_sizes(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Compute ``source_size`` per ``source``. Size defaults to word count, and null is treated as its own source."""
    return documents.groupBy("source").agg(
        F.sum(_size_or_word_count(size)).alias("source_size")
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by cycling through ``weights``, with sources ordered by name and nulls last."""
    materialized = materialize(sources.withColumn("unnamed", col("source").isNull()))
    ranked = with_running_columns(
        materialized, [], ["unnamed", "source"], {"rank": position()}
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.withColumn("weight", weight).drop("unnamed", "rank")


def with_targets(
    sources: DataFrame, budget_fraction: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add a ``target`` column that allocates ``budget_fraction`` of the total size in proportion to ``weight``.

    Targets are capped at ``max_repeats`` times ``source_size``. The excess is redistributed until none exceeds its cap.
    """
    sources = materialize(sources)
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining_budget = F.sum("source_size") * budget_fraction - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        [next_scale] = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def plan_curriculum(
    documents: DataFrame,
    sources: DataFrame,
    schedule: str = ANNEALING_SCHEDULE,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, the ``positions`` of a row's copies and their total size (``taken``).

    Existing columns with these names are replaced. ``sources`` has one row per ``source`` with its ``target``.
    ``schedule`` is a SQL expression over its columns that returns two or more non-negative relative rates.

    Documents are never split, so a source misses its target by at most half a document, and copy counts within a
    source differ by at most one. Rows with no words or an unlisted source get no copies. Null IDs and duplicate rows
    are treated like any other row. Other columns are preserved, and empty input produces empty output.
    """
    # Bucket each source's shuffled order for the running sum, so that a large source does not end up in a single task.
    sort_key = uniform_hash("doc_id", lit(seed))
    bucketed = documents.select(
        struct("*").alias("document"),
        struct("source").alias("origin"),
        (sort_key * get_shuffle_partitions(documents.sparkSession))
        .cast("int")
        .alias("bucket"),
        sort_key.alias("draw"),
        _size_or_word_count(size).alias("size"),
    )
    bucket_sizes = bucketed.groupBy("origin", "bucket").agg(F.sum("size").alias("size"))
    source_window = Window.partitionBy("origin")
    offsets = bucket_sizes.select(
        "origin",
        "bucket",
        _preceding_size_sum(source_window.orderBy("bucket")).alias("before"),
        F.sum("size").over(source_window).alias("source_size"),
    )
    schedules = sources.selectExpr(
        "struct(source) AS origin",
        "target",
        f"CAST({schedule} AS ARRAY<DOUBLE>) AS rates",
    )
    lookup = materialize(
        offsets.join(
            schedules.selectExpr("*", f"{_CUMULATIVE_AREAS_SQL} AS areas"),
            "origin",
            "left",
        )
    )

    bucket_window = Window.partitionBy("origin", "bucket").orderBy("draw", "size")
    planned = join_lookup(bucketed, lookup, ["origin", "bucket"]).withColumns(
        {
            "middle": col("before")
            + _preceding_size_sum(bucket_window)
            + col("size") / 2,
            "target": coalesce(col("target").cast("double"), lit(0.0)),
        }
    )
    num_copies_sql = "IF(size > 0 AND middle < target, CAST(ceil((target - middle) / source_size) AS INT), 0)"
    position_sql = _schedule_inverse_cdf("(start + epoch * source_size) / target")
    return planned.selectExpr(
        *(
            f"document.{quoted(name)}"
            for name in without(documents.columns, _PLAN_COLUMNS)
        ),
        "size",
        "source_size",
        "target",
        f"size * {num_copies_sql} AS taken",
        f"transform(array_repeat(middle, {num_copies_sql}), (start, epoch) -> {position_sql}) AS positions",
    )


def in_training_order(plan: DataFrame) -> DataFrame:
    """Return one row per planned copy, with its zero-based ``epoch`` and ``position``, range-sorted by position."""
    copies = plan.drop("epoch", "position").select(
        "*", posexplode("positions").alias("epoch", "position")
    )
    return copies.drop("positions").orderBy("position", "doc_id")


def _size_or_word_count(size: Column | None) -> Column:
    return word_count() if size is None else greatest(size.cast("long"), lit(0))


def _preceding_size_sum(window: Window) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("size")


def _schedule_inverse_cdf(fraction_sql: str) -> str:
    """Build SQL for the training position at which a source reaches the given fraction of its target.

    Cumulative demand is quadratic within each segment. This form of the quadratic formula also handles a constant rate.
    """
    sqrt_sql = "sqrt(greatest(pow(rates[knot], 2) + 2 * (rates[knot + 1] - rates[knot]) * rest, 0))"
    position_sql = f"(knot + coalesce(try_divide(2 * rest, rates[knot] + {sqrt_sql}), 0)) / (size(rates) - 1)"
    knot_sql = "size(filter(slice(areas, 2, size(areas) - 2), area -> area < demand))"
    segment_sql = let(
        "knot", knot_sql, let("rest", "demand - areas[knot]", position_sql)
    )
    return let("demand", f"{fraction_sql} * element_at(areas, -1)", segment_sql)
