"""Tests that running columns match a per-key Python reference, with and without range partitioning."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.support.compare import to_multiset, largest_partition_share, shuffle_count
from tierworks.operators import ordered


def running_columns():
    value = col("value")
    return {
        "position": ordered.position(),
        "total": ordered.running_sum(value),
        "greatest": ordered.running_max(value),
        "known": ordered.forward_fill(value),
        "before": ordered.lag_value(col("step")),
        "after": ordered.lead_value(col("step")),
    }


def expected_running_values(rows):
    rows = sorted(rows, key=lambda row: row[1])
    steps = [None, *(step for _, step, _ in rows), None]
    for index, row in enumerate(rows):
        seen = [value for _, _, value in rows[: index + 1] if value is not None]
        last_non_null = seen[-1] if seen else None
        yield *row, index + 1, sum(seen), max(seen, default=None), last_non_null, steps[
            index
        ], steps[index + 2]


@pytest.fixture
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 120 + [None] * 40 + ["warm"] * 7 + ["a", "a", "b", ""]
    rng.shuffle(keys)
    return [
        (key, step, rng.randint(-9, 9) if rng.random() < 0.1 else None)
        for step, key in enumerate(keys)
    ]


def test_running_columns_match_reference_per_key(frame, any_size, rows):
    result_df = ordered.with_running_columns(
        frame("key string, step int, value int", *rows),
        ["key"],
        ["step"],
        running_columns(),
    )
    groups = (
        [row for row in rows if row[0] == key] for key in {row[0] for row in rows}
    )
    assert to_multiset(result_df) == Counter(
        row for group in groups for row in expected_running_values(group)
    )


def test_running_columns_are_global_without_keys(frame, as_if_large, rows):
    df = frame("key string, step int, value int", *rows)
    assert to_multiset(
        ordered.with_running_columns(df, [], ["step"], running_columns())
    ) == Counter(expected_running_values(rows))


@pytest.mark.parametrize("keys", [["key"], []])
def test_empty_input_returns_no_rows(frame, keys):
    empty_df = frame("key string, step int, value int")
    assert ordered.with_running_columns(
        empty_df, keys, ["step"], running_columns()
    ).isEmpty()


def test_hot_key_is_detected_and_split_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    skewed_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 5) AS key", "id"
    )
    numbered_df = ordered.with_running_columns(
        skewed_df, ["key"], ["id"], {"number": ordered.position()}
    )
    assert largest_partition_share(numbered_df) < 0.15
    assert numbered_df.filter("key = -1 AND number = id / 3 + 1").count() == 100_000


def test_key_that_fits_one_partition_adds_no_extra_shuffle(spark):
    low_skew_df = spark.range(1_500_000).selectExpr(
        "if(id % 20 = 0, -1, id) AS key", "id"
    )
    assert (
        shuffle_count(
            ordered.with_running_columns(
                low_skew_df, ["key"], ["id"], {"number": ordered.position()}
            )
        )
        == 1
    )
