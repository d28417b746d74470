"""Tests that configured window expressions match native Spark results and spread hot keys across tasks."""

import random

import pytest

from tests.support.compare import to_multiset, largest_partition_share
from tierworks import GoldSpec, Join
from tierworks.operators.cleanse import compute_columns
from tierworks.operators.hot_keys import HOT_KEY_ROWS_SETTING
from tierworks.operators.marts import build_mart
from tierworks.operators.windows import compute_with_windows, has_indivisible_window

SPLITTABLE_WINDOWS = [
    """CAST(sum(coalesce(s.amount, 0))
        OVER (PARTITION BY s.key ORDER BY day NULLS LAST, id ROWS UNBOUNDED PRECEDING) AS INT)""",
    "SUM(amount) over (partition by key order by day desc)",
    "count(amount) OVER (PARTITION BY key, id % 2 ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
    """row_number() OVER (ORDER BY day DESC NULLS FIRST, id)
        || ' max(1) OVER () ' || rank() OVER (PARTITION BY key ORDER BY day)""",
    "min(amount) OVER (PARTITION BY key ORDER BY id) / count(*) OVER (PARTITION BY key)",
]
UNSPLITTABLE_WINDOWS = [
    "sum(amount) OVER (PARTITION BY key ORDER BY id ROWS 2 PRECEDING)",
    "ntile(3) OVER (ORDER BY id)",
]


@pytest.mark.parametrize("text", [*SPLITTABLE_WINDOWS, *UNSPLITTABLE_WINDOWS])
def test_rows_types_and_aliases_match_native_window(frame, as_if_large, text):
    choice = random.Random(1).choice
    keys = [None, 1, 1, 1]
    days = [None, *range(9)]
    amounts = [None, None, -2, 7]
    records = [
        (row_id, choice([*keys, row_id]), choice(days), choice(amounts))
        for row_id in range(80)
    ]
    df = frame("id int, key int, day int, amount int", *records).alias("s")
    selections = {"value": text, "line": "s.id"}
    actual_df, expected_df = (
        compute(df, selections).select(*selections)
        for compute in (compute_with_windows, compute_columns)
    )
    assert (actual_df.dtypes, to_multiset(actual_df)) == (
        expected_df.dtypes,
        to_multiset(expected_df),
    )
    assert has_indivisible_window(text) == (text in UNSPLITTABLE_WINDOWS)


@pytest.mark.parametrize(
    "total", ["line", "sum(line) OVER (PARTITION BY account ORDER BY line)"]
)
def test_hot_join_key_is_split_across_partitions(spark, configure, total):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    configure({"spark.sql.shuffle.partitions": 24, HOT_KEY_ROWS_SETTING: 1000})
    accounts_df = spark.range(1100).toDF("account")
    lines_df = spark.range(30_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 7, id % 999) AS buyer", "id AS line"
    )
    spec = GoldSpec(
        "mart",
        ["accounts", "lines"],
        [Join("account = buyer", "left")],
        selections={"total": total},
    )
    mart_df = build_mart(
        spec, [accounts_df, lines_df], outlines=[accounts_df, lines_df]
    ).select("total")
    assert largest_partition_share(mart_df) < 0.2
    assert to_multiset(mart_df) == to_multiset(
        build_mart(spec, [accounts_df, lines_df]), "total"
    )
