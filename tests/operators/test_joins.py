"""Test that joins match native Spark joins and distribute hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support.compare import (
    assert_rows,
    to_multiset,
    final_plan,
    largest_partition_share,
    shuffle_count,
)
from tierworks import Join
from tierworks.config.specs import JOIN_TYPES
from tierworks.operators import joins
from tierworks.operators.hot_keys import HOT_KEY_ROWS_SETTING
from tierworks.operators.scd import get_latest_per_key


@pytest.fixture(params=["broadcast", "salted"])
def left(request, frame, configure):
    """Return the left DataFrame, in which 1 and null are hot keys when the join shuffles."""
    if request.param == "salted":
        configure({"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS_SETTING: 2})
    return frame(
        "id int, size int",
        (1, 1),
        (1, 1),
        (1, 5),
        (2, None),
        (3, 3),
        (None, 4),
        (None, 2),
    ).alias("t1")


@pytest.fixture
def right(frame):
    rows = (1, 2, "a"), (1, 1, "b"), (4, 3, "c"), (4, 3, "c"), (None, None, "d")
    return frame("id int, other int, label string", *rows)


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(
    "condition",
    [
        "t1.id == t2.id",
        "t2.id <=> t1.id AND size < 5",
        "t1.id = t2.id AND size < other OR size = other",
        "(t1.id = t2.id) OR (other = size)",
    ],
)
def test_condition_join(left, right, how, condition):
    joined = joins.join(left, right, Join(condition, how), outline=left)
    expected = left.join(right.alias("t2"), expr(condition), how)
    select_exprs = (
        ["t1.id AS a", "size"]
        if how in ("semi", "anti")
        else ["t1.id AS a", "size", "t2.id AS b", "t2.label"]
    )
    assert joined.columns == expected.columns
    assert to_multiset(joined.selectExpr(*select_exprs)) == to_multiset(
        expected.selectExpr(*select_exprs)
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_join_on_shared_column(left, right, how):
    joined = joins.join(left, right, Join(how=how, using=["id"]), outline=left)
    expected = left.join(right, "id", how)
    assert (joined.columns, to_multiset(joined)) == (
        expected.columns,
        to_multiset(expected),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_any_key_matches_or_condition_without_nested_loop_join(left, right, how):
    right = right.withColumnRenamed("id", "first")
    joined = joins.join(
        left, right, Join(how=how, any_key=["id", "first", "other"]), outline=left
    )
    expected = left.join(right, expr("id = first OR id = other"), how)
    assert to_multiset(joined) == to_multiset(expected)
    assert joins.has_nested_loop_join(expected) and not joins.has_nested_loop_join(
        joined
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
@pytest.mark.parametrize(
    "matching", [{"condition": "t1.id = t2.id"}, {"using": ["id"]}], ids=["on", "using"]
)
def test_hot_keys_on_right_or_both_sides(frame, configure, right, how, matching):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS_SETTING: 2})
    left = frame("id int, size int", (1, 1), (1, 5), (4, 3), (7, 7), (None, 4)).alias(
        "t1"
    )
    joined = joins.join(
        left, right, Join(how=how, **matching), outline=left, right_outline=right
    )
    expected = left.join(
        right.alias("t2"), matching.get("using") or expr(matching["condition"]), how
    )
    assert to_multiset(joined.toDF(*map(str, range(len(expected.columns))))) == Counter(
        map(tuple, expected.collect())
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(
    "condition", ["t1.id = t2.id OR t1.id = other", "t2.id = t1.id or size = other"]
)
def test_or_of_equalities_avoids_nested_loop_join(frame, right, how, condition):
    left = frame("id int, size int", (1, 1)).alias("t1")
    assert not joins.has_nested_loop_join(joins.join(left, right, Join(condition, how)))


@pytest.mark.parametrize("how", ["left", "right", "full"])
def test_uses_native_join_and_reuses_partitioning_without_hot_keys(
    spark, configure, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    left = spark.range(100).alias("t1")
    right = spark.range(50, 150)
    joined = joins.join(
        left,
        get_latest_per_key(right, ["id"], ["id"]),
        Join("t1.id = t2.id", how),
        left,
        right,
    )
    assert (
        final_plan(joined).count("Range (") == 2
        and shuffle_count(joined.select("*")) <= 2
    )


def test_join_keys_of_different_types_match(left, right):
    joined = joins.join_using(
        left, right.withColumn("id", col("id").cast("long")), ["id"], outline=left
    )
    assert to_multiset(joined) == to_multiset(left.join(right, "id"))


def test_inaccurate_skew_estimate_does_not_change_result(frame, left, right):
    skew_sample = frame("size int, other int", *[(3, 3)] * 5)
    for condition in ("size = other", "other = t2.id AND t1.id = t2.id"):
        joined = joins.join(left, right, Join(condition), skew_sample)
        assert to_multiset(joined.select("size", "label")) == to_multiset(
            joins.join(left, right, Join(condition)), "size", "label"
        )


def test_filter_by_keys_is_null_safe(left, right):
    assert_rows(joins.filter_by_keys(left, right, ["id"], "anti"), (2, None), (3, 3))


def test_as_of_join_selects_latest_version_at_or_before_event_time(frame, any_size):
    rng = random.Random(2)
    facts = [
        (rng.choice([None, 1, 1, 1, 2, 9]), rng.choice([None, *range(12)]))
        for _ in range(120)
    ]
    versions = [
        (key, start, rng.choice([None, "a", "b"]))
        for key in (None, 1, 2, 3)
        for start in (2, 5, 6, 10)
    ]

    def get_version_as_of(key, event_time):
        candidates = [
            row[1:]
            for row in versions
            if None not in (key, event_time) and row[0] == key and row[1] <= event_time
        ]
        return candidates[-1] if candidates else (None, None)

    joined = joins.as_of_join(
        frame("buyer int, at int", *facts),
        frame("id int, __START_AT int, state string", *versions),
        {"buyer": "id"},
        col("at"),
        {"since": "__START_AT", "buyer_state": "state"},
    )
    assert to_multiset(joined) == Counter(
        (*fact, *get_version_as_of(*fact)) for fact in facts
    )


@pytest.mark.parametrize(
    ("how", "hot_key"), [("inner", "7"), ("semi", "7"), ("left", "NULL"), ("full", "7")]
)
def test_hot_key_with_one_third_of_rows_is_salted(spark, configure, how, hot_key):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 24,
        }
    )
    facts = spark.range(300_000, numPartitions=24).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 999) AS buyer", "id"
    )
    accounts = spark.range(999).toDF("account")
    joined = joins.join_on(facts, accounts, "account = buyer", how, outline=facts)
    assert largest_partition_share(joined) < 0.15
    assert joined.count() == facts.join(accounts, expr("account = buyer"), how).count()


@pytest.fixture
def small_partitions(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(
    "matching",
    [{"condition": "t1.buyer = t2.buyer"}, {"using": ["buyer"]}],
    ids=["on", "using"],
)
def test_aqe_splits_unsalted_skew_join_between_dedup_and_aggregation_on_same_key(
    spark, small_partitions, how, matching
):
    facts = (
        spark.range(60_000)
        .selectExpr("if(id % 3 = 0, 7, id) AS buyer", "xxhash64(id) AS amount")
        .alias("t1")
    )
    buyers = get_latest_per_key(
        spark.range(1000).selectExpr("id DIV 2 AS buyer", "id AS version"),
        ["buyer"],
        ["version"],
    )
    joined = joins.join(facts, buyers, Join(how=how, **matching))
    buyer_col = "buyer" if "using" in matching else "t1.buyer"
    assert "skew=true" in final_plan(joined.groupBy(buyer_col).agg(F.max("amount")))
