"""Tests that SCD Type 1 and Type 2 results match a reference model regardless of ordering, batching or replays."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.support import models
from tests.support.compare import (
    assert_rows,
    to_multiset,
    final_plan,
    largest_partition_share,
    shuffle_count,
)
from tierworks import SilverSpec
from tierworks.columns import END_AT, START_AT
from tierworks.operators import scd
from tierworks.operators.hot_keys import HOT_KEY_ROWS_SETTING
from tierworks.operators.sizing import SORT_VALUES_SETTING, SPLIT_BYTES_SETTING
from tierworks.runtime import materialize

SCHEMA = "region string, id int, name string, size int, _metadata_time timestamp"
KEYS, VALUES = ["region", "id"], ["name", "size"]
SCD1_SPEC = SilverSpec("log", "target", KEYS)
SCD2_SPEC = replace(SCD1_SPEC, scd_type=2)


def day(number):
    return datetime(2025, 1, number, tzinfo=UTC)


CHANGES = st.lists(
    st.tuples(
        st.sampled_from(["n", "N"]),
        st.sampled_from([1, 1, 1, 1, 2, 3, 4]),
        st.sampled_from([None, "", "a", "\uffff", "😀"]),
        st.sampled_from([None, -1, 1]),
        st.integers(1, 9).map(day),
    ),
    min_size=50,
    max_size=50,
)


def expected_rows(changes, spec):
    rows = [dict(zip([*KEYS, *VALUES, "_metadata_time"], change)) for change in changes]
    if spec.scd_type == 1:
        return to_multiset(models.latest(rows, KEYS, VALUES), *output_columns(spec))
    return to_multiset(
        models.history(rows, KEYS, VALUES, spec.track_columns), *output_columns(spec)
    )


def output_columns(spec):
    return (
        [*KEYS, *VALUES, START_AT, END_AT] if spec.scd_type == 2 else [*KEYS, *VALUES]
    )


@pytest.mark.parametrize(
    "spec",
    [SCD1_SPEC, SCD2_SPEC, replace(SCD2_SPEC, track_columns=["size"])],
    ids=["latest", "history", "tracked"],
)
@settings(max_examples=3)
@given(changes=CHANGES)
def test_apply_changes_matches_reference_model(frame, any_size, spec, changes):
    assert to_multiset(
        scd.apply_changes(frame(SCHEMA, *changes), spec), *output_columns(spec)
    ) == expected_rows(changes, spec)


@pytest.mark.parametrize("spec", [SCD1_SPEC, SCD2_SPEC], ids=["latest", "history"])
@settings(max_examples=3)
@given(changes=CHANGES, cut=st.integers(1, 49))
def test_result_is_independent_of_batching_and_replays(frame, spec, changes, cut):
    target_df = None
    for batch in (changes[cut:], changes[:cut], changes[cut:]):
        target_df = materialize(
            scd.apply_changes(frame(SCHEMA, *batch), spec, target_df)
        )
    assert to_multiset(target_df, *output_columns(spec)) == expected_rows(changes, spec)


@pytest.mark.parametrize(
    "spec",
    [SCD2_SPEC, replace(SCD2_SPEC, track_columns=["size"])],
    ids=["history", "tracked"],
)
@settings(max_examples=3)
@given(changes=CHANGES)
def test_current_versions_match_open_rows_of_full_history(frame, spec, changes):
    open_versions = {
        version: 1 for version in expected_rows(changes, spec) if version[-1] is None
    }
    assert (
        to_multiset(
            scd.get_current_versions(frame(SCHEMA, *changes), spec),
            *output_columns(spec),
        )
        == open_versions
    )


def test_custom_sequence_orders_changes_with_file_time_as_tiebreaker(frame):
    names_and_sizes = [("z", 2), ("b", 2), ("c", 1), ("placeless", None)]
    changes_df = frame(
        SCHEMA,
        *(
            ("n", 1, *values, day(number))
            for number, values in enumerate(names_and_sizes, 1)
        ),
    )
    history_df = scd.apply_changes(changes_df, replace(SCD2_SPEC, sequence="size"))
    assert_rows(
        history_df.select("name", START_AT, END_AT), ("c", 1, 2), ("b", 2, None)
    )


def test_non_orderable_columns_still_break_ties(frame):
    changes_df = frame(SCHEMA, ("n", 1, "a", 1, day(1)), ("n", 1, "b", 1, day(1)))
    changes_df = changes_df.withColumn("name", expr("map(1, name)"))
    for spec in (SCD1_SPEC, replace(SCD2_SPEC, track_columns=["name"])):
        assert_rows(scd.apply_changes(changes_df, spec).selectExpr("name[1]"), ("b",))


def test_version_validity_includes_start_and_excludes_end(frame):
    history_df = scd.apply_changes(
        frame(SCHEMA, ("n", 1, "a", 1, day(2)), ("n", 1, "b", 1, day(4))), SCD2_SPEC
    )
    names_as_of = [
        [
            row.name
            for row in scd.get_versions_as_of(history_df, lit(day(number))).collect()
        ]
        for number in (1, 2, 4, 9)
    ]
    assert names_as_of == [[], ["a"], ["b"], ["b"]]


@pytest.mark.parametrize(
    "spec", [SCD1_SPEC, SCD2_SPEC, replace(SCD2_SPEC, track_columns=["size"])]
)
def test_changes_are_shuffled_once(frame, spec):
    assert (
        shuffle_count(
            scd.apply_changes(
                materialize(frame(SCHEMA, ("n", 1, "a", 1, day(1)))), spec
            )
        )
        == 1
    )


def test_superseded_rows_are_dropped_before_shuffle(spark):
    changes_df = spark.range(1000).selectExpr("id % 2 AS key", "id")
    _, pre_shuffle_plan = final_plan(
        scd.get_latest_per_key(changes_df, ["key"], ["id"])
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("spec", [SCD1_SPEC, SCD2_SPEC], ids=["latest", "history"])
@settings(max_examples=2)
@given(changes=CHANGES)
def test_range_partitioned_changes_match_reference_model(
    frame, any_size, configure, spec, changes
):
    configure({SORT_VALUES_SETTING: 60})
    assert to_multiset(
        scd.apply_changes(frame(SCHEMA, *changes), spec), *output_columns(spec)
    ) == expected_rows(changes, spec)


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_sort_size_per_task_stays_bounded_as_changes_grow(spark, configure, size):
    configure({SORT_VALUES_SETTING: 2_000})
    changes_df = spark.range(size, numPartitions=1).selectExpr("id DIV 2 AS key", "id")
    latest_df = scd.get_latest_per_key(changes_df, ["key"], ["id"])
    _, pre_shuffle_plan = final_plan(latest_df).split("Exchange")
    assert "Sort" not in pre_shuffle_plan
    assert largest_partition_share(latest_df) * size < 1_500
    assert_rows(latest_df, *((key, 2 * key + 1) for key in range(size // 2)))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_is_deduplicated_before_range_partitioning(spark, configure, hot_key):
    configure({SORT_VALUES_SETTING: 2_000, HOT_KEY_ROWS_SETTING: 500})
    changes_df = spark.range(9_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    latest_df = scd.get_latest_per_key(changes_df, ["key"], ["id"])
    _, pre_range_shuffle_plan = final_plan(latest_df).split(
        "Exchange rangepartitioning"
    )
    assert "WindowGroupLimit" in pre_range_shuffle_plan
    assert to_multiset(latest_df) == to_multiset(
        changes_df.groupBy("key").agg(F.max("id"))
    )


@pytest.mark.parametrize("size", [6_000, 24_000])
@pytest.mark.parametrize("versions", [2, 3_000], ids=["ordinary", "hot"])
def test_sort_size_per_task_stays_bounded_as_history_grows(
    spark, configure, size, versions
):
    configure({SORT_VALUES_SETTING: 2_000, HOT_KEY_ROWS_SETTING: 500})
    changes_df = spark.range(size, numPartitions=1).selectExpr(
        f"id DIV {versions} AS key", f"id AS {START_AT}"
    )
    history_df = scd.build_version_history(changes_df, ["key"], [START_AT])
    assert largest_partition_share(history_df) * size < 2_500
    assert_rows(
        history_df,
        *(
            (start // versions, start, start + 1 if (start + 1) % versions else None)
            for start in range(size)
        ),
    )


@pytest.mark.parametrize(
    "size, own, used",
    [(2_000, None, None), (2_010, None, "16777216"), (2_010, "64m", "64m")],
)
def test_buffered_shuffle_defaults_to_small_input_splits(spark, size, own, used):
    session = spark.newSession()
    session.conf.set(SORT_VALUES_SETTING, 10)
    if own:
        session.conf.set(SPLIT_BYTES_SETTING, own)
    scd.get_latest_per_key(session.range(size), ["id"], ["id"])
    assert session.conf.get(SPLIT_BYTES_SETTING, None) == used
