"""Tests that exact profile counts are correct and estimates stay within their error bounds."""

import re

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.support.compare import assert_rows, final_plan
from tierworks.operators import profile
from tierworks.operators.segments import assign_segments
from tierworks.operators.sizing import SORT_VALUES_SETTING


def test_distinct_counts_are_exact_across_data_types(spark, frame, configure):
    # The two timestamps map to the same local time in this time zone.
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    df = frame(
        "Text string, number double, bytes binary, list array<string>, at long",
        ("", 0.0, b"\xff", ["a, b"], 1_761_438_600),
        (" ", -0.0, b"\xfe", ["a", "b"], 1_761_442_200),
        (None, float("nan"), None, None, None),
    ).withColumn("at", timestamp_seconds("at"))
    assert_rows(
        profile.profile_columns(
            spark, {"full": df, "bare": df.select(), "empty": frame("id int")}
        ),
        ("full", "text", 3, 1, 2),
        ("full", "number", 3, 0, 2),
        ("full", "bytes", 3, 1, 2),
        ("full", "list", 3, 1, 2),
        ("full", "at", 3, 1, 2),
        ("empty", "id", 0, 0, 0),
    )


def test_values_are_shuffled_without_per_value_aggregates(spark, frame):
    profile_df = profile.profile_columns(
        spark, {"codes": frame("code string", ("a",), ("a",), (None,), (None,), ("b",))}
    )
    assert set(
        re.findall(
            r"keys=\[number#\d+, value#\d+\], functions=\[(.*?)\]",
            final_plan(profile_df),
        )
    ) == {""}
    assert_rows(profile_df, ("codes", "code", 5, 2, 2))


@pytest.mark.parametrize("size", [5_000, 20_000])
def test_values_per_task_stay_bounded_as_table_grows(spark, frame, configure, size):
    configure({SORT_VALUES_SETTING: 3_000})
    large_df = spark.range(size, numPartitions=2).selectExpr(
        "id", "nullif(id % 4, 0) AS kind"
    )
    profile_df = profile.profile_columns(
        spark, {"small": frame("id int", (1,), (1,)), "large": large_df}
    )
    _, num_partitions, pre_shuffle_plan = re.split(
        r"hashpartitioning\(number#\d+, value#\d+, (\d+)\)", final_plan(profile_df)
    )
    assert size / int(num_partitions) <= 750
    assert not re.search(r"keys=\[number#\d+, value#\d+\]", pre_shuffle_plan)
    assert_rows(
        profile_df,
        ("small", "id", 2, 0, 1),
        ("large", "id", size, 0, size),
        ("large", "kind", size, size // 4, 3),
    )


def test_values_repeated_across_blocks_are_counted_once(spark, configure, monkeypatch):
    # The invalid UTF-8 strings are synthetic test data.
    df = spark.range(900, numPartitions=3).selectExpr(
        "id % 400 AS `a.b`",
        "NULL AS nothing",
        "array('', ' ', '😀', string(X'ff'), string(X'fe'), NULL)[int(id % 6)] AS text",
        "array(0D, -0D, double('nan'))[int(id % 3)] AS number",
        "map(id % 5, array(id % 2)) AS nested",
    )
    configure(
        {SORT_VALUES_SETTING: 1_000, "spark.sql.execution.arrow.maxRecordsPerBatch": 40}
    )
    monkeypatch.setattr(profile, "_BLOCK_BYTES", 7_000)
    arrow_profile_df = profile.profile_columns(spark, {"odd": df, "bare": df.select()})
    assert "MapInArrow" in final_plan(arrow_profile_df)
    configure({SORT_VALUES_SETTING: 1_000_000})
    assert_rows(
        arrow_profile_df,
        *map(tuple, profile.profile_columns(spark, {"odd": df}).collect()),
    )


def test_empty_table_returns_one_row_per_column_and_check(spark, frame):
    empty_df = frame("`a b` string")
    assert_rows(profile.profile_nulls(empty_df), ("a b", 0, 0, 0))
    assert_rows(profile.estimate_cardinality(empty_df), ("a b", 0, 0, 0))
    assert_rows(
        profile.count_where(empty_df, {"it's missing": "`a b` IS NULL"}),
        ("it's missing", 0),
    )
    assert_rows(profile.row_counts(spark, {"nothing": empty_df}), ("nothing", 0))
    assert (
        profile.profile_columns(spark, {}).isEmpty()
        and profile.row_counts(spark, {}).isEmpty()
    )


def test_finds_duplicates_per_column_ignoring_nulls(frame):
    df = frame("id int, code string", (1, ""), (1, "a"), (None, ""), (None, "A"))
    assert_rows(
        profile.find_duplicate_values(df, ["id", "code"]),
        ("id", "1", 2),
        ("code", "", 2),
    )


def test_cardinality_estimates_are_within_tolerance_and_count_empty_strings(spark):
    df = spark.range(300_000).selectExpr(
        "id DIV 2 AS many", "if(id < 9, '', NULL) AS blank"
    )
    estimates = dict(
        profile.estimate_cardinality(df)
        .select("column_name", "distinct_estimate")
        .collect()
    )
    assert estimates == {"many": pytest.approx(150_000, rel=0.03), "blank": 1}


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 5 = 2 THEN NULL ELSE id END AS key"
    [result] = profile.find_frequent_values(
        spark.range(200_000).selectExpr(key_expr), ["key"], share=0.01
    ).collect()
    assert (result.key_value, result.estimated_rows) == (
        -1,
        pytest.approx(2000, abs=200),
    )
    with pytest.raises(ValueError, match="cannot tell"):
        profile.find_frequent_values(spark.range(1), ["id"], share=0.0001)


def test_percentile_estimates_are_within_rank_tolerance(spark):
    df = spark.range(100_003).selectExpr("'all' AS part", "id * 7919 % 100003 AS rank")
    for row in profile.estimate_percentiles(df, ["part"], "rank", [50, 99]).collect():
        assert (row.value_count, row.rank) == (
            100_003,
            pytest.approx(row.percentile * 1000, abs=100),
        )


def test_segments_recover_clusters_regardless_of_feature_scale(spark):
    points_df = spark.range(300).selectExpr(
        "id % 3 AS truth", "(id % 3 + id % 7 / 100) * 1e6 AS x", "id % 3 DIV 2 AS y"
    )
    segments_df = assign_segments(points_df, [col("x"), col("y"), lit(4.0)], count=3)
    pairs = segments_df.select("truth", "segment").distinct().collect()
    assert sorted(pair.segment for pair in pairs) == [1, 2, 3]


@pytest.mark.parametrize("count", [0, 1, 5])
def test_rows_with_identical_features_form_one_segment(spark, count):
    assert_rows(
        assign_segments(spark.range(count), [lit(1.0)], count=5).select("segment"),
        *[(1,)] * count,
    )
