"""Tests that marts built directly from change logs are computed once, with bounded task sizes."""

from pyspark.sql.functions import lit, raise_error

from tests.support.compare import assert_rows, final_plan
from tierworks import GoldSpec, Join, SilverSpec
from tierworks.operators.sizing import SORT_VALUES_SETTING
from tierworks.plans.batch import BatchModel

LINES_SPEC = SilverSpec("log", "lines", ["line"])
SPENT_SPEC = GoldSpec(
    target="spent",
    sources=("lines",),
    group_by=("buyer",),
    aggregations={"total": "sum(amount)"},
)
BALANCES_SPEC = GoldSpec(
    target="balances",
    sources=("accounts", "spent"),
    joins=(Join(how="left", using=("buyer",)),),
)


def test_hot_key_detection_does_not_evaluate_aggregated_sources(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    fail_on_read_df = spark.range(10).select(
        raise_error("was read").cast("long").alias("buyer"), lit(1).alias("amount")
    )
    tables = {"lines": fail_on_read_df, "accounts": spark.range(4).toDF("buyer")}
    assert BatchModel(spark, [SPENT_SPEC], tables.get).rows(BALANCES_SPEC).columns[
        :2
    ] == ["buyer", "total"]


def test_large_log_aggregates_latest_rows_using_range_partitioning(spark, configure):
    configure({SORT_VALUES_SETTING: 3_000})
    log_df = spark.range(6_000).selectExpr(
        "id % 3000 AS line",
        "id % 3 AS buyer",
        "1 + id DIV 3000 AS amount",
        "timestamp_seconds(id) AS _metadata_time",
    )
    tables = {"log": log_df, "accounts": spark.range(4).toDF("buyer")}
    balances_df = (
        BatchModel(spark, [LINES_SPEC, SPENT_SPEC], tables.get)
        .rows(BALANCES_SPEC)
        .select("buyer", "total")
    )
    assert "Exchange rangepartitioning(line" in final_plan(balances_df)
    assert_rows(balances_df, (0, 2_000), (1, 2_000), (2, 2_000), (3, None))
