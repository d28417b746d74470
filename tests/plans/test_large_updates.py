"""Tests that an update over a large change log builds marts from partitions of bounded size."""

import pyarrow.parquet as pq

from tests.support.compare import assert_rows
from tierworks import GoldSpec, SilverSpec, Warehouse
from tierworks.operators.sizing import SORT_VALUES_SETTING


def test_mart_is_built_and_refreshed_from_bounded_partitions(spark, catalog, configure):
    configure({SORT_VALUES_SETTING: 3_000})
    changes_df = spark.range(6_000, numPartitions=1).selectExpr(
        "id % 3000 AS line", "id AS amount", "timestamp_seconds(id) AS _metadata_time"
    )
    log_table = catalog["log"].create(changes_df.schema)
    log_table.append(changes_df)
    mart_spec = GoldSpec(
        target="large_lines", sources=("lines",), filters=("amount > 5997",)
    )
    warehouse = Warehouse(
        catalog,
        external={"log": log_table}.get,
        specs=[SilverSpec("log", "lines", ["line"]), mart_spec],
    )
    for refresh_targets in ([], ["lines"]):
        warehouse.update(configs={}, full_refresh=refresh_targets).require_success()
        assert (
            max(
                pq.read_metadata(file).num_rows
                for file in catalog["lines"].read().inputFiles()
            )
            < 600
        )
        assert_rows(
            catalog[mart_spec.target].read().select("line", "amount"),
            (2_998, 5_998),
            (2_999, 5_999),
        )
