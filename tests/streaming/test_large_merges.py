"""Test that large merges are range-partitioned by key so that each partition fits in one task."""

from itertools import pairwise

import pyarrow.parquet as pq

from tests.support.compare import assert_rows
from tierworks import SilverSpec
from tierworks.operators.sizing import SORT_VALUES_SETTING
from tierworks.streaming.silver import SilverFlow


def test_large_merges_use_small_key_range_partitions(spark, catalog, configure):
    configure({SORT_VALUES_SETTING: 3_000})
    flow = SilverFlow(catalog, SilverSpec("log", "lines", ["id"]))
    for load_id, ids_df in ((2, spark.range(4_000)), (1, spark.range(2_000, 8_000))):
        flow.merge(
            ids_df.selectExpr(
                "id",
                f"{load_id} AS load",
                f"timestamp_seconds({load_id}) AS _metadata_time",
            )
        )
        ids_per_file = sorted(
            sorted(pq.read_table(file)["id"].to_pylist())
            for file in flow.target.read().inputFiles()
        )
        assert max(map(len, ids_per_file)) < 1_200
        assert all(lower[-1] < upper[0] for lower, upper in pairwise(ids_per_file))
    assert_rows(
        flow.target.read(), *((key, 2 if key < 4_000 else 1) for key in range(8_000))
    )


def test_large_file_is_split_into_row_groups_for_parallel_reads(spark, catalog):
    df = spark.range(3_000_000, numPartitions=1).selectExpr("xxhash64(id) AS id")
    staging = catalog["staging"].create(df.schema)
    staging.append(df)
    [metadata] = map(pq.read_metadata, staging.read().inputFiles())
    row_group_sizes = [
        metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)
    ]
    assert sum(row_group_sizes) == 3_000_000 and max(row_group_sizes) < 1_200_000
