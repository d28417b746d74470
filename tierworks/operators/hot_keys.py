"""Skew detection: find hot keys that have too many rows for a single task.

Detection uses a sample, which only affects how work is partitioned and never changes query results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

# By default, a key is hot if it alone would fill a shuffle partition and is large enough to be worth splitting. This
# setting overrides that heuristic with a fixed row count threshold.
HOT_KEY_ROWS_SETTING = "spark.tierworks.hotKeyRows"
MIN_HOT_KEY_ROWS = 50_000
# A key outside the top N holds less than 1/N of the rows, so a single task can process it.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 50


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    df: DataFrame, keys: Sequence[Column], num_partitions: int | None = None
) -> list[int]:
    """Return the hot key hashes for ``num_partitions`` (default: shuffle partitions). Null counts as a regular key."""
    spark = df.sparkSession
    fixed_threshold = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    threshold = int(fixed_threshold or MIN_HOT_KEY_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts_df = (
        df.select(xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
    )
    top_counts = dict(
        counts_df.filter(col("count") >= threshold * fraction)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    sample_size = top_counts.pop(None, 0)
    rows_per_partition = (
        0
        if fixed_threshold
        else sample_size / (num_partitions or get_shuffle_partitions(spark))
    )
    return [key for key, count in top_counts.items() if count > rows_per_partition]


def is_hot_key(keys: Sequence[Column], hashes: Sequence[int]) -> Column:
    """Build a predicate for rows with a hot key. Key types must match those passed to ``find_hot_keys``."""
    return xxhash64(*keys).isin(*hashes)
