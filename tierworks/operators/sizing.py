"""Partition sizing for sorts.

Spark sizes tasks by compressed bytes, for both files and shuffles, but sorts rows uncompressed. Change logs are so
repetitive that they expand to about 30 times their stored size, so sorts are sized by row count instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tierworks.operators.hot_keys import get_shuffle_partitions
from tierworks.runtime import estimate_size_bytes

# Number of values (rows times columns) sorted per task. At about 20 bytes each, the default uses 160 MB.
SORT_VALUES_SETTING = "spark.tierworks.sortValuesPerTask"
DEFAULT_SORT_VALUES = 8_000_000

# To keep all cores busy, a task may get as little as this fraction of the per-task limit.
_MIN_FRACTION = 0.125
_STORED_BYTES_PER_TASK = 64 * 2**20

# Above this many partitions, a task buffers all of its shuffle output in memory, uncompressed.
_MAX_UNBUFFERED_PARTITIONS = 200
SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_BUFFERED_SPLIT_BYTES = 16 * 2**20


def sort_tasks(rows: DataFrame) -> int:
    """Return the number of tasks needed to sort a batch with bounded memory per task, or 1 for small inputs.

    Triggers a count unless the estimated size in bytes is at most the per-task value limit.
    """
    spark = rows.sparkSession
    values_per_task = int(spark.conf.get(SORT_VALUES_SETTING, str(DEFAULT_SORT_VALUES)))
    if (size_bytes := estimate_size_bytes(rows)) <= values_per_task:
        return 1
    tasks_by_values = rows.count() * _count_leaf_fields(rows.schema) / values_per_task
    if tasks_by_values <= 1:
        return 1
    tasks_by_cores = min(
        tasks_by_values / _MIN_FRACTION, spark.sparkContext.defaultParallelism
    )
    # Only the byte estimate reflects long strings. It can be far too high, so cap at the shuffle partition count.
    tasks_by_bytes = min(
        size_bytes / _STORED_BYTES_PER_TASK, get_shuffle_partitions(spark)
    )
    return ceil(max(tasks_by_values, tasks_by_cores, tasks_by_bytes))


def range_partition(
    rows: DataFrame, num_tasks: int, order_cols: Sequence[Column]
) -> DataFrame:
    """Range-partition the rows using the task count from ``sort_tasks``. If it is 1, leave partitioning to Spark."""
    if num_tasks == 1:
        return rows
    limit_split_size(rows.sparkSession, num_tasks)
    return rows.repartitionByRange(num_tasks, *order_cols)


def limit_split_size(spark: SparkSession, num_tasks: int) -> None:
    """Reduce the file split size if a shuffle to ``num_tasks`` would buffer rows, unless the session already sets it."""
    if (
        num_tasks > _MAX_UNBUFFERED_PARTITIONS
        and spark.conf.get(SPLIT_BYTES_SETTING, None) is None
    ):
        spark.conf.set(SPLIT_BYTES_SETTING, _BUFFERED_SPLIT_BYTES)


def _count_leaf_fields(dtype: DataType) -> int:
    return (
        sum(_count_leaf_fields(field.dataType) for field in dtype)
        if isinstance(dtype, StructType)
        else 1
    )
