"""Streaming queries that process all available data and then stop (``availableNow`` trigger).

Spark replays an interrupted micro-batch with the same batch ID and files. Tables commit their last batch ID together
with the data and skip replayed batches, which guarantees exactly-once writes regardless of where a query stopped.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tierworks.config.specs import Rule
from tierworks.storage.table import Table

BatchHandler = Callable[[DataFrame, int], None]

# The first stream in a session starts the Py4J callback server, and that startup is not thread-safe.
_STREAM_START_LOCK = threading.Lock()

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 32


def process_available_batches(
    stream_df: DataFrame, checkpoint_location: str, handler: BatchHandler
) -> None:
    """Call ``handler`` with each available micro-batch and its ID. If it fails, stop and re-raise the original error."""
    errors: list[Exception] = []

    def run_handler(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    _limit_listing_tasks(stream_df.sparkSession)
    with _STREAM_START_LOCK:
        writer = stream_df.writeStream.foreachBatch(run_handler)
    query = (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not errors:
            raise
    finally:
        query.stop()
    if errors:
        raise errors[0]


def append_stream(
    stream_df: DataFrame, table: Table, rules: Sequence[Rule] = ()
) -> None:
    """Append a stream's unprocessed rows to an existing table."""
    process_available_batches(
        stream_df,
        table.checkpoint_folder,
        lambda batch_df, batch_id: table.append(batch_df, rules, batch_id),
    )


def _limit_listing_tasks(spark: SparkSession) -> None:
    """Limit file listing parallelism based on core count to avoid one task per file, unless already configured."""
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(
            _LISTING_TASKS_SETTING,
            max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS),
        )
