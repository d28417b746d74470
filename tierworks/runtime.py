"""Runtime utilities for jobs: session setup, the shared work folder and concurrent execution."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierworks.storage.files import FileSystemClient

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_TABLES = 8

# By default, file streams skip files over a week older than the newest one seen. Late-arriving files must still load.
UNLIMITED_FILE_AGE = {"maxFileAge": "36500d"}
# A new folder's path is only published after a successful write, so no _SUCCESS marker is needed.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Defaults for sessions created by the library. Results do not depend on these settings.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents data skipping on validity interval filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Above 2,000 partitions Spark tracks only the average shuffle block size, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # An update runs many short streaming queries. These two settings let them reuse compiled codegen classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Errors already quote the failing SQL, so capturing each column's Python call site would only slow planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI and tests. The library itself works with any session."""
    builder = SparkSession.builder.appName("tierworks").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the URI of the shared folder, which all executors can access and which survives executor loss."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return FileSystemClient(spark, folder).qualified(folder)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierworks-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back to truncate its lineage.

    The copy survives executor loss and is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = new_work_folder(spark, "interim")
    rows.write.options(**NO_SUCCESS_MARKER).parquet(folder)
    FileSystemClient(spark, folder).remove_at_exit(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of control rows as a local relation, so reading it starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame for validating expressions without processing data."""
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a batch DataFrame, based on its input file sizes, without executing it."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def plan_contains_operator(rows: DataFrame, *operators: str) -> bool:
    """Return whether a batch DataFrame's physical plan contains any of the operators, without executing it."""
    [(plan,)] = rows.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {rows}", rows=rows
    ).collect()
    return not set(operators).isdisjoint(
        re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    )


def run_concurrently(
    spark: SparkSession, task: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run Spark jobs for independent tables in a thread pool, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
        return [future.result() for future in futures]
