"""Helpers for collecting results, comparing them regardless of row order, and inspecting query execution."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, xxhash64


def collect_records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def to_multiset(rows, *columns):
    """Convert a DataFrame or an iterable of dicts to a multiset of tuples of the given columns (default: all)."""
    if hasattr(rows, "toArrow"):
        rows = collect_records(rows.select(*columns) if columns else rows)
        columns = ()
    return Counter(tuple(row[name] for name in columns or row) for row in rows)


def assert_rows(actual, *expected):
    assert to_multiset(actual) == Counter(expected)


def read_input_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame has the same column names, types and rows as the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", df.toArrow())
        connection.execute(f"CREATE TEMP TABLE expected AS {sql}")
        actual, expected = connection.sql("FROM actual"), connection.sql(
            "FROM expected"
        )
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        diff_query = (
            "SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (FROM {} EXCEPT ALL FROM {})"
        )
        unexpected = connection.sql(diff_query.format("actual", "expected")).fetchall()
        missing = connection.sql(diff_query.format("expected", "actual")).fetchall()
        assert (unexpected, missing) == ([], [])


def final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_count(df):
    """Count the shuffle exchanges in a DataFrame's physical plan."""
    return df._jdf.queryExecution().executedPlan().toString().count("- Exchange ")


def largest_partition_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    hashed_df = df.select(
        spark_partition_id().alias("task"), xxhash64("*").alias("content")
    )
    sizes = [
        row.size
        for row in hashed_df.groupBy("task")
        .agg(count("*").alias("size"), F.max("content"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def count_files_read(df):
    """Execute a DataFrame and count the files scanned. The plan must not contain shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numFiles").value()
        for index in range(scans.size())
    )
