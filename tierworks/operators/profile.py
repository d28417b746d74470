"""Table profiling metrics. Each function processes all columns together and aggregates before shuffling."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, map_from_arrays, percentile_approx
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DecimalType,
    DoubleType,
    FloatType,
    StructField,
    TimestampType,
)

from tierworks.columns import column, quoted
from tierworks.functions.parsing import literal
from tierworks.operators.sizing import limit_split_size, sort_tasks
from tierworks.runtime import create_local_df, union_all

# 2^14 registers give distinct counts a standard error of 0.8%.
_SKETCH_PRECISION = 14
# A percentile's rank error is at most the value count divided by this accuracy.
_PERCENTILE_ACCURACY = 10_000
# With this many counters, the error in a frequent value's count is below 0.1% of the row count.
_FREQUENT_VALUE_COUNTERS = 4096
_SMALLEST_FREQUENT_SHARE = 0.004
# Each task deduplicates strings in blocks of this size, regardless of how much data it reads.
_BLOCK_BYTES = 64 * 2**20
# Hash aggregation needs more memory per value than sorting, so it is spread over more tasks.
_COUNTING_TASKS_PER_SORT_TASK = 2


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    count_dfs = [
        rows.selectExpr(f"{literal(name)} AS table_name", "count(*) AS row_count")
        for name, rows in tables.items()
    ]
    return union_all(
        count_dfs or [create_local_df(spark, [], "table_name string, row_count bigint")]
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null and distinct counts per ``table_name`` and lowercase ``column_name``.

    The task count scales with table size, which bounds the number of values each task holds.
    """
    # Shuffle values with only a column index, and join the table and column names back after aggregating.
    # Count rows and nulls in a separate pass to avoid shuffling a counter with every value.
    columns: list[tuple[int, str, str]] = []
    value_dfs = [create_local_df(spark, [], "number int, value string")]
    count_dfs = [
        create_local_df(spark, [], "number int, row_count bigint, null_count bigint")
    ]
    num_tasks = _COUNTING_TASKS_PER_SORT_TASK * sum(
        count for count in map(sort_tasks, tables.values()) if count > 1
    )
    for table, rows in tables.items():
        if num_tasks and rows.columns:
            values_df = _distinct_values_per_block(rows)
        else:
            values_df = rows.selectExpr(
                f"posexplode(array({', '.join(map(_canonical_string_sql, rows.schema))}))"
            )
        value_dfs.append(
            values_df.selectExpr(f"{len(columns)} + pos AS number", "col AS value")
        )
        non_null_sql = ", ".join(f"count({quoted(name)})" for name in rows.columns)
        stats_df = rows.selectExpr(
            "count(*) AS row_count",
            f"CAST(array({non_null_sql}) AS ARRAY<BIGINT>) AS filled",
        )
        stats_df = stats_df.selectExpr("row_count", "posexplode(filled)")
        count_dfs.append(
            stats_df.selectExpr(
                f"{len(columns)} + pos AS number",
                "row_count",
                "row_count - col AS null_count",
            )
        )
        columns += [
            (index, table, name.lower())
            for index, name in enumerate(rows.columns, len(columns))
        ]
    all_values_df = union_all(value_dfs)
    if num_tasks:
        limit_split_size(spark, num_tasks)
        all_values_df = all_values_df.repartition(num_tasks, "number", "value")
    distinct_df = all_values_df.groupBy("number").agg(
        expr("count(DISTINCT value) AS distinct_count")
    )
    names_df = create_local_df(
        spark, columns, "number int, table_name string, column_name string"
    )
    return (
        names_df.join(union_all(count_dfs), "number", "left")
        .join(distinct_df, "number", "left")
        .fillna(0)
        .drop("number")
    )


def compute_column_totals(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``data_type`` and, for decimals, the exact ``total`` per ``table_name`` and lowercase ``column_name``."""

    def build_metrics_sql(field: StructField) -> str:
        sum_input = (
            quoted(field.name) if isinstance(field.dataType, DecimalType) else "NULL"
        )
        return f"{literal(field.dataType.simpleString())} AS data_type, CAST(sum({sum_input}) AS DECIMAL(38,4)) AS total"

    total_dfs = [
        create_local_df(
            spark,
            [],
            "table_name string, column_name string, data_type string, total decimal(38,4)",
        )
    ]
    for table, rows in tables.items():
        summary_df = summarise(
            rows,
            "column_name",
            {field.name.lower(): build_metrics_sql(field) for field in rows.schema},
        )
        total_dfs.append(summary_df.withColumn("table_name", lit(table)))
    return union_all(total_dfs)


def profile_nulls(rows: DataFrame) -> DataFrame:
    """Return total, non-null and null row counts per ``column_name``."""
    metrics_sql = "count(*) AS total_rows, count({0}) AS non_null_rows, count(*) - count({0}) AS null_rows"
    return summarise(
        rows,
        "column_name",
        {name: metrics_sql.format(quoted(name)) for name in rows.columns},
    )


def estimate_cardinality(rows: DataFrame) -> DataFrame:
    """Return exact row and null counts and a HyperLogLog distinct count estimate per ``column_name``."""
    # Hash each value first, because the sketch supports few types and ignores empty strings.
    metrics_sql = """count(*) AS row_count, count(*) - count({0}) AS null_count,
        hll_sketch_estimate(hll_sketch_agg(nvl2({0}, xxhash64({0}), NULL), {1})) AS distinct_estimate"""
    aggregates = {
        name: metrics_sql.format(quoted(name), _SKETCH_PRECISION)
        for name in rows.columns
    }
    return summarise(rows, "column_name", aggregates)


def count_cast_failures(rows: DataFrame, cast_exprs: Mapping[str, str]) -> DataFrame:
    """Count null inputs, failed casts (non-null values cast to null) and successful casts per raw column."""
    metrics_sql = """count(*) - count({0}) AS null_rows, count({0}) - count({1}) AS unreadable_rows,
        count({1}) AS readable_rows"""
    aggregates = {
        name: metrics_sql.format(quoted(name), cast_expr)
        for name, cast_expr in cast_exprs.items()
    }
    return summarise(rows, "column_name", aggregates)


def count_where(rows: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Return the ``count`` of rows matching each named condition, by ``check_name``."""
    return summarise(
        rows,
        "check_name",
        {name: f"count_if({check}) AS count" for name, check in checks.items()},
    )


def find_duplicate_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate non-null values as strings, checking each column independently."""
    unpivot_sql = _struct_array_sql(
        "key_column", {name: f"string({quoted(name)}) AS key_value" for name in columns}
    )
    values_df = rows.selectExpr(f"inline({unpivot_sql})").dropna()
    return (
        values_df.groupBy("key_column", "key_value")
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return every non-null value that occurs in at least ``share`` of the rows, and none below half that fraction.

    The columns must have the same type. Each task emits one fixed-size sketch per column, regardless of cardinality.
    """
    if share < _SMALLEST_FREQUENT_SHARE:
        raise ValueError(
            f"the sketch cannot tell shares below {_SMALLEST_FREQUENT_SHARE} apart"
        )
    metrics_sql = "count(*) AS total, approx_top_k({0}, {1}, {2}) AS top"
    sketches = {
        name: metrics_sql.format(
            quoted(name), int(2 / share) + 1, _FREQUENT_VALUE_COUNTERS
        )
        for name in columns
    }
    return (
        summarise(rows, "key_column", sketches)
        .selectExpr("key_column", "total", "inline(top) AS (key_value, estimated_rows)")
        .filter(f"key_value IS NOT NULL AND estimated_rows >= total * {0.75 * share}")
        .drop("total")
    )


def estimate_percentiles(
    rows: DataFrame, group_cols: Sequence[str], value: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate value and exact ``value_count`` per group and ``percentile``, ignoring nulls."""
    estimates = percentile_approx(
        column(value), [percent / 100 for percent in percentiles], _PERCENTILE_ACCURACY
    )
    grouped = rows.filter(column(value).isNotNull()).groupBy(*map(quoted, group_cols))
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return grouped.agg(
        F.count("*").alias("value_count"), estimates.alias("estimates")
    ).select(
        *map(quoted, group_cols),
        "value_count",
        explode(by_percentile).alias("percentile", value),
    )


def summarise(
    rows: DataFrame, label_col: str, aggregates: Mapping[str, str]
) -> DataFrame:
    """Return one labelled row per list of aggregates, computed in a single pass, even for empty input."""
    return rows.selectExpr(
        f"{_struct_array_sql(label_col, aggregates)} AS entries"
    ).selectExpr("inline(entries)")


def _struct_array_sql(label_col: str, entries: Mapping[str, str]) -> str:
    """Build SQL for an array with one struct per entry: its name as ``label_col``, then its aliased expressions."""
    structs = (
        f"struct({literal(name)} AS {label_col}, {fields_sql})"
        for name, fields_sql in entries.items()
    )
    return f"array({', '.join(structs)})"


def _distinct_values_per_block(rows: DataFrame) -> DataFrame:
    """Return non-null values as strings (``col``) with their column index (``pos``), deduplicated per block of rows.

    Spark's partial aggregation would hold the values of an entire split and gives no control over the number of
    downstream tasks. Without any pre-aggregation, all rows of a frequent value would be shuffled to one task.
    """

    def deduplicate_block(block: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, strings in enumerate(pa.Table.from_batches(block).columns):
            values = strings.unique().drop_null()
            yield pa.record_batch(
                {
                    "pos": pa.repeat(pa.scalar(index, pa.int32()), len(values)),
                    "col": values,
                }
            )

    def deduplicate_in_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, size_bytes = [], 0
        for batch in batches:
            block.append(batch)
            size_bytes += batch.nbytes
            if size_bytes >= _BLOCK_BYTES:
                yield from deduplicate_block(block)
                block, size_bytes = [], 0
        if block:
            yield from deduplicate_block(block)

    string_exprs = (
        f"{_canonical_string_sql(field)} AS text_{index}"
        for index, field in enumerate(rows.schema)
    )
    return rows.selectExpr(*string_exprs).mapInArrow(
        deduplicate_in_blocks, "pos int, col string"
    )


def _canonical_string_sql(field: StructField) -> str:
    """Build SQL that converts a field to strings that are equal if and only if the original values are equal."""
    value = quoted(field.name)
    match field.dataType:
        case TimestampType():
            return f"string(unix_micros({value}))"
        case FloatType() | DoubleType():
            # Adding zero turns -0.0 into 0.0.
            return f"string({value} + 0D)"
        case BinaryType():
            return f"hex({value})"
        case AtomicType():
            return f"string({value})"
        case _:
            return f"nvl2({value}, to_json(array({value})), NULL)"
