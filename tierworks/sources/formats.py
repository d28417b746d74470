"""Read CSV, JSON and columnar records into a target schema, preserving nonconforming fields as rescued data.

Each reader returns the target columns, followed by ``_rescued_data`` and the ``source_metadata`` of the record's file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    get,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import AtomicType, StructField, StructType

from tierworks.columns import RESCUED_DATA, SOURCE_METADATA, column, without
from tierworks.functions.csv_text import csv_fields
from tierworks.functions.json_text import json_members, json_object
from tierworks.runtime import union_all
from tierworks.sources.dropzone import literal_path

CSV, JSON = TEXT_FORMATS = ("csv", "json")
COLUMNAR_FORMATS = ("parquet", "orc")


def csv_headers(lines: DataFrame, *constants: str) -> DataFrame:
    """Return each file's ``header``, ``header_position``, ``record_count`` and the per-file ``constants`` columns."""
    # Including collect_set makes Spark use hash aggregation. On its own, min over strings would sort all lines first.
    file_stats_df = lines.groupBy("file", *constants).agg(
        array_min(collect_set("position.block")).alias("block"),
        F.min(struct("position", "line")).alias("first"),
        (count("*") - 1).alias("record_count"),
    )
    columns = {
        "header": csv_fields(col("first.line")),
        "header_position": struct("block", "first.position.row"),
    }
    return file_stats_df.withColumns(columns).drop("first", "block")


def json_names(lines: DataFrame, *constants: str) -> DataFrame:
    """Return each file's sorted, distinct top-level JSON keys as ``header``. Files with no keys are omitted."""
    keys_df = lines.select(
        "file",
        *constants,
        explode_outer(json_members(col("line"))["name"]).alias("name"),
    )
    return (
        keys_df.dropna()
        .groupBy("file", *constants)
        .agg(sort_array(collect_set("name")).alias("header"))
    )


def parse_csv_records(
    lines: DataFrame, headers: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Parse CSV lines into string columns using each file's header. Empty and missing fields become null.

    Fields beyond the end of the header are rescued as ``_c<index>`` (zero-based). Target column indices are computed
    once per file, and the rescued JSON is only built for lines that may have extra fields.
    """
    header = col("header")
    fields = col("fields")
    indices = col("slots")
    layouts_df = headers.select(
        "file",
        "header",
        "header_position",
        array(
            *((array_position(header, name) - 1).cast("int") for name in column_names)
        ).alias("slots"),
    ).withColumn("has_extras", size(header) > size(array_remove(indices, -1)))
    records_df = lines.join(layouts_df, "file").filter(
        col("position") != col("header_position")
    )

    def build_rescued_entry(field: Column, index: Column) -> Column:
        name = coalesce(get(header, index), concat(lit("_c"), index))
        return _name_value_struct(
            name, when(~array_contains(indices, index) & (field != ""), field)
        )

    may_have_extras = col("has_extras") | (size(fields) > size(header))
    return _select_record_columns(
        records_df.withColumn("fields", csv_fields(col("line"))),
        {
            name: nullif(get(fields, indices[index]), lit(""))
            for index, name in enumerate(column_names)
        },
        rescued=when(
            may_have_extras, json_object(transform(fields, build_rescued_entry))
        ),
        metadata=col("metadata"),
    )


def parse_json_records(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse JSON lines into string columns. A line that is not a single complete object yields a record of nulls."""
    members = col("members")
    extra_members = F.filter(
        members, lambda member: ~member["name"].isin(*column_names)
    )
    indices = {
        name: (array_position(members["name"], name) - 1).cast("int")
        for name in column_names
    }
    return _select_record_columns(
        lines.withColumn("members", json_members(col("line"))),
        {name: get(members, index)["value"] for name, index in indices.items()},
        rescued=json_object(extra_members),
        metadata=col("metadata"),
    )


def read_columnar_records(
    spark: SparkSession, paths: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read columnar files into the target schema.

    Unexpected columns and values that cannot be cast losslessly to the target type are rescued as strings.
    """
    return union_all(
        _conform_to_schema(df, schema)
        for df in _build_compatible_scans(spark, paths, file_format)
    )


def _build_compatible_scans(
    spark: SparkSession, paths: Sequence[str], file_format: str
) -> list[DataFrame]:
    """Build one scan per group of schema-compatible files, recursively halving the list on column type conflicts."""
    try:
        return [
            spark.read.format(file_format)
            .option("mergeSchema", True)
            .load([*map(literal_path, paths)])
        ]
    except Py4JJavaError as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    mid = len(paths) // 2
    return [
        scan
        for half in (paths[:mid], paths[mid:])
        for scan in _build_compatible_scans(spark, half, file_format)
    ]


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    source_fields = {field.name.lower(): field for field in df.schema}
    rescued = {
        name: _field_to_string(source_fields[name.lower()])
        for name in without(df.columns, schema.names)
    }
    target_columns = {}
    for field in schema:
        source = source_fields.get(field.name.lower())
        value = lit(None).cast(field.dataType)
        if source is not None and source.dataType == field.dataType:
            value = column(source.name)
        elif source is not None:
            if isinstance(source.dataType, AtomicType) and isinstance(
                field.dataType, AtomicType
            ):
                converted = _field_to_string(source).try_cast(field.dataType)
                value = when(
                    converted.cast("string").try_cast(source.dataType)
                    == column(source.name),
                    converted,
                )
            rescued[source.name] = when(value.isNull(), _field_to_string(source))
        target_columns[field.name] = value
    rescued_entries = [
        _name_value_struct(lit(name), text) for name, text in rescued.items()
    ]
    return _select_record_columns(
        df,
        target_columns,
        rescued=(
            json_object(array(*rescued_entries))
            if rescued_entries
            else lit(None).cast("string")
        ),
        metadata=df.metadataColumn("_metadata").dropFields("row_index"),
    )


def _select_record_columns(
    df: DataFrame, columns: Mapping[str, Column], rescued: Column, metadata: Column
) -> DataFrame:
    # Assign output names last so that a feed's column names cannot collide with the reader's internal columns.
    return df.select(*columns.values(), rescued, metadata).toDF(
        *columns, RESCUED_DATA, SOURCE_METADATA
    )


def _field_to_string(field: StructField) -> Column:
    value = column(field.name)
    return (
        value.cast("string")
        if isinstance(field.dataType, AtomicType)
        else to_json(value)
    )


def _name_value_struct(name: Column, value: Column) -> Column:
    return struct(name.alias("name"), value.alias("value"))
