"""Lossless encoding of partition values as folder names.

Spark stores partition values only in folder names. Non-ASCII characters fail the write on executors without a UTF-8
locale, so strings are URL-encoded. Empty strings would become null and long strings would exceed the name limit, so
those rows go to a fallback partition and keep the original value in a data column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    length,
    regexp_replace,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tierworks.columns import column

_FALLBACK_PARTITION = "__OTHER__"
_RESERVED_VALUES = ("", "__HIVE_DEFAULT_PARTITION__", _FALLBACK_PARTITION)
# File system name limit in bytes, which applies to the whole ``<column>=<value>`` segment.
_MAX_FOLDER_NAME_LENGTH = 255


def build_storage_schema(schema: StructType, partition_by: Sequence[str]) -> StructType:
    """Build the physical schema: the table's columns plus those that preserve original partition values."""
    original_value_fields = [
        StructField(original_column, StringType())
        for original_column in _get_original_value_columns(
            schema, partition_by
        ).values()
    ]
    return StructType([*schema.fields, *original_value_fields])


def encode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Encode string partition values so they are safe to use in folder names."""
    for name, original_column in _get_original_value_columns(
        df.schema, partition_by
    ).items():
        value = column(name)
        encoded = url_encode(value)
        # Spark escapes these two characters again, and may escape any character in the column name.
        is_too_long = length(
            regexp_replace(encoded, "[%*]", "%XX")
        ) >= _MAX_FOLDER_NAME_LENGTH - 3 * len(name)
        needs_fallback = value.isin(*_RESERVED_VALUES) | is_too_long
        df = df.withColumns(
            {
                original_column: when(needs_fallback, value),
                name: when(needs_fallback, _FALLBACK_PARTITION).otherwise(encoded),
            }
        )
    return df


def decode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Restore the original partition values."""
    original_columns = (
        _get_original_value_columns(df.schema, partition_by) if partition_by else {}
    )
    if not original_columns:
        return df
    decoded = {name: url_decode(column(name)) for name in original_columns}
    restored = {
        name: coalesce(column(original_column), decoded[name])
        for name, original_column in original_columns.items()
    }
    if df.isStreaming:
        return df.withColumns(restored)
    # Read the fallback partition separately so partition pruning still applies to the regular partitions.
    is_fallback = reduce(
        or_, (column(name).eqNullSafe(_FALLBACK_PARTITION) for name in original_columns)
    )
    return (
        df.filter(~is_fallback)
        .withColumns(decoded)
        .unionByName(df.filter(is_fallback).withColumns(restored))
    )


def _get_original_value_columns(
    schema: StructType, partition_by: Sequence[str]
) -> dict[str, str]:
    return {
        name: f"__value_of_{name}"
        for name in partition_by
        if isinstance(schema[name].dataType, StringType)
    }
