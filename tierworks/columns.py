"""System column names for each layer, and helpers for column names that come from files or configs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from tierworks.errors import ConfigError, expecting_sql_errors

# Added to every bronze row.
RESCUED_DATA = "_rescued_data"
INGESTED_AT = "ingest_timestamp"
SOURCE_METADATA = "source_metadata"
FILE_TIME = "_metadata_time"
BRONZE_SYSTEM_COLUMNS = (RESCUED_DATA, INGESTED_AT, SOURCE_METADATA, FILE_TIME)
BRONZE_SYSTEM_SCHEMA = f"""{RESCUED_DATA} string, {INGESTED_AT} timestamp,
    {SOURCE_METADATA} struct<file_path:string, file_name:string, file_size:bigint, file_block_start:bigint,
        file_block_length:bigint, file_modification_time:timestamp>,
    {FILE_TIME} timestamp"""

# Processing timestamps for the silver and gold layers.
SILVER_PROCESSED_AT = "silver_processed_timestamp"
GOLD_PROCESSED_AT = "gold_processed_timestamp"

SYSTEM_COLUMNS = (*BRONZE_SYSTEM_COLUMNS, SILVER_PROCESSED_AT, GOLD_PROCESSED_AT)

# Half-open validity interval of an SCD Type 2 version; the end is null for the current version.
START_AT = "__START_AT"
END_AT = "__END_AT"
CURRENT_VERSION_FILTER = f"{END_AT} IS NULL"

# Hidden column in SCD Type 1 tables that prevents an older change from overwriting a newer one.
SEQUENCE = "__SEQUENCE"
# Marks a tombstone. The row is retained but hidden from readers, so an older change cannot undo the delete.
IS_DELETE = "__IS_DELETE"
HIDDEN_COLUMNS = (SEQUENCE, IS_DELETE)


def get_visible_rows(df: DataFrame) -> DataFrame:
    """Return the reader-facing rows of a silver table, excluding tombstones and hidden columns."""
    visible_df = (
        df.filter(f"{IS_DELETE} IS NOT TRUE") if IS_DELETE in df.columns else df
    )
    return visible_df.drop(*HIDDEN_COLUMNS)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return expr(quoted(name))


def infer_expression_type(df: DataFrame, expression: str) -> DataType | None:
    """Return the data type of a SQL expression, or None if it cannot be resolved against the DataFrame."""
    try:
        with expecting_sql_errors():
            return df.selectExpr(expression).schema[0].dataType
    except AnalysisException:
        return None


def may_reference_column(sql: str, name: str) -> bool:
    """Check whether the SQL may reference a column. False positives are possible; false negatives are not."""
    pattern = rf"(?<!\w){re.escape(name.replace('`', '``'))}(?!\w)"
    return "*" in sql or re.search(pattern, sql, re.IGNORECASE) is not None


def may_use_window(expressions: Iterable[str]) -> bool:
    """Check whether any expression may use a window function. False positives are possible; false negatives are not."""
    return any(
        re.search(r"\bOVER\b", expression, re.IGNORECASE) for expression in expressions
    )


def without(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names not in ``excluded``, preserving order. Matching is case-insensitive, as in Spark."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def resolve_columns(requested: Iterable[str], available: Iterable[str]) -> list[str]:
    """Resolve column names to the table's casing and deduplicate them. Raise ConfigError if one is missing."""
    canonical_names = {name.lower(): name for name in available}
    try:
        return list(dict.fromkeys(canonical_names[name.lower()] for name in requested))
    except KeyError as missing:
        raise ConfigError(
            f"no column {missing} among {', '.join(canonical_names.values())}"
        ) from None


def require_unique_columns(names: Iterable[str]) -> None:
    """Raise ConfigError if the output has duplicate column names, ignoring case."""
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise ConfigError(
            f"more than one output column is named {', '.join(duplicates)}"
        )
