"""Config-driven, row-level cleansing. Supports batch and streaming DataFrames and never shuffles."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tierworks.columns import column, may_reference_column, require_unique_columns
from tierworks.config.specs import SilverSpec


def compute_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in order, so that each expression can reference earlier results.

    An expression may also be a bare column name that would need quoting in SQL. If a join has left duplicate
    columns with the output name, the new column replaces all of them.
    """
    for batch in _batch_independent_expressions(expressions):
        existing_columns = rows.columns
        name_counts = Counter(name.lower() for name in existing_columns)
        temp_names = {
            name: f"__new_{name}" for name in batch if name_counts[name.lower()] > 1
        }
        rows = rows.withColumns(
            {
                temp_names.get(name, name): (
                    column(expr) if expr in existing_columns else F.expr(expr)
                )
                for name, expr in batch.items()
            }
        )
        if temp_names:
            rows = rows.drop(*temp_names).withColumnsRenamed(
                {temp_name: name for name, temp_name in temp_names.items()}
            )
    return rows


def cleanse(rows: DataFrame, spec: SilverSpec) -> DataFrame:
    """Transform bronze rows to the staging table schema, without applying data quality rules.

    Renames are case-insensitive, skip missing columns and are applied in order.
    """
    transformed_df = compute_columns(
        rows.withColumnsRenamed(dict(spec.renames)), spec.transformations
    )
    staged_df = transformed_df.drop(*spec.drop_columns).withColumn(
        spec.processed_column, current_timestamp()
    )
    require_unique_columns(staged_df.columns)
    return staged_df


def _batch_independent_expressions(
    expressions: Mapping[str, str],
) -> Iterator[dict[str, str]]:
    """Yield batches of consecutive, independent expressions. One projection per batch keeps wide plans shallow."""
    batch: dict[str, str] = {}
    for name, expr in expressions.items():
        if any(
            may_reference_column(f"{name} {expr}", previous_name)
            for previous_name in batch
        ):
            yield batch
            batch = {}
        batch[name] = expr
    if batch:
        yield batch
