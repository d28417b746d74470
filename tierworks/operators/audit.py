"""Audits for bronze and history tables: load statistics, rescued data and key integrity."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    translate,
)

from tierworks.columns import (
    END_AT,
    FILE_TIME,
    INGESTED_AT,
    RESCUED_DATA,
    SOURCE_METADATA,
    START_AT,
    column,
    quoted,
)
from tierworks.functions.json_text import json_members
from tierworks.operators.ordered import (
    Scan,
    lead_value,
    apply_per_key,
    lag_value,
    running_max,
    with_running_columns,
)
from tierworks.operators.profile import summarise
from tierworks.runtime import materialize

# Inclusive lower bounds, in whole days, of the buckets for the delay between file modification and ingestion.
DELAY_BUCKET_DAYS = (0, 1, 7, 30, 365)

_RESCUED_TEXTS_COL = "__rescued_texts"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def summarize_rescued_fields(
    bronze: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return row and file counts and first and last seen times for each group and rescued ``field_name``."""
    field_names = array_distinct(json_members(col(RESCUED_DATA))["name"])
    rescued_fields = bronze.filter(col(RESCUED_DATA).isNotNull()).withColumn(
        "field_name", explode(field_names)
    )
    return rescued_fields.groupBy(*group_cols, "field_name").agg(
        count("*").alias("row_count"),
        count_distinct(col(SOURCE_METADATA)["file_path"]).alias("file_count"),
        F.min(FILE_TIME).alias("first_seen"),
        F.max(FILE_TIME).alias("last_seen"),
    )


def recover_rescued_fields(
    bronze: DataFrame, refill: str, promote: Sequence[str] = ()
) -> DataFrame:
    """Recover string fields from the rescued data column.

    Nulls in the ``refill`` column are backfilled from the rescued field whose name matches ignoring ASCII case (the
    first in sort order if several match), and ``was_recovered`` flags those rows. Each field in ``promote`` is matched
    case-sensitively and becomes a column of the same name.
    """
    string_fields = sort_array(
        F.filter(json_members(col(RESCUED_DATA)), lambda member: member["is_string"])
    )

    def get_first_match(predicate: Callable[[Column], Column]) -> Column:
        return get(
            F.filter(_RESCUED_TEXTS_COL, lambda member: predicate(member["name"])), 0
        )["value"]

    recovered = get_first_match(
        lambda name: ascii_lower(name) == ascii_lower(lit(refill))
    )
    columns = {
        refill: coalesce(column(refill), recovered),
        "was_recovered": column(refill).isNull() & recovered.isNotNull(),
        **{field: get_first_match(lit(field).eqNullSafe) for field in promote},
    }
    return (
        bronze.withColumn(_RESCUED_TEXTS_COL, string_fields)
        .withColumns(columns)
        .drop(_RESCUED_TEXTS_COL)
    )


def summarize_loaded_files(
    bronze: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return row counts, rescued row counts and timestamps for each group and file.

    ``is_late`` flags late-arriving files, where an earlier load had already ingested a newer file.
    """
    file_stats = (
        bronze.groupBy(
            *group_cols, col(SOURCE_METADATA)["file_path"].alias("file_path")
        )
        .agg(
            count("*").alias("row_count"),
            count(RESCUED_DATA).alias("rescued_rows"),
            F.max(FILE_TIME).alias("file_time"),
            F.min(INGESTED_AT).alias("loaded_at"),
        )
        .filter("file_path IS NOT NULL")
    )
    # Files are sorted by time within each load, so any newer file that precedes this one came from an earlier load.
    running_cols = {"newest_so_far": running_max(col("file_time"))}
    with_max_time = with_running_columns(
        materialize(file_stats), group_cols, ["loaded_at", "file_time"], running_cols
    )
    return with_max_time.withColumn(
        "is_late", col("newest_so_far") > col("file_time")
    ).drop("newest_so_far")


def summarize_load_delays(
    bronze: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return file and row counts and the longest delay for each group and ingestion delay bucket (``from_days``)."""
    delay_sql = f"greatest((unix_micros({INGESTED_AT}) - unix_micros({FILE_TIME})) DIV 86400000000, 0)"
    when_clauses = " ".join(
        f"WHEN days >= {min_days} THEN {min_days}"
        for min_days in reversed(DELAY_BUCKET_DAYS)
    )
    bucketed = bronze.withColumn("days", F.expr(delay_sql)).withColumn(
        "from_days", F.expr(f"CASE {when_clauses} END")
    )
    return bucketed.groupBy(*group_cols, "from_days").agg(
        count_distinct(col(SOURCE_METADATA)["file_path"]).alias("file_count"),
        count("*").alias("row_count"),
        F.max("days").alias("longest_days"),
    )


def find_key_conflicts(
    bronze: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Find duplicate keys with the same file time and flag those with conflicting values."""
    version_keys = [*map(quoted, keys), FILE_TIME]
    valid_rows = bronze.dropna(subset=version_keys)
    variants = valid_rows.groupBy(*version_keys, *map(quoted, value_cols)).agg(
        count("*").alias("__copies")
    )
    return (
        variants.groupBy(*version_keys)
        .agg(F.sum("__copies").alias("row_count"), count("*").alias("variant_count"))
        .filter("row_count > 1")
        .withColumn("is_conflict", col("variant_count") > 1)
    )


def compute_version_churn(
    staged: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Count the input rows, versions, and versions unchanged from their predecessor for each key."""
    return _analyze_versions(
        staged,
        keys,
        value_cols,
        lambda versions: versions.groupBy(*map(quoted, keys)).agg(
            F.expr("sum(__copies) AS delivered_rows"),
            F.expr("count(*) AS version_count"),
            F.expr("count_if(__values <=> __before) AS unchanged_versions"),
        ),
    )


def count_column_changes(
    staged: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Count the versions that changed each ``column_name``, and those that changed only that column.

    The first version of each key is excluded.
    """
    updates = _analyze_versions(
        staged,
        keys,
        value_cols,
        lambda versions: versions.filter("__before IS NOT NULL"),
    )
    change_exprs = {
        name: f"NOT __values.{quoted(name)} <=> __before.{quoted(name)}"
        for name in value_cols
    }
    change_counts = updates.withColumn(
        "__changes",
        F.expr(" + ".join(f"int({expr})" for expr in change_exprs.values())),
    )
    agg_template = """count(*) AS later_versions, count_if({0}) AS changed_versions,
        count_if({0} AND __changes = 1) AS only_change_versions"""
    return summarise(
        change_counts,
        "column_name",
        {name: agg_template.format(expr) for name, expr in change_exprs.items()},
    )


def count_interval_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting a history table's keys, versions, and each type of validity interval violation."""
    intervals = history.select(
        *map(quoted, keys), START_AT, END_AT, isnull(END_AT).alias("__open")
    )
    order_cols = [START_AT, "__open", END_AT]
    with_next_start = with_running_columns(
        intervals, keys, order_cols, {"__next": lead_value(col(START_AT))}
    )
    return with_next_start.selectExpr(
        "count_if(__next IS NULL) AS key_count",
        "count(*) AS version_count",
        f"count_if({END_AT} < __next) AS gaps",
        f"count_if(__next IS NOT NULL AND (__open OR {END_AT} > __next)) AS overlapping_versions",
        f"count_if({END_AT} <= {START_AT}) AS empty_versions",
        "count_if(__next IS NULL AND NOT __open) AS closed_last_versions",
    )


def _analyze_versions(
    staged: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate to one version per key and file time, then apply ``transform``.

    Each version has ``__copies`` (its input row count), ``__values`` (the maximum value struct) and ``__before`` (the
    previous version's values).
    """

    def compare_versions(df: DataFrame, scan: Scan) -> DataFrame:
        max_values = F.max(struct(*map(quoted, value_cols))).alias("__values")
        versions = df.groupBy(*map(quoted, keys), FILE_TIME).agg(
            max_values, count("*").alias("__copies")
        )
        return transform(
            scan(versions, [col(FILE_TIME)], {"__before": lag_value(col("__values"))})
        )

    return apply_per_key(staged, keys, compare_versions)
