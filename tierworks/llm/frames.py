"""DataFrame and SQL helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    regexp_count,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tierworks.operators.joins import join_using

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT_SQL = "coalesce(CAST(text AS STRING), '')"

MAX_BROADCAST_ROWS = 200_000

BATCH_BYTES = 3 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_text_batches(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` as a long, any extra columns and a non-null ``text`` as input for a Python UDF.

    Spark's default Arrow batch size assumes short rows, and the buffers are allocated off-heap. This caps batches at a
    few megabytes unless the session already sets a limit.
    """
    if documents.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        documents.sparkSession.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    return documents.select(
        col("doc_id").cast("long"), *extra_columns, expr(TEXT_SQL).alias("text")
    )


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return regexp_count(expr(TEXT_SQL), lit(WORD_PATTERN)).cast("long")


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` in ``body``, including inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def bounded_sample(df: DataFrame, max_rows: int, *columns: str) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by a hash of the columns."""
    sample_key = uniform_hash(*columns)
    return (
        df.filter(sample_key < max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def first_per_key(
    df: DataFrame, keys: Sequence[Column], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. Rows are pruned map-side before the shuffle, so skewed keys are safe."""
    rank_col = unused_column_name(df, "rank")
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) == 1).drop(rank_col)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized lookup table: broadcast it if its row count is small, otherwise salt the keys."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return join_using(df, lookup_df, join_keys, how, outline=df)
