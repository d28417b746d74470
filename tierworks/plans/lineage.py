"""Lineage between source paths and tables, derived from config rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr

from tierworks.config.rows import TARGET_NAME, Configs
from tierworks.config.specs import BRONZE, SILVER
from tierworks.functions.json_text import json_strings
from tierworks.operators.graph import shortest_paths
from tierworks.runtime import union_all


def compute_lineage_closure(configs: Configs) -> DataFrame:
    """Return every transitive ``upstream``/``downstream`` pair with its minimum ``hops``, including draft configs.

    A node that is downstream of itself is part of a cycle.
    """
    edges_df = union_all(
        config_df.select(
            _upstream_column(layer).alias("upstream"),
            expr(TARGET_NAME[layer]).alias("downstream"),
        )
        for layer, config_df in configs.items()
    )
    return shortest_paths(edges_df)


def _upstream_column(layer: str) -> Column:
    if layer == BRONZE:
        return col("source_path")
    return (
        col("source_bronze_table")
        if layer == SILVER
        else explode(json_strings(col("source_tables")))
    )
