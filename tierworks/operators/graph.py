"""Graph algorithms for identity resolution (connected components) and table lineage (shortest paths).

In both, the number of iterations is logarithmic in the length of the longest chain. Each iteration is materialized to
shared storage, so losing an executor only recomputes part of one iteration.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tierworks.operators.joins import join_using
from tierworks.runtime import materialize, union_all

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable (upstream, downstream) pair, with its shortest path length in ``hops``."""
    paths = materialize(
        edges.select("upstream", "downstream")
        .dropna()
        .distinct()
        .withColumn("hops", lit(1))
    )
    depth = 1
    # All pairs up to ``depth`` hops apart are known. Any longer shortest path has a prefix of exactly that length.
    while not (frontier := paths.filter(col("hops") == depth)).isEmpty():
        prefixes = frontier.selectExpr("upstream", "downstream AS via")
        suffixes = paths.selectExpr(
            "upstream AS via", "downstream", f"hops + {depth} AS hops"
        )
        candidates = paths.unionByName(
            join_using(prefixes, suffixes, ["via"]).drop("via")
        )
        paths = materialize(
            candidates.groupBy("upstream", "downstream").agg(
                F.min("hops").alias("hops")
            )
        )
        depth *= 2
    return paths


def resolve_identities(df: DataFrame, member: str, token: str) -> DataFrame:
    """Group members by shared tokens, returning each with its ``group_id`` (smallest member ID) and ``group_size``.

    Members are integer IDs, linked directly or transitively. Null tokens create no edges. Each member is linked to the
    smallest member with the same token rather than pairwise, so a token shared by millions costs one edge per member.
    """
    node_tokens = materialize(
        df.selectExpr(f"{member} AS node", f"{token} AS token")
        .dropna(subset="node")
        .distinct()
    )
    token_roots = (
        node_tokens.dropna()
        .groupBy("token")
        .agg(F.min("node").alias("root"), count("*").alias("holders"))
    )
    shared_tokens = join_using(
        node_tokens, token_roots.filter("holders > 1"), ["token"], outline=node_tokens
    )
    roots = connected_components(
        shared_tokens.filter("node > root").select("node", "root")
    )
    sizes = roots.groupBy("root").agg((count("*") + 1).alias("size"))
    components = union_all(
        [
            join_using(roots, sizes, ["root"], outline=roots),
            sizes.withColumn("node", col("root")),
        ]
    )
    return join_using(
        node_tokens.select("node").distinct(), components, ["node"], "left"
    ).selectExpr(
        f"node AS {member}",
        "coalesce(root, node) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's smallest node (``root``), given edges (node, root) with node > root.

    Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Before each iteration, every task contracts the components formed by its local edges.
    """
    while True:
        sorted_edges = edges.repartitionByRange("node", "root").sortWithinPartitions(
            "node"
        )
        edges = materialize(
            sorted_edges.mapInArrow(
                _contract_local_components, "node long, root long"
            ).distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one root and no root has a parent."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS ups), struct(root AS id, 0 AS ups)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("ups").alias("ups"), count("*").alias("links")
    )
    return degrees.filter("ups > 0 AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min(edges["root"]).alias("least")
    )
    joined_df = join_using(edges, min_neighbours, ["root"], "left", outline=edges)
    return joined_df.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    other_neighbours = join_using(
        edges, min_neighbours, ["node"], outline=edges
    ).filter("root > least")
    return min_neighbours.unionByName(
        other_neighbours.selectExpr("root AS node", "least")
    ).withColumnRenamed("least", "root")


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch of edges, linking nodes directly to the smallest node in their local component."""
    for batch in batches:
        endpoints = np.concatenate(
            [batch["node"].to_numpy(), batch["root"].to_numpy()]
        ).astype(np.int64)
        nodes, indexes = np.unique(endpoints, return_inverse=True)
        left, right = np.split(indexes, 2)
        parent = np.arange(len(nodes))
        while (parent[left] != parent[right]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[left], parent[right]),
                np.minimum(parent[left], parent[right]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        non_root_mask = nodes != nodes[parent]
        yield pa.record_batch(
            {"node": nodes[non_root_mask], "root": nodes[parent][non_root_mask]}
        )
