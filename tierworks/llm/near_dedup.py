"""Near-duplicate detection using DartMinHash LSH, with exact verification of every match.

Each text is represented as a weighted set of lowercased word shingles. Two texts match if their weighted Jaccard
similarity meets the threshold, and clusters are the connected components of the matches. Signatures only generate
candidates: texts that agree on a band share a bucket. With the default bands, a pair at the threshold shares a bucket
with a probability of 99.98%.

Buckets are neither capped nor expanded into all pairs:

1. Texts with identical shingles are deduplicated into one node.
2. Each node is compared with one pivot, the highest-degree member of its buckets. This resolves most duplicate groups.
3. Nodes in buckets that still span several clusters go through an exact similarity join with prefix filtering (Xiao et
   al., "Efficient Similarity Joins for Near Duplicate Detection"). They are rebucketed by their rarest shingles, and
   only where enough shingles remain to meet the threshold. Texts that merely share a passage are never compared.
4. In each new bucket, a few pivots are compared with the members of other clusters and then removed. This repeats,
   with more pivots per iteration, until no bucket spans multiple clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    least,
    row_number,
    size,
    struct,
    xxhash64,
)

from tierworks.llm.bloom import BloomFilter
from tierworks.llm.dart_minhash import band_keys, dart_signatures
from tierworks.llm.frames import first_per_key, prepare_text_batches
from tierworks.llm.words import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    hash_windows,
    hash_words,
    split_batches,
    split_words,
    expand_run_lengths,
)
from tierworks.operators.graph import connected_components
from tierworks.operators.joins import join_using, filter_by_keys
from tierworks.runtime import materialize

# Up to the maximum pivot count, Spark applies the top-k limit within each task before shuffling a bucket.
_FIRST_PIVOTS = 2
_PIVOT_GROWTH = 8
_MOST_PIVOTS = 1000
# Buckets up to this size are resolved in a single iteration.
_SMALL_BUCKET = 16
_BATCH_BYTES, _BATCH_ROWS = 256 << 10, 48
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-12
_IS_MIXED = "min(label) != max(label) AS is_mixed"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: the number of words per shingle. A shorter text, even an empty one, forms a single shingle.
        threshold: the minimum similarity for a match.
        weighted: whether to weight each shingle by its frequency in the text instead of 1.
        bands: the number of LSH bands, and therefore of buckets per text.
        band_width: the number of signature values per band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    weighted: bool = True
    bands: int = 36
    band_width: int = 7

    def is_reached(self, overlap: Column, total_weight: Column) -> Column:
        """Check whether two texts meet the threshold, given their intersection weight and the sum of their weights."""
        return overlap >= (self.threshold - _TOLERANCE) * (total_weight - overlap)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's ID, the 128-bit digest of its weighted shingle set, and its LSH buckets."""
        for batch in split_batches(batches, _BATCH_BYTES, _BATCH_ROWS):
            doc_idx, shingles, weights = self._weighted_sets(batch["text"])
            keys = band_keys(
                dart_signatures(
                    doc_idx, shingles, weights, self.bands * self.band_width
                ),
                self.bands,
            )
            elements, offsets = _expand_weighted_shingles(doc_idx, shingles, weights)
            digests = pa.array(
                [
                    xxhash.xxh3_128_digest(bag)
                    for bag in np.split(elements, offsets[1:-1])
                ],
                pa.binary(),
            )
            buckets = pa.ListArray.from_arrays(
                np.arange(len(keys) + 1, dtype=np.int32) * self.bands, keys.ravel()
            )
            yield pa.record_batch(
                [batch["doc_id"], digests, buckets], ["doc_id", "digest", "buckets"]
            )

    def list_units(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's ID, total weight and multiset elements (one hash per unit of weight)."""
        for batch in split_batches(batches, 4 * _BATCH_BYTES):
            elements, offsets = _expand_weighted_shingles(
                *self._weighted_sets(batch["text"])
            )
            bags = pa.ListArray.from_arrays(offsets.astype(np.int32), elements)
            yield pa.record_batch(
                [batch["doc_id"], np.diff(offsets), bags], ["node", "mass", "units"]
            )

    def _weighted_sets(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, hash and weight of each text's distinct shingles as parallel arrays."""
        words, word_offsets = split_words(pc.utf8_lower(texts))
        counts = np.maximum(np.diff(word_offsets) - self.shingle_words + 1, 1)
        doc_idx, positions = expand_run_lengths(counts)
        starts = word_offsets[doc_idx] + positions
        stops = np.minimum(starts + self.shingle_words, word_offsets[doc_idx + 1])
        shingles = hash_windows(hash_words(words), starts, stops)
        for doc_shingles in np.split(shingles, counts_to_offsets(counts)[1:-1]):
            doc_shingles.sort()
        run_starts = np.flatnonzero(
            (positions == 0) | (shingles != np.roll(shingles, 1))
        )
        weights = (
            np.diff(run_starts, append=len(shingles))
            if self.weighted
            else np.ones_like(run_starts)
        )
        return doc_idx[run_starts], shingles[run_starts], weights


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, cluster ID (``class_id``), cluster row count (``class_size``) and ``kept`` flag.

    The cluster ID is the smallest document ID in the cluster, and that document is kept. Null and blank texts are
    duplicates of each other. Rows that share an ID count as one document and belong to the same cluster. A row with a
    null ID only matches rows with identical shingles; if none of them has an ID, their cluster ID is null. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    texts = prepare_text_batches(documents)
    signatures = materialize(
        texts.mapInArrow(
            similarity.sign, "doc_id long, digest binary, buckets array<long>"
        )
    )
    representatives = first_per_key(
        signatures.dropna(subset="doc_id"), [col("digest")], [col("doc_id")]
    )
    candidates = _find_lsh_candidates(
        representatives.selectExpr("doc_id AS node", "buckets")
    )
    bags = _build_shingle_multisets(candidates, texts, similarity)
    labels = _resolve_mixed_buckets(
        candidates, _label_by_pivot(candidates, bags, similarity), bags, similarity
    )

    digest_groups = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("node"), count("*").alias("copies")
    )
    grouped = digest_groups.join(labels, "node", "left").filter(
        "copies > 1 OR label IS NOT NULL"
    )
    grouped = materialize(grouped.withColumn("label", coalesce("label", "node")))
    clusters = grouped.groupBy("label").agg(
        F.min("node").alias("class_id"), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = join_using(
        grouped, clusters, ["label"], "left", outline=grouped
    )
    assignments = join_using(
        signatures, clusters_by_digest, ["digest"], "left", outline=signatures
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, copies, 1) AS class_size",
    )
    return assignments.withColumn("kept", expr("doc_id <=> class_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` with all their columns, deduplicating repeated rows.

    Rows with no duplicates are not shuffled.
    """
    doc_id = col("doc_id").cast("long")
    duplicates = materialize(
        find_near_duplicates(documents, similarity).filter("class_size > 1")
    )
    unique, candidates = BloomFilter.of_keys(duplicates, doc_id).split(
        documents, doc_id
    )
    representatives = filter_by_keys(
        candidates, duplicates.filter("NOT kept").select("doc_id"), ["doc_id"], "anti"
    )
    return unique.union(
        first_per_key(representatives, [doc_id, xxhash64("text")], [doc_id])
    )


def _expand_weighted_shingles(
    doc_idx: np.ndarray, shingles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one hash per shingle occurrence, plus document offsets. Set intersection then gives weighted overlap."""
    shingle_idx, occurrences = expand_run_lengths(weights)
    elements = (
        shingles[shingle_idx] + occurrences.view(np.uint64) * GOLDEN_RATIO_64
    ).view(np.int64)
    return elements, counts_to_offsets(np.bincount(doc_idx[shingle_idx]))


def _find_lsh_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes with LSH collisions, their shared ``buckets`` and the total size of those buckets (``degree``)."""
    postings = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = postings.groupBy("bucket").count().filter("count > 1")
    by_node = join_using(
        postings, shared_buckets, ["bucket"], outline=postings
    ).groupBy("node")
    return materialize(
        by_node.agg(
            collect_set("bucket").alias("buckets"), F.sum("count").alias("degree")
        )
    )


def _build_shingle_multisets(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute total weight (``mass``) and elements (``units``) for candidates and any Bloom filter false positives."""
    _, candidate_texts = BloomFilter.of_keys(candidates, col("node")).split(
        texts, col("doc_id")
    )
    return materialize(
        candidate_texts.mapInArrow(
            similarity.list_units, "node long, mass long, units array<long>"
        )
    )


def _label_by_pivot(
    candidates: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Label each node with its pivot if the two match, otherwise with its own ID. Pivots keep their own label."""
    postings = candidates.select("node", "degree", explode("buckets").alias("bucket"))
    bucket_pivots = postings.groupBy("bucket").agg(
        F.max(struct("degree", "node")).alias("best")
    )
    with_pivots = join_using(postings, bucket_pivots, ["bucket"], outline=postings)
    pairs = materialize(
        with_pivots.groupBy("node")
        .agg(F.max("best")["node"].alias("pivot"))
        .filter("node != pivot")
    )
    star_edges = join_using(
        _checked(pairs, bags, similarity),
        pairs.selectExpr("pivot AS node"),
        ["node"],
        "anti",
    )
    labelled = candidates.join(star_edges.distinct(), "node", "left")
    return materialize(
        labelled.select("node", coalesce("pivot", "node").alias("label"))
    )


def _resolve_mixed_buckets(
    candidates: DataFrame,
    labels: DataFrame,
    bags: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge the clusters of matching nodes in buckets that span multiple clusters, and return the updated labels."""
    lsh_postings = candidates.select("node", explode("buckets").alias("bucket"))
    labelled = candidates.join(labels, "node").select(
        "node", "label", explode("buckets").alias("bucket")
    )
    mixed = labelled.groupBy("bucket").agg(expr(_IS_MIXED)).filter("is_mixed")
    nodes = materialize(
        join_using(labelled, mixed, ["bucket"], outline=lsh_postings)
        .select("node", "label")
        .distinct()
    )
    if nodes.isEmpty():
        return labels
    postings = _build_prefix_index(nodes, bags, similarity)
    num_pivots = _FIRST_PIVOTS
    while True:
        postings = _prune_prefix_index(postings, labels, similarity)
        if not (max_bucket_size := postings.agg(F.max("crowd")).first()[0]):
            return labels
        rank = row_number().over(
            Window.partitionBy("bucket").orderBy(desc("slack"), "node")
        )
        top_k = (
            postings.filter(col("crowd") > _SMALL_BUCKET)
            .withColumn("turn", rank)
            .filter(col("turn") <= num_pivots)
        )
        pivots = postings.filter(col("crowd") <= _SMALL_BUCKET).unionByName(
            top_k.drop("turn")
        )
        labels = _merge_clusters(
            labels,
            _checked(
                materialize(_generate_candidate_pairs(postings, pivots, similarity)),
                bags,
                similarity,
            ),
        )
        if max_bucket_size <= max(num_pivots, _SMALL_BUCKET):
            return labels
        postings = postings.join(pivots, ["bucket", "node"], "anti")
        num_pivots = min(num_pivots * _PIVOT_GROWTH, _MOST_PIVOTS)


def _build_prefix_index(
    nodes: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index each node under one ``bucket`` per element that could be the rarest one it shares with a match.

    ``reach`` counts the node's elements that are at least as frequent, an upper bound on the overlap with such a match.
    Elements found in only one cluster are excluded. Higher ``slack`` means the bound admits more potential matches.
    """
    elements = nodes.join(bags, "node").select(
        "node", "label", "mass", explode("units").alias("bucket")
    )
    frequencies = (
        elements.groupBy("bucket")
        .agg(expr(_IS_MIXED), count("*").alias("holders"))
        .filter("is_mixed")
    )
    join_keys = bags.select(explode("units").alias("bucket"))
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), "bucket")
    )
    with_frequencies = join_using(elements, frequencies, ["bucket"], outline=join_keys)
    ranked = with_frequencies.select(
        "bucket", "node", "mass", max_overlap.alias("reach")
    )
    prefix_postings = ranked.filter(
        similarity.is_reached(col("reach"), col("mass") + col("reach"))
    )
    slack = (1 + similarity.threshold) * col("reach") - similarity.threshold * col(
        "mass"
    )
    return materialize(prefix_postings.withColumn("slack", slack))


def _prune_prefix_index(
    postings: DataFrame, labels: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep postings that can still match across clusters, with their current ``label`` and bucket size (``crowd``)."""
    labelled = postings.drop("label", "crowd").join(labels, "node")
    aggregates = (
        expr(_IS_MIXED),
        count("*").alias("crowd"),
        F.min("mass").alias("least_mass"),
    )
    mixed = labelled.groupBy("bucket").agg(*aggregates).filter("is_mixed")
    can_match = similarity.is_reached(col("reach"), col("mass") + col("least_mass"))
    unresolved = join_using(labelled, mixed, ["bucket"], outline=postings).filter(
        can_match
    )
    return materialize(unresolved.drop("is_mixed", "least_mass"))


def _generate_candidate_pairs(
    postings: DataFrame, pivot_postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each pivot with later bucket members from other clusters, where both overlap bounds allow a match."""
    pivots = pivot_postings.select(
        "bucket", struct("node", "slack", "label", "mass", "reach").alias("pivot")
    )
    after_pivot = "slack < pivot.slack OR slack = pivot.slack AND node > pivot.node"
    pairs = join_using(postings, pivots, ["bucket"], outline=postings).filter(
        f"label != pivot.label AND ({after_pivot})"
    )
    candidates = pairs.filter(
        similarity.is_reached(
            least("reach", "pivot.reach"), col("mass") + col("pivot.mass")
        )
    )
    return candidates.selectExpr(
        "node", "label", "pivot.node AS pivot", "pivot.label AS pivot_label"
    ).distinct()


def _checked(
    pairs: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter materialized (``node``, ``pivot``) pairs to those whose exact similarity meets the threshold."""
    pivot_bags = bags.selectExpr(
        "node AS pivot", "mass AS pivot_mass", "units AS pivot_units"
    )
    joined = join_using(
        join_using(pairs, bags, ["node"]), pivot_bags, ["pivot"], outline=pairs
    )
    # ``explode`` blocks predicate pushdown, so the overlap is computed once even though the filter uses it twice.
    overlap = explode(array(size(array_intersect("units", "pivot_units")))).alias(
        "overlap"
    )
    with_overlap = joined.select(
        *pairs.columns, (col("mass") + col("pivot_mass")).alias("masses"), overlap
    )
    return with_overlap.filter(
        similarity.is_reached(col("overlap"), col("masses"))
    ).select(*pairs.columns)


def _merge_clusters(labels: DataFrame, matches: DataFrame) -> DataFrame:
    """Merge the clusters connected by ``matches`` and return the updated labels."""
    edges = matches.selectExpr(
        "greatest(label, pivot_label) AS node", "least(label, pivot_label) AS root"
    )
    if (edges := materialize(edges.distinct())).isEmpty():
        return labels
    roots = connected_components(edges).withColumnRenamed("node", "label")
    merged = join_using(labels, roots, ["label"], "left", outline=labels)
    return materialize(merged.select("node", coalesce("root", "label").alias("label")))
