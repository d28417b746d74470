"""Document quality classifier that combines a text model with a site-level prior.

Boosted trees trained on surface features of labelled documents produce a likelihood ratio for each text. The prior odds
come from a hierarchical beta-binomial model, which shrinks each path's rate of high-quality documents towards its
host's rate, and each host's rate towards the corpus rate. The shrinkage strength is estimated from the between-site
variance at each level. As a result, large sites rely on their own data, sparse sites fall back to their parent, and
uninformative levels have no effect. Every document contributes to the rates, using its label if it has one and its
predicted probability otherwise.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    xxhash64,
)

from tierworks.llm.bloom import BloomFilter
from tierworks.llm.boosting import BoostedTrees
from tierworks.llm.frames import (
    TEXT_SQL,
    bounded_sample,
    join_lookup,
    unused_column_name,
    prepare_text_batches,
)
from tierworks.llm.words import (
    hash_words,
    mix64,
    get_string_buffers,
    split_batches,
    split_words,
)
from tierworks.operators.joins import join_using
from tierworks.runtime import materialize

MAX_TRAINING_ROWS = 50_000

# The fraction of a text's bytes in each of these character classes is a feature.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>=@^~_{}[]\\",
    "\n",
)
_CHAR_CLASS_MATRIX = np.array(
    [[chr(byte) in char_class for char_class in _CHAR_CLASSES] for byte in range(256)],
    float,
)
FEATURE_COUNT = len(_CHAR_CLASSES) + 6

# Bounds on the within-site correlation, which limit the parent prior's weight to between 1 and 10,000 documents.
_LEAST_CORRELATION, _MOST_CORRELATION = 1e-4, 0.5
_BATCH_BYTES = 1 << 20


def url_levels(url: Column) -> list[Column]:
    """Extract a URL's host and top-level directory for use as ``levels``. Unparseable parts are null."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return [
        regexp_replace(lower(host), r"^www\.", ""),
        regexp_extract(path, "^/([^/]*)/", 1),
    ]


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str],
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score each document and return ``doc_id``, ``evidence``, ``site_prior``, ``score`` and ``kept``.

    ``labels`` contains ``doc_id`` and a ``quality`` of 0 or 1. Null labels are ignored, duplicates are averaged, and at
    most ``max_training_rows`` are used to train the trees. ``levels`` defines the site hierarchy from coarse to fine,
    such as host and path. Null is treated as a site of its own.

    ``evidence`` is the text's log-likelihood ratio, while ``site_prior`` and the final ``score`` are probabilities. A
    row is kept if ``score >= threshold``. Without labels there is nothing to learn from, so every row is kept.

    Null text is scored as an empty string. Rows with a null ID are unlabelled, and duplicate rows each count towards
    their site. Text is never truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _score_documents(
        documents, labels, levels, threshold, max_training_rows
    ).drop("row")


def filter_by_classifier(
    documents: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str],
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, preserving all columns.

    A Bloom filter lets almost all of these rows bypass the anti join and its shuffle.
    """
    predictions = _score_documents(
        documents, labels, levels, threshold, max_training_rows
    )
    key_col = unused_column_name(documents, "row")
    rejected_keys = materialize(
        predictions.filter("NOT kept").select(col("row").alias(key_col))
    )
    keyed = documents.withColumn(key_col, _row_key(levels))
    accepted, possibly_rejected = BloomFilter.of_keys(
        rejected_keys, col(key_col)
    ).split(keyed, col(key_col))
    return accepted.unionByName(
        join_using(possibly_rejected, rejected_keys, [key_col], "anti")
    ).drop(key_col)


def _score_documents(
    documents: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str],
    threshold: float,
    max_training_rows: int,
) -> DataFrame:
    site_cols = [f"site_{depth}" for depth in range(len(levels) + 1)]
    site_keys = [
        _site_key(levels[:depth]).alias(site_col)
        for depth, site_col in enumerate(site_cols)
    ]
    texts = prepare_text_batches(documents, _row_key(levels).alias("row"), *site_keys)
    featurized = materialize(
        texts.mapInArrow(
            _featurize_batches,
            f"{texts.drop('text').schema.toDDL()}, features array<double>",
        )
    )
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .dropna()
    )
    model = _fit_text_model(featurized, doc_labels, max_training_rows)

    scored = featurized.selectExpr("*", f"{model.sql('features')} AS log_odds").drop(
        "features"
    )
    outcome = coalesce("label", _sigmoid(col("log_odds")))
    scored = materialize(
        join_using(scored, doc_labels, ["doc_id"], "left").withColumn(
            "outcome", outcome
        )
    )
    site_stats, corpus_rate, prior_strengths = _fit_site_priors(scored, site_cols)

    # Use leave-one-out site statistics to avoid counting a document's own evidence twice.
    prior = lit(corpus_rate)
    for site_col, strength in zip(site_cols[1:], prior_strengths):
        positives = col(f"good_{site_col}") - col("outcome")
        count = col(f"count_{site_col}") - 1
        prior = _clip_probability((positives + strength * prior) / (count + strength))
    evidence = col("log_odds") - model.prior
    with_priors = join_lookup(scored, site_stats, site_cols).withColumns(
        {"evidence": evidence, "site_prior": prior}
    )
    score = F.round(
        _sigmoid(col("evidence") + log(col("site_prior") / (1 - col("site_prior")))), 9
    )
    prediction_cols = score.alias("score"), (score >= threshold).alias("kept")
    return with_priors.select(
        "doc_id", "row", "evidence", "site_prior", *prediction_cols
    )


def _fit_text_model(
    featurized: DataFrame, doc_labels: DataFrame, max_training_rows: int
) -> BoostedTrees:
    sampled_labels = materialize(
        bounded_sample(doc_labels, max_training_rows, "doc_id")
    )
    examples = join_lookup(
        featurized.select("doc_id", "features"), sampled_labels, ["doc_id"]
    ).groupBy("doc_id", "label")
    table = (
        examples.agg(F.min("features").alias("features")).toArrow().sort_by("doc_id")
    )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    return BoostedTrees.fit(features, table["label"].to_numpy(), depth=3)


def _fit_site_priors(
    scored: DataFrame, site_cols: Sequence[str]
) -> tuple[DataFrame, float, list[float]]:
    """Return statistics for each leaf site and its ancestors, the corpus rate, and the prior strength per level.

    The prior strength is the weight of the parent's rate as a pseudo-count of documents. It is estimated by the method
    of moments from the overdispersion of site rates around their parents' rates.
    """
    leaf_stats = materialize(
        scored.groupBy(*site_cols).agg(
            F.sum("outcome").alias("good"), F.count("*").alias("count")
        )
    )
    positives, count = (
        total or 0 for total in leaf_stats.agg(F.sum("good"), F.sum("count")).first()
    )
    corpus_rate = (positives + 1) / (count + 2)
    prior_strengths = []
    site_stats = leaf_stats.select(
        site_cols[0], lit(corpus_rate).alias("rate")
    ).distinct()
    for depth, site_col in enumerate(site_cols[1:], start=1):
        positives = col(f"good_{site_col}")
        count = col(f"count_{site_col}")
        parent_rate = col("rate")
        sums = F.sum("good").alias(f"good_{site_col}"), F.sum("count").alias(
            f"count_{site_col}"
        )
        level_stats = materialize(
            join_using(
                leaf_stats.groupBy(*site_cols[: depth + 1]).agg(*sums),
                site_stats,
                site_cols[:depth],
            )
        )
        chi_squared = (positives - count * parent_rate) ** 2 / (
            count * parent_rate * (1 - parent_rate)
        )
        [correlation] = (
            level_stats.filter(count > 1)
            .agg(F.sum(chi_squared - 1) / F.sum(count - 1))
            .first()
        )
        prior_strengths.append(
            1 / min(max(correlation or 0, _LEAST_CORRELATION), _MOST_CORRELATION) - 1
        )
        site_stats = level_stats.withColumn(
            "rate",
            _clip_probability(
                (positives + prior_strengths[-1] * parent_rate)
                / (count + prior_strengths[-1])
            ),
        )
    return site_stats, corpus_rate, prior_strengths


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column of each batch with a ``features`` column."""
    for batch in split_batches(batches, _BATCH_BYTES):
        text_bytes, byte_offsets = get_string_buffers(batch["text"])
        words, word_offsets = split_words(batch["text"])
        texts = zip(
            np.split(text_bytes, byte_offsets[1:-1]),
            np.split(hash_words(words), word_offsets[1:-1]),
        )
        features = pa.array(
            [_extract_features(*text) for text in texts], pa.list_(pa.float64())
        )
        yield batch.drop_columns("text").append_column("features", features)


def _extract_features(text_bytes: np.ndarray, word_hashes: np.ndarray) -> list[float]:
    """Compute language-independent features: length, byte entropy, repetition and character class ratios."""
    byte_freqs = np.bincount(text_bytes, minlength=256) / max(len(text_bytes), 1)
    word_count = max(len(word_hashes), 1)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    trigram_hashes = (
        mix64(word_hashes[:-2] * np.uint64(3) + word_hashes[1:-1]) + word_hashes[2:]
    )
    repeat_ratios = (
        np.count_nonzero(hashes[1:] == hashes[:-1]) / word_count
        for hashes in (word_hashes, np.sort(word_hashes), np.sort(trigram_hashes))
    )
    return [
        len(word_hashes),
        len(text_bytes) / word_count,
        -nonzero_freqs @ np.log2(nonzero_freqs),
        *repeat_ratios,
        *byte_freqs @ _CHAR_CLASS_MATRIX,
    ]


def _site_key(levels: Sequence[Column | str]) -> Column:
    return xxhash64(
        lit(0), *(part for level in levels for part in (isnull(level), level))
    )


def _row_key(levels: Sequence[Column | str]) -> Column:
    """Build a join key from ID, site and text. Rows with equal keys get the same prediction, even without unique IDs."""
    content_hash = xxhash64(_site_key(levels), expr(TEXT_SQL))
    return struct(col("doc_id").cast("long").alias("id"), content_hash.alias("content"))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _clip_probability(probability: Column) -> Column:
    return greatest(least(probability, lit(1 - 1e-6)), lit(1e-6))
