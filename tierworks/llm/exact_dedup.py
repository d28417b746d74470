"""Exact deduplication with two-pass Bloom filtering, using only built-in Spark functions.

The first pass hashes every text and builds a filter of candidate duplicate hashes. The second pass probes the filter:
rows that miss are unique and go straight to the output, so only the candidates are shuffled and grouped.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lower,
    octet_length,
    sha2,
    translate,
    unhex,
    when,
    xxhash64,
)

from tierworks.llm.bloom import MAX_WORDS, BloomFilter
from tierworks.llm.frames import TEXT_SQL, first_per_key
from tierworks.operators.joins import join_using
from tierworks.runtime import materialize


def text_digest() -> Column:
    """Return the SHA-256 of ``text`` with ASCII letters lowercased. Texts with the same digest count as duplicates."""
    text = expr(TEXT_SQL)
    # lower() is much faster than translate(), but it also changes non-ASCII letters, so use it only on ASCII text.
    lowercased = when(octet_length(text) == length(text), lower(text))
    return unhex(
        sha2(
            lowercased.otherwise(translate(text, ascii_uppercase, ascii_lowercase)), 256
        )
    )


def find_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary text ``digest`` for every row.

    Each duplicate group keeps its largest ID; null IDs sort lowest. Null and empty texts are treated as equal.
    Identical rows each count towards the group size and get the same result. Texts are hashed in full regardless of
    length, other columns are ignored, and empty input yields an empty result.
    """
    digests_df = _compute_digests(documents)
    unique_df, candidates_df = _split_duplicate_candidates(digests_df, max_filter_words)
    groups_df = candidates_df.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons_df = unique_df.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
    result_df = singletons_df.unionByName(
        join_using(candidates_df, groups_df, ["digest"], outline=digests_df)
    )
    return result_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Deduplicate by text, returning the row that ``find_exact_duplicates`` keeps with all its columns.

    Duplicate rows that share an ID are also reduced to one. Unique texts are hashed once and never shuffled.
    """
    _, candidates_df = _split_duplicate_candidates(
        _compute_digests(documents), max_filter_words
    )
    doc_id = col("doc_id")
    unique_df, candidate_docs_df = BloomFilter.of_keys(
        candidates_df, doc_id, max_filter_words
    ).split(documents, doc_id)
    return unique_df.union(
        first_per_key(
            candidate_docs_df, [text_digest()], [doc_id.desc(), xxhash64("text")]
        )
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    return materialize(documents.select("doc_id", text_digest().alias("digest")))


def _split_duplicate_candidates(
    digests_df: DataFrame, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    digest = col("digest")
    return BloomFilter.of_repeated_keys(digests_df, digest, max_filter_words).split(
        digests_df, digest
    )
