"""Corpus jobs. Each runs one operator with production settings on the ``documents`` table in a data directory.

Jobs return compact reports, with checksums in place of text, spans and token IDs so that runs are easy to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, crc32, lower, sha2

from tierworks.llm import mixing, pii, secret_scan
from tierworks.llm.exact_dedup import find_exact_duplicates
from tierworks.llm.frames import word_count
from tierworks.llm.near_dedup import find_near_duplicates
from tierworks.llm.packing import pack_best_fit, split_into_chunks
from tierworks.llm.pii_examples import generate_example_sentences
from tierworks.llm.quality_classifier import classify_quality
from tierworks.llm.quality_rules import apply_quality_rules
from tierworks.llm.spans import SpanMatcher
from tierworks.llm.substring_dedup import remove_repeated_passages
from tierworks.llm.token_store import TokenStore, write_token_store
from tierworks.llm.tokenizing import get_tokenizer_path
from tierworks.runtime import materialize, new_work_folder

# The documents have no URL, so source is used as a proxy for the host and language for the path.
SITE_LEVELS = ("source", "lang")
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 1


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and an 80% similarity threshold."""
    return find_near_duplicates(read_table(spark, data_dir))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and results per document. ``base_failed`` flags too-short or mostly repetitive text."""
    return apply_quality_rules(read_table(spark, data_dir)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "arrays_overlap(failed_rules, array('n_words', 'repeat_word_ratio')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: rule match counts by kind and all detected spans."""
    model = pii.PiiModel.fit(generate_example_sentences(spark))
    return _build_span_report(
        pii.find_personal_data(
            read_table(spark, data_dir).select("doc_id", "text"), model
        ),
        pii.RULES,
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring ASCII case."""
    duplicate_groups = find_exact_duplicates(read_table(spark, data_dir))
    return duplicate_groups.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return packing_layout(read_table(spark, data_dir))


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack documents, returning each chunk's token ID checksum and position in the training sequences."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = split_into_chunks(
        documents, tokenizer_path, PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pack_best_fit(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token store, and read every document back through the store's index."""
    store_dir = new_work_folder(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir),
        store_dir,
        get_tokenizer_path(STORE_TOKENIZER),
        STORE_END_ID,
    )
    store = TokenStore.open(store_dir)
    return (
        store.fetch(store.keys(spark)).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: rule match counts by kind and all detected spans."""
    documents = read_table(spark, data_dir).select("doc_id", "text")
    model = secret_scan.SecretModel.fit(secret_scan.build_training_tokens(documents))
    return _build_span_report(
        secret_scan.find_secrets(documents, model), secret_scan.RULES
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and report each document's removed word count and remaining text checksum."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir))
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, ordered by first appearance."""
    document_sizes = materialize(
        read_table(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    report = curriculum(document_sizes, col("size")).selectExpr(
        *("doc_id", "size", "source_size", "target", "taken"),
        "size(positions) AS copies",
        "get(positions, 0) AS first_position",
    )
    return report.orderBy(asc_nulls_last("first_position"), "doc_id")


def curriculum(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Plan a training mix the size of the corpus, with round-robin weights and at most three epochs per source."""
    sources = mixing.with_round_robin_weights(
        mixing.source_sizes(documents, size), SOURCE_WEIGHTS
    )
    return mixing.plan_curriculum(documents, mixing.with_targets(sources), size=size)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ``labels`` table and return each document's high-quality probability and whether it is kept."""
    return classify_quality(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels"), SITE_LEVELS
    )


def _build_span_report(
    detections: DataFrame, rules: Sequence[SpanMatcher]
) -> DataFrame:
    rule_spans = "filter(spans, span -> span.by_rule)"
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return detections.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({rule_spans}, one -> one.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in rules
        ),
        f"sha2({format_spans(rule_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
