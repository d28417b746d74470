"""Turn raw documents into packed training sequences: quality filtering, deduplication, source mixing and packing.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, including extra ones. Null text is treated as empty, and empty input yields empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierworks.llm import jobs
from tierworks.llm.exact_dedup import drop_exact_duplicates
from tierworks.llm.frames import word_count
from tierworks.llm.mixing import in_training_order
from tierworks.llm.near_dedup import drop_near_duplicates
from tierworks.llm.quality_classifier import filter_by_classifier
from tierworks.runtime import build_session, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier.

    If no document is labeled, all are kept. Duplicate rows are kept or dropped together.
    """
    return filter_by_classifier(
        docs, jobs.read_table(spark, sf_dir, "labels"), jobs.SITE_LEVELS
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the largest ID. Null IDs rank lowest."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row with the smallest ID from each cluster of near-duplicates.

    Rows with a null ID are dropped only if they are exact duplicates.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times according to the source mixture and return the rows in training order.

    A null source is treated as a separate source, and rows with no words are dropped. Null IDs and duplicate rows
    need no special handling.
    """
    sized_df = docs.selectExpr(
        "doc_id", "source", "struct(*) AS document", "text"
    ).withColumn("size", word_count())
    return in_training_order(
        jobs.curriculum(sized_df.drop("text"), sized_df["size"])
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign document chunks to positions in training sequences. Each copy of a document is packed separately."""
    return jobs.packing_layout(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = jobs.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the places of all pieces, as Parquet"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
