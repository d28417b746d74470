"""Tests for the corpus jobs on the sample corpus, against SQL or brute-force reference implementations."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.llm import models
from tierworks.llm import jobs, jobs_sql


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture
def text_of(sample_documents):
    return {row.doc_id: row.text for row in sorted(sample_documents)}


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.quality_rule_report, jobs_sql.QUALITY_COUNTS),
        (jobs.exact_duplicate_groups, jobs_sql.EXACT_DUPLICATE_GROUPS),
        (jobs.repeated_passage_report, jobs_sql.REPEATED_PASSAGE_REPORT),
    ],
    ids=["quality", "copies", "passages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        actual = job(spark, sample_dir).select(expected.columns).collect()
        assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


def test_near_duplicate_clusters(spark, sample_dir, text_of):
    actual = {
        row.doc_id: row.class_id
        for row in jobs.near_duplicate_clusters(spark, sample_dir).collect()
    }
    assert actual == models.brute_force_clusters(text_of.items())


@pytest.mark.parametrize(
    "job, rules",
    [
        (jobs.personal_data_report, models.PERSONAL_DATA_RULES),
        (jobs.secret_report, models.SECRET_RULES),
    ],
)
def test_span_reports(spark, sample_dir, text_of, job, rules):
    for row, text in zip(
        sorted(job(spark, sample_dir).collect()), text_of.values(), strict=True
    ):
        spans = models.find_rule_spans(text, rules)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert Counter({kind: row[f"n_{kind}"] for kind, *_ in rules}) == Counter(
            kind for kind, *_ in spans
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and (
            not row.spans or any(map(str.isdigit, text))
        )


def test_packed_chunks(spark, sample_dir, text_of):
    chunks = jobs.packed_chunks(spark, sample_dir).collect()
    ids = dict(
        zip(text_of, models.token_ids(jobs.PACKING_TOKENIZER, 0, text_of.values()))
    )
    lengths = [chunk.length for chunk in chunks]
    assert sum(lengths) == sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == checksum(ids[row.doc_id][row.start : row.start + row.length])
        for row in chunks
    )
    assert (
        models.count_valid_sequences(chunks, 2048)
        <= models.best_fit_decreasing(lengths, 2048) + 1
    )


def test_stored_token_ids(spark, sample_dir, text_of):
    ids = models.token_ids(jobs.STORE_TOKENIZER, 1, text_of.values())
    expected = zip(
        text_of, np.cumsum([0, *map(len, ids)]), map(len, ids), map(checksum, ids)
    )
    assert sorted(
        map(tuple, jobs.stored_token_ids(spark, sample_dir).collect())
    ) == list(expected)


def test_source_mix(spark, sample_dir, sample_documents):
    mixed = {row.doc_id: row for row in jobs.source_mix(spark, sample_dir).collect()}
    sizes = Counter()
    for document in sample_documents:
        assert mixed[document.doc_id].size == len(models.split_words(document.text))
        sizes[document.source] += mixed[document.doc_id].size
    for source, target in models.mix_targets(sizes).items():
        rows = [
            mixed[document.doc_id]
            for document in sample_documents
            if document.source == source
        ]
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[source], target))
            for row in rows
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3 for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_quality_scores(spark, sample_dir, text_of):
    preds = {
        row.doc_id: row.kept for row in jobs.quality_scores(spark, sample_dir).collect()
    }
    labels = jobs.read_table(spark, sample_dir, "labels").collect()
    assert (
        preds.keys() == text_of.keys()
        and np.mean([preds[row.doc_id] == row.quality for row in labels]) > 0.95
    )
