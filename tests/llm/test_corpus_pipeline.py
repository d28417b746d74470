from collections import Counter

import corpus_pipeline
from tests.llm import models
from tierworks.llm import jobs
from tierworks.runtime import materialize


def run_stages(spark, documents, sf_dir):
    results, input_dtypes = [], documents.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert documents.dtypes == input_dtypes
        documents = materialize(stage(spark, documents, sf_dir))
        results.append(documents.collect())
    return results


def assert_each_stage_takes_effect(
    filtered, exact_deduped, near_deduped, mixed, chunks
):
    sorted_rows = sorted(filtered, key=lambda row: (row.doc_id is not None, row.doc_id))
    assert Counter(exact_deduped) == Counter(
        {(row.text or "").encode().lower(): row for row in sorted_rows}.values()
    )
    cluster_ids = models.brute_force_clusters(
        [(row.doc_id, row.text) for row in exact_deduped]
    )
    assert Counter(near_deduped) == Counter(
        row for row in exact_deduped if cluster_ids[row.doc_id] == row.doc_id
    )
    assert set(mixed) <= set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    token_counts = Counter()
    for row, ids in zip(
        mixed, models.token_ids(jobs.PACKING_TOKENIZER, 0, [row.text for row in mixed])
    ):
        token_counts[row.doc_id] += len(ids)
    assert (
        sum((Counter({chunk.doc_id: chunk.length}) for chunk in chunks), Counter())
        == token_counts
    )
    assert models.count_valid_sequences(chunks, 2048) <= token_counts.total() / 2048 + 2


def test_pipeline_on_sample_corpus(spark, sample_dir, sample_documents):
    results = run_stages(spark, jobs.read_table(spark, sample_dir), sample_dir)
    assert set(sample_documents) > set(results[0]) > set(results[1]) > set(results[2])
    assert_each_stage_takes_effect(*results)


def test_edge_case_rows_without_labels(spark, frame, odd_documents, tmp_path):
    frame("doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    results = run_stages(spark, odd_documents, str(tmp_path))
    assert Counter(results[0]) == Counter(odd_documents.collect())
    assert_each_stage_takes_effect(*results)


def test_empty_input(spark, frame, no_documents, tmp_path):
    frame("doc_id long, quality int", (1, 0)).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
