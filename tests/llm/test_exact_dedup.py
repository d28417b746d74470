from collections import Counter

import pytest
from pyspark.sql.functions import col

from tierworks.llm.bloom import MAX_WORDS, BloomFilter
from tierworks.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tierworks.runtime import plan_contains_operator


@pytest.mark.parametrize("filter_words", [MAX_WORDS, 1])
def test_ignores_only_ascii_case_regardless_of_bloom_filter_size(texts, filter_words):
    documents = texts(
        [
            (1, "Abc"),
            (2, "aBC"),
            (3, "abc "),
            (4, "É A"),
            (5, "é a"),
            (6, "É a"),
            (7, None),
            (8, ""),
        ]
    )
    actual = {
        row.doc_id: row[1:4]
        for row in find_exact_duplicates(documents, filter_words).collect()
    }
    assert actual == {
        **{1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (6, 2, False)},
        **{5: (5, 1, True), 6: (6, 2, True), 7: (8, 2, False), 8: (8, 2, True)},
    }
    assert sorted(
        row.doc_id for row in drop_exact_duplicates(documents, filter_words).collect()
    ) == [2, 3, 5, 6, 8]


def test_bloom_filter_avoids_shuffle_for_unique_keys(spark):
    df = spark.range(20_000).selectExpr("id", "IF(id < 1000, id DIV 2, id) AS key")
    unique_df, candidates_df = BloomFilter.of_repeated_keys(df, col("key"), 4096).split(
        df, col("key")
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(1000)) and len(candidate_ids) < 1500
    assert unique_df.count() == 20_000 - len(candidate_ids)
    assert not plan_contains_operator(unique_df, "Exchange")


def test_handles_skewed_duplicate_group(spark, as_if_large):
    documents = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'same', string(id)) AS text"
    )
    counts = Counter(
        (row.group_size, row.kept) for row in find_exact_duplicates(documents).collect()
    )
    assert counts == {(1, True): 2000, (1000, False): 999, (1000, True): 1}


def test_edge_case_rows(odd_documents):
    actual = Counter(row[:4] for row in find_exact_duplicates(odd_documents).collect())
    assert (
        actual[4, 5, 3, False] == 2
        and actual[None, None, 1, True] == 1
        and actual[1, 2, 2, False] == 1
    )
    deduped_df = drop_exact_duplicates(
        odd_documents.filter("doc_id IS DISTINCT FROM 5")
    )
    assert deduped_df.columns == odd_documents.columns
    assert Counter(deduped_df.collect()) == Counter(
        {r for r in odd_documents.collect() if r.doc_id not in (1, 5)}
    )


def test_empty_input(no_documents):
    assert (
        find_exact_duplicates(no_documents).collect()
        == drop_exact_duplicates(no_documents).collect()
        == []
    )
