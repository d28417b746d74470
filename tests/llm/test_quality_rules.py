import random

import pytest

from tests.llm.models import generate_text, quality_counts
from tierworks.llm.quality_rules import Threshold, apply_quality_rules, filter_by_rules
from tierworks.runtime import plan_contains_operator


def assert_counts_match(result_df, rows):
    for actual, (doc_id, text) in zip(result_df.collect(), rows, strict=True):
        assert (
            actual.doc_id == doc_id
            and actual.asDict().items() >= quality_counts(text).items()
        )


def test_counts_match_reference_implementation(texts):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "ab ",
        "c\n",
        "\n",
        "#",
        "😀 ",
        " ",
        "\t",
        "\r\n",
        "a b c\n",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i % 40))) for i in range(400)]
    assert_counts_match(apply_quality_rules(texts(rows)), rows)


def test_each_violation_is_reported_by_rule_name(texts):
    lines = [generate_text(i, 10) for i in range(10)]
    cases = {
        None: generate_text(0, 50),
        "n_words": generate_text(0, 49),
        "mean_word_length": generate_text(0, 60) + " " + "y" * 900,
        "symbol_ratio": generate_text(0, 60) + " ###$$$%%",
        "stop_word_ratio": " ".join(f"word{i}" for i in range(60)),
        "repeat_word_ratio": generate_text(0, 30) + " " + generate_text(0, 30),
        "dup_line_ratio": "\nMenu\n".join(lines) + "\nMenu",
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    results = apply_quality_rules(texts(enumerate(cases.values()))).collect()
    assert [(row.failed_rules, row.kept) for row in results] == [
        ([rule] if rule else [], not rule) for rule in cases
    ]


def test_custom_thresholds_and_stop_words(texts):
    documents = texts([(1, "Og så"), (2, "the end"), (3, "og og og")])
    thresholds = [Threshold("n_stop_words", least=1), Threshold("n_words", most=2)]
    assert [
        row.doc_id for row in filter_by_rules(documents, thresholds, ["og"]).collect()
    ] == [1]
    assert filter_by_rules(documents, [], []).count() == 3
    with pytest.raises(ValueError, match="no measure"):
        Threshold("charm", least=1)


def test_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    result_df = apply_quality_rules(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert not plan_contains_operator(
        result_df, "Exchange", "BatchEvalPython", "ArrowEvalPython", "MapInArrow"
    )


def test_edge_case_rows(odd_documents, odd_rows):
    assert_counts_match(apply_quality_rules(odd_documents), odd_rows)
    expected = [row for row in odd_documents.collect() if row.doc_id in (4, 5, None, 7)]
    assert filter_by_rules(odd_documents).collect() == expected


def test_empty_input(no_documents):
    assert apply_quality_rules(no_documents).collect() == []
