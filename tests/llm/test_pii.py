"""All addresses and numbers in this module are synthetic test data."""

import random

import pytest

from tests.llm.models import PERSONAL_DATA_RULES, find_rule_spans
from tierworks.llm.pii import PiiModel, find_personal_data
from tierworks.llm.pii_examples import generate_example_sentences
from tierworks.llm.spans import redact_spans
from tierworks.runtime import plan_contains_operator


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(generate_example_sentences(spark))


def redact_texts(texts, model, contents):
    return [
        row[0]
        for row in find_personal_data(texts(enumerate(contents)), model)
        .select(redact_spans())
        .collect()
    ]


def test_rule_spans_match_reference_regexes(texts, model):
    rng = random.Random(1)
    fragments = [
        *"@.+- (_😀\n",
        "ab",
        "1",
        "25",
        "300",
        "007.",
        "1.2.",
        "a@b.c",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i % 25))) for i in range(1500)]
    for row in find_personal_data(texts(rows), model).collect():
        assert [span[:3] for span in row.spans if span.by_rule] == find_rule_spans(
            row.text, PERSONAL_DATA_RULES
        )


def test_model_detects_pii_missed_by_rules(texts, model):
    cases = {
        "😀 Please ring (415) 555-0134 after six.": "😀 Please ring <PHONE> after six.",
        "Her mobile is 4155550134.": "Her mobile is <PHONE>.",
        "Send it to jo.doe [at] example [dot] org today": "Send it to <EMAIL> today",
        "Wire it to DE89 3704 0044 0532 0130 00 soon": "Wire it to <IBAN> soon",
        "They used 4111.1111.1111.1111 twice": "They used <CARD> twice",
        "The SSN is 078-05-1120, born on 12.03.1984": "The SSN is <NATIONAL_ID>, born on <BIRTH_DATE>",
        "My passport number is X1234567": "My passport number is <PASSPORT>",
        "A visit by 2001:db8:85a3::8a2e:370:7334 was seen": "A visit by <IP> was seen",
        "+1 (706) 555-0138 4111111111111111": "<PHONE> <CARD>",
        "a@b.example or 10.0.0.1": "<EMAIL> or <IP>",
    }
    assert redact_texts(texts, model, cases) == list(cases.values())


def test_non_pii_numbers_are_not_redacted(texts, model):
    non_pii_texts = [
        "Your order 4155550134 has shipped.",
        "Apache License, Version 2.0. Released 2004-01-15 at 12:30:45.",
        "In 1914-1918 about 16 000 000 died.",
        "Serial X1234567, ISBN 978-3-16-148410-0.",
        "Look at the dot over there.",
    ]
    assert redact_texts(texts, model, non_pii_texts) == non_pii_texts


def test_precision_and_recall_on_holdout_set(spark, model):
    holdout_df = (
        generate_example_sentences(spark, 8000)
        .offset(6000)
        .withColumnRenamed("spans", "truth")
    )
    rows = find_personal_data(holdout_df, model).collect()
    true_spans = {(row.text, *span) for row in rows for span in row.truth}
    detected_spans = {(row.text, *span[:3]) for row in rows for span in row.spans}
    model_spans = {
        (row.text, *span[:3]) for row in rows for span in row.spans if not span.by_rule
    }
    assert len(detected_spans & true_spans) > 0.95 * len(true_spans) and len(
        model_spans & true_spans
    ) > 0.95 * len(model_spans)


def test_handles_long_character_runs_and_many_matches(texts, model):
    contents = [
        "1" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + " @ 1",
        "x@" + "a." * 100_000 + "a",
        "é a@b.c" * 20_000,
    ]
    assert redact_texts(texts, model, contents) == [
        *contents[:3],
        "<EMAIL>",
        "é <EMAIL>" * 20_000,
    ]


def test_plan_has_no_shuffle_or_python_udf(spark, sample_dir, model):
    result_df = find_personal_data(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), model
    )
    assert not plan_contains_operator(
        result_df, "Exchange", "BatchEvalPython", "ArrowEvalPython", "MapInArrow"
    )


def test_untrained_model_falls_back_to_rules(spark, texts):
    untrained_model = PiiModel.fit(generate_example_sentences(spark, 0))
    assert redact_texts(texts, untrained_model, ["call (415) 555-0134, a@b.c"]) == [
        "call (415) 555-0134, <EMAIL>"
    ]


def test_edge_case_rows_and_empty_input(odd_documents, no_documents, model):
    redacted_df = find_personal_data(odd_documents, model).withColumn(
        "text", redact_spans()
    )
    assert (
        redacted_df.filter("size(spans) = 0").drop("spans").collect()
        == odd_documents.drop("spans").collect()
    )
    assert find_personal_data(no_documents, model).collect() == []
