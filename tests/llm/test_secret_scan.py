"""All keys and passwords in this module are synthetic test data."""

import random
import string

import pytest

from tests.llm.models import SECRET_RULES, find_rule_spans
from tierworks.llm.secret_scan import SecretModel, find_secrets, build_training_tokens
from tierworks.llm.spans import redact_spans
from tierworks.runtime import plan_contains_operator

IDENTIFIERS = """AbstractSingletonProxyFactoryBean internationalization MAXIMUM_PACKET_LENGTH getElementsByTagName
    src/main/resources/templates convert_to_utf8_string state-of-the-art-2024 NullPointerException
    Donaudampfschifffahrt requestAnimationFrame docs/getting-started/installation"""


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return SecretModel.fit(
        build_training_tokens(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )


def test_rule_spans_match_reference_regexes(texts, model):
    rng = random.Random(1)
    keywords = ["token", "API_Key", "paſſword", "Secret = ", "passwd="]
    fragments = [*"=:\"' \n😀g", *keywords, "AKIA", "ABCDEFG", "0123456", "deadbeef"]
    rows = [(i, "".join(rng.choices(fragments, k=i % 30))) for i in range(2000)]
    for row in find_secrets(texts(rows), model).collect():
        assert [span[:3] for span in row.spans if span.by_rule] == find_rule_spans(
            row.text, SECRET_RULES
        )


def test_detects_unseen_random_keys_but_not_identifiers(texts, model):
    rng = random.Random(2)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [
        alphanumeric,
        alphanumeric + "+/",
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabets[i % 4], k=rng.randint(24, 48)))
        for i in range(400)
    ]
    keys_row, identifiers_row = find_secrets(
        texts([(1, " ".join(keys)), (2, IDENTIFIERS)]), model
    ).collect()
    assert (
        len(
            {keys_row.text[span.start : span.end] for span in keys_row.spans}
            & set(keys)
        )
        >= 392
    )
    assert identifiers_row.spans == []


def test_likelihood_ratio_matches_bigram_counts(frame):
    samples = frame(
        "token string, is_secret boolean",
        ("abab", True),
        ("aaé", False),
        (None, True),
        ("ab", None),
    )
    model = SecretModel.fit(samples, smoothing=1)
    [(ratio,)] = (
        frame("token string", ("abéa",))
        .selectExpr(f"exp({model.log_ratio('token')})")
        .collect()
    )
    assert ratio == pytest.approx((3 / 68) / (1 / 67), rel=1e-3)


def test_overlapping_spans_merge_into_one_placeholder(texts, model):
    text_with_secrets = 'é token = "0123456789abcdef0123" and Zk8vQx2LmP9rTw4YbN7cHs1D.'
    contents = [text_with_secrets, "f" * 300_000, "token" + " " * 100_000]
    actual = (
        find_secrets(texts(enumerate(contents)), model)
        .select("spans.kind", redact_spans())
        .collect()
    )
    expected = [
        (["assign", "hex", "random"], 'é <ASSIGN>" and <RANDOM>.'),
        (["hex"], "<HEX>"),
        ([], contents[2]),
    ]
    assert list(map(tuple, actual)) == expected


def test_plan_has_no_shuffle_or_python_udf(spark, sample_dir, model):
    result_df = find_secrets(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), model
    )
    assert not plan_contains_operator(
        result_df, "Exchange", "BatchEvalPython", "ArrowEvalPython", "MapInArrow"
    )


def test_edge_case_rows_and_empty_input(odd_documents, no_documents):
    result_df = find_secrets(
        odd_documents, SecretModel.fit(build_training_tokens(odd_documents))
    )
    assert (
        result_df.filter("size(spans) = 0").drop("spans").collect()
        == odd_documents.drop("spans").collect()
    )
    assert (
        find_secrets(
            no_documents,
            SecretModel.fit(build_training_tokens(no_documents, made_up=0)),
        ).collect()
        == []
    )
