"""Tests for strict string parsing against Python reference implementations. All edge-case values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import models, odd_data
from tierworks.functions.parsing import (
    parse_iso_date,
    literal,
    month_day_year,
    parse_decimal,
    map_code_to_label,
    parse_integer,
)


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def typed(request, frame, configure):
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate(expression, texts):
        return [
            value
            for (value,) in frame("raw string", *zip(texts))
            .selectExpr(expression)
            .collect()
        ]

    return evaluate


def strings_matching(pattern):
    return st.lists(st.from_regex(pattern, fullmatch=True), min_size=60, max_size=60)


@given(texts=strings_matching(r"[ \t]?[012][0-9]{3}-[01]?[0-9]-[0-3][0-9][ T]?"))
@example(
    texts=[
        *odd_data.DATES,
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "1900-02-29",
        "２０２４-01-01",
    ]
)
def test_parses_iso_dates(typed, texts):
    assert typed(parse_iso_date("raw"), texts) == [models.day(text) for text in texts]


@given(texts=strings_matching(r" ?[01]?[0-9]/[0-3]?[0-9]/[012][0-9]{2,3} ?"))
@example(texts=[*odd_data.US_DATES, "1/1/0000", "001/1/2020", "1/1/2020/1"])
def test_parses_month_day_year_dates(typed, texts):
    assert typed(month_day_year("raw"), texts) == [
        models.parse_us_date(text) for text in texts
    ]


@given(texts=strings_matching(r" ?[+-]?[0-9]{0,9}[.,]?[0-9]{0,4} ?"))
@example(
    texts=[*odd_data.AMOUNTS, "0" * 50 + "1.5", "0." + "4" * 60, "0.004" + "9" * 50]
)
def test_parses_decimals(typed, texts):
    assert typed(parse_decimal("raw"), texts) == [models.amount(text) for text in texts]


@given(texts=strings_matching(r" ?[+-]?[0-9]{0,20}[ .L]?"))
@example(texts=[*odd_data.QUANTITIES, str(2**63 - 1), str(2**63)])
def test_parses_integers(typed, texts):
    assert typed(parse_integer("raw", "BIGINT"), texts) == [
        models.whole_number(text) for text in texts
    ]


def test_rejects_formats_accepted_by_plain_cast(typed):
    assert typed(parse_iso_date("raw"), ["2024", "2024-1-1", "2024-01-01"]) == [
        None,
        None,
        date(2024, 1, 1),
    ]
    assert typed(parse_decimal("raw"), ["1e3", "\t3", "-2.675"]) == [
        None,
        None,
        Decimal("-2.68"),
    ]


def test_code_mapping_ignores_only_case_and_surrounding_spaces(typed):
    expr = map_code_to_label("raw", {"M": "Married", "S": "Single"}, "Other")
    assert typed(expr, [" m ", "S", "\tM", "Married", None]) == [
        "Married",
        "Single",
        "Other",
        "Other",
        "Other",
    ]


@pytest.mark.parametrize(
    "text", ["", "it's", "back\\slash\\", "\\n", "a\nb", "100%_", "é😀", "${env:HOME}"]
)
def test_literal_round_trip(typed, text):
    assert typed(literal(text), [None]) == [text]
