"""Tests for CSV and JSON functions against Python's standard library. All malformed lines are synthetic."""

import csv
import io
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import models
from tierworks.functions.csv_text import csv_fields
from tierworks.functions.json_text import json_members, json_object, json_strings

SPECIAL_CHAR_TEXT = st.text('a0 ,"\\{}[]:\té😀', max_size=6)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | SPECIAL_CHAR_TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(SPECIAL_CHAR_TEXT, children, max_size=2),
    max_leaves=4,
)


@pytest.fixture
def apply(frame):
    def evaluate(parse_fn, texts):
        return [
            value
            for (value,) in frame("text string", *zip(texts))
            .select(parse_fn(col("text")))
            .collect()
        ]

    return evaluate


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@given(
    records=st.lists(
        st.lists(SPECIAL_CHAR_TEXT, min_size=1, max_size=5), min_size=50, max_size=50
    )
)
def test_csv_round_trip(apply, quoting, records):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert apply(csv_fields, buffer.getvalue().splitlines()) == records


def test_malformed_csv_quoting_is_preserved(apply):
    assert apply(csv_fields, ['"open,b', 'a"b,"c"d,"e"']) == [
        ['"open', "b"],
        ['a"b', '"c"d', "e"],
    ]


def test_long_fields_are_not_truncated(apply):
    value = 'say "hi", ' * 100_000
    assert apply(csv_fields, ['1,"' + value.replace('"', '""') + '"']) == [["1", value]]
    for members in apply(
        json_members, [json.dumps({"a": value}), json.dumps({"a": value, "b": 1})]
    ):
        assert members[0].value == value


@given(
    objects=st.lists(
        st.dictionaries(SPECIAL_CHAR_TEXT, JSON_VALUES | SPECIAL_CHAR_TEXT, max_size=3),
        min_size=40,
        max_size=40,
    ),
    separators=st.sampled_from([(",", ":"), (" , ", " : ")]),
)
def test_json_members_preserves_value_formatting(apply, objects, separators):
    lines = [json.dumps(value, separators=separators) for value in objects]
    for line, original, members in zip(
        lines, objects, apply(json_members, lines), strict=True
    ):
        expected = models.json_members(line).items()
        assert members == [
            (name, value, isinstance(original[name], str)) for name, value in expected
        ]


def test_json_members_returns_null_unless_input_is_single_valid_object(apply):
    invalid = [
        '{"a":"1"',
        '{"a":"1"} x',
        '{"a":1}{"a":2}',
        '[{"a":1}]',
        "{'a':1}",
        '{"a" "b"}',
        '{"a":"1",}',
        "",
        None,
    ]
    assert apply(json_members, invalid) == [None] * len(invalid)


def test_json_object_is_compact_with_sorted_keys_and_no_nulls(apply):
    lines = ['{"é": "ü\\"", "B": 1.50, "a": "}", "n": null}', '{"n": null}']
    assert apply(lambda text: json_object(json_members(text)), lines) == [
        '{"B":"1.50","a":"}","é":"ü\\""}',
        None,
    ]


def test_json_strings_returns_null_unless_input_is_string_array(apply):
    texts = [
        '["a", "b,]"]',
        "[]",
        '["a", 1]',
        '["a", null]',
        '["a"',
        '"a"',
        '{"a":"b"}',
    ]
    assert apply(json_strings, texts) == [
        ["a", "b,]"],
        [],
        None,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("depth", [33, 200])
def test_deeply_nested_member_does_not_affect_siblings(apply, depth):
    nested = '[{"a": ' * depth + '"],:"' + "}]" * depth
    line = f'{{"deep": {nested}, "amount": 1.50, "note": "x"}}'
    expected = [("deep", nested, False), ("amount", "1.50", False), ("note", "x", True)]
    assert apply(json_members, [line, f"{line} junk"]) == [expected, None]
