"""Convert JSON objects to and from arrays of members, for records whose keys are not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    create_map,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_ARRAY_OF_STRINGS = rf"^\s*+\[(?:{_STRING}|[\s,])*+\]\s*+\z"
_OBJECT_OF_STRINGS = r"^\s*+\{(?:" + _STRING + r"|[\s:,]++|null)*+\}\s*+\z"

# Matches a delimiter (bracket, brace, comma or colon) outside a string, or the text between two delimiters.
_TOKEN = r"(?s)(?:" + _STRING + r'|[^"\[\]{},:]++)++|.'
_JSON_WHITESPACE = " \t\r\n"


def json_members(text: Column) -> Column:
    """Parse top-level members into an array of (name, value, is_string); null unless the text is exactly one object.

    Strings are unescaped and JSON null becomes SQL null. Other values are extracted verbatim once Spark has validated
    the text, because Spark's parser would normalize ``1.50`` to ``1.5`` and lose precision on long decimals.
    """
    parsed = map_entries(from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS))
    wrapped_tokens = array(
        regexp_extract_all(btrim(text, lit(_JSON_WHITESPACE)), lit(_TOKEN), 0)
    )
    raw_members = transform(
        wrapped_tokens, lambda tokens: _extract_raw_members(parsed, tokens)
    )[0]
    return when(
        text.rlike(_OBJECT_OF_STRINGS), transform(parsed, _string_member)
    ).otherwise(raw_members)


def _extract_raw_members(parsed: Column, tokens: Column) -> Column:
    """Scan the tokens, tracking nesting depth, and extract each raw value between the top-level delimiters."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        position = state["place"] + 1
        delimiter_positions = when(
            (depth == 1) & token.isin(":", ",", "}"),
            array_append(state["marks"], position),
        )
        depth_delta = (
            when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        outside_count = state["outside"] + (depth == 0).cast("int")
        return _scan_state(
            position,
            depth + depth_delta,
            outside_count,
            coalesce(delimiter_positions, state["marks"]),
        )

    def build_members(state: Column) -> Column:
        def build_member(entry: Column, index: Column) -> Column:
            colon_pos = get(state["marks"], 2 * index)
            end_pos = get(state["marks"], 2 * index + 1)
            raw_value = array_join(
                F.slice(tokens, colon_pos + 1, end_pos - colon_pos - 1), ""
            )
            return _raw_member(entry, btrim(raw_value, lit(_JSON_WHITESPACE)))

        # The opening brace must be the only token at depth 0.
        return when(state["outside"] == 1, transform(parsed, build_member))

    return aggregate(
        tokens,
        _scan_state(lit(0), lit(0), lit(0), array().cast("array<int>")),
        scan_token,
        build_members,
    )


def _scan_state(
    position: Column, depth: Column, outside_count: Column, delimiter_positions: Column
) -> Column:
    return struct(
        position.alias("place"),
        depth.alias("depth"),
        outside_count.alias("outside"),
        delimiter_positions.alias("marks"),
    )


def _string_member(parsed: Column) -> Column:
    return _member(parsed["key"], parsed["value"], parsed["value"].isNotNull())


def _raw_member(parsed: Column, raw_value: Column) -> Column:
    is_string = raw_value.startswith('"')
    value = when(~is_string & parsed["value"].isNotNull(), raw_value).otherwise(
        parsed["value"]
    )
    return _member(parsed["key"], value, is_string)


def _member(name: Column, value: Column, is_string: Column) -> Column:
    return struct(
        name.alias("name"), value.alias("value"), is_string.alias("is_string")
    )


def json_strings(text: Column) -> Column:
    """Parse a JSON array of strings; null unless the text is exactly one array containing only strings."""
    return when(
        text.rlike(_ARRAY_OF_STRINGS),
        from_json(text, "array<string>", _STRICT_JSON_OPTIONS),
    )


def json_object(members: Column) -> Column:
    """Serialize the non-null (name, value) pairs as a compact JSON object sorted by name; null if there are none.

    Members are serialized individually, so duplicate keys keep all their values instead of raising an error.
    """
    non_null_members = sort_array(
        F.filter(members, lambda member: member["value"].isNotNull())
    )
    pairs = transform(
        non_null_members,
        lambda member: btrim(
            to_json(create_map(member["name"], member["value"])), lit("{}")
        ),
    )
    has_value = exists(members, lambda member: member["value"].isNotNull())
    return when(has_value, concat(lit("{"), array_join(pairs, ","), lit("}")))
