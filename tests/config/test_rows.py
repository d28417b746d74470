"""Tests for parsing config rows into specs and reporting validation errors."""

import json

import pytest

from tierworks import BronzeSpec, ConfigError, GoldSpec, Join, Rule, SilverSpec
from tierworks.config.rows import ConfigRow

MINIMAL_FIELDS = {
    "bronze": {"source_path": "landing/", "file_format": "csv"},
    "silver": {"source_bronze_table": "log", "cdc_keys": ["id"]},
    "gold": {"source_tables": '["a", "b", "c"]'},
}


def spec(layer, **fields):
    return ConfigRow(layer, "target", {**MINIMAL_FIELDS[layer], **fields}).to_spec()


@pytest.mark.parametrize("nothing", [None, "", " "])
def test_null_and_blank_fields_are_treated_as_unset(nothing):
    assert spec(
        "bronze", data_quality_rules=nothing, partition_cols=nothing
    ) == BronzeSpec("target", "landing/")
    silver = spec(
        "silver",
        column_mappings=nothing,
        transformations=nothing,
        data_quality_checks=nothing,
    )
    assert silver == SilverSpec(
        "log", "target", ("id",), scd_type=1, staging="target_silver_staging"
    )
    gold = spec("gold", join_config=nothing, filters=nothing, column_selections=nothing)
    assert gold == GoldSpec("target", ("a", "b", "c"), table_type="MATERIALIZED_VIEW")


def test_comma_separated_values_are_trimmed():
    bronze = spec(
        "bronze", data_quality_rules=" id, line no ,", partition_cols=" category "
    )
    assert (bronze.required, bronze.partition_by) == (("id", "line no"), ("category",))


def test_json_key_order_is_preserved():
    assert list(
        spec("silver", transformations='{"z": "1", "a": "z"}').transformations
    ) == ["z", "a"]


def test_birthday_transformation_drops_raw_date_column():
    assert spec(
        "silver", transformations='{"birthday": "1"}', drop_columns="x"
    ).drop_columns == ("BDATE", "x")


def test_processing_timestamp_does_not_overwrite_file_timestamp():
    assert (
        spec("silver", sequence_by_column="_METADATA_TIME").processed_column
        == "silver_processed_timestamp"
    )


def test_quality_check_action_defaults_to_drop_and_is_case_insensitive():
    checks = json.dumps(
        [{"condition": "a > 0"}, {"name": "n", "condition": "b", "action": "fail"}]
    )
    assert spec("gold", data_quality_checks=checks).rules == (
        Rule("quality_check", "a > 0"),
        Rule("n", "b", "FAIL"),
    )


def test_single_join_object_joins_only_second_source():
    gold = spec("gold", join_config='{"condition": "t1.x == t2.x"}')
    assert (gold.joins, gold.inputs) == (
        (Join("t1.x == t2.x", "inner", "t1", "t2"),),
        ("a", "b"),
    )


def test_join_without_condition_is_skipped():
    assert spec("gold", join_config='{"type": "cross"}').inputs == ("a",)


def test_join_array_joins_one_source_per_entry():
    joins = json.dumps(
        [
            {"type": "LEFT_OUTER", "using": ["x"]},
            {"type": "leftanti", "any_key": ["x", "y", "z"]},
        ]
    )
    assert spec("gold", join_config=joins).joins == (
        Join(how="left", using=("x",)),
        Join(how="anti", right_alias="t3", any_key=("x", "y", "z")),
    )


@pytest.mark.parametrize(
    ("layer", "fields", "complaint"),
    [
        ("bronze", {"source_path": None}, "source_path is missing"),
        ("silver", {"cdc_keys": None}, "cdc_keys names no column"),
        ("silver", {"cdc_keys": [None]}, "array of strings"),
        ("silver", {"scd_type": 0}, "1 or 2"),
        ("silver", {"track_columns": "a"}, "needs scd_type 2"),
        (
            "silver",
            {"column_mappings": '{"a": "b",'},
            "column_mappings is not readable JSON",
        ),
        ("silver", {"transformations": '{"a": 1}'}, "object of strings"),
        ("gold", {"source_tables": "[]"}, "names no table"),
        ("gold", {"filters": '"a > 1"'}, "array of strings"),
        ("gold", {"table_type": "SNAPSHOT"}, "unknown table_type"),
        (
            "gold",
            {"join_config": '{"type": "nearest", "condition": "x"}'},
            "unknown join type",
        ),
        (
            "gold",
            {"join_config": '{"condition": "x", "using": ["x"]}'},
            "exactly one of",
        ),
        (
            "gold",
            {"data_quality_checks": '[{"name": "n", "condition": ""}]'},
            "rule n has no condition",
        ),
        ("gold", {"group_by": "a"}, "needs aggregations"),
    ],
)
def test_invalid_row_raises_descriptive_error(layer, fields, complaint):
    with pytest.raises(ConfigError, match=complaint):
        spec(layer, **fields)
