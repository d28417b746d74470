"""Tests that a dry run validates each config row against its input schemas without writing data."""

from pathlib import Path

import pytest

from tests.support.compare import collect_records

SELF_JOIN_CONFIG = {
    "source_tables": ["orders", "orders"],
    "column_selections": {"left_id": "t1.id"},
    "data_quality_checks": [],
}

# Maps each layer to its target field name and a list of (config overrides, expected error) pairs.
INVALID_CONFIG_CASES = {
    "bronze": (
        "table_name",
        [
            ({"dwh_file": None}, "names no target"),
            ({"file_format": "sheet"}, "unknown file_format"),
            ({"source_path": "landing/nothing/"}, "no schema is stored"),
            ({"data_quality_rules": "id > 100"}, "no column 'id > 100'"),
            ({"partition_cols": "day"}, "no column 'day'"),
        ],
    ),
    "silver": (
        "target_silver_table",
        [
            ({"source_bronze_table": "shop.bronze.absent"}, "no valid config builds"),
            ({"source_bronze_table": "orders"}, "no valid config builds"),
            ({"column_mappings": {"id": "key"}}, "no column 'id'"),
            (
                {"column_mappings": {"amount": "id"}, "transformations": {}},
                "more than one output column",
            ),
            ({"transformations": {"a": "colour"}}, "UNRESOLVED_COLUMN"),
            ({"transformations": {"a": "1 +"}}, "PARSE_SYNTAX_ERROR"),
            ({"transformations": {"a": "sum(1)"}}, "MISSING_GROUP_BY"),
            ({"transformations": {"a": "row_number() OVER (ORDER BY id)"}}, "window"),
            ({"data_quality_checks": [{"condition": "amount"}]}, "DATATYPE_MISMATCH"),
            ({"sequence_expression": "colour"}, "UNRESOLVED_COLUMN"),
            ({"scd_type": 2, "track_columns": "colour"}, "no column 'colour'"),
        ],
    ),
    "gold": (
        "target_gold_table",
        [
            ({"target_gold_table": "paid"}, "another active row"),
            ({"filters": ["__END_AT IS NULL"]}, "UNRESOLVED_COLUMN"),
            ({"column_selections": {"id": "id"}}, "UNRESOLVED_COLUMN"),
            (
                {"column_selections": {"amount": "1", "AMOUNT": "2"}},
                "more than one output column",
            ),
            (
                {**SELF_JOIN_CONFIG, "join_config": {"condition": "id = id"}},
                "AMBIGUOUS_REFERENCE",
            ),
            (
                {"target_gold_table": "hen", "source_tables": ["egg"]},
                "no valid config builds its source egg",
            ),
            (
                {"target_gold_table": "egg", "source_tables": ["hen"]},
                "no valid config builds its source hen",
            ),
        ],
    ),
}


@pytest.mark.parametrize("layer", INVALID_CONFIG_CASES)
def test_dry_run_reports_expected_error_for_each_invalid_config(
    warehouse, configs, catalog, layer
):
    target_field, cases = INVALID_CONFIG_CASES[layer]
    inactive_configs = [
        {target_field: f"draft_{index}", "is_active": False, **row}
        for index, (row, _) in enumerate(cases)
    ]
    results = collect_records(
        warehouse().dry_run(configs(**{layer: [*inactive_configs, {}]}))
    )
    assert [result["problem"] for result in results if result["is_active"]] == [
        None
    ] * 3

    inactive_results = sorted(
        (row for row in results if not row["is_active"]),
        key=lambda row: row["config_id"] or 0,
    )
    for result, (_, expected_error) in zip(inactive_results, cases, strict=True):
        assert not result["is_valid"] and expected_error in result["problem"], result
    assert [path.name for path in Path(catalog.root).iterdir()] == ["landing"]


def test_valid_inactive_config_is_a_source_in_dry_run_but_not_in_update(
    warehouse, configs
):
    config_tables = configs(silver=[{"is_active": None}])
    assert warehouse().dry_run(config_tables).filter("NOT is_valid").isEmpty()
    assert warehouse().update(config_tables).problems == [
        ("paid", "no valid config builds its source orders")
    ]


@pytest.mark.parametrize(
    ("condition", "is_warned"), [("t1.id < t2.id", True), ("t1.id = t2.id", False)]
)
def test_non_equi_join_is_valid_but_logs_warning(
    warehouse, configs, caplog, condition, is_warned
):
    results_df = warehouse().dry_run(
        configs(gold=[{**SELF_JOIN_CONFIG, "join_config": {"condition": condition}}])
    )
    assert results_df.filter("NOT is_valid").isEmpty()
    assert ("every pair of rows" in caplog.text) == is_warned


def test_unused_source_logs_warning_and_is_invalid_only_with_join_config(
    warehouse, configs, caplog
):
    unused_source_config = {"source_tables": ["orders", "absent"]}
    incomplete_join_config = {
        **unused_source_config,
        "target_gold_table": "half",
        "join_config": {"type": "left"},
    }
    results_df = warehouse().dry_run(
        configs(gold=[unused_source_config, incomplete_join_config])
    )
    assert [
        row.target_table for row in results_df.filter("NOT is_valid").collect()
    ] == ["half"]
    assert "paid ignores absent" in caplog.text
