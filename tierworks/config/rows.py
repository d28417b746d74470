"""Parse manually maintained config rows into table specs. Null, empty and missing fields are treated as unset."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tierworks.columns import BRONZE_SYSTEM_COLUMNS, SILVER_PROCESSED_AT
from tierworks.config.specs import (
    BRONZE,
    DROP,
    GOLD,
    LAYERS,
    MATERIALIZED_VIEW,
    SILVER,
    BronzeSpec,
    GoldSpec,
    Join,
    Rule,
    SilverSpec,
    Spec,
)
from tierworks.errors import ConfigError

# A warehouse's config tables, keyed by layer. An omitted layer has no tables.
Configs = Mapping[str, DataFrame]

MAX_CONFIG_ROWS = 100_000

# SQL expression for a config row's target table name, by layer.
TARGET_NAME = {
    BRONZE: "concat(dwh_file, '.bronze.', table_name)",
    SILVER: "target_silver_table",
    GOLD: "target_gold_table",
}

# Common join type aliases, lowercased and without underscores. A configured join always has a
# condition, and a cross join with a condition is equivalent to an inner join.
_JOIN_SPELLINGS = {
    "inner": "inner",
    "cross": "inner",
    "left": "left",
    "leftouter": "left",
    "right": "right",
    "rightouter": "right",
    "outer": "full",
    "full": "full",
    "fullouter": "full",
    "semi": "semi",
    "leftsemi": "semi",
    "anti": "anti",
    "leftanti": "anti",
}

# Maps a derived column to the differently named raw column that it replaces.
_REPLACED_RAW_COLUMNS = {"birthday": "BDATE"}


@dataclass(frozen=True, eq=False)
class ConfigRow:
    """A single row of a config table, which may be an invalid draft."""

    layer: str
    target: str | None
    fields: Mapping[str, Any]
    written_in_code: Spec | None = None

    @classmethod
    def of(cls, spec: Spec) -> ConfigRow:
        """Wrap a spec defined in code as an active config row."""
        return cls(spec.layer, spec.target, {"is_active": True}, spec)

    @property
    def config_id(self) -> int | None:
        """The row's ID; None for bronze rows."""
        return self.fields.get("config_id")

    @property
    def is_active(self) -> bool:
        """Whether updates build this row's target table. Null is treated as inactive."""
        return self.fields.get("is_active") is True

    @property
    def means_to_join(self) -> bool:
        """Whether the row has a non-empty join config, even an incomplete one."""
        return bool(_parse_json_field(self.fields, "join_config"))

    def to_spec(self) -> Spec:
        """Parse the row into a table spec. Raise ConfigError if the row is invalid."""
        if not self.target:
            raise ConfigError("the row names no target table")
        parse_spec = {
            BRONZE: _parse_bronze_spec,
            SILVER: _parse_silver_spec,
            GOLD: _parse_gold_spec,
        }[self.layer]
        return self.written_in_code or parse_spec(self.target, self.fields)


def load_rows(configs: Configs, active_only: bool = False) -> list[ConfigRow]:
    """Collect the config rows, one per target table. Raise ConfigError if a layer exceeds MAX_CONFIG_ROWS."""
    config_rows = []
    for layer in filter(configs.__contains__, LAYERS):
        config_df = (
            configs[layer].filter("is_active") if active_only else configs[layer]
        )
        rows = config_df.selectExpr(
            f"{TARGET_NAME[layer]} AS target", "struct(*) AS fields"
        ).take(MAX_CONFIG_ROWS + 1)
        if len(rows) > MAX_CONFIG_ROWS:
            raise ConfigError(
                f"the {layer} config has more than {MAX_CONFIG_ROWS} rows"
            )
        layer_rows = [ConfigRow(layer, row.target, row.fields.asDict()) for row in rows]
        config_rows += sorted(layer_rows, key=lambda row: row.config_id or 0)
    return config_rows


def _parse_bronze_spec(target: str, fields: Mapping[str, Any]) -> BronzeSpec:
    return BronzeSpec(
        target=target,
        source_path=_get_required(fields, "source_path"),
        file_format=_get_required(fields, "file_format"),
        required=_parse_comma_list(fields, "data_quality_rules"),
        partition_by=_parse_comma_list(fields, "partition_cols"),
        schema_location=fields.get("schema_location"),
        columns=_parse_comma_list(fields, "stored_columns"),
    )


def _parse_silver_spec(target: str, fields: Mapping[str, Any]) -> SilverSpec:
    transformations = _parse_string_map(fields, "transformations")
    derived_columns = {name.lower() for name in transformations}
    replaced_columns = [
        raw_name
        for name, raw_name in _REPLACED_RAW_COLUMNS.items()
        if name in derived_columns
    ]
    processed_column = _get_string(fields, "sequence_by_column", SILVER_PROCESSED_AT)
    return SilverSpec(
        source=_get_required(fields, "source_bronze_table"),
        target=target,
        keys=_validate_string_array(fields.get("cdc_keys"), "cdc_keys"),
        scd_type=1 if fields.get("scd_type") is None else fields["scd_type"],
        staging=_get_string(fields, "staging_table_name"),
        renames=_parse_string_map(fields, "column_mappings"),
        transformations=transformations,
        drop_columns=(*replaced_columns, *_parse_comma_list(fields, "drop_columns")),
        rules=_rules(fields),
        processed_column=(
            SILVER_PROCESSED_AT
            if processed_column.lower() in BRONZE_SYSTEM_COLUMNS
            else processed_column
        ),
        sequence=_get_string(fields, "sequence_expression", SilverSpec.sequence),
        track_columns=_parse_comma_list(fields, "track_columns"),
        partition_by=_parse_comma_list(fields, "partition_cols"),
        deduplicate_staging=bool(fields.get("deduplicate_staging")),
        delete_condition=_get_string(fields, "delete_condition").strip(),
        action_column=_get_string(fields, "action_column"),
    )


def _parse_gold_spec(target: str, fields: Mapping[str, Any]) -> GoldSpec:
    sources = _validate_string_array(
        _parse_json_field(fields, "source_tables"), "source_tables"
    )
    return GoldSpec(
        target=target,
        sources=sources,
        joins=_parse_joins(fields)[: max(len(sources) - 1, 0)],
        filters=_validate_string_array(_parse_json_field(fields, "filters"), "filters"),
        selections=_parse_string_map(fields, "column_selections"),
        group_by=_parse_comma_list(fields, "group_by"),
        aggregations=_parse_string_map(fields, "aggregations"),
        rules=_rules(fields),
        table_type=(
            MATERIALIZED_VIEW
            if fields.get("table_type") is None
            else fields["table_type"]
        ),
        description=fields.get("description"),
        append_only=bool(fields.get("append_only")),
    )


def _parse_joins(fields: Mapping[str, Any]) -> tuple[Join, ...]:
    """Parse the join config: a single object for the second source, or an array with one per additional source.

    Parsing stops at the first entry with neither a join condition nor join keys.
    """
    join_config = _parse_json_field(fields, "join_config")
    joins = []
    for position, entry in enumerate(
        _validate_object_array(
            [join_config] if isinstance(join_config, dict) else join_config,
            "join_config",
        ),
        2,
    ):
        raw_join_type = _get_string(entry, "type", "inner")
        join_type = _JOIN_SPELLINGS.get(raw_join_type.lower().replace("_", ""))
        if join_type is None:
            raise ConfigError(f"unknown join type {raw_join_type!r}")
        condition = _get_string(entry, "condition")
        using = _validate_string_array(entry.get("using"), "using")
        any_key = _validate_string_array(entry.get("any_key"), "any_key")
        if not (condition or using or any_key):
            break
        aliases = _get_string(entry, "left_table", "t1"), _get_string(
            entry, "right_table", f"t{position}"
        )
        joins.append(Join(condition, join_type, *aliases, using, any_key))
    return tuple(joins)


def _rules(fields: Mapping[str, Any]) -> tuple[Rule, ...]:
    return tuple(
        Rule(
            _get_string(check, "name", "quality_check"),
            _get_string(check, "condition"),
            _get_string(check, "action", DROP),
        )
        for check in _validate_object_array(
            _parse_json_field(fields, "data_quality_checks"), "data_quality_checks"
        )
    )


def _get_string(fields: Mapping[str, Any], name: str, default: str = "") -> str:
    value = fields.get(name)
    if value is not None and not isinstance(value, str):
        raise ConfigError(f"{name} must be text")
    return value or default


def _get_required(fields: Mapping[str, Any], name: str) -> str:
    if fields.get(name) is None:
        raise ConfigError(f"{name} is missing")
    return fields[name]


def _parse_comma_list(fields: Mapping[str, Any], name: str) -> tuple[str, ...]:
    return tuple(filter(None, map(str.strip, _get_string(fields, name).split(","))))


def _parse_json_field(fields: Mapping[str, Any], name: str) -> Any:
    try:
        return json.loads(_get_string(fields, name).strip() or "null")
    except json.JSONDecodeError as error:
        raise ConfigError(f"{name} is not readable JSON: {error}") from None


def _parse_string_map(fields: Mapping[str, Any], name: str) -> dict[str, str]:
    value = _parse_json_field(fields, name)
    if value is None:
        return {}
    if not isinstance(value, dict) or not all(
        isinstance(item, str) for item in value.values()
    ):
        raise ConfigError(f"{name} must be a JSON object of strings")
    return value


def _validate_string_array(value: Any, name: str) -> tuple[str, ...]:
    return _validate_array(value, str, f"{name} must be an array of strings")


def _validate_object_array(value: Any, name: str) -> tuple[dict, ...]:
    return _validate_array(value, dict, f"{name} must hold JSON objects")


def _validate_array(value: Any, kind: type, error_message: str) -> tuple:
    if value is None:
        return ()
    if not isinstance(value, list) or not all(isinstance(item, kind) for item in value):
        raise ConfigError(error_message)
    return tuple(value)
