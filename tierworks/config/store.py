"""Store and edit the bronze, silver and gold config tables in a warehouse."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import StringType, StructField, StructType

from tierworks.columns import quoted
from tierworks.config.rows import TARGET_NAME, ConfigRow, Configs
from tierworks.config.specs import BRONZE, GOLD, LAYERS, MATERIALIZED_VIEW, SILVER
from tierworks.errors import ConfigError
from tierworks.functions.parsing import literal
from tierworks.runtime import run_concurrently, create_local_df, union_all
from tierworks.storage import dml
from tierworks.storage.catalog import Catalog
from tierworks.storage.table import Table

CONFIG_TABLES = {layer: f"{layer}_config" for layer in LAYERS}

CONFIG_SCHEMAS = {
    BRONZE: """table_name string, source_path string, schema_location string, data_quality_rules string,
        file_format string, dwh_file string, partition_cols string, is_active boolean, stored_columns string""",
    SILVER: """config_id bigint, source_bronze_table string, target_silver_table string, staging_table_name string,
        cdc_keys array<string>, scd_type int, sequence_by_column string, column_mappings string,
        transformations string, data_quality_checks string, is_active boolean, layer string,
        created_date timestamp, updated_date timestamp, drop_columns string, sequence_expression string,
        track_columns string, partition_cols string, deduplicate_staging boolean, delete_condition string,
        action_column string""",
    GOLD: """config_id bigint, target_gold_table string, table_type string, description string,
        source_tables string, join_config string, column_selections string, filters string,
        data_quality_checks string, is_active boolean, created_at timestamp, group_by string, aggregations string,
        append_only boolean""",
}

_NOW = "current_timestamp()"
_GENERATED_COLUMNS = {
    BRONZE: dml.generated_column_properties(
        defaults={"file_format": "'csv'", "is_active": "true"}
    ),
    SILVER: dml.generated_column_properties(
        identity="config_id",
        defaults={
            "scd_type": "1",
            "is_active": "true",
            "layer": "'silver'",
            "created_date": _NOW,
            "updated_date": _NOW,
        },
    ),
    GOLD: dml.generated_column_properties(
        identity="config_id", defaults={"is_active": "true", "created_at": _NOW}
    ),
}

_KIND_EXPRESSIONS = {
    BRONZE: "file_format",
    SILVER: "concat('scd', coalesce(scd_type, 1))",
    GOLD: f"coalesce(table_type, '{MATERIALIZED_VIEW}')",
}


def read_configs(
    spark: SparkSession, config_dir: str, layers: Sequence[str] = LAYERS
) -> dict[str, DataFrame]:
    """Config tables that lie in a folder as ``<layer>_config.parquet``."""
    return {
        layer: spark.read.schema(CONFIG_SCHEMAS[layer]).parquet(
            f"{config_dir}/{layer}_config.parquet"
        )
        for layer in layers
    }


def list_active_configs(configs: Configs) -> DataFrame:
    """List the active configs for the next pipeline update, ordered by layer and target, without validating them."""
    active_df = union_all(
        config_df.filter("is_active").selectExpr(
            f"'{layer}' AS layer",
            "CAST(NULL AS BIGINT) AS config_id" if layer == BRONZE else "config_id",
            f"{TARGET_NAME[layer]} AS target_table",
            f"{_KIND_EXPRESSIONS[layer]} AS kind",
        )
        for layer, config_df in configs.items()
    )
    return active_df.orderBy(
        array_position(lit(list(LAYERS)), col("layer")), "target_table"
    )


class ConfigStore:
    """Manages the config tables in a catalog. Every edit is a commit, so earlier versions remain readable."""

    def __init__(self, catalog: Catalog) -> None:
        self.catalog = catalog

    def table(self, layer: str) -> Table:
        """Return a layer's config table, creating it with its column defaults if it does not exist."""
        return self.catalog[CONFIG_TABLES[layer]].create(
            CONFIG_SCHEMAS[layer], **_table_metadata(layer)
        )

    def read(self) -> dict[str, DataFrame]:
        """Read the current snapshot of each layer's config table."""
        return {layer: self.table(layer).read() for layer in LAYERS}

    def copy_from(self, configs: Configs) -> ConfigStore:
        """Overwrite config tables with the given rows, preserving their identity values and nulls."""
        spark = self.catalog.spark

        def copy_layer(layer: str) -> None:
            config_df = union_all(
                [create_local_df(spark, [], CONFIG_SCHEMAS[layer]), configs[layer]]
            )
            self.catalog[CONFIG_TABLES[layer]].replace(
                config_df, **_table_metadata(layer)
            )

        run_concurrently(spark, copy_layer, configs)
        return self

    def register(self, layer: str, **fields: Any) -> None:
        """Insert one row. Omitted fields use their defaults; a dict or list in a string field is stored as JSON."""
        self.register_all(layer, [fields])

    def register_all(self, layer: str, rows: Sequence[Mapping[str, Any]]) -> None:
        """Insert rows like ``register``, in one commit. A field set in only some rows is null in the others."""
        table = self.table(layer)
        schema = table.schema
        field_names = dict.fromkeys(name for row in rows for name in row)
        if unknown_fields := field_names.keys() - set(schema.names):
            raise ConfigError(
                f"the {layer} config has no field {', '.join(sorted(unknown_fields))}"
            )
        insert_schema = StructType([schema[name] for name in field_names])
        values = (
            [_serialize_value(field, row.get(field.name)) for field in insert_schema]
            for row in rows
        )
        dml.insert(table, create_local_df(table.spark, values, insert_schema))

    def activate(self, rows: Sequence[ConfigRow]) -> None:
        """Set ``is_active`` to true for rows previously loaded from this store."""
        for layer in LAYERS:
            if conditions := [
                _row_predicate(row) for row in rows if row.layer == layer
            ]:
                self.update(layer, " OR ".join(conditions), {"is_active": "true"})

    def update(
        self, layer: str, condition: str, assignments: Mapping[str, str]
    ) -> None:
        """Apply SQL assignments to the rows matching a condition, and set ``updated_date`` if the table has it."""
        table = self.table(layer)
        audit_assignments = (
            {"updated_date": _NOW} if "updated_date" in table.schema.names else {}
        )
        dml.update_where(table, condition, {**audit_assignments, **assignments})

    def delete(self, layer: str, condition: str) -> None:
        """Delete the config rows matching a condition, without dropping their target tables."""
        dml.delete_where(self.table(layer), condition)

    def retire(self, layer: str, target: str) -> None:
        """Drop a table, deactivating its config rows first so that a pipeline update cannot recreate it."""
        self.update(
            layer, f"{TARGET_NAME[layer]} = {literal(target)}", {"is_active": "false"}
        )
        self.catalog[target].drop()


def _serialize_value(field: StructField, value: Any) -> Any:
    return (
        json.dumps(value)
        if isinstance(field.dataType, StringType) and isinstance(value, dict | list)
        else value
    )


def _row_predicate(row: ConfigRow) -> str:
    """Build a SQL predicate matching a row by ``config_id``, falling back to all its string and null fields."""
    if row.config_id is not None:
        return f"config_id = {row.config_id}"
    string_fields = {
        name: value
        for name, value in row.fields.items()
        if isinstance(value, str | None)
    }
    literals = {
        name: "NULL" if text is None else literal(text)
        for name, text in string_fields.items()
    }
    return " AND ".join(
        f"{quoted(name)} <=> {value}" for name, value in literals.items()
    )


def _table_metadata(layer: str) -> dict[str, Any]:
    return {
        "comment": f"Definitions of the {layer} tables",
        "properties": {"layer": "config", **_GENERATED_COLUMNS[layer]},
    }
