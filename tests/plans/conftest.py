"""Fixtures for a sample shop: a bronze orders feed, a silver table of latest orders and a gold mart of paid orders."""

import json

import pytest
from pyspark.sql.types import StructType

from tierworks import Catalog, Warehouse
from tierworks.config.store import CONFIG_SCHEMAS

SHOP_CONFIG = {
    "bronze": {
        "dwh_file": "shop",
        "table_name": "orders",
        "source_path": "landing/orders/",
        "file_format": "csv",
        "data_quality_rules": "id",
    },
    "silver": {
        "source_bronze_table": "shop.bronze.orders",
        "target_silver_table": "orders",
        "cdc_keys": ("id",),
        "transformations": {"amount": "try_cast(amount AS INT)"},
    },
    "gold": {
        "target_gold_table": "paid",
        "source_tables": ["orders"],
        "column_selections": {"id": "id", "amount": "amount"},
        "data_quality_checks": [{"name": "is_paid", "condition": "amount > 0"}],
    },
}


@pytest.fixture
def configs(frame):
    """Return a factory for config tables. Each row of a layer is specified as overrides to SHOP_CONFIG."""

    def build_config_table(layer, overrides):
        schema = StructType.fromDDL(CONFIG_SCHEMAS[layer])
        rows = [
            {"config_id": index, "is_active": True, **SHOP_CONFIG[layer], **row}
            for index, row in enumerate(overrides)
        ]
        values = [[row.get(name) for name in schema.names] for row in rows]
        return frame(
            schema,
            *(
                [json.dumps(v) if isinstance(v, dict | list) else v for v in row]
                for row in values
            )
        )

    return lambda **layers: {
        layer: build_config_table(layer, layers.get(layer, [{}]))
        for layer in SHOP_CONFIG
    }


@pytest.fixture
def warehouse(spark, catalog, deliver):
    """Write the first landing file and return a factory that opens the warehouse as a new process would."""
    deliver("landing/orders/first.csv", "id,amount\n1,10\n2,n/a\n,5\n", day=10)
    return lambda: Warehouse(Catalog(spark, catalog.root))
