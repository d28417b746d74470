"""End-to-end CLI tests using synthetic order data."""

import json

import pytest

from tierworks.cli import main

CONFIG_ROWS = {
    "bronze": {
        "dwh_file": "shop",
        "table_name": "orders",
        "source_path": "landing/",
        "data_quality_rules": "id",
    },
    "silver": {
        "source_bronze_table": "shop.bronze.orders",
        "target_silver_table": "shop.orders",
        "cdc_keys": ["id"],
        "scd_type": 2,
    },
    "gold": {
        "target_gold_table": "items",
        "source_tables": ["shop.orders"],
        "column_selections": {"name": "colour"},
    },
}


@pytest.fixture
def command(catalog, capsys):
    def run_cli(*args, exit_code=0):
        assert main(["--warehouse", catalog.root, *args]) == exit_code
        return capsys.readouterr().out

    return run_cli


def test_table_lifecycle_from_register_to_retire(command, deliver, tmp_path):
    deliver("landing/a.csv", "id,item\n1,pen\n,ink\n", day=1)
    deliver("landing/b.csv", "id,weight\n1,20\n", day=2)
    for layer, config in CONFIG_ROWS.items():
        (tmp_path / "row.json").write_text(json.dumps(config))
        command("register", layer, str(tmp_path / "row.json"))
    assert "`colour` cannot be resolved" in command("dry-run", exit_code=1)
    command("update", exit_code=1)
    command(
        "edit",
        "gold",
        "config_id = 1",
        """column_selections='{"name": "upper(item)"}'""",
    )
    command("update")

    assert "PEN" in command("sql", "SELECT name FROM items")
    assert "shop.orders_silver_staging" in command("tables", "*_staging")
    assert "gold_processed_timestamp" in command("describe", "items")
    assert "distinct_count" in command("profile", "shop.orders")
    assert "valid_id" in command("rules")
    assert "insert" in command("changes", "shop.orders")
    assert "landing/" in command("lineage")
    assert "b.csv|weight|item|false|1|" in command("drift", "landing/").replace(" ", "")
    assert "|weight|1|1|" in command("rescued", "shop.bronze.orders").replace(" ", "")
    assert "b.csv|1|1|" in command("files", "shop.bronze.orders").replace(" ", "")
    assert "|1|2|0|0|0|0|" in command("intervals", "shop.orders").replace(" ", "")
    command("compact", "shop.orders", "--cluster-by", "id")
    assert command("unused-paths", "shop.orders", "--keep-versions", "0").endswith(
        "_commit=1/_change=rewrite\n"
    )

    assert "items" not in command("retire", "gold", "items")
    assert "scd2" not in command("unregister", "silver", "true")
    assert "shop.bronze.orders" in command("configs")


def test_imports_existing_config_tables(command, sample_dir):
    assert "gold_dim_customers" in command("import-configs", sample_dir)


@pytest.mark.parametrize(
    "arguments", [("profile", "absent"), ("sql", "SELECT * FROM absent")]
)
def test_missing_table_logs_error_and_exits_nonzero(command, caplog, arguments):
    command(*arguments, exit_code=1)
    assert "absent" in caplog.text
