"""Tests for inserts with defaults, updates and deletes on stored config tables."""

import pytest

from tests.support.compare import assert_rows, collect_records
from tierworks import ConfigError
from tierworks.config import rows as config_rows
from tierworks.config.store import ConfigStore, list_active_configs


@pytest.fixture
def store(frame, catalog):
    existing = frame(
        "config_id long, target_silver_table string, is_active boolean",
        (4, "old", None),
        (7, "on", True),
    )
    return ConfigStore(catalog).copy_from({"silver": existing})


def test_register_assigns_defaults_and_next_id_without_backfilling_existing_rows(store):
    store.register(
        "silver",
        target_silver_table="new",
        cdc_keys=["id"],
        transformations={"b": "1", "a": "b"},
    )
    old, _, new = collect_records(store.table("silver").read().orderBy("config_id"))
    assert (old["scd_type"], old["is_active"], old["created_date"]) == (
        None,
        None,
        None,
    )
    assert (new["config_id"], new["scd_type"], new["is_active"], new["layer"]) == (
        8,
        1,
        True,
        "silver",
    )
    assert (new["cdc_keys"], new["transformations"]) == (["id"], '{"b": "1", "a": "b"}')
    assert (
        new["created_date"] is not None and new["created_date"] == new["updated_date"]
    )


def test_register_rejects_unknown_field(store):
    with pytest.raises(ConfigError, match="no field colour"):
        store.register("gold", colour="red")


def test_update_and_delete_change_active_configs(store):
    store.update("silver", "config_id = 4", {"is_active": "true", "scd_type": "2"})
    store.delete("silver", "target_silver_table = 'on'")
    assert_rows(list_active_configs(store.read()), ("silver", 4, "old", "scd2"))
    assert store.table("silver").read().first().updated_date is not None


def test_load_rows_rejects_config_over_row_limit(store, monkeypatch):
    monkeypatch.setattr(config_rows, "MAX_CONFIG_ROWS", 1)
    with pytest.raises(ConfigError, match="more than 1 rows"):
        config_rows.load_rows(store.read())
