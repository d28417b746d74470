"""Tests that configs can read Spark session tables and that built tables can be queried by name in the session."""

import pytest

from tests.support.compare import assert_rows
from tierworks import Catalog, Warehouse

LOG = "SELECT * FROM VALUES {} AS log(id, amount, _metadata_time)".format
JOIN_CONFIG = {
    "source_tables": ["orders", "rates"],
    "join_config": {"condition": "t1.id = t2.order_id"},
    "column_selections": {"amount": "amount * rate"},
}


@pytest.fixture
def shop(spark, catalog):
    """Yield a factory for in-session warehouses, then drop any tables and views the test added to the session."""
    existing_tables = {table.name for table in spark.catalog.listTables()}
    yield lambda: Warehouse(Catalog(spark, catalog.root), in_session=True)
    for table in spark.catalog.listTables():
        if table.name not in existing_tables:
            spark.sql(f"DROP {'VIEW' if table.isTemporary else 'TABLE'} `{table.name}`")


def test_session_table_is_streamed_and_mart_view_stays_current(
    spark, shop, configs, catalog, tmp_path
):
    spark.sql(LOG("('1', '10', now())")).write.saveAsTable(
        "order_log", path=str(tmp_path / "log")
    )
    spark.sql(
        "SELECT * FROM VALUES ('1', 2), ('2', 3) AS rates(order_id, rate)"
    ).createTempView("rates")
    config_tables = configs(
        bronze=[], silver=[{"source_bronze_table": "order_log"}], gold=[JOIN_CONFIG]
    )
    shop().update(config_tables).require_success()
    assert_rows(spark.sql("SELECT amount FROM paid"), (20,))
    spark.sql(LOG("('2', '5', now())")).write.insertInto("order_log")
    shop().update(config_tables).require_success()
    assert_rows(spark.sql("SELECT amount FROM paid"), (20,), (15,))
    assert catalog["orders_silver_staging"].current().kept_rows == 1

    catalog["paid"].drop()
    gold_only_update = shop().update(configs(bronze=[], silver=[], gold=[JOIN_CONFIG]))
    assert gold_only_update.problems == [
        ("paid", "no valid config builds its source orders")
    ]
    assert not spark.catalog.tableExists("paid")


def test_source_view_is_fully_reloaded_and_user_views_are_not_overwritten(
    spark, shop, configs, catalog
):
    spark.range(3).createTempView("paid")
    for values in ("('1', '10', now()), ('2', '5', now())", "('1', '11', now())"):
        spark.sql(LOG(values)).createOrReplaceTempView("order_log")
        shop().update(
            configs(bronze=[], silver=[{"source_bronze_table": "order_log"}])
        ).require_success()
    assert_rows(catalog["paid"].read().select("amount"), (11,))
    assert spark.table("paid").count() == 3 and spark.table("orders").count() == 1


@pytest.mark.parametrize("name", ["absent", "no.such.table", "not a name"])
def test_unknown_source_is_rejected(shop, configs, name):
    [result] = (
        shop()
        .dry_run(configs(bronze=[], silver=[], gold=[{"source_tables": [name]}]))
        .collect()
    )
    assert result.problem == f"no valid config builds its source {name}"
