"""Test that the catalog lists, describes and queries stored tables, regardless of their names."""

import pytest

from tests.support.compare import assert_rows, collect_records
from tierworks import Catalog, Rule
from tierworks.runtime import SHARED_FOLDER_SETTING, materialize, get_shared_folder
from tierworks.storage.task_files import resolve_filesystem

EDGE_CASE_NAMES = ["../up", "_hidden", "a b+c%20[*]", "dwh.silver.Café"]


def test_edge_case_names_map_to_separate_tables_within_catalog(spark, catalog):
    for count, name in enumerate(EDGE_CASE_NAMES):
        catalog[name].replace(spark.range(count), [Rule("positive", "id > 0")])
    reopened = Catalog(spark, catalog.root)
    assert (reopened.names(), reopened.names("dwh.*")) == (
        EDGE_CASE_NAMES,
        EDGE_CASE_NAMES[-1:],
    )
    assert_rows(
        reopened.rule_history().select("table_name", "passed_rows"),
        *zip(EDGE_CASE_NAMES, (0, 0, 1, 2)),
    )


def test_empty_catalog(catalog):
    assert catalog.names() == []
    assert catalog.describe().isEmpty() and catalog.rule_history().isEmpty()


def test_describe_reflects_stored_tables(frame, catalog):
    df = frame("id long, price decimal(10,2)", (1, None), (2, None))
    catalog["prices"].replace(
        df, partition_by=["id"], comment="List prices", properties={"layer": "gold"}
    )
    catalog["gone"].replace(df).drop()
    [details] = collect_records(catalog.details())
    assert (details["comment"], details["partition_by"], details["file_count"]) == (
        "List prices",
        ["id"],
        2,
    )
    assert_rows(
        catalog.describe().filter("size_bytes > 0").drop("size_bytes"),
        ("prices", 1, "id", "bigint", "gold", 2, 2),
        ("prices", 2, "price", "decimal(10,2)", "gold", 2, 2),
    )


def test_sql_reads_current_table_version(spark, catalog):
    table = catalog["dwh.gold.lines"]
    query = "SELECT count(*) FROM `dwh.gold.lines`"
    for count in (2, 3):
        table.replace(spark.range(count))
        assert_rows(catalog.sql(query), (count,))
    assert not spark.catalog.tableExists("`dwh.gold.lines`")


def test_sql_preserves_existing_temp_view(spark, catalog):
    catalog["mine"].replace(spark.range(2))
    spark.range(5).createTempView("mine")
    assert catalog.sql(
        "SELECT * FROM mine"
    ).count() == 5 and spark.catalog.dropTempView("mine")


def test_resolve_filesystem_rejects_path_without_scheme():
    with pytest.raises(ValueError, match="which file system"):
        resolve_filesystem("/scratch/drop")


def test_scratch_data_uses_configured_shared_folder(spark, tmp_path, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    spark.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    try:
        assert Catalog.scratch(spark).root.startswith(f"file:{tmp_path}/")
        assert all(
            str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
        )
    finally:
        spark.conf.unset(SHARED_FOLDER_SETTING)


def test_cluster_does_not_fall_back_to_local_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)
