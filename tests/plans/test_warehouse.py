"""Tests that updates build tables in dependency order, isolate failures and resume after an interruption."""

import pytest

from tests.support.compare import assert_rows
from tests.support.faults import SimulatedCrash, run_with_crashes, stopping_at
from tierworks import ConfigError, TierworksError
from tierworks.plans.lineage import compute_lineage_closure
from tierworks.storage import dml

REVENUE_CONFIG = {
    "target_gold_table": "revenue",
    "source_tables": ["paid"],
    "aggregations": {"amount": "sum(amount)"},
    "column_selections": None,
}
FAIL_CHECKS = [{"name": "is_paid", "condition": "amount > 0", "action": "FAIL"}]


def read_amounts(catalog, table_name):
    return sorted(row.amount for row in catalog[table_name].read().collect())


def test_files_propagate_to_marts_regardless_of_config_order(
    warehouse, configs, catalog, deliver
):
    config_tables = configs(gold=[REVENUE_CONFIG, {}])
    warehouse().update(config_tables).require_success()
    deliver("landing/orders/newer.csv", "amount,id\n7,2\n", day=11)
    deliver("landing/orders/older.csv", "id,amount\n1,999\n3,1\n", day=1)
    update = warehouse().update(config_tables)
    assert read_amounts(catalog, "revenue") == [18]
    assert_rows(
        update.row_counts(),
        ("bronze", "shop.bronze.orders", 5),
        ("silver", "orders", 3),
        ("gold", "paid", 3),
        ("gold", "revenue", 1),
    )
    changes_df = (
        warehouse().changes("orders", starting_version=2).drop("_commit_version")
    )
    assert_rows(
        changes_df,
        ("2", None, "update_preimage"),
        ("2", 7, "update_postimage"),
        ("3", 1, "insert"),
    )


def test_update_recovers_from_crash_at_any_commit(warehouse, configs, catalog):
    assert run_with_crashes(lambda: warehouse().update(configs())) >= 16
    assert read_amounts(catalog, "paid") == [10]
    assert (
        catalog["shop.bronze.orders"].read().count()
        == catalog["orders_silver_staging"].read().count()
        == 2
    )


def test_mart_is_rebuilt_only_when_it_may_be_stale(warehouse, configs, deliver):
    date_dependent_config = {
        "target_gold_table": "aged",
        "filters": ["amount <\nyear(CURRENT_DATE)"],
    }
    version_history = [
        warehouse()
        .update(configs(gold=[{}, date_dependent_config, REVENUE_CONFIG]))
        .versions
    ]

    def update_and_get_rebuilt(paid_overrides, **options):
        version_history.append(
            warehouse()
            .update(
                configs(gold=[paid_overrides, date_dependent_config, REVENUE_CONFIG]),
                **options
            )
            .versions
        )
        return {
            name
            for name, _ in version_history[-1].items() - version_history[-2].items()
        }

    assert update_and_get_rebuilt({}) == {"aged"}
    assert update_and_get_rebuilt({}, full_refresh=["revenue"]) == {"aged", "revenue"}
    assert update_and_get_rebuilt({"filters": ["amount > 1"]}) == {
        "aged",
        "paid",
        "revenue",
    }
    deliver("landing/orders/nothing.csv", "id,amount\n")
    assert update_and_get_rebuilt({"filters": ["amount > 1"]}) == {
        "aged",
        "shop.bronze.orders",
    }
    deliver("landing/orders/next.csv", "id,amount\n3,30\n")
    assert (
        update_and_get_rebuilt({"filters": ["amount > 1"]}) == version_history[0].keys()
    )


def test_fail_rule_violation_blocks_only_its_table_and_downstream_tables(
    warehouse, configs, catalog, deliver
):
    warehouse().update(configs())
    deliver("landing/orders/next.csv", "id,amount\n3,30\n")
    update = warehouse().update(
        configs(
            gold=[
                {"data_quality_checks": FAIL_CHECKS},
                REVENUE_CONFIG,
                {"target_gold_table": "lax"},
            ]
        )
    )
    assert dict(update.problems) == {
        "paid": "paid was not written: 1 rows break rule is_paid",
        "revenue": "its source paid was not built",
    }
    assert (read_amounts(catalog, "paid"), read_amounts(catalog, "lax")) == (
        [10],
        [10, 30],
    )
    with pytest.raises(TierworksError, match="is_paid"):
        update.require_success()


def test_runtime_expression_error_is_reported_and_recoverable(
    warehouse, configs, catalog
):
    update = warehouse().update(
        configs(silver=[{"transformations": {"amount": "CAST(amount AS INT)"}}])
    )
    assert "CAST_INVALID_INPUT" in dict(update.problems)["orders"]
    assert_rows(
        update.report().filter("is_built").select("target_table"),
        ("shop.bronze.orders",),
    )
    fixed_configs = configs(
        silver=[{"transformations": {"amount": "try_cast(amount AS DOUBLE)"}}]
    )
    warehouse().update(fixed_configs).require_success()
    assert read_amounts(catalog, "paid") == [10]


@pytest.mark.parametrize("refreshed", ["orders", "shop.bronze.orders"])
def test_full_refresh_applies_changed_config_to_all_rows(
    warehouse, configs, catalog, refreshed
):
    warehouse().update(configs())
    cents_configs = configs(
        silver=[{"transformations": {"amount": "try_cast(amount AS BIGINT) * 100"}}]
    )
    warehouse().update(cents_configs, full_refresh=[refreshed]).require_success()
    assert read_amounts(catalog, "paid") == [1000]
    assert catalog["orders_silver_staging"].read().count() == 2


def test_full_refresh_reads_current_bronze_snapshot_and_replaces_tables_atomically(
    warehouse, configs, catalog, deliver
):
    warehouse().update(configs())
    dml.delete_where(catalog["shop.bronze.orders"], "id = '1'")
    dml.update_where(catalog["shop.bronze.orders"], "id = '2'", {"amount": "'20'"})
    initial_version = catalog["orders"].current().version
    with pytest.raises(SimulatedCrash), stopping_at(7):
        warehouse().update(configs(), full_refresh=["orders"])
    assert_rows(catalog["orders"].read().select("id", "amount"), ("1", 10), ("2", None))
    assert warehouse().update(configs()).versions[
        "orders"
    ] == initial_version + 1 and read_amounts(catalog, "orders") == [20]
    deliver("landing/orders/next.csv", "id,amount\n3,30\n")
    warehouse().update(configs())
    assert (
        read_amounts(catalog, "paid")
        == read_amounts(catalog, "orders_silver_staging")
        == [20, 30]
    )


@pytest.mark.parametrize(
    "condition",
    ["_rescued_data IS NULL", "_rescued_data IS NULL OR ingest_timestamp IS NULL"],
)
def test_system_column_filter_applies_to_both_join_sources(
    warehouse, configs, catalog, deliver, condition
):
    deliver("landing/orders/next.csv", "id,amount,extra\n3,10,x\n")
    self_join_config = {
        "source_tables": ["orders", "orders"],
        "join_config": {"condition": "t1.amount = t2.amount"},
        "filters": [condition],
        "column_selections": {"one": "t1.id", "other": "t2.id"},
        "data_quality_checks": [],
    }
    warehouse().update(configs(gold=[self_join_config])).require_success()
    assert_rows(catalog["paid"].read().select("one", "other"), ("1", "1"))


def test_changing_bronze_partition_columns_requires_full_refresh(
    warehouse, configs, catalog
):
    warehouse().update(configs(silver=[], gold=[]))
    partitioned_configs = configs(bronze=[{"partition_cols": "id"}], silver=[], gold=[])
    assert (
        "needs a full refresh"
        in dict(warehouse().update(partitioned_configs).problems)["shop.bronze.orders"]
    )
    warehouse().update(
        partitioned_configs, full_refresh=["shop.bronze.orders"]
    ).require_success()
    assert catalog["shop.bronze.orders"].current().partition_by == ["id"]


def test_append_only_mart_retains_rows_across_crashes_and_lookup_refreshes(
    warehouse, configs, catalog, deliver
):
    append_only_config = {
        "table_type": "STREAMING_TABLE",
        "append_only": True,
        "source_tables": ["shop.bronze.orders", "orders"],
        "join_config": {"condition": "t1.id = t2.id"},
        "column_selections": {"amount": "t2.amount"},
    }
    warehouse().update(configs(gold=[append_only_config])).require_success()
    deliver("landing/orders/correction.csv", "id,amount\n1,11\n")
    warehouse().update(configs(gold=[]))
    assert (
        run_with_crashes(lambda: warehouse().update(configs(gold=[append_only_config])))
        >= 2
    )
    warehouse().update(configs(gold=[append_only_config]), full_refresh=["orders"])
    assert read_amounts(catalog, "paid") == [10, 11]
    results_df = warehouse().dry_run(
        configs(gold=[{**append_only_config, "source_tables": ["orders", "orders"]}])
    )
    assert "needs a bronze table" in results_df.filter("NOT is_valid").first().problem


def test_mart_stays_readable_when_source_refresh_fails(warehouse, configs, catalog):
    warehouse().update(configs())
    failing_configs = configs(
        silver=[{"transformations": {"amount": "CAST(amount AS INT)"}}]
    )
    assert warehouse().update(failing_configs, full_refresh=["orders"]).problems
    assert read_amounts(catalog, "paid") == [10]


def test_full_refresh_of_unknown_table_raises_without_writing(
    warehouse, configs, catalog
):
    with pytest.raises(ConfigError, match="odrers"):
        warehouse().update(configs(), full_refresh=["odrers"])
    assert catalog.names() == []


def test_streaming_mart_appends_only_when_equivalent_to_full_rebuild(
    warehouse, configs, catalog, deliver
):
    streaming_config = {"table_type": "STREAMING_TABLE"}
    raw_config = {
        **streaming_config,
        "target_gold_table": "raw",
        "source_tables": ["shop.bronze.orders"],
        "data_quality_checks": [],
    }
    warehouse().update(configs(gold=[streaming_config, raw_config]))
    deliver("landing/orders/correction.csv", "id,amount\n1,11\n")
    warehouse().update(configs(gold=[streaming_config, raw_config]))
    assert (catalog["paid"].latest().operation, read_amounts(catalog, "paid")) == (
        "replace",
        [11],
    )
    assert (catalog["raw"].latest().operation, read_amounts(catalog, "raw")) == (
        "append",
        ["10", "11", "n/a"],
    )


def test_retired_mart_is_not_recreated(warehouse, configs, catalog):
    shop = warehouse()
    shop.configs.copy_from(configs())
    shop.update()
    shop.configs.retire("gold", "paid")
    warehouse().update().require_success()
    assert catalog["orders"].exists() and not catalog["paid"].exists()


def test_active_configs_with_duplicate_or_missing_targets_build_nothing(
    warehouse, configs, catalog
):
    update = warehouse().update(configs(bronze=[{}, {}, {"table_name": None}]))
    assert [target for target, _ in update.problems] == [
        *["shop.bronze.orders"] * 2,
        None,
        "orders",
        "paid",
    ]
    assert (
        catalog.names() == []
        and update.profile().isEmpty()
        and update.row_counts().isEmpty()
    )


def test_target_cannot_overwrite_config_table(warehouse, configs):
    shop = warehouse()
    shop.configs.copy_from(configs(gold=[{"target_gold_table": "gold_config"}]))
    assert [target for target, _ in shop.update().problems] == ["gold_config"]
    assert shop.configs.table("gold").read().first().target_gold_table == "gold_config"


def test_lineage_spans_landing_directory_to_final_mart(configs):
    downstream_df = (
        compute_lineage_closure(configs(gold=[{}, REVENUE_CONFIG]))
        .filter("upstream = 'landing/orders/'")
        .drop("upstream")
    )
    assert_rows(
        downstream_df,
        ("shop.bronze.orders", 1),
        ("orders", 2),
        ("paid", 3),
        ("revenue", 4),
    )
