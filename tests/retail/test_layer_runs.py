"""Compare layer and full-warehouse runs with a row-by-row reference model of the same configs."""

from collections import Counter
from datetime import UTC, datetime

from tests.support import models
from tests.support.compare import to_multiset, read_input_rows, collect_records
from tierworks.retail import runs
from tierworks.retail.inputs import read_bronze_logs

JULY_2024, JULY_2025, END_OF_TIME = (
    datetime(year, 7, 1, tzinfo=UTC) for year in (2024, 2025, 9999)
)
INVALID_DRAFTS = {
    *("receipts_trial", "erp_depots", "price_sheets"),
    *(
        "sales_by_day",
        "product_labels",
        "erp_codes",
        "accounts",
        "customer_previous",
        "ledger",
        "web_log",
    ),
    *(
        "gold_single_customers",
        "gold_open_lines",
        "gold_line_products",
        "gold_priced_products",
        "gold_categories",
    ),
    *("gold_price_list", "gold_placeholder", "gold_budget", "gold_outlook"),
}


def config_rows(data_dir, layer, with_drafts=False):
    rows = read_input_rows(data_dir, f"{layer}_config")
    names = (
        row.get(f"target_{layer}_table", row.get("table_name")).split(".")[-1]
        for row in rows
    )
    return (
        [
            {**row, "is_active": name not in INVALID_DRAFTS}
            for row, name in zip(rows, names)
        ]
        if with_drafts
        else rows
    )


def build_layers_from_files(
    spark, data_dir, arrived_before=END_OF_TIME, with_drafts=False
):
    files = [
        file
        for file in read_input_rows(data_dir, "landing_files")
        if file["arrived_at"] < arrived_before
    ]
    bronze = models.bronze_tables(
        spark, config_rows(data_dir, "bronze", with_drafts), files
    )
    return build_layers_from_bronze(spark, data_dir, bronze, with_drafts)


def build_layers_from_logs(spark, data_dir):
    unused_cols = ("_rescued_data", "ingest_timestamp", "source_metadata")
    logs = {
        f"dwh.bronze.{name}": df.drop(*unused_cols)
        for name, df in read_bronze_logs(spark, data_dir).items()
    }
    return build_layers_from_bronze(spark, data_dir, logs)


def build_layers_from_bronze(spark, data_dir, bronze, with_drafts=False):
    silver = models.silver_tables(
        spark, config_rows(data_dir, "silver", with_drafts), bronze
    )
    gold = models.gold_tables(spark, config_rows(data_dir, "gold", with_drafts), silver)
    return {"bronze": bronze, "silver": silver, "gold": gold}


def test_silver_layer(spark, data_dir):
    expected = Counter(
        models.profile(build_layers_from_logs(spark, data_dir)["silver"])
    )
    assert to_multiset(runs.silver_layer(spark, data_dir)) == expected


def test_gold_layer(spark, data_dir):
    expected = Counter(models.profile(build_layers_from_logs(spark, data_dir)["gold"]))
    assert to_multiset(runs.gold_layer(spark, data_dir)) == expected


def test_full_update(spark, data_dir):
    layers = build_layers_from_files(spark, data_dir)
    expected = Counter(
        (layer, *stats)
        for layer, tables in layers.items()
        for stats in models.profile(tables)
    )
    assert to_multiset(runs.full_update(spark, data_dir)) == expected


def test_each_yearly_update_matches_full_rebuild(spark, data_dir):
    expected = Counter(
        (run_number, layer, name, df.count())
        for run_number, cutoff in enumerate((JULY_2024, JULY_2025, END_OF_TIME), 1)
        for layer, tables in build_layers_from_files(spark, data_dir, cutoff).items()
        for name, df in tables.items()
    )
    assert to_multiset(runs.yearly_updates(spark, data_dir)) == expected


def test_new_sales_rebuild_only_dependent_marts(spark, sample_dir):
    sales_marts = {
        "gold_fact_sales",
        "gold_sales_summary",
        "gold_enriched_sales",
        "gold_large_lines",
    }
    profile = models.profile(build_layers_from_files(spark, sample_dir)["gold"])
    expected = Counter(
        (table, name, table in sales_marts, *counts) for table, name, *counts in profile
    )
    assert to_multiset(runs.update_after_new_sales(spark, sample_dir)) == expected


def test_activated_drafts_backfill_previously_loaded_data(spark, sample_dir):
    baseline, layers = (
        build_layers_from_files(spark, sample_dir, with_drafts=drafts)
        for drafts in (False, True)
    )
    expected = Counter(
        (layer, table, name, table not in baseline[layer], *counts)
        for layer, tables in layers.items()
        for table, name, *counts in models.profile(tables)
    )
    assert to_multiset(runs.activate_drafts(spark, sample_dir)) == expected


def test_rule_outcomes_match_row_counts_in_each_layer(spark, odd_dir):
    outcomes = {
        (row["table_name"], row["rule_name"]): (row["passed_rows"], row["failed_rows"])
        for row in collect_records(runs.rule_outcomes(spark, odd_dir))
    }
    files = read_input_rows(odd_dir, "landing_files")
    layers = build_layers_from_files(spark, odd_dir)
    source_count = sum(
        len(models.parse_file(file, "csv"))
        for file in models.list_source_files(files, "landing/crm_customer/")
    )
    ids = [
        models.whole_number(row["cst_id"])
        for row in collect_records(layers["bronze"]["dwh.bronze.crm_customer"])
    ]
    names = [
        row["full_name"]
        for row in collect_records(layers["gold"]["gold_current_customers"])
    ]
    assert outcomes["dwh.bronze.crm_customer", "valid_id"] == (
        len(ids),
        source_count - len(ids),
    )
    assert outcomes["crm_customer_silver_staging", "has_id"] == (
        len(ids) - ids.count(None),
        ids.count(None),
    )
    assert outcomes["gold_current_customers", "has_name"] == (
        len(names) - names.count(None),
        names.count(None),
    )


def test_dry_run_flags_exactly_the_invalid_drafts(spark, data_dir):
    results = collect_records(runs.dry_run(spark, data_dir))
    assert len(results) == sum(
        len(read_input_rows(data_dir, f"{layer}_config"))
        for layer in ("bronze", "silver", "gold")
    )
    assert all(result["is_valid"] == (result["problem"] is None) for result in results)
    assert {
        result["target_table"].split(".")[-1]
        for result in results
        if not result["is_valid"]
    } == INVALID_DRAFTS
