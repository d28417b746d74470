"""Jobs that run individual layers or the full warehouse from the config tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tierworks.config.rows import TARGET_NAME
from tierworks.config.specs import BRONZE, GOLD, SILVER
from tierworks.config.store import ConfigStore, read_configs
from tierworks.functions.parsing import parse_iso_date, parse_decimal, parse_integer
from tierworks.plans.warehouse import Update, Warehouse
from tierworks.retail.feeds import CUSTOMER_FEED, ERP_FEED, SALES_FEED
from tierworks.retail.gold_tables import (
    CUSTOMER_NAME,
    DIM_CUSTOMERS,
    select_business_columns,
    passthrough_columns,
)
from tierworks.retail.inputs import (
    BUSINESS_YEAR_STARTS,
    CURRENT_YEAR_START,
    bronze_log,
    drop_zone,
    build_period_filters,
)
from tierworks.retail.silver_tables import CUSTOMER_HISTORY, ERP_HISTORY
from tierworks.runtime import union_all
from tierworks.sources.archive import belongs_to_feeds
from tierworks.storage.catalog import Catalog

# The account ID is a string in the source files, so cast it before using it as the key.
_CUSTOMER_FLOW = (
    CUSTOMER_FEED,
    ERP_FEED,
    replace(
        CUSTOMER_HISTORY,
        transformations={
            "cst_id": parse_integer("cst_id", "BIGINT"),
            **CUSTOMER_HISTORY.transformations,
        },
    ),
    ERP_HISTORY,
    DIM_CUSTOMERS,
)

_COUNTS = ("row_count", "null_count", "distinct_count")

_RECEIPTS_FOLDER = "landing/store_receipts/"
_RECEIPTS = {
    BRONZE: "dwh.bronze.store_receipts",
    SILVER: "dwh.silver.store_receipts",
    GOLD: "gold_store_receipts",
}


def full_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the source files and the three config tables, and profile every table."""
    return _update_from_files(spark, data_dir).profile()


def yearly_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental update per business year and return the table row counts after each.

    Each update ingests and merges only the new files, but produces the same result as a full rebuild.
    """
    catalog = Catalog.scratch(spark)
    zone = drop_zone(spark, data_dir)
    count_dfs = []
    for update_number, arrival_filter in enumerate(
        build_period_filters(BUSINESS_YEAR_STARTS, "arrived_at"), 1
    ):
        update = Warehouse(catalog, zone.restore(arrival_filter)).update(
            read_configs(spark, data_dir)
        )
        count_dfs.append(
            update.row_counts().select(lit(update_number).alias("update_number"), "*")
        )
    return union_all(count_dfs)


def update_after_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental update where only sales files are new, and flag the marts that were ``rebuilt``.

    The second update reopens the warehouse, so it detects stale marts from the stored tables alone.
    """
    _, is_current_year = build_period_filters([CURRENT_YEAR_START], "arrived_at")
    catalog = Catalog.scratch(spark)
    configs = read_configs(spark, data_dir)
    zone = drop_zone(spark, data_dir).restore(
        ~(belongs_to_feeds(SALES_FEED) & is_current_year)
    )
    Warehouse(catalog, zone).update(configs)
    update = Warehouse(Catalog(spark, catalog.root), zone.restore()).update(configs)
    was_rebuilt = col("target_table").isin(*update.written).alias("rebuilt")
    return update.profile([GOLD]).select(
        "target_table", "column_name", was_rebuilt, *_COUNTS
    )


def activate_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activate the valid draft configs in an existing warehouse, and profile all tables after the next update.

    New tables are fully backfilled from their sources, while existing tables resume incrementally.
    """
    is_prior_year, _ = build_period_filters([CURRENT_YEAR_START], "arrived_at")
    warehouse = Warehouse(
        Catalog.scratch(spark), drop_zone(spark, data_dir).restore(is_prior_year)
    )
    warehouse.configs.copy_from(read_configs(spark, data_dir))
    warehouse.update()
    is_new = (~col("target_table").isin(warehouse.catalog.names())).alias("is_new")
    warehouse.activate_drafts()
    warehouse.zone.restore()
    return (
        warehouse.update()
        .profile()
        .select("layer", "target_table", "column_name", is_new, *_COUNTS)
    )


def rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and count passed and failed rows per table and rule, to show where data is dropped."""
    history_df = _update_from_files(spark, data_dir).catalog.rule_history()
    agg_exprs = (F.sum(name).alias(name) for name in ("passed_rows", "failed_rows"))
    return history_df.groupBy("table_name", "rule_name", "action").agg(*agg_exprs)


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and merge the bronze logs according to the silver config, and profile every target."""
    return _update_from_logs(spark, data_dir, [SILVER]).profile().drop("layer")


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver targets, then the configured gold marts in dependency order, and profile the marts."""
    return (
        _update_from_logs(spark, data_dir, [SILVER, GOLD]).profile([GOLD]).drop("layer")
    )


def dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every config row, including drafts, and report why any cannot be built. No data is loaded."""
    warehouse = Warehouse(Catalog.scratch(spark), drop_zone(spark, data_dir))
    return warehouse.dry_run(read_configs(spark, data_dir)).drop("is_active")


def customer_dimension_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the CRM and ERP files via the bronze, staging and history tables."""
    zone = drop_zone(spark, data_dir).restore(belongs_to_feeds(CUSTOMER_FEED, ERP_FEED))
    update = (
        Warehouse(Catalog.scratch(spark), zone, specs=_CUSTOMER_FLOW)
        .update(configs={})
        .require_success()
    )
    return select_business_columns(update.catalog[DIM_CUSTOMERS.target].read())


def onboard_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboard the store receipts feed with one config row per layer, and return its validated mart."""
    file_filter = belongs_to_feeds(CUSTOMER_FEED, ERP_FEED) | col(
        "file_path"
    ).startswith(_RECEIPTS_FOLDER)
    warehouse = Warehouse(
        Catalog.scratch(spark),
        drop_zone(spark, data_dir).restore(file_filter),
        specs=_CUSTOMER_FLOW,
    )
    _register_receipts(warehouse.configs.copy_from(read_configs(spark, data_dir)))
    configs = warehouse.configs.read()
    new_configs = {
        layer: df.filter(expr(TARGET_NAME[layer]) == _RECEIPTS[layer])
        for layer, df in configs.items()
    }
    warehouse.update(new_configs).require_success()
    return select_business_columns(warehouse.catalog[_RECEIPTS[GOLD]].read())


def _register_receipts(configs: ConfigStore) -> None:
    configs.register(
        BRONZE,
        dwh_file="dwh",
        table_name="store_receipts",
        source_path=_RECEIPTS_FOLDER,
        stored_columns="sale_id, customer_id, sale_date, amount",
        data_quality_rules="sale_id",
    )
    configs.register(
        SILVER,
        source_bronze_table=_RECEIPTS[BRONZE],
        target_silver_table=_RECEIPTS[SILVER],
        staging_table_name="store_receipts_silver_staging",
        cdc_keys=["sale_id"],
        transformations={
            "customer_id": parse_integer("customer_id", "BIGINT"),
            "sale_date": parse_iso_date("sale_date"),
            "amount": parse_decimal("amount"),
        },
    )
    configs.register(
        GOLD,
        target_gold_table=_RECEIPTS[GOLD],
        description="Paid store receipts of known customers",
        source_tables=[_RECEIPTS[SILVER], DIM_CUSTOMERS.target],
        join_config={"using": ["customer_id"]},
        column_selections={
            **passthrough_columns("sale_id", "sale_date"),
            "customer_name": CUSTOMER_NAME,
            "total_amount": "amount",
        },
        data_quality_checks=[{"name": "valid_amount", "condition": "total_amount > 0"}],
    )


def _update_from_files(spark: SparkSession, data_dir: str) -> Update:
    return Warehouse(
        Catalog.scratch(spark), drop_zone(spark, data_dir).restore()
    ).update(read_configs(spark, data_dir))


def _update_from_logs(spark: SparkSession, data_dir: str, layers: list[str]) -> Update:
    warehouse = Warehouse(
        Catalog.scratch(spark), external=partial(bronze_log, spark, data_dir)
    )
    return warehouse.update(read_configs(spark, data_dir, layers))
