"""Maintenance jobs for the warehouse's config rows, catalog and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierworks.columns import FILE_TIME, without
from tierworks.config.rows import TARGET_NAME
from tierworks.config.specs import BRONZE, GOLD, SILVER
from tierworks.config.store import ConfigStore, list_active_configs, read_configs
from tierworks.functions.parsing import literal
from tierworks.plans.batch import TableSpec
from tierworks.plans.lineage import compute_lineage_closure
from tierworks.retail.gold_tables import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    SALES_SUMMARY,
    select_business_columns,
    build_star_schema,
)
from tierworks.retail.inputs import TODAY, bronze_log, split_at_current_year
from tierworks.retail.silver_tables import (
    CUSTOMER_COLUMNS,
    CUSTOMER_HISTORY,
    ERP_HISTORY,
    LATEST_SALES,
)
from tierworks.runtime import run_concurrently
from tierworks.storage import dml
from tierworks.storage.catalog import Catalog, layer_properties

# Pending silver config edits, keyed by staging table name. None deletes the row.
SILVER_CONFIG_EDITS = {
    "products_silver_staging": {"is_active": "false"},
    "erp_latest_silver_staging": {"is_active": "true"},
    "sales_by_day_silver_staging": {"column_mappings": "'{}'"},
    "ledger_silver_staging": None,
}

IMPLAUSIBLE_ORDER_DATE = f"sls_order_dt < DATE '2000-01-01' OR sls_order_dt > {TODAY}"
PAST_RETENTION = "sls_order_dt < DATE '2024-01-01'"


def active_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active configs that the next update will build, by layer."""
    return list_active_configs(read_configs(spark, data_dir))


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the downstream lineage of each source folder and table, for impact analysis and cycle detection."""
    return compute_lineage_closure(read_configs(spark, data_dir))


def register_missing_silver_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a silver config row for each bronze table without one, using defaults and the next identity value."""
    configs = read_configs(spark, data_dir, [BRONZE, SILVER])
    table = (
        ConfigStore(Catalog.scratch(spark))
        .copy_from({SILVER: configs[SILVER]})
        .table(SILVER)
    )
    names_df = configs[BRONZE].selectExpr(
        f"{TARGET_NAME[BRONZE]} AS source_bronze_table",
        "concat(dwh_file, '.silver.', table_name) AS target_silver_table",
    )
    dml.insert(
        table, names_df.dropna().distinct(), unless_present=["source_bronze_table"]
    )
    return table.read().select(
        "config_id",
        *names_df.columns,
        "staging_table_name",
        "scd_type",
        "is_active",
        "layer",
    )


def edit_silver_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending edits to a stored copy of the silver config, one commit each, and flag the updated rows."""
    store = ConfigStore(Catalog.scratch(spark)).copy_from(
        read_configs(spark, data_dir, [SILVER])
    )
    before_df = (
        store.table(SILVER)
        .read()
        .selectExpr("config_id", "updated_date AS earlier_update")
    )
    for staging_name, assignments in SILVER_CONFIG_EDITS.items():
        condition = f"staging_table_name = {literal(staging_name)}"
        if assignments is None:
            store.delete(SILVER, condition)
        else:
            store.update(SILVER, condition, assignments)
    was_updated = "updated_date IS DISTINCT FROM earlier_update AS was_updated"
    edited_df = store.table(SILVER).read().join(before_df, "config_id")
    return edited_df.selectExpr(
        "config_id", "staging_table_name", "column_mappings", "is_active", was_updated
    )


def retire_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two marts, retire one of them and one that was never built, and return the resulting gold config."""
    model = build_star_schema(spark, data_dir)
    model.publish_all(SALES_SUMMARY, DIM_PRODUCTS)
    store = ConfigStore(model.catalog).copy_from(read_configs(spark, data_dir, [GOLD]))
    for name in (SALES_SUMMARY.target, "gold_large_lines"):
        store.retire(GOLD, name)
    exists = col("target_gold_table").isin(model.catalog.names()).eqNullSafe(True)
    return (
        store.table(GOLD)
        .read()
        .select(
            "config_id", "target_gold_table", "is_active", exists.alias("table_exists")
        )
    )


def describe_customer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer tables and return their catalog metadata: columns, layer and storage statistics."""
    model = build_star_schema(spark, data_dir)
    catalog = model.catalog
    staged = model.staged(CUSTOMER_HISTORY).select(*CUSTOMER_COLUMNS, FILE_TIME)
    catalog[CUSTOMER_HISTORY.staging].replace(
        staged, comment="Cleansed CRM rows", properties=layer_properties(SILVER)
    )

    def publish(spec: TableSpec) -> None:
        table = catalog[spec.target.rsplit(".", 1)[-1]]
        df = select_business_columns(model.rows(spec))
        table.replace(
            df, comment=spec.description, properties=layer_properties(spec.layer)
        )

    run_concurrently(spark, publish, (CUSTOMER_HISTORY, ERP_HISTORY, DIM_CUSTOMERS))
    is_staging = (
        col("table_name").isin(catalog.names("*_silver_staging")).alias("is_staging")
    )
    storage_columns = ("row_count", "file_count", "size_bytes")
    metadata_df = catalog.describe()
    return metadata_df.select(
        *without(metadata_df.columns, storage_columns), is_staging, *storage_columns
    )


def reject_implausible_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """In the stored sales table, move order dates before 2000 or in the future into ``rejected_order_dt``."""
    model = build_star_schema(spark, data_dir)
    df = select_business_columns(model.rows(LATEST_SALES)).withColumn(
        "rejected_order_dt", lit(None).cast("date")
    )
    table = model.catalog[LATEST_SALES.target].replace(df)
    dml.update_where(
        table,
        IMPLAUSIBLE_ORDER_DATE,
        {"sls_order_dt": "NULL", "rejected_order_dt": "sls_order_dt"},
    )
    return table.read()


def purge_old_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete order lines dated before 2024 from the stored sales table. Lines with a null order date are retained."""
    model = build_star_schema(spark, data_dir)
    table = model.catalog[LATEST_SALES.target].replace(
        select_business_columns(model.rows(LATEST_SALES))
    )
    dml.delete_where(table, PAST_RETENTION)
    return table.read()


def assign_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate keys to customers across two loads. A key never changes once it is stored."""
    table = Catalog.scratch(spark)["customer_keys"].create(
        "customer_id bigint, customer_key bigint, load_number int",
        comment="Surrogate keys of the customer accounts",
        properties=dml.generated_column_properties(identity="customer_key"),
    )
    log_df = bronze_log(spark, data_dir, CUSTOMER_HISTORY.source).read()
    for load_number, load_df in enumerate(split_at_current_year(log_df), 1):
        customers_df = (
            load_df.selectExpr("cst_id AS customer_id", f"{load_number} AS load_number")
            .dropna()
            .distinct()
        )
        dml.insert(
            table,
            customers_df,
            order_by=["customer_id"],
            unless_present=["customer_id"],
        )
    return table.read()
