"""Audit jobs for the bronze logs, covering ingested files, rescued data and raw value profiling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierworks.columns import BRONZE_SYSTEM_COLUMNS, FILE_TIME, without
from tierworks.functions.parsing import parse_decimal
from tierworks.operators import audit, profile
from tierworks.retail.gold_tables import DIM_PRODUCTS, select_business_columns
from tierworks.retail.inputs import bronze_log, read_bronze_logs
from tierworks.retail.silver_tables import (
    CUSTOMER_HISTORY,
    ERP_HISTORY,
    LATEST_SALES,
    LATEST_WEB_ORDERS,
    SALES_COLUMNS,
)
from tierworks.runtime import union_all

# Cast expressions that the warehouse applies to the raw string columns of each bronze log.
TYPED_COLUMNS = {
    "crm_customer": {
        "cst_create_date": CUSTOMER_HISTORY.transformations["cst_create_date"]
    },
    "erp_customer": {"bdate": ERP_HISTORY.transformations["birthday"]},
    "crm_products": {"unit_price": DIM_PRODUCTS.selections["unit_price"]},
    "crm_sales": LATEST_SALES.transformations,
    "crm_web_orders": {
        "sls_amount": parse_decimal("sls_amount"),
        "sls_create_date": LATEST_WEB_ORDERS.transformations["order_date"],
    },
}


def rescued_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rescued fields in each bronze log to help decide which to add to the schema."""
    return audit.summarize_rescued_fields(
        _read_ingestion_metadata(spark, data_dir), ["table_name"]
    )


def recovered_sales_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover amounts rescued because of a header case mismatch, and promote the sales channel to a column."""
    recovered_df = audit.recover_rescued_fields(
        _read_sales_log(spark, data_dir), refill="sls_sales", promote=["sls_channel"]
    )
    return recovered_df.select(
        *LATEST_SALES.keys, FILE_TIME, "sls_sales", "was_recovered", "sls_channel"
    )


def loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingested file's row count, rescued row count and whether it arrived out of order."""
    return audit.summarize_loaded_files(
        _read_ingestion_metadata(spark, data_dir), ["table_name"]
    )


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's latency from file write to ingestion, showing how long its metrics may still change."""
    return audit.summarize_load_delays(
        _read_ingestion_metadata(spark, data_dir), ["table_name"]
    )


def sales_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with the same key and file timestamp, where deduplication relies on the tiebreaker."""
    keys = LATEST_SALES.keys
    return audit.find_key_conflicts(
        _read_sales_log(spark, data_dir), keys, without(SALES_COLUMNS, keys)
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in each typed column that become null when cast."""
    return _map_and_union_logs(
        spark,
        data_dir,
        lambda name, df: profile.count_cast_failures(df, TYPED_COLUMNS[name]),
    )


def column_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each business column to help choose CDC keys and partition columns."""
    return _map_and_union_logs(
        spark,
        data_dir,
        lambda name, df: profile.estimate_cardinality(select_business_columns(df)),
    )


def hot_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed join keys: customer and product IDs that account for at least 1% of the sales log."""
    return profile.find_frequent_values(
        _read_sales_log(spark, data_dir), ["sls_cust_id", "sls_prd_id"], share=0.01
    )


def _read_sales_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_log(spark, data_dir, LATEST_SALES.source).read()


def _read_ingestion_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return _map_and_union_logs(
        spark, data_dir, lambda name, df: df.select(*BRONZE_SYSTEM_COLUMNS)
    )


def _map_and_union_logs(
    spark: SparkSession, data_dir: str, look: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    logs = read_bronze_logs(spark, data_dir)
    return union_all(
        look(name, df).select(lit(name).alias("table_name"), "*")
        for name, df in logs.items()
    )
