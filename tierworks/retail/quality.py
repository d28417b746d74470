"""Data quality jobs for gold tables: rules, quarantine, null and duplicate checks, and row count reconciliation."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierworks.columns import CURRENT_VERSION_FILTER
from tierworks.config.specs import FAIL, WARN, GoldSpec, Rule
from tierworks.errors import RuleViolation
from tierworks.operators import profile
from tierworks.operators.expectations import get_quarantined_rows
from tierworks.retail.gold_tables import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    select_business_columns,
    build_star_schema,
)
from tierworks.retail.inputs import bronze_log
from tierworks.retail.marts import MATCHES_ON_EITHER_KEY
from tierworks.retail.silver_tables import CUSTOMER_HISTORY, LATEST_SALES
from tierworks.runtime import run_concurrently

logger = logging.getLogger(__name__)

CHECKED_SALES = GoldSpec(
    target="gold_checked_sales",
    description="Order lines with a positive amount and quantity",
    sources=(FACT_SALES.target,),
    rules=(
        Rule("valid_sale_id", "sale_id IS NOT NULL", FAIL),
        Rule("valid_amount", "amount > 0"),
        Rule("valid_quantity", "quantity > 0"),
        Rule("valid_date", "order_date >= DATE '2024-01-01'", WARN),
    ),
)

GATED_DIMENSIONS = (
    replace(
        DIM_CUSTOMERS,
        rules=(Rule("valid_customer_id", "customer_id IS NOT NULL", FAIL),),
    ),
    replace(DIM_PRODUCTS, rules=(Rule("valid_price", "unit_price IS NOT NULL", FAIL),)),
)
GATED_FACTS = replace(FACT_SALES, rules=(Rule("valid_amount", "amount > 0", FAIL),))

CRITICAL_GAPS = {
    "Missing customer_id": "customer_id IS NULL",
    "Missing customer_number": "customer_number IS NULL",
    "Missing both names": "coalesce(first_name, last_name) IS NULL",
}


def sales_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact rows that pass validation and return the row counts recorded for each rule."""
    model = build_star_schema(spark, data_dir)
    model.publish(CHECKED_SALES)
    return model.catalog.rule_history().select(
        "rule_name", "action", "passed_rows", "failed_rows", "kept_rows"
    )


def quarantined_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fact table into a validated table and a quarantine table listing each dropped row's failed rules."""
    model = build_star_schema(spark, data_dir)
    quarantined_df = get_quarantined_rows(
        model.publish(FACT_SALES).read(), CHECKED_SALES.rules
    )
    model.publish(CHECKED_SALES)
    table = model.catalog["gold_quarantined_sales"].replace(
        quarantined_df, comment="Order lines that broke a drop rule"
    )
    return table.read().select(
        "sale_id", "line_item_id", "customer_id", "amount", "quantity", "failed_rules"
    )


def gated_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish three marts with one FAIL rule each, and report their publish status and violation counts."""
    model = build_star_schema(spark, data_dir)
    catalog = model.catalog

    def try_to_publish(spec: GoldSpec) -> None:
        try:
            model.publish(spec)
        except RuleViolation as exc:
            logger.warning("%s", exc)

    run_concurrently(spark, try_to_publish, GATED_DIMENSIONS)
    try_to_publish(GATED_FACTS)
    return catalog.rule_history().select(
        col("table_name").alias("target_table"),
        "rule_name",
        (col("passed_rows") + col("failed_rows")).alias("row_count"),
        col("failed_rows").alias("violations"),
        col("table_name").isin(catalog.names()).alias("published"),
    )


def customer_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls in every column of the customer dimension."""
    return profile.profile_nulls(
        select_business_columns(build_star_schema(spark, data_dir).rows(DIM_CUSTOMERS))
    )


def duplicate_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer IDs and numbers after joining customers to ERP on either key."""
    matches_df = build_star_schema(spark, data_dir).rows(MATCHES_ON_EITHER_KEY)
    return profile.find_duplicate_values(matches_df, ["customer_id", "customer_number"])


def customers_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer dimension rows missing the ID, the customer number, or both first and last name."""
    return profile.count_where(
        build_star_schema(spark, data_dir).rows(DIM_CUSTOMERS), CRITICAL_GAPS
    )


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer and sales tables and return their row counts in each layer for reconciliation."""
    model = build_star_schema(spark, data_dir)
    customers, sales = model.publish_all(CUSTOMER_HISTORY, LATEST_SALES)
    layer_dfs = {
        "Bronze CRM Customers": bronze_log(
            spark, data_dir, CUSTOMER_HISTORY.source
        ).read(),
        "Silver CRM Customers": customers.read().filter(CURRENT_VERSION_FILTER),
        "Gold Dim Customers": model.publish(DIM_CUSTOMERS).read(),
        "Bronze CRM Sales": bronze_log(spark, data_dir, LATEST_SALES.source).read(),
        "Silver CRM Sales": sales.read(),
        "Gold Fact Sales": model.publish(FACT_SALES).read(),
    }
    return profile.row_counts(spark, layer_dfs).toDF("source", "record_count")
