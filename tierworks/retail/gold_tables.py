"""Retail star schema: customer and product dimensions, sales fact tables and their aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tierworks.columns import CURRENT_VERSION_FILTER, SYSTEM_COLUMNS
from tierworks.config.specs import GoldSpec, Join, Rule
from tierworks.functions.parsing import parse_decimal
from tierworks.plans.batch import BatchModel
from tierworks.retail.inputs import bronze_log
from tierworks.retail.silver_tables import (
    CUSTOMER_HISTORY,
    ERP_HISTORY,
    LATEST_PRODUCTS,
    LATEST_SALES,
)

CUSTOMER_NAME = "first_name || ' ' || last_name"
SINCE_2024 = "sls_order_dt >= DATE '2024-01-01'"
LINE_KEY = {"sale_id": "sls_ord_num", "line_item_id": "sls_line_item_id"}
LINE_MEASURES = {
    "order_date": "sls_order_dt",
    "amount": "sls_sales",
    "quantity": "sls_quantity",
}


def cast_to_money(expression: str) -> str:
    """Return SQL that casts an expression to the decimal type used for all monetary totals."""
    return f"CAST({expression} AS DECIMAL(20,2))"


def passthrough_columns(*names: str) -> dict[str, str]:
    """Return selections that pass the given columns through unchanged."""
    return {name: name for name in names}


# CRM is the system of record for accounts. ERP supplies the birth date and a fallback for missing gender.
DIM_CUSTOMERS = GoldSpec(
    target="gold_dim_customers",
    description="One row per customer account",
    sources=(CUSTOMER_HISTORY.target, ERP_HISTORY.target),
    joins=(Join("cst_key = cid", "left"),),
    filters=(CURRENT_VERSION_FILTER,),
    selections={
        "customer_id": "cst_id",
        "customer_number": "cst_key",
        "first_name": "cst_firstname",
        "last_name": "cst_lastname",
        "marital_status": "cst_marital_status",
        "gender": "coalesce(nullif(cst_gndr, 'n/a'), gender, 'n/a')",
        "birth_date": "birthday",
        "created_date": "cst_create_date",
    },
    rules=(Rule.not_null("valid_customer_id", ["customer_id"]),),
)

ACCOUNTS = GoldSpec(
    target="gold_accounts",
    description="When each customer account was opened",
    sources=(CUSTOMER_HISTORY.target,),
    filters=(CURRENT_VERSION_FILTER,),
    selections={"customer_id": "cst_id", "created_date": "cst_create_date"},
)

DIM_PRODUCTS = GoldSpec(
    target="gold_dim_products",
    description="One row per product, with its list price",
    sources=(LATEST_PRODUCTS.target,),
    selections={
        "product_id": "product_id",
        "product_name": "trim(product_name)",
        "category": "trim(category)",
        "unit_price": parse_decimal("unit_price"),
    },
)

ORDER_LINES = GoldSpec(
    target="gold_order_lines",
    description="One row per order line, whether or not its customer and product are known",
    sources=(LATEST_SALES.target,),
    selections={
        **LINE_KEY,
        "customer_id": "sls_cust_id",
        "product_id": "sls_prd_id",
        **LINE_MEASURES,
    },
)

FACT_SALES = GoldSpec(
    target="gold_fact_sales",
    description="One row per order line of a known customer",
    sources=(LATEST_SALES.target, DIM_CUSTOMERS.target),
    joins=(Join("sls_cust_id = customer_id"),),
    selections={
        **LINE_KEY,
        "customer_id": "customer_id",
        "customer_name": CUSTOMER_NAME,
        **LINE_MEASURES,
    },
    rules=(Rule.not_null("valid_sale_id", ["sale_id"]),),
)

FACT_SALES_STAR = GoldSpec(
    target="gold_fact_sales_star",
    description="One row per order line of a known customer and a known product",
    sources=(*FACT_SALES.sources, DIM_PRODUCTS.target),
    joins=(*FACT_SALES.joins, Join("sls_prd_id = product_id", right_alias="t3")),
    selections={
        **LINE_KEY,
        "customer_id": "customer_id",
        "customer_name": CUSTOMER_NAME,
        **passthrough_columns("product_id", "product_name", "category"),
        **LINE_MEASURES,
    },
    rules=FACT_SALES.rules,
)

SALES_SUMMARY = GoldSpec(
    target="gold_sales_summary",
    description="Order lines since 2024",
    sources=(LATEST_SALES.target,),
    filters=(SINCE_2024,),
    selections={
        "order_date": "sls_order_dt",
        "total_sales": "sls_sales",
        "quantity": "sls_quantity",
    },
)

BUYER_TOTALS = GoldSpec(
    target="gold_buyer_totals",
    description="Orders and revenue of each customer who has bought",
    sources=(FACT_SALES.target,),
    group_by=("customer_id",),
    aggregations={
        "order_count": "count(DISTINCT sale_id)",
        "line_count": "count(*)",
        "total_sales": "sum(amount)",
        "first_order_date": "min(order_date)",
        "last_order_date": "max(order_date)",
    },
)

# Pre-aggregate the facts so the walk-in account is a single row and does not skew the join.
CUSTOMER_TOTALS = GoldSpec(
    target="gold_customer_sales_totals",
    description="Orders and revenue of every customer",
    sources=(DIM_CUSTOMERS.target, BUYER_TOTALS.target),
    joins=(Join(how="left", using=("customer_id",)),),
    selections={
        "customer_id": "customer_id",
        "order_count": "coalesce(order_count, 0)",
        "line_count": "coalesce(line_count, 0)",
        "total_sales": cast_to_money("coalesce(total_sales, 0)"),
        **passthrough_columns("first_order_date", "last_order_date"),
    },
)

_SHARED_TABLES = (
    CUSTOMER_HISTORY,
    ERP_HISTORY,
    LATEST_PRODUCTS,
    LATEST_SALES,
    DIM_CUSTOMERS,
    ACCOUNTS,
    DIM_PRODUCTS,
    ORDER_LINES,
    FACT_SALES,
    BUYER_TOTALS,
)


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    loads: Column | None = None,
    root: str | None = None,
) -> BatchModel:
    """Build the star schema from the bronze logs in ``data_dir``, optionally filtered by the ``loads`` predicate."""

    def read_bronze(name: str) -> DataFrame:
        df = bronze_log(spark, data_dir, name).read()
        return df if loads is None else df.filter(loads)

    return BatchModel(spark, _SHARED_TABLES, read_bronze, root)


def select_business_columns(df: DataFrame) -> DataFrame:
    """Drop the system columns: file metadata, rescued data and processing timestamps."""
    return df.drop(*SYSTEM_COLUMNS)
