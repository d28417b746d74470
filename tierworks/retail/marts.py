"""Jobs that build the gold marts by evaluating their specs against the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc

from tierworks.columns import (
    FILE_TIME,
    GOLD_PROCESSED_AT,
    CURRENT_VERSION_FILTER,
    START_AT,
)
from tierworks.config.specs import STREAMING_TABLE, GoldSpec, Join, Rule
from tierworks.functions.calendar import utc_midnight
from tierworks.functions.parsing import parse_decimal
from tierworks.operators.joins import join_on
from tierworks.operators.marts import fill_missing_periods
from tierworks.operators.ordered import (
    position,
    lag_value,
    running_sum,
    with_running_columns,
)
from tierworks.retail.feeds import SALES_FEED
from tierworks.retail.gold_tables import (
    ACCOUNTS,
    CUSTOMER_NAME,
    CUSTOMER_TOTALS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    FACT_SALES_STAR,
    LINE_KEY,
    ORDER_LINES,
    SALES_SUMMARY,
    SINCE_2024,
    select_business_columns,
    cast_to_money,
    build_star_schema,
    passthrough_columns,
)
from tierworks.retail.inputs import bronze_log
from tierworks.retail.silver_tables import (
    CUSTOMER_HISTORY,
    ERP_HISTORY,
    LATEST_SALES,
    SALES_COLUMNS,
)
from tierworks.runtime import materialize
from tierworks.streaming.gold import GoldFlow

_BOTH_CUSTOMER_SYSTEMS = (CUSTOMER_HISTORY.target, ERP_HISTORY.target)

DAILY_SALES = GoldSpec(
    target="gold_daily_sales",
    description="Orders, lines, revenue and quantity per day since 2024",
    sources=(LATEST_SALES.target,),
    filters=(SINCE_2024,),
    selections={"order_date": "sls_order_dt"},
    group_by=("order_date",),
    aggregations={
        "order_count": "count(DISTINCT sls_ord_num)",
        "line_count": "count(*)",
        "total_sales": cast_to_money("sum(sls_sales)"),
        "total_quantity": "sum(sls_quantity)",
    },
)

CURRENT_CUSTOMERS = GoldSpec(
    target="gold_current_customers",
    description="The current name of each customer",
    sources=(CUSTOMER_HISTORY.target,),
    filters=(CURRENT_VERSION_FILTER,),
    selections={
        "customer_id": "cst_id",
        "full_name": "cst_firstname || ' ' || cst_lastname",
    },
)

RECENTLY_CHANGED_MARRIED = GoldSpec(
    target="gold_recently_changed_married_customers",
    sources=_BOTH_CUSTOMER_SYSTEMS,
    joins=(Join("cst_key = cid", "left"),),
    filters=(
        CURRENT_VERSION_FILTER,
        f"{START_AT} >= " + utc_midnight("DATE '2025-01-01'"),
        "cst_marital_status = 'Married'",
    ),
    selections=passthrough_columns("cst_id", "cst_key", "cid", "gender", "birthday"),
)

MATCHES_ON_EITHER_KEY = GoldSpec(
    target="gold_customer_erp_matches",
    sources=_BOTH_CUSTOMER_SYSTEMS,
    joins=(Join(how="left", any_key=("cst_key", "cid", "cid_no")),),
    filters=(CURRENT_VERSION_FILTER,),
    selections={
        "customer_id": "cst_id",
        "customer_number": "cst_key",
        "cid": "cid",
        "erp_gender": "gender",
        "birth_date": "birthday",
        "matched_on": "CASE cst_key WHEN cid THEN 'cid' WHEN cid_no THEN 'cid_no' END",
    },
)

ERP_ACCOUNTS = GoldSpec(
    target="gold_erp_accounts",
    sources=_BOTH_CUSTOMER_SYSTEMS,
    joins=(Join("cst_key = cid", "right"),),
    filters=(CURRENT_VERSION_FILTER,),
    selections={
        **passthrough_columns("cid", "gender", "birthday"),
        "customer_id": "cst_id",
        "last_name": "cst_lastname",
    },
)

SYSTEM_COVERAGE = GoldSpec(
    target="gold_crm_erp_coverage",
    sources=_BOTH_CUSTOMER_SYSTEMS,
    joins=(Join("cst_key = cid", "full"),),
    filters=(CURRENT_VERSION_FILTER,),
    selections={
        "customer_id": "cst_id",
        "customer_number": "cst_key",
        "cid": "cid",
        "match_status": "CASE WHEN cid IS NULL THEN 'crm_only' WHEN cst_id IS NULL THEN 'erp_only' ELSE 'both' END",
    },
)

# Every ID in the bronze log becomes a customer, so join to bronze directly and skip building the SCD2 history.
ORPHAN_SALES = GoldSpec(
    target="gold_sales_without_customer",
    sources=(LATEST_SALES.target, CUSTOMER_HISTORY.source),
    joins=(Join("sls_cust_id = cst_id", "anti"),),
    selections={
        **passthrough_columns(*SALES_COLUMNS),
        "reason": "nvl2(sls_cust_id, 'unknown_customer', 'no_customer_id')",
    },
)

EARLY_SALES = GoldSpec(
    target="gold_sales_before_account_opened",
    sources=(LATEST_SALES.target, ACCOUNTS.target),
    joins=(Join("sls_cust_id = customer_id AND sls_order_dt < created_date"),),
    selections={
        **LINE_KEY,
        "customer_id": "customer_id",
        "order_date": "sls_order_dt",
        "created_date": "created_date",
        "days_early": "datediff(created_date, order_date)",
    },
)

SALES_AT_LIST_PRICE = GoldSpec(
    target="gold_sales_with_list_price",
    sources=(ORDER_LINES.target, DIM_PRODUCTS.target),
    joins=(Join(how="left", using=("product_id",)),),
    selections={
        **passthrough_columns(
            "sale_id", "line_item_id", "product_id", "quantity", "amount", "unit_price"
        ),
        "total_price": "quantity * unit_price",
    },
)

ENRICHED_DELIVERIES = GoldSpec(
    target="gold_enriched_sales",
    description="Every delivered sales line with its customer's name",
    table_type=STREAMING_TABLE,
    sources=(SALES_FEED.target, DIM_CUSTOMERS.target),
    joins=FACT_SALES.joins,
    selections={
        **LINE_KEY,
        "customer_name": CUSTOMER_NAME,
        "amount": parse_decimal("sls_sales"),
        FILE_TIME: FILE_TIME,
    },
    rules=(Rule.not_null("valid_sale_id", ["sale_id"]),),
)


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CRM and ERP customer histories and build the dimension from their current versions."""
    model = build_star_schema(spark, data_dir)
    model.publish_all(CUSTOMER_HISTORY, ERP_HISTORY)
    return select_business_columns(model.publish(DIM_CUSTOMERS).read())


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with tidy names and typed list prices."""
    return _publish(spark, data_dir, DIM_PRODUCTS)


def sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, then the fact table with the latest record per order line for known customers."""
    return _publish(spark, data_dir, FACT_SALES, after=[DIM_CUSTOMERS])


def star_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer and product dimensions, then the fact table that joins order lines to both."""
    return _publish(
        spark, data_dir, FACT_SALES_STAR, after=[DIM_CUSTOMERS, DIM_PRODUCTS]
    )


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date, amount and quantity of each order line since 2024."""
    return _publish(spark, data_dir, SALES_SUMMARY)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order count, line count, revenue and quantity per order date since 2024."""
    return _publish(spark, data_dir, DAILY_SALES)


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's current name."""
    return _publish(spark, data_dir, CURRENT_CUSTOMERS)


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order and line counts, revenue and order date range per customer, with zero totals for non-buyers."""
    return _publish(spark, data_dir, CUSTOMER_TOTALS, after=[DIM_CUSTOMERS])


def recently_changed_married_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return married customers last changed in 2025 or later, left-joined to ERP records with the same cutoff."""
    return _build_business_view(spark, data_dir, RECENTLY_CHANGED_MARRIED)


def erp_matches_on_either_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join customers to ERP records on the customer number, with or without its prefix."""
    return _build_business_view(spark, data_dir, MATCHES_ON_EITHER_KEY)


def erp_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current ERP records to their CRM accounts, keeping unmatched ERP records."""
    return _build_business_view(spark, data_dir, ERP_ACCOUNTS)


def system_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as present in CRM only, ERP only or both."""
    return _build_business_view(spark, data_dir, SYSTEM_COVERAGE)


def buyers_of_year(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Return the distinct customers with at least one order line in the given calendar year."""
    model = build_star_schema(spark, data_dir)
    sales_df = model.rows(LATEST_SALES).filter(F.year("sls_order_dt") == year)
    return select_business_columns(
        join_on(
            model.rows(DIM_CUSTOMERS), sales_df, "customer_id = sls_cust_id", "semi"
        )
    )


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines excluded from the fact table because their customer ID is null or unknown."""
    return _build_business_view(spark, data_dir, ORPHAN_SALES)


def early_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines dated before the customer's account was created, with the difference in days."""
    return _build_business_view(spark, data_dir, EARLY_SALES)


def sales_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each order line at the current list price, keeping lines with no matching product."""
    return _build_business_view(spark, data_dir, SALES_AT_LIST_PRICE)


def category_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue per category for every month with sales, zero-filling missing combinations."""
    model = build_star_schema(spark, data_dir)
    products_df = model.rows(DIM_PRODUCTS)
    sales_df = model.rows(LATEST_SALES).filter("sls_order_dt IS NOT NULL")
    monthly_df = (
        join_on(
            sales_df,
            products_df,
            "sls_prd_id = product_id",
            "left",
            outline=model.staged(LATEST_SALES),
        )
        .groupBy("category", trunc("sls_order_dt", "month").alias("order_month"))
        .agg(
            count("*").alias("line_count"),
            expr(cast_to_money("sum(sls_sales)")).alias("total_sales"),
        )
    )
    categories_df = products_df.select("category").dropna().distinct()
    return fill_missing_periods(
        materialize(monthly_df),
        categories_df,
        "order_month",
        {"line_count": 0, "total_sales": 0},
    )


def running_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row number, running total and previous order date to each customer's dated order lines.

    The skewed walk-in account is split across tasks.
    """
    facts_df = (
        build_star_schema(spark, data_dir)
        .rows(FACT_SALES)
        .filter("order_date IS NOT NULL")
    )
    running_columns = {
        "line_number": position(),
        "running_amount": running_sum(col("amount")),
        "previous_order_date": lag_value(col("order_date")),
    }
    sales_df = materialize(
        facts_df.select(*LINE_KEY, "customer_id", "order_date", "amount")
    )
    numbered_df = with_running_columns(
        sales_df, ["customer_id"], ["order_date", *LINE_KEY], running_columns
    )
    return numbered_df.withColumn(
        "running_amount", expr(cast_to_money("running_amount"))
    )


def enriched_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich bronze sales lines with customer names and append them to gold, including corrections and duplicates."""
    model = build_star_schema(spark, data_dir)
    bronze_sales = bronze_log(spark, data_dir, SALES_FEED.target)
    mart = GoldFlow(model.catalog, ENRICHED_DELIVERIES).append(
        bronze_sales, [model.publish(DIM_CUSTOMERS).read()]
    )
    return mart.read().drop(GOLD_PROCESSED_AT)


def _publish(
    spark: SparkSession,
    data_dir: str,
    spec: GoldSpec,
    after: list[GoldSpec] | None = None,
) -> DataFrame:
    model = build_star_schema(spark, data_dir)
    model.publish_all(*after or ())
    return select_business_columns(model.publish(spec).read())


def _build_business_view(
    spark: SparkSession, data_dir: str, spec: GoldSpec
) -> DataFrame:
    return select_business_columns(build_star_schema(spark, data_dir).rows(spec))
