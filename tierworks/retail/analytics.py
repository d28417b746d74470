"""Customer and revenue analytics on the star schema."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit, log1p, nullif, trim

from tierworks.functions.calendar import age_band
from tierworks.operators.audit import ascii_lower
from tierworks.operators.graph import resolve_identities
from tierworks.operators.profile import estimate_percentiles
from tierworks.operators.segments import assign_segments
from tierworks.retail.gold_tables import (
    BUYER_TOTALS,
    DIM_CUSTOMERS,
    FACT_SALES_STAR,
    select_business_columns,
    cast_to_money,
    build_star_schema,
)
from tierworks.retail.inputs import TODAY, bronze_log
from tierworks.retail.silver_tables import CUSTOMER_HISTORY, LATEST_SALES
from tierworks.runtime import materialize

REVENUE_BY_AGE_AND_CATEGORY = replace(
    FACT_SALES_STAR,
    target="gold_sales_by_age_and_category",
    description="Buyers, lines and revenue per age band and product category",
    selections={
        "age_group": f"nvl({age_band('birth_date', TODAY)}, 'n/a')",
        "category": "nvl(category, 'n/a')",
    },
    group_by=("age_group", "category"),
    aggregations={
        "customer_count": "count(DISTINCT customer_id)",
        "line_count": "count(*)",
        "total_sales": cast_to_money("coalesce(sum(sls_sales), 0)"),
    },
    rules=(),
)


def customers_by_gender_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by gender and marital status, largest group first."""
    grouped = _build_customer_dimension(spark, data_dir).groupBy(
        "gender", "marital_status"
    )
    return grouped.agg(F.count("*").alias("customer_count")).orderBy(
        desc("customer_count")
    )


def customers_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with a known birth date by age band, sorted by band label."""
    age_group = expr(age_band("birth_date", TODAY)).alias("age_group")
    grouped = (
        _build_customer_dimension(spark, data_dir)
        .dropna(subset="birth_date")
        .groupBy(age_group)
    )
    return grouped.agg(F.count("*").alias("customer_count")).orderBy("age_group")


def newest_customers(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most recently created accounts, newest first, breaking ties by descending customer ID."""
    customers_df = _build_customer_dimension(spark, data_dir).dropna(
        subset="created_date"
    )
    output_cols = ("customer_id", "first_name", "last_name", "created_date")
    result_df = customers_df.selectExpr(
        *output_cols, f"datediff({TODAY}, created_date) AS days_since_created"
    )
    return result_df.orderBy(desc("created_date"), desc("customer_id")).limit(count)


def customer_preview(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return up to ``count`` rows of the customer dimension as a preview."""
    return _build_customer_dimension(spark, data_dir).limit(count)


def revenue_by_age_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, order line count and revenue by age band and product category."""
    return select_business_columns(
        build_star_schema(spark, data_dir).rows(REVENUE_BY_AGE_AND_CATEGORY)
    )


def monthly_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly p50, p90 and p99 order line amounts to help set thresholds for bands and rules."""
    sales_df = (
        build_star_schema(spark, data_dir)
        .rows(LATEST_SALES)
        .dropna(subset="sls_order_dt")
    )
    amounts_df = sales_df.selectExpr(
        "trunc(sls_order_dt, 'month') AS order_month", "sls_sales AS amount"
    )
    percentiles_df = estimate_percentiles(
        amounts_df, ["order_month"], "amount", [50, 90, 99]
    )
    return percentiles_df.select(
        "order_month", "percentile", col("value_count").alias("line_count"), "amount"
    )


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared current or historical customer number."""
    customer_number = nullif(ascii_lower(trim("cst_key")), lit(""))
    edges_df = (
        bronze_log(spark, data_dir, CUSTOMER_HISTORY.source)
        .read()
        .select("cst_id", customer_number.alias("number"))
    )
    return resolve_identities(edges_df, member="cst_id", token="number")


def value_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster customers into segments by recency, frequency and monetary value (RFM)."""
    totals_df = (
        build_star_schema(spark, data_dir)
        .rows(BUYER_TOTALS)
        .dropna(subset="last_order_date")
    )
    rfm_df = totals_df.selectExpr(
        "customer_id",
        f"greatest(datediff({TODAY}, last_order_date), 0) AS recency_days",
        "order_count",
        f"{cast_to_money('coalesce(total_sales, 0)')} AS total_sales",
    )
    features = [
        log1p(greatest(name, lit(0)))
        for name in ("recency_days", "order_count", "total_sales")
    ]
    return assign_segments(materialize(rfm_df), features, count)


def _build_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_business_columns(
        build_star_schema(spark, data_dir).rows(DIM_CUSTOMERS)
    )
