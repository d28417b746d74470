"""Change-tracking jobs: SCD Type 2 history variants, incremental merges, and audits of the resulting changes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, trunc

from tierworks.columns import END_AT, FILE_TIME, INGESTED_AT, START_AT, without
from tierworks.config.specs import SilverSpec
from tierworks.functions.calendar import utc_date, utc_midnight
from tierworks.operators import audit, changes, scd
from tierworks.operators.joins import as_of_join
from tierworks.retail.gold_tables import (
    DIM_CUSTOMERS,
    LINE_KEY,
    ORDER_LINES,
    select_business_columns,
    cast_to_money,
    build_star_schema,
    passthrough_columns,
)
from tierworks.retail.inputs import (
    CURRENT_YEAR_START,
    split_at_current_year,
    build_period_filters,
)
from tierworks.retail.silver_tables import (
    CUSTOMER_COLUMNS,
    CUSTOMER_HISTORY,
    ERP_HISTORY,
    LATEST_SALES,
    PRICE_HISTORY,
    SALES_HISTORY,
)
from tierworks.runtime import run_concurrently, materialize, union_all
from tierworks.storage.table import Table
from tierworks.streaming.silver import SilverFlow

AUDIT_INSTANT = utc_midnight("DATE '2025-01-01'")

_CUSTOMER_VALUES = without(CUSTOMER_COLUMNS, CUSTOMER_HISTORY.keys)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the list price history, with a new version only when the price changes."""
    history_df = build_star_schema(spark, data_dir).publish(PRICE_HISTORY).read()
    return history_df.select(
        "product_id", col("list_price").alias("unit_price"), START_AT, END_AT
    )


def daily_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer history with only the last version per customer and UTC day."""
    spec = replace(CUSTOMER_HISTORY, sequence=utc_date(FILE_TIME))
    return select_business_columns(build_star_schema(spark, data_dir).rows(spec))


def customer_versions_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer history sequenced by ingestion time, with one version per load."""
    return select_business_columns(
        build_star_schema(spark, data_dir).rows(
            replace(CUSTOMER_HISTORY, sequence=INGESTED_AT)
        )
    )


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line version with its validity interval and a current flag, sorted for auditing."""
    return scd.build_history_view(
        select_business_columns(build_star_schema(spark, data_dir).rows(SALES_HISTORY)),
        SALES_HISTORY.keys,
    )


def customer_version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count no-op versions per customer, to assess whether tracking fewer columns is worthwhile."""
    staged_df = build_star_schema(spark, data_dir).staged(CUSTOMER_HISTORY)
    return audit.compute_version_churn(
        staged_df, CUSTOMER_HISTORY.keys, _CUSTOMER_VALUES
    )


def customer_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many versions changed each customer column, to help choose which columns to track."""
    staged_df = build_star_schema(spark, data_dir).staged(CUSTOMER_HISTORY)
    return audit.count_column_changes(
        staged_df, CUSTOMER_HISTORY.keys, _CUSTOMER_VALUES
    )


def history_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this business year's loads into both customer histories, and check them for gaps and overlaps."""

    def check_intervals(spec: SilverSpec) -> DataFrame:
        table = _merge_current_year(spark, data_dir, spec)
        return audit.count_interval_violations(table.read(), spec.keys).select(
            lit(spec.target).alias("table_name"), "*"
        )

    return union_all(
        run_concurrently(spark, check_intervals, (CUSTOMER_HISTORY, ERP_HISTORY))
    )


def past_customer_dimension(
    spark: SparkSession, data_dir: str, instant: str = AUDIT_INSTANT
) -> DataFrame:
    """Return the customer dimension as of source time ``instant`` (a SQL expression), including late-arriving files."""
    model = build_star_schema(spark, data_dir, loads=col(FILE_TIME) <= expr(instant))
    return select_business_columns(model.rows(DIM_CUSTOMERS))


def sales_with_valid_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each order line to the customer version and list price valid at the start of its order date (UTC)."""
    model = build_star_schema(spark, data_dir)
    lines_df = model.rows(ORDER_LINES).select(
        *LINE_KEY, "order_date", "customer_id", "product_id"
    )
    customers_df = scd.get_version_starts(
        model.staged(CUSTOMER_HISTORY), CUSTOMER_HISTORY
    )
    prices_df = scd.get_version_starts(model.staged(PRICE_HISTORY), PRICE_HISTORY)
    join_inputs = (
        lines_df,
        customers_df.select("cst_id", "cst_marital_status", START_AT),
        prices_df.select("product_id", "list_price", START_AT),
    )
    lines_df, customers_df, prices_df = run_concurrently(
        spark, materialize, join_inputs
    )

    ordered_at = expr(utc_midnight("order_date"))
    customer_columns = {
        "customer_version_start": START_AT,
        "marital_status": "cst_marital_status",
    }
    lines_df = as_of_join(
        lines_df, customers_df, {"customer_id": "cst_id"}, ordered_at, customer_columns
    ).drop("customer_id")
    priced_df = as_of_join(
        materialize(lines_df),
        prices_df,
        passthrough_columns("product_id"),
        ordered_at,
        passthrough_columns("list_price"),
    )
    return priced_df.drop("product_id")


def merge_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert this business year's sales into the table of prior loads, and report each line's merge action."""
    table = _merge_current_year(
        spark, data_dir, LATEST_SALES, action_column="merge_action"
    )
    return select_business_columns(table.read()).fillna({"merge_action": "untouched"})


def merge_late_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this business year's customers into the stored history, and report which versions were closed or split."""
    table = _merge_current_year(
        spark, data_dir, CUSTOMER_HISTORY, action_column="merge_action"
    )
    return select_business_columns(table.read()).fillna({"merge_action": "kept"})


def sales_by_month_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two loads into a sales table partitioned by order month, and aggregate each partition.

    A line whose order date is corrected to another month is removed from its old partition.
    """
    partition_exprs = {
        "order_year": "year(sls_order_dt)",
        "order_month": "month(sls_order_dt)",
    }
    spec = replace(
        LATEST_SALES,
        transformations={**LATEST_SALES.transformations, **partition_exprs},
        partition_by=tuple(partition_exprs),
    )
    table = _merge_current_year(spark, data_dir, spec)
    agg_exprs = count("*").alias("line_count"), expr(
        cast_to_money("sum(sls_sales)")
    ).alias("total_sales")
    return table.read().groupBy(*partition_exprs).agg(*agg_exprs)


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously reported months whose line count or revenue was changed by this business year's loads."""
    table = _merge_current_year(spark, data_dir, LATEST_SALES)

    def aggregate_by_month(lines_df: DataFrame, prefix: str) -> DataFrame:
        return lines_df.groupBy(
            trunc("sls_order_dt", "month").alias("order_month")
        ).agg(
            count("*").alias(f"{prefix}_lines"),
            expr(cast_to_money("coalesce(sum(sls_sales), 0)")).alias(f"{prefix}_sales"),
        )

    before_df, after_df = _read_last_two_versions(table)
    monthly_df = (
        aggregate_by_month(before_df, "reported")
        .join(aggregate_by_month(after_df, "current"), "order_month", "left")
        .fillna(0)
    )
    is_restated = "reported_lines != current_lines OR reported_sales != current_sales"
    return monthly_df.filter("order_month IS NOT NULL").filter(is_restated)


def refresh_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored dimension with this business year's loads, and flag new and changed customers."""
    is_prior_year, _ = build_period_filters([CURRENT_YEAR_START])
    stale_model = build_star_schema(spark, data_dir, loads=is_prior_year)
    stale_model.publish(DIM_CUSTOMERS)
    table = build_star_schema(spark, data_dir, root=stale_model.catalog.root).publish(
        DIM_CUSTOMERS
    )
    return changes.refresh_status(*_read_last_two_versions(table), ["customer_id"])


def _merge_current_year(
    spark: SparkSession, data_dir: str, spec: SilverSpec, action_column: str = ""
) -> Table:
    """Merge the prior years' loads, then this business year's as a single batch, and return the target table."""
    model = build_star_schema(spark, data_dir)
    prior_df, current_df = (
        load_df.drop(INGESTED_AT)
        for load_df in split_at_current_year(model.staged(spec))
    )
    SilverFlow(model.catalog, spec).merge(prior_df)
    return SilverFlow(model.catalog, replace(spec, action_column=action_column)).merge(
        current_df
    )


def _read_last_two_versions(table: Table) -> list[DataFrame]:
    latest_version = table.latest().version
    return [
        select_business_columns(table.read(version))
        for version in (latest_version - 1, latest_version)
    ]
