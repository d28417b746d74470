"""Jobs that stream a bronze log through its staging table into a silver target."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth, desc, expr, lit, when

from tierworks.columns import END_AT, FILE_TIME, INGESTED_AT, START_AT
from tierworks.config.specs import SILVER, WARN, SilverSpec
from tierworks.functions.calendar import utc_date
from tierworks.operators.expectations import count_rule_outcomes
from tierworks.plans.warehouse import Warehouse
from tierworks.retail.gold_tables import select_business_columns, cast_to_money
from tierworks.retail.inputs import (
    BUSINESS_YEAR_STARTS,
    bronze_log,
    build_period_filters,
    replay_loads,
)
from tierworks.retail.silver_tables import (
    CUSTOMER_COLUMNS,
    CUSTOMER_HISTORY,
    ERP_HISTORY,
    LATEST_CUSTOMERS,
    LATEST_PRODUCTS,
    LATEST_SALES,
    LATEST_WEB_ORDERS,
    BRONZE_ONLY_COLUMNS,
    SALES_COLUMNS,
    SALES_HISTORY,
    build_config_row,
)
from tierworks.runtime import union_all
from tierworks.storage import dml
from tierworks.storage.catalog import Catalog
from tierworks.storage.table import Table
from tierworks.streaming.consumers import maintain_totals
from tierworks.streaming.silver import SilverFlow


def staged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the CRM customers: trim names, parse dates, map codes to labels and drop rows with a null ID."""
    return _run_staging(spark, data_dir, CUSTOMER_HISTORY).select(
        *CUSTOMER_COLUMNS, FILE_TIME
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of the cleansed CRM customers, sequenced by file modification time."""
    return _run_silver_flow(spark, data_dir, CUSTOMER_HISTORY)


def latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CRM customer's latest record with business column names, full name, married flag and account age."""
    return _run_silver_flow(spark, data_dir, LATEST_CUSTOMERS)


def erp_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of the ERP customers, with a parsed birthday and an unprefixed key."""
    return _run_silver_flow(spark, data_dir, ERP_HISTORY)


def latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the sales columns and return the latest record for each sales line."""
    return _run_silver_flow(spark, data_dir, LATEST_SALES)


def latest_web_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each web order line, with its revenue and order date."""
    return _run_silver_flow(spark, data_dir, LATEST_WEB_ORDERS).drop("sls_create_date")


def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each product, without transformations."""
    return _run_silver_flow(spark, data_dir, LATEST_PRODUCTS)


def latest_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sales lines before merging, so that an invalid correction cannot overwrite a valid record."""
    checks = [
        {"name": "valid_amount", "condition": "sls_sales > 0"},
        {"name": "valid_quantity", "condition": "sls_quantity > 0", "action": WARN},
    ]
    warehouse = Warehouse(
        Catalog.scratch(spark), external=partial(bronze_log, spark, data_dir)
    )
    warehouse.configs.register(
        SILVER, **build_config_row(LATEST_SALES), data_quality_checks=checks
    )
    return select_business_columns(
        warehouse.update().require_success().catalog[LATEST_SALES.target].read()
    )


def sales_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cancellations (lines with a quantity of 0) as deletes to the SCD Type 1 and Type 2 sales tables.

    Odd-day loads are merged before even-day loads, so deletes are applied against both older and newer rows.
    """
    catalog = Catalog.scratch(spark)
    specs = (LATEST_SALES, SALES_HISTORY)
    bronze = catalog[LATEST_SALES.source]
    warehouse = Warehouse(catalog, external={bronze.name: bronze}.get)
    config_rows = [
        {**build_config_row(spec), "delete_condition": "sls_quantity = 0"}
        for spec in specs
    ]
    warehouse.configs.register_all(SILVER, config_rows)
    is_odd_day = dayofmonth(expr(utc_date(INGESTED_AT))) % 2 == 1
    for _ in replay_loads(
        _read_bronze_records(spark, data_dir, LATEST_SALES),
        bronze,
        [is_odd_day, ~is_odd_day],
    ):
        warehouse.update().require_success()
    target_dfs = (
        catalog[spec.target].read().select(lit(spec.scd_type).alias("scd_type"), "*")
        for spec in specs
    )
    return select_business_columns(union_all(target_dfs))


def nightly_sales_merges(
    spark: SparkSession, data_dir: str, nights: int = 7
) -> DataFrame:
    """Backfill the sales table, merge the last ``nights`` nightly loads, and report which last updated each line.

    A stored row is replaced only by a record that ranks strictly higher, so its ingestion date is also its merge date.
    """
    log_df = _read_bronze_records(spark, data_dir, LATEST_SALES)
    catalog = Catalog.scratch(spark)
    bronze = catalog[LATEST_SALES.source]
    load_date = expr(utc_date(INGESTED_AT))
    latest_date_rows = (
        log_df.select(load_date.alias("day"))
        .distinct()
        .orderBy(desc("day"))
        .take(nights)
    )
    merge_dates = sorted(row.day for row in latest_date_rows)
    for _ in replay_loads(log_df, bronze, build_period_filters(merge_dates)):
        sales_table = SilverFlow(catalog, LATEST_SALES).run(bronze)
    return sales_table.read().select(
        *SALES_COLUMNS, when(load_date.isin(merge_dates), load_date).alias("merged_on")
    )


def deduplicated_sales_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged sales by key and file time. With no watermark, duplicates are caught however late they are."""
    return _run_staging(
        spark, data_dir, replace(LATEST_SALES, deduplicate_staging=True)
    ).select(*SALES_COLUMNS, FILE_TIME)


def tracked_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build an SCD Type 2 history that adds a version only when last name or marital status changes."""
    spec = replace(
        CUSTOMER_HISTORY, track_columns=("cst_lastname", "cst_marital_status")
    )
    *_, history_table = _run_incremental_loads(Catalog.scratch(spark), data_dir, spec)
    return history_table.read().select(
        *spec.keys, *spec.track_columns, START_AT, END_AT
    )


def daily_sales_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain daily totals from the changes each load makes to the sales table.

    A correction retracts the line's previous values, even if they were counted under a different date.
    """
    catalog = Catalog.scratch(spark)
    totals = catalog["daily_sales"]
    measures = {
        "line_count": "1",
        "total_sales": "sls_sales",
        "total_quantity": "sls_quantity",
    }
    for sales_table in _run_incremental_loads(catalog, data_dir, LATEST_SALES):
        maintain_totals(sales_table, totals, {"order_date": "sls_order_dt"}, measures)
    return (
        totals.read()
        .filter("order_date IS NOT NULL")
        .withColumn("total_sales", expr(cast_to_money("total_sales")))
    )


def customer_staging_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer staging stream's input, dropped, warned and kept rows per load date."""
    spec = CUSTOMER_HISTORY
    catalog = Catalog.scratch(spark)
    metrics_table = catalog["crm_customer_staging_metrics"]

    def record_metrics(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = count_rule_outcomes(
            batch_df, spec.staging_rules, expr(utc_date(INGESTED_AT)).alias("load_date")
        )
        dml.add_to_totals(
            metrics_table.create(counts_df.schema),
            counts_df,
            ["load_date"],
            progress=batch_id,
        )

    SilverFlow(catalog, spec).stage(
        bronze_log(spark, data_dir, spec.source), monitor=record_metrics
    )
    return metrics_table.read()


def _read_bronze_records(
    spark: SparkSession, data_dir: str, spec: SilverSpec
) -> DataFrame:
    return bronze_log(spark, data_dir, spec.source).read().drop(*BRONZE_ONLY_COLUMNS)


def _run_staging(spark: SparkSession, data_dir: str, spec: SilverSpec) -> DataFrame:
    return (
        SilverFlow(Catalog.scratch(spark), spec)
        .stage(bronze_log(spark, data_dir, spec.source))
        .read()
    )


def _run_silver_flow(spark: SparkSession, data_dir: str, spec: SilverSpec) -> DataFrame:
    target = SilverFlow(Catalog.scratch(spark), spec).run(
        bronze_log(spark, data_dir, spec.source)
    )
    return select_business_columns(target.read())


def _run_incremental_loads(
    catalog: Catalog, data_dir: str, spec: SilverSpec
) -> Iterator[Table]:
    """Load bronze one business year at a time, resuming the same stream and yielding the target after each load."""
    bronze = catalog[spec.source]
    for _ in replay_loads(
        _read_bronze_records(catalog.spark, data_dir, spec),
        bronze,
        build_period_filters(BUSINESS_YEAR_STARTS),
    ):
        yield SilverFlow(catalog, spec).run(bronze)
