"""Retail input tables and business calendar.

The data directory contains a ``<name>.parquet`` for each of the five bronze logs, the archive of delivered files
(``landing_files``) and the three config tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tierworks.columns import BRONZE_SYSTEM_SCHEMA, INGESTED_AT
from tierworks.functions.calendar import date_literal, utc_midnight
from tierworks.sources.archive import ArchivedDropZone
from tierworks.sources.external import ExternalTable
from tierworks.storage.table import Table

# Business columns of each bronze log. Customer and product IDs are numeric; all other columns are raw strings.
BRONZE_LOGS = {
    "crm_customer": """cst_id bigint, cst_key string, cst_firstname string, cst_lastname string,
        cst_marital_status string, cst_gndr string, cst_create_date string""",
    "erp_customer": "cid string, bdate string, gen string",
    "crm_products": "product_id bigint, product_name string, category string, unit_price string",
    "crm_sales": """sls_ord_num string, sls_line_item_id string, sls_cust_id bigint, sls_prd_id bigint,
        sls_order_dt string, sls_sales string, sls_quantity string""",
    "crm_web_orders": "sls_order_id string, sls_line_item_id string, sls_amount string, sls_create_date string",
}

# Reference date for age and recency calculations, as a SQL literal.
TODAY = date_literal(date(2026, 1, 1))

# Business years begin on 1 July. Incremental jobs load one business year per batch.
PREVIOUS_YEAR_START, CURRENT_YEAR_START = BUSINESS_YEAR_STARTS = (
    date(2024, 7, 1),
    date(2025, 7, 1),
)

_ARCHIVE_SCHEMA = "file_path string, file_modification_time timestamp, arrived_at timestamp, file_content string"


def bronze_log(spark: SparkSession, data_dir: str, name: str) -> ExternalTable | None:
    """Return the bronze log matching the last part of a qualified table name, or None if there is no match."""
    short_name = name.rsplit(".", 1)[-1]
    if short_name not in BRONZE_LOGS:
        return None
    schema = f"{BRONZE_LOGS[short_name]}, {BRONZE_SYSTEM_SCHEMA}"
    return ExternalTable(spark, f"{data_dir}/{short_name}.parquet", schema)


def read_bronze_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all five bronze logs into DataFrames keyed by name."""
    return {name: bronze_log(spark, data_dir, name).read() for name in BRONZE_LOGS}


def read_delivery_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive, which has one row per file delivered by a source system."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/landing_files.parquet"
    )


def drop_zone(spark: SparkSession, data_dir: str) -> ArchivedDropZone:
    """Create an empty drop zone into which archived files can be restored."""
    return ArchivedDropZone(read_delivery_archive(spark, data_dir))


def build_period_filters(
    start_dates: Sequence[date], timestamp_col: str = INGESTED_AT
) -> list[Column]:
    """Return one filter per period in chronological order, splitting at midnight UTC on each start date."""
    boundary_filters = [
        col(timestamp_col) >= expr(utc_midnight(date_literal(day)))
        for day in start_dates
    ]
    return [
        started & ~ended
        for started, ended in zip(
            [lit(True), *boundary_filters], [*boundary_filters, lit(False)]
        )
    ]


def split_at_current_year(df: DataFrame) -> list[DataFrame]:
    """Split rows into those ingested before the current business year and those ingested since it began."""
    return [
        df.filter(period_filter)
        for period_filter in build_period_filters([CURRENT_YEAR_START])
    ]


def replay_loads(
    log_df: DataFrame, bronze_table: Table, batch_filters: Sequence[Column]
) -> Iterator[int]:
    """Append one batch of log rows per filter, yielding the 1-based batch number after each append."""
    bronze_table.create(log_df.schema)
    for batch_number, batch_filter in enumerate(batch_filters, 1):
        bronze_table.append(log_df.filter(batch_filter))
        yield batch_number
