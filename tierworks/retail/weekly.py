"""Weekly sales aggregation over existing tables in the Spark session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierworks.config.specs import GOLD, SILVER
from tierworks.plans.warehouse import Warehouse
from tierworks.retail.gold_tables import LINE_KEY, cast_to_money, passthrough_columns
from tierworks.retail.silver_tables import LATEST_SALES, build_config_row
from tierworks.storage.catalog import Catalog

LINES_BY_WEEK = "gold_lines_by_week"


def weekly_sales(catalog: Catalog, sales_table: str, calendar_table: str) -> DataFrame:
    """Build a mart of the latest order lines with their ISO week, then aggregate it by week in Spark SQL.

    ``sales_table`` is a change log of sales lines, and ``calendar_table`` has ``day``, ``iso_year`` and ``iso_week``.
    Neither is modified. Lines with no matching calendar day are grouped into one row. The mart remains available as
    a temporary view.
    """
    warehouse = Warehouse(catalog, in_session=True)
    warehouse.configs.register(
        SILVER, **build_config_row(LATEST_SALES) | {"source_bronze_table": sales_table}
    )
    warehouse.configs.register(
        GOLD,
        target_gold_table=LINES_BY_WEEK,
        description="Every order line with the ISO week of its order date",
        source_tables=[LATEST_SALES.target, calendar_table],
        join_config={"type": "left", "condition": "t1.sls_order_dt = t2.day"},
        column_selections={
            **LINE_KEY,
            **passthrough_columns("iso_year", "iso_week", "sls_sales"),
        },
    )
    warehouse.update().require_success()
    return catalog.spark.sql(
        f"""SELECT iso_year, iso_week, count(*) AS line_count, {cast_to_money("sum(sls_sales)")} AS total_sales
        FROM {LINES_BY_WEEK} GROUP BY iso_year, iso_week"""
    )
