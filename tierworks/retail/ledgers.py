"""Accounting jobs whose marts are defined entirely by gold config rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierworks.columns import GOLD_PROCESSED_AT, INGESTED_AT, CURRENT_VERSION_FILTER
from tierworks.config.specs import GOLD, STREAMING_TABLE
from tierworks.functions.parsing import parse_decimal
from tierworks.plans.warehouse import Warehouse
from tierworks.retail.gold_tables import (
    CUSTOMER_NAME,
    DIM_CUSTOMERS,
    LINE_KEY,
    cast_to_money,
    passthrough_columns,
)
from tierworks.retail.inputs import (
    BUSINESS_YEAR_STARTS,
    bronze_log,
    build_period_filters,
    replay_loads,
)
from tierworks.retail.silver_tables import (
    CUSTOMER_HISTORY,
    ERP_HISTORY,
    LATEST_SALES,
    BRONZE_ONLY_COLUMNS,
)
from tierworks.storage.catalog import Catalog

ERP_MATCHES = {
    "target_gold_table": "gold_erp_matches",
    "description": "Each customer with every ERP record that carries their number, with or without its prefix",
    "source_tables": [CUSTOMER_HISTORY.target, ERP_HISTORY.target],
    "filters": [CURRENT_VERSION_FILTER],
    "join_config": {
        "type": "left",
        "condition": "t1.cst_key = t2.cid OR t1.cst_key = t2.cid_no",
    },
    "column_selections": {"customer_id": "cst_id", "cid": "cid"},
}

STATEMENT_CUSTOMERS = {
    "target_gold_table": "gold_statement_customers",
    "description": "Each customer with the number of their ERP records",
    "source_tables": [ERP_MATCHES["target_gold_table"]],
    "group_by": "customer_id",
    "aggregations": {"erp_records": "count(cid)"},
}

STATEMENTS = {
    "target_gold_table": "gold_customer_statements",
    "description": "Every customer's order lines with a running total",
    "source_tables": [STATEMENT_CUSTOMERS["target_gold_table"], LATEST_SALES.target],
    "join_config": {"type": "left", "condition": "t1.customer_id = t2.sls_cust_id"},
    "column_selections": {
        **passthrough_columns("customer_id", "erp_records"),
        **LINE_KEY,
        "order_date": "sls_order_dt",
        "amount": "sls_sales",
        "running_amount": cast_to_money(
            "sum(coalesce(amount, 0)) OVER "
            "(PARTITION BY customer_id ORDER BY order_date NULLS LAST, sale_id, line_item_id ROWS UNBOUNDED PRECEDING)"
        ),
    },
}

BOOKED_SALES = {
    "target_gold_table": "gold_booked_sales",
    "description": "Every delivered sales line with its customer as known when it was booked",
    "table_type": STREAMING_TABLE,
    "append_only": True,
    "source_tables": [LATEST_SALES.source, DIM_CUSTOMERS.target],
    "filters": ["sls_ord_num IS NOT NULL AND sls_line_item_id IS NOT NULL"],
    "join_config": {"type": "left", "condition": "t1.sls_cust_id = t2.customer_id"},
    "column_selections": {
        **LINE_KEY,
        "customer_id": "customer_id",
        "customer_name": CUSTOMER_NAME,
        "marital_status": "marital_status",
        "amount": parse_decimal("sls_sales"),
        INGESTED_AT: INGESTED_AT,
    },
}


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order lines with a running total. The skewed walk-in account is split across tasks."""
    resolve_log = partial(bronze_log, spark, data_dir)
    warehouse = Warehouse(
        Catalog.scratch(spark),
        external=resolve_log,
        specs=(CUSTOMER_HISTORY, ERP_HISTORY, LATEST_SALES),
    )
    warehouse.configs.register_all(GOLD, [ERP_MATCHES, STATEMENT_CUSTOMERS, STATEMENTS])
    warehouse.update().require_success()
    return (
        warehouse.catalog[STATEMENTS["target_gold_table"]]
        .read()
        .drop(GOLD_PROCESSED_AT)
    )


def booked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each business year's sales lines with customer attributes as of that load. Rows are never updated."""
    catalog = Catalog.scratch(spark)
    specs = (CUSTOMER_HISTORY, ERP_HISTORY, DIM_CUSTOMERS)
    bronze_tables = {
        spec.source: catalog[spec.source]
        for spec in (CUSTOMER_HISTORY, ERP_HISTORY, LATEST_SALES)
    }
    warehouse = Warehouse(catalog, external=bronze_tables.get, specs=specs)
    warehouse.configs.register(GOLD, **BOOKED_SALES)
    log_dfs = {
        name: bronze_log(spark, data_dir, name).read().drop(*BRONZE_ONLY_COLUMNS)
        for name in bronze_tables
    }
    for _ in zip(
        *(
            replay_loads(
                log_dfs[name],
                bronze_tables[name],
                build_period_filters(BUSINESS_YEAR_STARTS),
            )
            for name in bronze_tables
        )
    ):
        warehouse.update().require_success()
    return catalog[BOOKED_SALES["target_gold_table"]].read().drop(GOLD_PROCESSED_AT)
