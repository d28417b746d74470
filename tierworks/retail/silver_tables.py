"""Retail silver table specs: the type conversions, keys and SCD type for each feed."""

from dataclasses import replace
from typing import Any

from tierworks.columns import RESCUED_DATA, SOURCE_METADATA
from tierworks.config.specs import WARN, Rule, SilverSpec
from tierworks.functions.parsing import (
    parse_iso_date,
    month_day_year,
    parse_decimal,
    map_code_to_label,
    parse_integer,
)
from tierworks.retail.feeds import (
    CUSTOMER_FEED,
    ERP_FEED,
    PRODUCT_FEED,
    SALES_FEED,
    WEB_ORDER_FEED,
)
from tierworks.retail.inputs import TODAY

# CRM code-to-label mappings, and the fallback label for unrecognized codes.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
GENDERS = {"M": "Male", "F": "Female"}
UNKNOWN_CODE = "Other"

CUSTOMER_COLUMNS = (*CUSTOMER_FEED.columns, "cst_gender")
SALES_COLUMNS = SALES_FEED.columns

# These columns are larger than the records they describe and are only needed to audit the bronze logs.
BRONZE_ONLY_COLUMNS = (RESCUED_DATA, SOURCE_METADATA)

CUSTOMER_HISTORY = SilverSpec(
    source=CUSTOMER_FEED.target,
    target="dwh.silver.crm_customer",
    staging="crm_customer_silver_staging",
    keys=("cst_id",),
    scd_type=2,
    transformations={
        "cst_firstname": "trim(cst_firstname)",
        "cst_lastname": "trim(cst_lastname)",
        "cst_marital_status": map_code_to_label(
            "cst_marital_status", MARITAL_STATUSES, UNKNOWN_CODE
        ),
        "cst_create_date": month_day_year("cst_create_date"),
        "cst_gender": map_code_to_label("cst_gndr", GENDERS, UNKNOWN_CODE),
    },
    drop_columns=BRONZE_ONLY_COLUMNS,
    rules=(
        Rule.not_null("valid_id", ["cst_id"]),
        Rule("valid_date", "cst_create_date >= DATE '2025-01-01'", WARN),
    ),
)

LATEST_CUSTOMERS = SilverSpec(
    source=CUSTOMER_FEED.target,
    target="dwh.silver.customers",
    staging="customers_silver_staging",
    keys=("customer_id",),
    renames={
        "cst_id": "customer_id",
        "cst_firstname": "first_name",
        "cst_lastname": "last_name",
        "cst_marital_status": "marital_status",
        "cst_gndr": "gender",
        "cst_create_date": "created_date",
    },
    transformations={
        "created_date": month_day_year("created_date"),
        "full_name": "first_name || ' ' || last_name",
        "is_married": "marital_status <=> 'Married'",
        "customer_age_years": f"year({TODAY}) - year(created_date)",
    },
    drop_columns=BRONZE_ONLY_COLUMNS,
)

ERP_HISTORY = SilverSpec(
    source=ERP_FEED.target,
    target="dwh.silver.erp_customers",
    staging="erp_customers_silver_staging",
    keys=("cid",),
    scd_type=2,
    renames={"CID": "cid", "GEN": "gender"},
    transformations={
        "birthday": parse_iso_date("bdate"),
        "cid_no": "substring(cid, 4)",
    },
    drop_columns=("bdate", *BRONZE_ONLY_COLUMNS),
)

LATEST_SALES = SilverSpec(
    source=SALES_FEED.target,
    target="dwh.silver.crm_sale",
    staging="crm_sale_silver_staging",
    keys=("sls_ord_num", "sls_line_item_id"),
    transformations={
        "sls_order_dt": parse_iso_date("sls_order_dt"),
        "sls_sales": parse_decimal("sls_sales"),
        "sls_quantity": parse_integer("sls_quantity"),
    },
    drop_columns=BRONZE_ONLY_COLUMNS,
)

SALES_HISTORY = replace(
    LATEST_SALES, target="dwh.silver.crm_sale_versions", staging="", scd_type=2
)

LATEST_WEB_ORDERS = SilverSpec(
    source=WEB_ORDER_FEED.target,
    target="dwh.silver.web_orders",
    staging="web_orders_silver_staging",
    keys=("order_id", "line_item_id"),
    renames={
        "sls_order_id": "order_id",
        "sls_line_item_id": "line_item_id",
        "sls_amount": "amount",
    },
    transformations={
        "amount": parse_decimal("amount"),
        "revenue": "CAST(amount AS DOUBLE)",
        "order_date": parse_iso_date("left(trim(sls_create_date), 10)"),
    },
    drop_columns=BRONZE_ONLY_COLUMNS,
)

LATEST_PRODUCTS = SilverSpec(
    source=PRODUCT_FEED.target,
    target="dwh.silver.products",
    staging="products_silver_staging",
    keys=("product_id",),
    drop_columns=BRONZE_ONLY_COLUMNS,
)

# Store the parsed price in a separate column so that ties are still broken on the raw string.
PRICE_HISTORY = SilverSpec(
    source=PRODUCT_FEED.target,
    target="dwh.silver.product_prices",
    keys=("product_id",),
    scd_type=2,
    transformations={"list_price": parse_decimal("unit_price")},
    drop_columns=BRONZE_ONLY_COLUMNS,
    track_columns=("list_price",),
)


def build_config_row(spec: SilverSpec) -> dict[str, Any]:
    """Build a silver config row from a spec's table names, keys, SCD type and column transformations."""
    return {
        "source_bronze_table": spec.source,
        "target_silver_table": spec.target,
        "staging_table_name": spec.staging,
        "cdc_keys": list(spec.keys),
        "scd_type": spec.scd_type,
        "column_mappings": dict(spec.renames),
        "transformations": dict(spec.transformations),
        "drop_columns": ",".join(spec.drop_columns),
    }
