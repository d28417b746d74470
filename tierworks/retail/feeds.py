"""Bronze specs for the retail feeds: landing directories and the columns agreed with each source system."""

from tierworks.config.specs import BronzeSpec

CUSTOMER_FEED = BronzeSpec(
    target="dwh.bronze.crm_customer",
    source_path="landing/crm_customer/",
    columns=(
        "cst_id",
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
        "cst_create_date",
    ),
    required=("cst_id",),
)

ERP_FEED = BronzeSpec(
    target="dwh.bronze.erp_customer",
    source_path="landing/erp_customer/",
    columns=("CID", "BDATE", "GEN"),
    required=("CID",),
)

PRODUCT_FEED = BronzeSpec(
    target="dwh.bronze.crm_products",
    source_path="landing/crm_products/",
    columns=("product_id", "product_name", "category", "unit_price"),
)

SALES_FEED = BronzeSpec(
    target="dwh.bronze.crm_sales",
    source_path="landing/crm_sales/",
    columns=(
        "sls_ord_num",
        "sls_line_item_id",
        "sls_cust_id",
        "sls_prd_id",
        "sls_order_dt",
        "sls_sales",
        "sls_quantity",
    ),
    required=("sls_ord_num",),
)

WEB_ORDER_FEED = BronzeSpec(
    target="dwh.bronze.crm_web_orders",
    source_path="landing/crm_web_orders/",
    file_format="json",
    columns=("sls_order_id", "sls_line_item_id", "sls_amount", "sls_create_date"),
    required=("sls_order_id",),
)
