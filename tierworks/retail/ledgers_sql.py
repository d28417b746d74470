"""DuckDB reference queries for the accounting jobs."""

from tierworks.retail.marts_sql import CUSTOMER_DIMENSION, ERP_MATCHES_ON_EITHER_KEY
from tierworks.retail.silver_sql import LATEST_SALES, as_amount

CUSTOMER_STATEMENTS = f"""
SELECT customer_id, erp_records, sls_ord_num AS sale_id, sls_line_item_id AS line_item_id, sls_order_dt AS order_date,
       sls_sales AS amount, CAST(sum(coalesce(sls_sales, 0)) OVER lines AS DECIMAL(20,2)) AS running_amount
FROM (SELECT customer_id, count(cid) AS erp_records FROM ({ERP_MATCHES_ON_EITHER_KEY}) GROUP BY customer_id)
LEFT JOIN ({LATEST_SALES}) ON customer_id = sls_cust_id
WINDOW lines AS (PARTITION BY customer_id ORDER BY sls_order_dt NULLS LAST, sls_ord_num, sls_line_item_id)
"""

_UPDATE_LIMITS = (
    "-infinity",
    "2024-07-01 00:00:00+00",
    "2025-07-01 00:00:00+00",
    "infinity",
)


def _booked_sales_sql(start: str, end: str) -> str:
    cutoff_filter = f"ingest_timestamp < TIMESTAMPTZ '{end}'"
    customers_sql = CUSTOMER_DIMENSION
    for table in ("crm_customer", "erp_customer"):
        customers_sql = customers_sql.replace(
            f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {cutoff_filter})"
        )
    return f"""
SELECT sls_ord_num AS sale_id, sls_line_item_id AS line_item_id, customer_id,
       first_name || ' ' || last_name AS customer_name, marital_status, {as_amount("sls_sales")} AS amount,
       ingest_timestamp
FROM crm_sales LEFT JOIN ({customers_sql}) ON sls_cust_id = customer_id
WHERE sale_id IS NOT NULL AND line_item_id IS NOT NULL AND ingest_timestamp >= TIMESTAMPTZ '{start}' AND {cutoff_filter}
"""


BOOKED_SALES = "UNION ALL".join(
    map(_booked_sales_sql, _UPDATE_LIMITS, _UPDATE_LIMITS[1:])
)
