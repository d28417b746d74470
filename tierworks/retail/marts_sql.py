"""DuckDB reference queries for the mart jobs."""

from tierworks.retail.silver_sql import (
    CUSTOMER_HISTORY,
    ERP_HISTORY,
    LATEST_PRODUCTS,
    LATEST_SALES,
    as_amount,
)

_OPEN_CUSTOMERS = f"(SELECT * FROM ({CUSTOMER_HISTORY}) WHERE __END_AT IS NULL)"
_OPEN_ERP = f"(SELECT * FROM ({ERP_HISTORY}) WHERE __END_AT IS NULL)"
_LINE_KEY = "sls_ord_num AS sale_id, sls_line_item_id AS line_item_id"
_LINE_MEASURES = (
    "sls_order_dt AS order_date, sls_sales AS amount, sls_quantity AS quantity"
)


def customer_dimension_sql(condition: str) -> str:
    """Build the customer dimension query over the CRM and ERP versions that match ``condition``."""
    return f"""
SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name,
       cst_marital_status AS marital_status,
       CASE WHEN cst_gndr IS NULL OR cst_gndr = 'n/a' THEN ifnull(erp.gender, 'n/a') ELSE cst_gndr END AS gender,
       birthday AS birth_date, cst_create_date AS created_date
FROM (SELECT * FROM ({CUSTOMER_HISTORY}) WHERE {condition}) AS account
LEFT JOIN (SELECT * FROM ({ERP_HISTORY}) WHERE {condition}) AS erp ON cst_key = cid
"""


CUSTOMER_DIMENSION = customer_dimension_sql("__END_AT IS NULL")

PRODUCT_DIMENSION = f"""
SELECT product_id, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
       {as_amount("unit_price")} AS unit_price
FROM ({LATEST_PRODUCTS})
"""

SALES_FACTS = f"""
SELECT {_LINE_KEY}, customer_id, first_name || ' ' || last_name AS customer_name, {_LINE_MEASURES}
FROM ({LATEST_SALES}) JOIN ({CUSTOMER_DIMENSION}) ON sls_cust_id = customer_id
"""

STAR_FACTS = f"""
SELECT {_LINE_KEY}, customer_id, first_name || ' ' || last_name AS customer_name, product_id, product_name, category,
       {_LINE_MEASURES}
FROM ({LATEST_SALES})
JOIN ({PRODUCT_DIMENSION}) ON sls_prd_id = product_id
JOIN ({CUSTOMER_DIMENSION}) ON sls_cust_id = customer_id
"""

SALES_SUMMARY = f"""
SELECT sls_order_dt AS order_date, sls_sales AS total_sales, sls_quantity AS quantity
FROM ({LATEST_SALES}) WHERE year(sls_order_dt) >= 2024
"""

DAILY_SALES = f"""
SELECT sls_order_dt AS order_date, count(DISTINCT sls_ord_num) AS order_count, count(*) AS line_count,
       CAST(sum(sls_sales) AS DECIMAL(20,2)) AS total_sales, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM ({LATEST_SALES}) WHERE year(sls_order_dt) >= 2024 GROUP BY sls_order_dt
"""

CURRENT_CUSTOMERS = f"""
SELECT cst_id AS customer_id, cst_firstname || ' ' || cst_lastname AS full_name FROM {_OPEN_CUSTOMERS}
"""

CUSTOMER_TOTALS = f"""
SELECT customer_id, count(DISTINCT sale_id) AS order_count, count(sale_id) AS line_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total_sales,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ({CUSTOMER_DIMENSION}) LEFT JOIN ({SALES_FACTS}) USING (customer_id) GROUP BY customer_id
"""

RECENTLY_CHANGED_MARRIED_CUSTOMERS = f"""
SELECT cst_id, cst_key, cid, gender, birthday
FROM {_OPEN_CUSTOMERS} AS account
LEFT JOIN {_OPEN_ERP} AS erp ON cst_key = cid AND erp.__START_AT >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
WHERE account.__START_AT >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND cst_marital_status = 'Married'
"""

ERP_MATCHES_ON_EITHER_KEY = f"""
SELECT cst_id AS customer_id, cst_key AS customer_number, cid, gender AS erp_gender, birthday AS birth_date, matched_on
FROM {_OPEN_CUSTOMERS}
LEFT JOIN (
    SELECT *, cid AS number, 'cid' AS matched_on FROM {_OPEN_ERP}
    UNION ALL
    SELECT *, cid_no, 'cid_no' FROM {_OPEN_ERP} WHERE cid_no <> cid
) ON cst_key = number
"""

ERP_ACCOUNTS = f"""
SELECT cid, gender, birthday, cst_id AS customer_id, cst_lastname AS last_name
FROM {_OPEN_CUSTOMERS} RIGHT JOIN {_OPEN_ERP} ON cst_key = cid
"""

SYSTEM_COVERAGE = f"""
SELECT cst_id AS customer_id, cst_key AS customer_number, cid,
       CASE WHEN cst_key = cid THEN 'both' WHEN cst_id IS NOT NULL THEN 'crm_only' ELSE 'erp_only' END AS match_status
FROM {_OPEN_CUSTOMERS} FULL JOIN {_OPEN_ERP} ON cst_key = cid
"""

BUYERS_OF_YEAR = f"""
SELECT * FROM ({CUSTOMER_DIMENSION})
WHERE customer_id IN (SELECT sls_cust_id FROM ({LATEST_SALES}) WHERE year(sls_order_dt) = 2025)
"""

ORPHAN_SALES = f"""
SELECT *, CASE WHEN sls_cust_id IS NULL THEN 'no_customer_id' ELSE 'unknown_customer' END AS reason
FROM ({LATEST_SALES}) WHERE NOT EXISTS (SELECT 1 FROM crm_customer WHERE cst_id = sls_cust_id)
"""

EARLY_SALES = f"""
SELECT {_LINE_KEY}, cst_id AS customer_id, sls_order_dt AS order_date, cst_create_date AS created_date,
       CAST(cst_create_date - sls_order_dt AS INTEGER) AS days_early
FROM ({LATEST_SALES}) JOIN {_OPEN_CUSTOMERS} ON sls_cust_id = cst_id WHERE sls_order_dt < cst_create_date
"""

SALES_AT_LIST_PRICE = f"""
SELECT {_LINE_KEY}, sls_prd_id AS product_id, sls_quantity AS quantity, sls_sales AS amount, unit_price,
       CAST(sls_quantity * CAST(unit_price AS DECIMAL(21,2)) AS DECIMAL(21,2)) AS total_price
FROM ({LATEST_SALES}) LEFT JOIN ({PRODUCT_DIMENSION}) ON sls_prd_id = product_id
"""

CATEGORY_MONTH_GRID = f"""
WITH products AS ({PRODUCT_DIMENSION}),
lines AS (
    SELECT category, CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, sls_ord_num, sls_sales
    FROM ({LATEST_SALES}) LEFT JOIN products ON sls_prd_id = product_id WHERE sls_order_dt IS NOT NULL
),
grid AS (
    SELECT category, unnest((SELECT list(DISTINCT order_month) FROM lines)) AS order_month
    FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL)
)
SELECT category, order_month, count(sls_ord_num) AS line_count,
       CAST(coalesce(sum(sls_sales), 0) AS DECIMAL(20,2)) AS total_sales
FROM grid LEFT JOIN lines USING (category, order_month) GROUP BY category, order_month
"""

RUNNING_CUSTOMER_SALES = f"""
SELECT sale_id, line_item_id, customer_id, order_date, amount, row_number() OVER lines AS line_number,
       CAST(sum(coalesce(amount, 0)) OVER lines AS DECIMAL(20,2)) AS running_amount,
       lag(order_date) OVER lines AS previous_order_date
FROM ({SALES_FACTS}) WHERE order_date IS NOT NULL
WINDOW lines AS (PARTITION BY customer_id ORDER BY order_date, sale_id, line_item_id)
"""

ENRICHED_SALES_STREAM = f"""
SELECT {_LINE_KEY}, first_name || ' ' || last_name AS customer_name, {as_amount("sls_sales")} AS amount, _metadata_time
FROM crm_sales JOIN ({CUSTOMER_DIMENSION}) ON sls_cust_id = customer_id WHERE sls_ord_num IS NOT NULL
"""
