"""DuckDB reference queries for the derived column jobs."""

from tierworks.retail.silver_sql import (
    SALES_KEY,
    as_amount,
    as_date,
    as_quantity,
    utc_day,
)

_TYPED_SALES = f"""
SELECT *, {as_date("sls_order_dt")} AS order_date, {as_amount("sls_sales")} AS amount,
       {as_quantity("sls_quantity")} AS quantity
FROM crm_sales
"""

ORDER_DATE_COLUMNS = f"""
SELECT {SALES_KEY}, order_date, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month, CAST(day(order_date) AS INTEGER) AS order_day,
       CAST(DATE '2026-01-01' - order_date AS INTEGER) AS days_since_order,
       CAST(2026 - year(order_date) AS INTEGER) AS years_since_order,
       CAST({utc_day("_metadata_time")} AS VARCHAR) AS file_day
FROM ({_TYPED_SALES})
"""

# Use integer division on cents because DuckDB divides decimals in floating point.
UNIT_AMOUNT_COLUMNS = f"""
SELECT {SALES_KEY}, amount, quantity, CAST(amount AS DOUBLE) AS amount_double,
       CAST(sign(cents) * sign(pieces) * ((2 * abs(cents) + abs(pieces)) // (2 * abs(pieces))) * 0.01
           AS DECIMAL(10,2)) AS unit_amount,
       CAST(amount - pieces * CAST(unit_amount AS DECIMAL(38,2)) AS DECIMAL(22,2)) AS rounding_gap
FROM (
    SELECT *, CAST(amount * 100 AS BIGINT) AS cents, CAST(nullif(quantity, 0) AS BIGINT) AS pieces
    FROM ({_TYPED_SALES})
)
"""

LINE_LABEL_COLUMNS = f"""
SELECT coalesce(sls_ord_num, sls_line_item_id, 'default') AS order_ref,
       CASE WHEN coalesce(amount, 0) <= 50 THEN 'low' WHEN amount <= 100 THEN 'medium' ELSE 'high' END AS amount_band,
       CASE WHEN coalesce(quantity, 0) >= 0 THEN 'sale' ELSE 'return' END AS line_kind,
       quantity = 1 AS is_single, sls_cust_id IS NOT NULL AS has_customer,
       coalesce(sls_order_dt, 'missing') AS order_date_text
FROM ({_TYPED_SALES})
"""
