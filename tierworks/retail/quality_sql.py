"""DuckDB reference queries for the data quality jobs."""

from tierworks.retail.marts_sql import (
    CUSTOMER_DIMENSION,
    ERP_MATCHES_ON_EITHER_KEY,
    PRODUCT_DIMENSION,
    SALES_FACTS,
)
from tierworks.retail.silver_sql import LATEST_SALES

SALES_RULE_REPORT = f"""
WITH facts AS ({SALES_FACTS})
SELECT rule_name, action, passed_rows, (SELECT count(*) FROM facts) - passed_rows AS failed_rows,
       (SELECT count(*) FROM facts WHERE amount > 0 AND quantity > 0) AS kept_rows
FROM (
    SELECT 'valid_sale_id' AS rule_name, 'FAIL' AS action, count(sale_id) AS passed_rows FROM facts
    UNION ALL SELECT 'valid_amount', 'DROP', count(*) FROM facts WHERE amount > 0
    UNION ALL SELECT 'valid_quantity', 'DROP', count(*) FROM facts WHERE quantity > 0
    UNION ALL SELECT 'valid_date', 'WARN', count(*) FROM facts WHERE year(order_date) >= 2024
)
"""

QUARANTINED_SALES = f"""
SELECT sale_id, line_item_id, customer_id, amount, quantity,
       CASE WHEN amount > 0 THEN 'valid_quantity' WHEN quantity > 0 THEN 'valid_amount'
            ELSE 'valid_amount,valid_quantity' END AS failed_rules
FROM ({SALES_FACTS}) WHERE (amount > 0 AND quantity > 0) IS NOT TRUE
"""

GATED_PUBLICATION = f"""
SELECT *, violations = 0 AS published
FROM (
    SELECT 'gold_dim_customers' AS target_table, 'valid_customer_id' AS rule_name, count(*) AS row_count,
           count(*) - count(customer_id) AS violations
    FROM ({CUSTOMER_DIMENSION})
    UNION ALL
    SELECT 'gold_fact_sales', 'valid_amount', count(*), count(*) FILTER (WHERE (amount > 0) IS NOT TRUE)
    FROM ({SALES_FACTS})
    UNION ALL
    SELECT 'gold_dim_products', 'valid_price', count(*), count(*) - count(unit_price) FROM ({PRODUCT_DIMENSION})
)
"""

CUSTOMER_NULL_PROFILE = f"""
SELECT column_name, total_rows, non_null_rows, total_rows - non_null_rows AS null_rows
FROM (
    UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM ({CUSTOMER_DIMENSION}))
    ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE non_null_rows
)
"""

DUPLICATE_CUSTOMER_KEYS = f"""
WITH matches AS ({ERP_MATCHES_ON_EITHER_KEY})
SELECT key_column, key_value, count(*) AS row_count
FROM (
    SELECT 'customer_id' AS key_column, CAST(customer_id AS VARCHAR) AS key_value FROM matches
    UNION ALL SELECT 'customer_number', customer_number FROM matches
)
GROUP BY key_column, key_value HAVING count(key_value) > 1
"""

CUSTOMERS_MISSING_FIELDS = f"""
SELECT unnest(['Missing customer_id', 'Missing customer_number', 'Missing both names']) AS check_name,
       total - unnest([with_id, with_number, with_name]) AS count
FROM (
    SELECT count(*) AS total, count(customer_id) AS with_id, count(customer_number) AS with_number,
           count(*) FILTER (WHERE first_name IS NOT NULL OR last_name IS NOT NULL) AS with_name
    FROM ({CUSTOMER_DIMENSION})
)
"""

LAYER_COUNTS = f"""
SELECT 'Bronze CRM Customers' AS source, count(*) AS record_count FROM crm_customer
UNION ALL SELECT 'Silver CRM Customers', count(DISTINCT cst_id) FROM crm_customer
UNION ALL SELECT 'Gold Dim Customers', count(*) FROM ({CUSTOMER_DIMENSION})
UNION ALL SELECT 'Bronze CRM Sales', count(*) FROM crm_sales
UNION ALL SELECT 'Silver CRM Sales', count(*) FROM ({LATEST_SALES})
UNION ALL SELECT 'Gold Fact Sales', count(*) FROM ({SALES_FACTS})
"""
