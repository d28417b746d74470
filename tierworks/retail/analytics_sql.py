"""DuckDB reference queries for the deterministic analytics jobs."""

from tierworks.retail.marts_sql import CUSTOMER_DIMENSION, STAR_FACTS

_AGED_CUSTOMERS = f"""
SELECT customer_id,
       CASE WHEN age >= 55 THEN '55+' WHEN age >= 45 THEN '45-54' WHEN age >= 35 THEN '35-44'
            WHEN age >= 25 THEN '25-34' WHEN age < 25 THEN '<25' END AS age_group
FROM (SELECT customer_id, (DATE '2026-01-01' - birth_date) / 365.25 AS age FROM ({CUSTOMER_DIMENSION}))
"""

CUSTOMERS_BY_GENDER_AND_STATUS = f"""
SELECT gender, marital_status, count(*) AS customer_count FROM ({CUSTOMER_DIMENSION}) GROUP BY ALL ORDER BY 3 DESC
"""

CUSTOMERS_BY_AGE_BAND = f"""
SELECT age_group, count(*) AS customer_count FROM ({_AGED_CUSTOMERS}) WHERE age_group IS NOT NULL GROUP BY 1 ORDER BY 1
"""

NEWEST_CUSTOMERS = f"""
SELECT customer_id, first_name, last_name, created_date,
       CAST(DATE '2026-01-01' - created_date AS INTEGER) AS days_since_created
FROM ({CUSTOMER_DIMENSION}) WHERE days_since_created IS NOT NULL ORDER BY days_since_created, customer_id DESC LIMIT 20
"""

REVENUE_BY_AGE_AND_CATEGORY = f"""
SELECT coalesce(age_group, 'n/a') AS age_group, coalesce(category, 'n/a') AS category,
       count(DISTINCT customer_id) AS customer_count, count(*) AS line_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total_sales
FROM ({STAR_FACTS}) JOIN ({_AGED_CUSTOMERS}) USING (customer_id) GROUP BY 1, 2
"""

DUPLICATE_ACCOUNT_GROUPS = """
WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id,
           translate(trim(cst_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS number
    FROM crm_customer WHERE cst_id IS NOT NULL
),
links AS (
    SELECT DISTINCT one.cst_id, other.cst_id AS linked_id
    FROM numbers AS one JOIN numbers AS other USING (number) WHERE number <> '' AND one.cst_id <> other.cst_id
),
reached AS (
    SELECT cst_id AS origin, cst_id FROM numbers WHERE cst_id NOT IN (SELECT cst_id FROM links WHERE linked_id < cst_id)
    UNION
    SELECT origin, linked_id FROM reached JOIN links USING (cst_id) WHERE linked_id > origin
)
SELECT cst_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY cst_id
"""
