"""DuckDB reference queries for the silver jobs, run against views named after the input tables."""

CUSTOMER_VALUES = "cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date"
SALES_KEY = "sls_ord_num, sls_line_item_id"
SALES_VALUES = "sls_cust_id, sls_prd_id, sls_order_dt, sls_sales, sls_quantity"


def as_date(text: str) -> str:
    """Return SQL that parses a yyyy-MM-dd string as a date."""
    return _try_cast_sql(
        text, r"\d{4}-\d\d-\d\d", "DATE", f"trim({text}, ' ') NOT LIKE '0000%'"
    )


def as_us_date(text: str) -> str:
    """Return SQL that parses an M/d/yyyy string as a date."""
    return rf"""CASE WHEN regexp_full_match(trim({text}, ' '), '\d\d?/\d\d?/\d\d\d\d') AND {text} NOT LIKE '%/0000%'
        THEN CAST(try_strptime(trim({text}, ' '), '%m/%d/%Y') AS DATE) END"""


def as_amount(text: str) -> str:
    """Return SQL that parses a plain decimal string as DECIMAL(10,2)."""
    return _try_cast_sql(text, r"[+-]?(\d+\.?\d*|\.\d+)", "DECIMAL(10,2)")


def as_quantity(text: str) -> str:
    """Return SQL that parses an integer string as INTEGER."""
    return _try_cast_sql(text, r"[+-]?\d+", "INTEGER")


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def top_row_per_key(rows: str, keys: str, order_by: str) -> str:
    """Return SQL for the top row per key, ranked by the comma-separated ``order_by`` columns in descending order."""
    desc_order = ", ".join(f"{name} DESC NULLS LAST" for name in order_by.split(","))
    return f"SELECT * FROM ({rows}) QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {desc_order}) = 1"


def with_validity_intervals(
    rows: str, keys: str, columns: str, start: str = "_metadata_time"
) -> str:
    """Return SQL that adds SCD Type 2 validity intervals. Rows must be unique per key and ``start``."""
    return f"""SELECT {columns}, {start} AS __START_AT,
        lead({start}) OVER (PARTITION BY {keys} ORDER BY {start}) AS __END_AT FROM ({rows})"""


def _try_cast_sql(text: str, pattern: str, sql_type: str, guard: str = "true") -> str:
    trimmed = f"trim({text}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {guard} THEN try_cast({trimmed} AS {sql_type}) END"


CLEANSED_CUSTOMERS = f"""
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE WHEN trim(cst_marital_status, ' ') IN ('M', 'm') THEN 'Married'
            WHEN trim(cst_marital_status, ' ') IN ('S', 's') THEN 'Single' ELSE 'Other' END AS cst_marital_status,
       cst_gndr, {as_us_date("cst_create_date")} AS cst_create_date,
       CASE WHEN trim(cst_gndr, ' ') IN ('M', 'm') THEN 'Male'
            WHEN trim(cst_gndr, ' ') IN ('F', 'f') THEN 'Female' ELSE 'Other' END AS cst_gender,
       _metadata_time, ingest_timestamp
FROM crm_customer
"""

STAGED_CUSTOMERS = f"SELECT * EXCLUDE (ingest_timestamp) FROM ({CLEANSED_CUSTOMERS}) WHERE cst_id IS NOT NULL"

CUSTOMER_HISTORY = with_validity_intervals(
    top_row_per_key(STAGED_CUSTOMERS, "cst_id, _metadata_time", CUSTOMER_VALUES),
    "cst_id",
    f"cst_id, {CUSTOMER_VALUES}, cst_gender",
)

_DATED_CUSTOMERS = f"SELECT * REPLACE ({as_us_date('cst_create_date')} AS cst_create_date) FROM crm_customer"

LATEST_CUSTOMERS = f"""
SELECT cst_id AS customer_id, cst_key, cst_firstname AS first_name, cst_lastname AS last_name,
       cst_marital_status AS marital_status, cst_gndr AS gender, cst_create_date AS created_date,
       cst_firstname || ' ' || cst_lastname AS full_name, coalesce(cst_marital_status = 'Married', false) AS is_married,
       CAST(2026 - year(cst_create_date) AS INTEGER) AS customer_age_years
FROM ({top_row_per_key(_DATED_CUSTOMERS, "cst_id", f"_metadata_time, {CUSTOMER_VALUES}")})
WHERE cst_id IS NOT NULL
"""

_STAGED_ERP = f"""SELECT cid, gen AS gender, {as_date("bdate")} AS birthday, substr(cid, 4) AS cid_no, _metadata_time
FROM erp_customer WHERE cid IS NOT NULL"""

ERP_HISTORY = with_validity_intervals(
    top_row_per_key(_STAGED_ERP, "cid, _metadata_time", "gender, birthday"),
    "cid",
    "cid, gender, birthday, cid_no",
)

STAGED_SALES = f"""
SELECT {SALES_KEY}, sls_cust_id, sls_prd_id, {as_date("sls_order_dt")} AS sls_order_dt,
       {as_amount("sls_sales")} AS sls_sales, {as_quantity("sls_quantity")} AS sls_quantity, _metadata_time
FROM crm_sales WHERE sls_ord_num IS NOT NULL AND sls_line_item_id IS NOT NULL
"""

_SALES_ORDER = f"_metadata_time, {SALES_VALUES}"

LATEST_SALES = f"SELECT {SALES_KEY}, {SALES_VALUES} FROM ({top_row_per_key(STAGED_SALES, SALES_KEY, _SALES_ORDER)})"

LATEST_VALID_SALES = f"""
SELECT {SALES_KEY}, {SALES_VALUES}
FROM ({top_row_per_key(f"SELECT * FROM ({STAGED_SALES}) WHERE sls_sales > 0", SALES_KEY, _SALES_ORDER)})
"""

DEDUPLICATED_SALES_STAGING = top_row_per_key(
    STAGED_SALES, f"{SALES_KEY}, _metadata_time", SALES_VALUES
)

_STAGED_WEB_ORDERS = f"""
SELECT sls_order_id AS order_id, sls_line_item_id AS line_item_id, {as_amount("sls_amount")} AS amount,
       sls_create_date, _metadata_time
FROM crm_web_orders WHERE sls_order_id IS NOT NULL AND sls_line_item_id IS NOT NULL
"""

LATEST_WEB_ORDERS = f"""
SELECT order_id, line_item_id, amount, CAST(amount AS DOUBLE) AS revenue,
       {as_date("substr(trim(sls_create_date, ' '), 1, 10)")} AS order_date
FROM ({top_row_per_key(_STAGED_WEB_ORDERS, "order_id, line_item_id", "_metadata_time, amount, sls_create_date")})
"""

STAGED_PRODUCTS = "SELECT * FROM crm_products WHERE product_id IS NOT NULL"

LATEST_PRODUCTS = f"""
SELECT product_id, product_name, category, unit_price
FROM ({top_row_per_key(STAGED_PRODUCTS, "product_id", "_metadata_time, product_name, category, unit_price")})
"""

_TRACKED_CHANGES = f"""
SELECT cst_id, cst_lastname, cst_marital_status, __START_AT AS _metadata_time FROM ({CUSTOMER_HISTORY})
WINDOW versions AS (PARTITION BY cst_id ORDER BY __START_AT)
QUALIFY row_number() OVER versions = 1
     OR cst_lastname IS DISTINCT FROM lag(cst_lastname) OVER versions
     OR cst_marital_status IS DISTINCT FROM lag(cst_marital_status) OVER versions
"""

TRACKED_CUSTOMER_HISTORY = with_validity_intervals(
    _TRACKED_CHANGES, "cst_id", "cst_id, cst_lastname, cst_marital_status"
)

DAILY_SALES_FROM_CHANGES = f"""
SELECT sls_order_dt AS order_date, count(*) AS line_count,
       CAST(coalesce(sum(sls_sales), 0) AS DECIMAL(20,2)) AS total_sales,
       CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS total_quantity
FROM ({LATEST_SALES}) WHERE sls_order_dt IS NOT NULL GROUP BY sls_order_dt
"""

CUSTOMER_STAGING_METRICS = f"""
SELECT {utc_day("ingest_timestamp")} AS load_date, count(*) AS input_rows, count(*) - count(cst_id) AS dropped_rows,
       count(*) FILTER (WHERE cst_create_date IS NULL OR cst_create_date < DATE '2025-01-01') AS warned_rows,
       count(cst_id) AS kept_rows
FROM ({CLEANSED_CUSTOMERS}) GROUP BY load_date
"""

SALES_WITH_DELETES = f"""
SELECT * FROM (
    SELECT 1 AS scd_type, *, NULL AS __START_AT, NULL AS __END_AT FROM ({LATEST_SALES})
    UNION ALL
    SELECT 2, * FROM ({with_validity_intervals(DEDUPLICATED_SALES_STAGING, SALES_KEY, f"{SALES_KEY}, {SALES_VALUES}")})
)
WHERE sls_quantity IS DISTINCT FROM 0
"""

_LOADED_SALES = STAGED_SALES.replace(
    "_metadata_time", f"_metadata_time, {utc_day('ingest_timestamp')} AS night"
)

# Break ties between identical records by keeping the earliest load date.
NIGHTLY_SALES_MERGES = f"""
WITH nights AS (SELECT DISTINCT {utc_day("ingest_timestamp")} AS night FROM crm_sales ORDER BY night DESC LIMIT 7)
SELECT {SALES_KEY}, {SALES_VALUES}, CASE WHEN night IN (FROM nights) THEN night END AS merged_on
FROM ({top_row_per_key(_LOADED_SALES, SALES_KEY, f"{_SALES_ORDER}, -epoch(night)")})
"""
