"""DuckDB reference queries for the history and change-tracking jobs."""

from tierworks.retail.marts_sql import CUSTOMER_DIMENSION, customer_dimension_sql
from tierworks.retail.silver_sql import (
    CLEANSED_CUSTOMERS,
    CUSTOMER_HISTORY,
    CUSTOMER_VALUES,
    DEDUPLICATED_SALES_STAGING,
    LATEST_SALES,
    SALES_KEY,
    SALES_VALUES,
    STAGED_PRODUCTS,
    STAGED_SALES,
    as_amount,
    top_row_per_key,
    utc_day,
    with_validity_intervals,
)

IS_EARLIER_LOAD = "ingest_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'"

_CUSTOMER_COLUMNS = f"cst_id, {CUSTOMER_VALUES}, cst_gender"
_AUDIT_INSTANT = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"


def restrict_to_earlier_loads(query: str, *tables: str) -> str:
    """Rewrite a query so the given tables include only rows loaded before the current business year."""
    for table in tables:
        query = query.replace(
            f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {IS_EARLIER_LOAD})"
        )
    return query


_PRICE_CHANGES = f"""
SELECT * FROM (
    SELECT product_id, {as_amount("unit_price")} AS unit_price, _metadata_time
    FROM ({top_row_per_key(STAGED_PRODUCTS, "product_id, _metadata_time", "product_name, category, unit_price")})
)
WINDOW prices AS (PARTITION BY product_id ORDER BY _metadata_time)
QUALIFY row_number() OVER prices = 1 OR unit_price IS DISTINCT FROM lag(unit_price) OVER prices
"""

PRICE_HISTORY = with_validity_intervals(
    _PRICE_CHANGES, "product_id", "product_id, unit_price"
)

DAILY_CUSTOMER_VERSIONS = with_validity_intervals(
    top_row_per_key(
        f"SELECT *, {utc_day('__START_AT')} AS day FROM ({CUSTOMER_HISTORY})",
        "cst_id, day",
        "__START_AT",
    ),
    "cst_id",
    _CUSTOMER_COLUMNS,
    start="day",
)

CUSTOMER_VERSIONS_BY_LOAD = with_validity_intervals(
    top_row_per_key(
        f"{CLEANSED_CUSTOMERS} WHERE cst_id IS NOT NULL",
        "cst_id, ingest_timestamp",
        f"_metadata_time, {CUSTOMER_VALUES}",
    ),
    "cst_id",
    _CUSTOMER_COLUMNS,
    start="ingest_timestamp",
)

ORDER_LINE_HISTORY = f"""
SELECT {SALES_KEY}, {SALES_VALUES}, __START_AT AS valid_from, __END_AT AS valid_to, __END_AT IS NULL AS is_current
FROM ({with_validity_intervals(DEDUPLICATED_SALES_STAGING, SALES_KEY, f"{SALES_KEY}, {SALES_VALUES}")})
ORDER BY {SALES_KEY}, valid_from
"""

CUSTOMER_VERSION_CHURN = f"""
SELECT cst_id, delivered_rows, count(*) AS version_count, count(*) FILTER (WHERE state = earlier) AS unchanged_versions
FROM (
    SELECT cst_id, state, lag(state) OVER (PARTITION BY cst_id ORDER BY __START_AT) AS earlier
    FROM (SELECT *, CAST(json_array({CUSTOMER_VALUES}) AS VARCHAR) AS state FROM ({CUSTOMER_HISTORY}))
)
JOIN (SELECT cst_id, count(*) AS delivered_rows FROM crm_customer GROUP BY cst_id) USING (cst_id)
GROUP BY cst_id, delivered_rows
"""

_VERSIONED_COLUMNS = [*CUSTOMER_VALUES.split(", "), "cst_gender"]
_CHANGED_COLUMNS = " UNION ALL ".join(
    f"""SELECT later.cst_id, later.__START_AT, '{name}' AS column_name,
        later.{name} IS DISTINCT FROM earlier.{name} AS differs
    FROM history AS later JOIN history AS earlier ON earlier.cst_id = later.cst_id
        AND earlier.__END_AT = later.__START_AT""" for name in _VERSIONED_COLUMNS
)

CUSTOMER_COLUMN_CHANGES = f"""
WITH history AS ({CUSTOMER_HISTORY})
SELECT column_name, count(differs) AS later_versions, count(*) FILTER (WHERE differs) AS changed_versions,
       count(*) FILTER (WHERE differs AND changes = 1) AS only_change_versions
FROM (SELECT *, count_if(differs) OVER (PARTITION BY cst_id, __START_AT) AS changes FROM ({_CHANGED_COLUMNS}))
RIGHT JOIN (SELECT unnest({_VERSIONED_COLUMNS}) AS column_name) USING (column_name)
GROUP BY column_name
"""

HISTORY_HEALTH = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(DISTINCT {key}) AS key_count, count(*) AS version_count,
        CAST(0 AS BIGINT) AS gaps, gaps AS overlapping_versions, gaps AS empty_versions, gaps AS closed_last_versions
    FROM (SELECT DISTINCT {key}, _metadata_time FROM {source_table} WHERE {key} IS NOT NULL)"""
    for table, source_table, key in (
        ("dwh.silver.crm_customer", "crm_customer", "cst_id"),
        ("dwh.silver.erp_customers", "erp_customer", "cid"),
    )
)

PAST_CUSTOMER_DIMENSION = customer_dimension_sql(
    f"__START_AT <= {_AUDIT_INSTANT} AND coalesce(__END_AT > {_AUDIT_INSTANT}, true)"
)

SALES_WITH_VALID_VERSIONS = f"""
SELECT sls_ord_num AS sale_id, sls_line_item_id AS line_item_id, sls_order_dt AS order_date,
       customer.__START_AT AS customer_version_start, cst_marital_status AS marital_status, unit_price AS list_price
FROM (SELECT *, epoch_us(sls_order_dt) AS instant FROM ({LATEST_SALES}))
LEFT JOIN ({CUSTOMER_HISTORY}) AS customer ON cst_id = sls_cust_id
      AND epoch_us(customer.__START_AT) <= instant AND coalesce(epoch_us(customer.__END_AT), 1e19) > instant
LEFT JOIN ({PRICE_HISTORY}) AS price ON product_id = sls_prd_id
      AND epoch_us(price.__START_AT) <= instant AND coalesce(epoch_us(price.__END_AT), 1e19) > instant
"""

_WINNING_SALES = top_row_per_key(
    STAGED_SALES, SALES_KEY, f"_metadata_time, {SALES_VALUES}"
)
_WINNING_STATES = f"""
SELECT *, CAST(json_array(_metadata_time, {SALES_VALUES}) AS VARCHAR) AS state FROM ({_WINNING_SALES})
"""

MERGE_SALES_LOAD = f"""
SELECT merged.* EXCLUDE (_metadata_time, state),
       CASE WHEN stored.state IS NULL THEN 'inserted' WHEN stored.state <> merged.state THEN 'updated'
            WHEN in_batch THEN 'ignored' ELSE 'untouched' END AS merge_action
FROM ({_WINNING_STATES}) AS merged
LEFT JOIN ({restrict_to_earlier_loads(_WINNING_STATES, "crm_sales")}) AS stored USING ({SALES_KEY})
LEFT JOIN (SELECT DISTINCT {SALES_KEY}, true AS in_batch FROM crm_sales WHERE NOT {IS_EARLIER_LOAD}) USING ({SALES_KEY})
"""

MERGE_LATE_CUSTOMER_LOAD = f"""
SELECT merged.*,
       CASE WHEN stored.cst_id IS NULL THEN 'inserted'
            WHEN stored.__END_AT IS NOT DISTINCT FROM merged.__END_AT THEN 'kept'
            WHEN stored.__END_AT IS NULL THEN 'closed' ELSE 'shortened' END AS merge_action
FROM ({CUSTOMER_HISTORY}) AS merged
LEFT JOIN ({restrict_to_earlier_loads(CUSTOMER_HISTORY, "crm_customer")}) AS stored
       ON stored.cst_id = merged.cst_id AND stored.__START_AT = merged.__START_AT
"""

SALES_BY_MONTH_FOLDER = f"""
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, CAST(month(sls_order_dt) AS INTEGER) AS order_month,
       count(*) AS line_count, CAST(sum(sls_sales) AS DECIMAL(20,2)) AS total_sales
FROM ({LATEST_SALES}) GROUP BY ALL
"""

_MONTHLY_SALES = f"""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines,
       CAST(ifnull(sum(sls_sales), 0) AS DECIMAL(20,2)) AS sales
FROM ({LATEST_SALES}) WHERE sls_order_dt IS NOT NULL GROUP BY order_month
"""

RESTATED_MONTHS = f"""
WITH reported AS ({restrict_to_earlier_loads(_MONTHLY_SALES, "crm_sales")}), merged AS ({_MONTHLY_SALES})
SELECT order_month, stale.lines AS reported_lines, stale.sales AS reported_sales,
       ifnull(merged.lines, 0) AS current_lines, CAST(ifnull(merged.sales, 0) AS DECIMAL(20,2)) AS current_sales
FROM (SELECT * FROM reported EXCEPT SELECT * FROM merged) AS stale LEFT JOIN merged USING (order_month)
"""

REFRESH_CUSTOMER_DIMENSION = f"""
WITH stale AS ({restrict_to_earlier_loads(CUSTOMER_DIMENSION, "crm_customer", "erp_customer")}),
fresh AS ({CUSTOMER_DIMENSION}),
different AS (SELECT * FROM fresh EXCEPT SELECT * FROM stale)
SELECT *, 'new' AS refresh_status FROM different ANTI JOIN stale USING (customer_id)
UNION ALL SELECT *, 'changed' FROM different SEMI JOIN stale USING (customer_id)
UNION ALL SELECT *, 'unchanged' FROM (SELECT * FROM fresh INTERSECT SELECT * FROM stale)
"""
