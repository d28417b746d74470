"""DuckDB reference queries for the bronze audit jobs that have exact results."""

from tierworks.retail.inputs import BRONZE_LOGS
from tierworks.retail.silver_sql import (
    SALES_KEY,
    SALES_VALUES,
    as_amount,
    as_date,
    as_quantity,
    as_us_date,
)

_DELIVERIES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, source_metadata.file_path AS file_path, _rescued_data, _metadata_time,
        ingest_timestamp FROM {table}"""
    for table in BRONZE_LOGS
)
_RESCUED = "CASE WHEN json_valid(_rescued_data) THEN _rescued_data ELSE '{}' END"

RESCUED_FIELDS = f"""
SELECT table_name, field_name, count(*) AS row_count, count(DISTINCT file_path) AS file_count,
       min(_metadata_time) AS first_seen, max(_metadata_time) AS last_seen
FROM (SELECT *, unnest(list_distinct(json_keys({_RESCUED}))) AS field_name FROM ({_DELIVERIES}))
GROUP BY table_name, field_name
"""

RECOVERED_SALES_FIELDS = f"""
SELECT {SALES_KEY}, _metadata_time, coalesce(sls_sales, rescued ->> amount_field) AS sls_sales,
       sls_sales IS NULL AND amount_field IS NOT NULL AS was_recovered,
       CASE WHEN json_type(rescued, 'sls_channel') = 'VARCHAR' THEN rescued ->> 'sls_channel' END AS sls_channel
FROM (
    SELECT *, list_min([
        name FOR name IN json_keys(rescued) IF lower(name) = 'sls_sales' AND json_type(rescued, name) = 'VARCHAR'
    ]) AS amount_field
    FROM (SELECT *, CAST({_RESCUED} AS JSON) AS rescued FROM crm_sales)
)
"""

LOADED_FILES = f"""
WITH files AS (
    SELECT table_name, file_path, count(*) AS row_count, count(_rescued_data) AS rescued_rows,
           max(_metadata_time) AS file_time, min(ingest_timestamp) AS loaded_at
    FROM ({_DELIVERIES}) WHERE file_path IS NOT NULL GROUP BY table_name, file_path
)
SELECT *, EXISTS (
    SELECT 1 FROM files AS other
    WHERE other.table_name = files.table_name
      AND other.file_time > files.file_time AND other.loaded_at < files.loaded_at
) AS is_late
FROM files
"""

LOAD_DELAYS = f"""
SELECT table_name,
       CASE WHEN waited < 1 THEN 0 WHEN waited < 7 THEN 1 WHEN waited < 30 THEN 7 WHEN waited < 365 THEN 30
            ELSE 365 END AS from_days,
       count(DISTINCT file_path) AS file_count, count(*) AS row_count, greatest(max(waited), 0) AS longest_days
FROM (SELECT *, (epoch_us(ingest_timestamp) - epoch_us(_metadata_time)) // 86400000000 AS waited FROM ({_DELIVERIES}))
GROUP BY table_name, from_days
"""

SALES_KEY_CONFLICTS = f"""
SELECT {SALES_KEY}, _metadata_time, count(*) AS row_count, count(DISTINCT row({SALES_VALUES})) AS variant_count,
       variant_count > 1 AS is_conflict
FROM crm_sales WHERE sls_ord_num IS NOT NULL AND sls_line_item_id IS NOT NULL
GROUP BY {SALES_KEY}, _metadata_time HAVING count(*) > 1
"""

UNREADABLE_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{raw_col}' AS column_name, count(*) - count({raw_col}) AS null_rows,
        count({raw_col}) - count({cast_expr}) AS unreadable_rows, count({cast_expr}) AS readable_rows FROM {table}"""
    for table, raw_col, cast_expr in (
        ("crm_customer", "cst_create_date", as_us_date("cst_create_date")),
        ("erp_customer", "bdate", as_date("bdate")),
        ("crm_products", "unit_price", as_amount("unit_price")),
        ("crm_sales", "sls_order_dt", as_date("sls_order_dt")),
        ("crm_sales", "sls_sales", as_amount("sls_sales")),
        ("crm_sales", "sls_quantity", as_quantity("sls_quantity")),
        ("crm_web_orders", "sls_amount", as_amount("sls_amount")),
        (
            "crm_web_orders",
            "sls_create_date",
            as_date("substr(trim(sls_create_date, ' '), 1, 10)"),
        ),
    )
)
