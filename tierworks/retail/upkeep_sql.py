"""DuckDB reference queries for the maintenance jobs."""

from tierworks.retail.silver_sql import LATEST_SALES
from tierworks.retail.versions_sql import IS_EARLIER_LOAD

_BRONZE_TARGET = "dwh_file || '.bronze.' || table_name"

ACTIVE_CONFIGS = f"""
SELECT * EXCLUDE (layer_number)
FROM (
    SELECT 1 AS layer_number, 'bronze' AS layer, CAST(NULL AS BIGINT) AS config_id, {_BRONZE_TARGET} AS target_table,
           file_format AS kind
    FROM bronze_config WHERE is_active
    UNION ALL
    SELECT 2, 'silver', config_id, target_silver_table, 'scd' || ifnull(scd_type, 1) FROM silver_config WHERE is_active
    UNION ALL
    SELECT 3, 'gold', config_id, target_gold_table, ifnull(table_type, 'MATERIALIZED_VIEW')
    FROM gold_config WHERE is_active
)
ORDER BY layer_number, target_table NULLS FIRST
"""

TABLE_LINEAGE = f"""
WITH RECURSIVE marts AS (
    SELECT target_gold_table, CAST(CASE WHEN json_valid(source_tables) THEN source_tables END AS JSON) AS sources
    FROM gold_config
),
links AS (
    SELECT * FROM (
        SELECT source_path AS upstream, {_BRONZE_TARGET} AS downstream FROM bronze_config
        UNION SELECT source_bronze_table, target_silver_table FROM silver_config
        UNION SELECT unnest(sources ->> '$[*]'), target_gold_table FROM marts
              WHERE list_distinct(json_type(sources, '$[*]')) = ['VARCHAR']
    ) WHERE upstream IS NOT NULL AND downstream IS NOT NULL
),
paths AS (
    SELECT upstream, downstream, 1 AS hops FROM links
    UNION
    SELECT paths.upstream, links.downstream, hops + 1 FROM paths JOIN links ON paths.downstream = links.upstream
    WHERE hops < (SELECT count(*) FROM links)
)
SELECT upstream, downstream, min(hops) AS hops FROM paths GROUP BY upstream, downstream
"""

REGISTER_MISSING_SILVER_CONFIGS = f"""
SELECT config_id, source_bronze_table, target_silver_table, staging_table_name, scd_type, is_active, layer
FROM silver_config
UNION ALL
SELECT (SELECT ifnull(max(config_id), 0) FROM silver_config) + row_number() OVER (ORDER BY name), name,
       replace(name, '.bronze.', '.silver.'), NULL, 1, true, 'silver'
FROM (SELECT {_BRONZE_TARGET} AS name FROM bronze_config EXCEPT SELECT source_bronze_table FROM silver_config)
WHERE name IS NOT NULL
"""

EDIT_SILVER_CONFIGS = """
SELECT config_id, staging_table_name,
       CASE staging_table_name WHEN 'sales_by_day_silver_staging' THEN '{}' ELSE column_mappings END AS column_mappings,
       CASE staging_table_name WHEN 'products_silver_staging' THEN false WHEN 'erp_latest_silver_staging' THEN true
            ELSE is_active END AS is_active,
       ifnull(staging_table_name, '')
           IN ('products_silver_staging', 'erp_latest_silver_staging', 'sales_by_day_silver_staging') AS was_updated
FROM silver_config WHERE staging_table_name IS DISTINCT FROM 'ledger_silver_staging'
"""

RETIRE_MARTS = """
SELECT config_id, target_gold_table,
       CASE WHEN target_gold_table IN ('gold_sales_summary', 'gold_large_lines') THEN false
            ELSE is_active END AS is_active,
       target_gold_table IS NOT DISTINCT FROM 'gold_dim_products' AS table_exists
FROM gold_config
"""

REJECT_IMPLAUSIBLE_DATES = f"""
SELECT * EXCLUDE (is_plausible) REPLACE (CASE WHEN is_plausible THEN sls_order_dt END AS sls_order_dt),
       CASE WHEN NOT is_plausible THEN sls_order_dt END AS rejected_order_dt
FROM (SELECT *, sls_order_dt BETWEEN DATE '2000-01-01' AND DATE '2026-01-01' AS is_plausible FROM ({LATEST_SALES}))
"""

PURGE_OLD_SALES = f"SELECT * FROM ({LATEST_SALES}) WHERE sls_order_dt IS NULL OR year(sls_order_dt) >= 2024"

ASSIGN_CUSTOMER_KEYS = f"""
SELECT customer_id, row_number() OVER (ORDER BY load_number, customer_id) AS customer_key, load_number
FROM (
    SELECT cst_id AS customer_id, min(CASE WHEN {IS_EARLIER_LOAD} THEN 1 ELSE 2 END) AS load_number
    FROM crm_customer WHERE cst_id IS NOT NULL GROUP BY cst_id
)
"""
