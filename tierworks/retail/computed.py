"""Jobs that compute row-level derived columns. Each set of expressions can be used as is in a silver config."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tierworks.columns import FILE_TIME
from tierworks.config.specs import SilverSpec
from tierworks.functions.calendar import utc_date
from tierworks.functions.parsing import parse_iso_date, parse_decimal, parse_integer
from tierworks.operators.cleanse import compute_columns
from tierworks.retail.inputs import TODAY, bronze_log
from tierworks.retail.silver_tables import CUSTOMER_HISTORY, LATEST_SALES

NAME_COLUMNS = {
    "full_name": "concat(trim(cst_firstname), ' ', trim(cst_lastname))",
    "name_length": "length(full_name)",
    "short_name": "substring(full_name, 1, 10)",
    "last_name_upper": "upper(trim(cst_lastname))",
    "first_name_lower": "lower(trim(cst_firstname))",
    "key_digits": "replace(cst_key, 'KN', '')",
}

DATE_COLUMNS = {
    "order_date": parse_iso_date("sls_order_dt"),
    "order_year": "year(order_date)",
    "order_month": "month(order_date)",
    "order_day": "day(order_date)",
    "days_since_order": f"datediff({TODAY}, order_date)",
    "years_since_order": f"year({TODAY}) - order_year",
    "file_day": f"date_format({utc_date(FILE_TIME)}, 'yyyy-MM-dd')",
}

TYPED_NUMBERS = {
    "amount": parse_decimal("sls_sales"),
    "quantity": parse_integer("sls_quantity"),
}

UNIT_AMOUNT_COLUMNS = {
    **TYPED_NUMBERS,
    "amount_double": "CAST(amount AS DOUBLE)",
    "unit_amount": "CAST(round(try_divide(amount, quantity), 2) AS DECIMAL(10,2))",
    "rounding_gap": "amount - quantity * unit_amount",
}

LABEL_COLUMNS = {
    **TYPED_NUMBERS,
    "order_ref": "coalesce(sls_ord_num, sls_line_item_id, 'default')",
    "amount_band": "CASE WHEN amount > 100 THEN 'high' WHEN amount > 50 THEN 'medium' ELSE 'low' END",
    "line_kind": "if(quantity < 0, 'return', 'sale')",
    "is_single": "quantity = 1",
    "has_customer": "sls_cust_id IS NOT NULL",
    "order_date_text": "nvl(sls_order_dt, 'missing')",
}


def customer_name_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply string transformations to the names and customer number of each bronze customer row."""
    return _derive_columns(
        spark, data_dir, CUSTOMER_HISTORY, CUSTOMER_HISTORY.keys, NAME_COLUMNS
    )


def order_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts and order age for each bronze sales row. Unparseable dates produce nulls."""
    return _derive_columns(
        spark, data_dir, LATEST_SALES, LATEST_SALES.keys, DATE_COLUMNS
    )


def unit_amount_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit amount, rounded to cents, and the rounding difference for each bronze sales row."""
    return _derive_columns(
        spark, data_dir, LATEST_SALES, LATEST_SALES.keys, UNIT_AMOUNT_COLUMNS
    )


def line_label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive amount bands, flags and defaults for null values for each bronze sales row."""
    return _derive_columns(spark, data_dir, LATEST_SALES, (), LABEL_COLUMNS).drop(
        *TYPED_NUMBERS
    )


def _derive_columns(
    spark: SparkSession,
    data_dir: str,
    table: SilverSpec,
    kept: Sequence[str],
    expressions: Mapping[str, str],
) -> DataFrame:
    return compute_columns(
        bronze_log(spark, data_dir, table.source).read(), expressions
    ).select(*kept, *expressions)
