"""Test jobs with no SQL equivalent, checking estimates against exact values and clusters by centroid distance."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np

from tests.support.compare import (
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    read_input_rows,
    collect_records,
)
from tierworks.columns import BRONZE_SYSTEM_COLUMNS
from tierworks.retail import analytics, audits, computed, marts_sql, silver_sql, upkeep
from tierworks.retail.inputs import BRONZE_LOGS


def test_cardinalities_are_within_five_percent(spark, data_dir):
    reported = collect_records(audits.column_cardinalities(spark, data_dir))
    estimates = {(row["table_name"], row["column_name"]): row for row in reported}
    for log in BRONZE_LOGS:
        rows = read_input_rows(data_dir, log)
        for name in rows[0].keys() - set(BRONZE_SYSTEM_COLUMNS):
            values = [row[name] for row in rows]
            stats = estimates.pop((log, name))
            exact_count = len(set(values) - {None})
            assert (stats["row_count"], stats["null_count"]) == (
                len(values),
                values.count(None),
            )
            assert abs(stats["distinct_estimate"] - exact_count) <= max(
                0.05 * exact_count, 2
            )
    assert not estimates


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    sales = read_input_rows(data_dir, "crm_sales")
    key_cols = ("sls_cust_id", "sls_prd_id")
    exact_counts = Counter(
        (name, row[name]) for row in sales for name in key_cols if row[name] is not None
    )
    estimates = {
        (name, value): count
        for name, value, count in to_multiset(audits.hot_sales_keys(spark, data_dir))
    }
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(sales)
    }
    for key, count in estimates.items():
        assert exact_counts[key] >= 0.005 * len(sales) >= abs(count - exact_counts[key])


def test_percentiles_are_within_rank_tolerance(spark, data_dir):
    amounts_by_month = defaultdict(list)
    sales_sql = f"SELECT sls_order_dt, sls_sales FROM ({silver_sql.LATEST_SALES}) ORDER BY sls_sales"
    for order_date, amount in connect_duckdb(data_dir).sql(sales_sql).fetchall():
        if order_date is not None and amount is not None:
            amounts_by_month[order_date.replace(day=1)].append(amount)
    actual = to_multiset(analytics.monthly_amount_percentiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (month, percentile) for month in amounts_by_month for percentile in (50, 90, 99)
    }
    for month, percentile, count, amount in actual:
        min_rank = bisect_left(amounts_by_month[month], amount) + 1
        max_rank = bisect_right(amounts_by_month[month], amount)
        tolerance = 0.001 * count + 1
        assert count == len(amounts_by_month[month])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(spark, data_dir):
    segments_df = analytics.value_segments(spark, data_dir)
    rfm_sql = f"""SELECT customer_id, CAST(greatest(DATE '2026-01-01' - last_order_date, 0) AS INTEGER) AS recency_days,
        order_count, total_sales FROM ({marts_sql.CUSTOMER_TOTALS}) WHERE last_order_date IS NOT NULL"""
    assert_matches_sql(segments_df.drop("segment"), rfm_sql, data_dir)

    matrix = np.array([row[1:] for row in to_multiset(segments_df)], dtype=float)
    features = np.log1p(matrix[:, :3].clip(min=0))
    labels = matrix[:, 3]
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    sq_distances = np.array(
        [
            ((scaled - scaled[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in cluster_ids
        ]
    )
    assigned_sq_distances = sq_distances[assignments, np.arange(len(scaled))]
    assert set(cluster_ids) <= {1, 2, 3, 4, 5}
    assert (assigned_sq_distances <= sq_distances.min(axis=0)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.6 * (scaled**2).sum()


def test_name_columns_follow_full_unicode_rules(spark, data_dir):
    def derive_name_columns(row):
        first, last = (
            row[name] and row[name].strip(" ")
            for name in ("cst_firstname", "cst_lastname")
        )
        full_name = None if None in (first, last) else f"{first} {last}"
        digits = row["cst_key"] and row["cst_key"].replace("KN", "")
        cased_names = last and last.upper(), first and first.lower()
        return (
            row["cst_id"],
            full_name,
            full_name and len(full_name),
            full_name and full_name[:10],
            *cased_names,
            digits,
        )

    expected = Counter(
        map(derive_name_columns, read_input_rows(data_dir, "crm_customer"))
    )
    assert to_multiset(computed.customer_name_columns(spark, data_dir)) == expected


def test_preview_returns_subset_of_dimension_rows(spark, data_dir):
    dimension = Counter(
        connect_duckdb(data_dir).sql(marts_sql.CUSTOMER_DIMENSION).fetchall()
    )
    preview = to_multiset(analytics.customer_preview(spark, data_dir))
    assert preview <= dimension and preview.total() == min(100, dimension.total())


def test_catalog_describes_customer_tables(spark, sample_dir):
    tables = {
        "crm_customer_silver_staging": ("silver", True, silver_sql.STAGED_CUSTOMERS),
        "crm_customer": ("silver", False, silver_sql.CUSTOMER_HISTORY),
        "erp_customers": ("silver", False, silver_sql.ERP_HISTORY),
        "gold_dim_customers": ("gold", False, marts_sql.CUSTOMER_DIMENSION),
    }
    spark_types = {
        "BIGINT": "bigint",
        "VARCHAR": "string",
        "DATE": "date",
        "TIMESTAMP WITH TIME ZONE": "timestamp",
    }
    expected = Counter()
    connection = connect_duckdb(sample_dir)
    for table, (layer, is_staging, sql) in tables.items():
        relation = connection.sql(sql)
        [(count,)] = relation.count("*").fetchall()
        for position, (name, dtype) in enumerate(
            zip(relation.columns, relation.types), 1
        ):
            expected[
                table, position, name, spark_types[str(dtype)], layer, is_staging, count
            ] += 1
    actual_df = upkeep.describe_customer_tables(spark, sample_dir)
    assert (
        to_multiset(
            actual_df.filter("file_count > 0 AND size_bytes > 0").drop(
                "file_count", "size_bytes"
            )
        )
        == expected
    )
