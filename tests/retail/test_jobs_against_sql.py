"""Check each job that has a reference SQL query against that query, using both sample and edge-case data."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import (
    assert_matches_sql,
    connect_duckdb,
    final_plan,
    collect_records,
)
from tierworks.retail import (
    analytics,
    analytics_sql,
    audits,
    audits_sql,
    computed,
    computed_sql,
    ledgers,
    ledgers_sql,
    marts,
    marts_sql,
    quality,
    quality_sql,
    silver,
    silver_sql,
    upkeep,
    upkeep_sql,
    versions,
    versions_sql,
)

SQL_MODULES = {
    analytics: analytics_sql,
    audits: audits_sql,
    computed: computed_sql,
    ledgers: ledgers_sql,
    marts: marts_sql,
    quality: quality_sql,
    silver: silver_sql,
    upkeep: upkeep_sql,
    versions: versions_sql,
}

# Each job's reference SQL is the constant with the same name in upper case.
SQL_BY_JOB = {
    job: getattr(sql_module, name.upper())
    for job_module, sql_module in SQL_MODULES.items()
    for name, job in inspect.getmembers(job_module, inspect.isfunction)
    if job.__module__ == job_module.__name__
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
}


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Compare each selected job with its reference SQL and return the completed futures, keyed by job.

    The comparisons run concurrently because jobs on small tables spend most of their time waiting.
    """
    selected_tests = (
        item
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    )
    jobs = dict.fromkeys(test.callspec.params["job"] for test in selected_tests)

    def assert_job_matches_sql(job):
        assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    with ThreadPoolExecutor(5) as pool:
        return {job: pool.submit(assert_job_matches_sql, job) for job in jobs}


@parametrize_jobs(*SQL_BY_JOB)
def test_job_matches_its_sql(comparisons, job):
    comparisons[job].result()


@parametrize_jobs(
    audits.loaded_files,
    ledgers.customer_statements,
    marts.running_customer_sales,
    marts.system_coverage,
    silver.tracked_customer_history,
    silver.daily_sales_from_changes,
    upkeep.assign_customer_keys,
    upkeep.reject_implausible_dates,
    versions.customer_column_changes,
    versions.customer_version_churn,
    versions.history_health,
    versions.merge_late_customer_load,
    versions.merge_sales_load,
    versions.sales_by_month_folder,
    versions.sales_with_valid_versions,
)
def test_job_matches_sql_on_large_table_code_path(spark, odd_dir, as_if_large, job):
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)


@parametrize_jobs(
    audits.unreadable_values,
    computed.order_date_columns,
    computed.unit_amount_columns,
    silver.customer_staging_metrics,
    versions.daily_customer_versions,
    versions.merge_sales_load,
    versions.past_customer_dimension,
    versions.sales_with_valid_versions,
)
def test_job_does_not_depend_on_time_zone_or_ansi_mode(spark, odd_dir, configure, job):
    configure(
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ansi.enabled": False,
        }
    )
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (analytics.customers_by_gender_and_status, ["customer_count"]),
        (analytics.customers_by_age_band, ["age_group"]),
        (analytics.newest_customers, ["customer_id"]),
        (upkeep.active_configs, ["layer", "target_table"]),
        (
            versions.order_line_history,
            ["sls_ord_num", "sls_line_item_id", "sls_sales", "is_current"],
        ),
    ],
)
def test_sorted_job_matches_sql_row_order(spark, odd_dir, job, columns):
    expected = connect_duckdb(odd_dir).sql(SQL_BY_JOB[job]).select(*columns).fetchall()
    assert [
        tuple(row[name] for name in columns)
        for row in collect_records(job(spark, odd_dir))
    ] == expected


def test_point_in_time_filter_is_pushed_down_to_both_scans(spark, sample_dir):
    assert (
        final_plan(versions.past_customer_dimension(spark, sample_dir)).count(
            "LessThanOrEqual(_metadata_time"
        )
        == 2
    )


def test_outer_join_without_skewed_keys_scans_each_log_once(spark, sample_dir):
    assert final_plan(marts.system_coverage(spark, sample_dir)).count("FileScan") == 2
