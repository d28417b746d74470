"""Tests that file ingestion jobs match a pure Python reference model run on the same files."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.support import models
from tests.support.compare import to_multiset, read_input_rows
from tierworks.retail import feeds, ingest, runs


@pytest.fixture
def files(data_dir):
    return read_input_rows(data_dir, "landing_files")


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (ingest.load_customer_files, feeds.CUSTOMER_FEED),
        (ingest.load_web_order_files, feeds.WEB_ORDER_FEED),
        (ingest.load_product_files, feeds.PRODUCT_FEED),
    ],
    ids=["csv", "json", "partitioned"],
)
def test_loaded_feed_matches_source_files(spark, data_dir, files, job, feed):
    loaded_df = job(spark, data_dir)
    expected = models.feed_records(files, feed)
    assert expected and to_multiset(loaded_df) == to_multiset(
        expected, *loaded_df.columns
    )


def test_each_sales_file_is_loaded_by_first_run_after_arrival(spark, data_dir, files):
    loaded_df = ingest.load_sales_files_in_runs(spark, data_dir)
    expected = models.feed_records(files, feeds.SALES_FEED)
    cutoffs = [datetime(year, 7, 1, tzinfo=UTC) for year in (2024, 2025)]
    for record in expected:
        record["run_number"] = 1 + sum(
            record["arrived_at"] >= cutoff for cutoff in cutoffs
        )
    assert to_multiset(loaded_df) == to_multiset(expected, *loaded_df.columns)


def test_active_feeds_report_row_counts_for_every_file(spark, data_dir, files):
    expected = Counter()
    for config in filter(
        lambda row: row["is_active"], read_input_rows(data_dir, "bronze_config")
    ):
        feed = config["source_path"], config["file_format"]
        columns = models.infer_initial_columns(files, *feed)
        required_columns = models.parse_comma_list(config["data_quality_rules"])
        for file in models.list_source_files(files, config["source_path"]):
            valid_records = list(
                models.bronze_records([file], *feed, columns, required_columns)
            )
            dropped_count = len(models.parse_file(file, config["file_format"])) - len(
                valid_records
            )
            rescued_count = sum(
                record["_rescued_data"] is not None for record in valid_records
            )
            expected[
                f"dwh.bronze.{config['table_name']}",
                file["file_path"],
                len(valid_records),
                dropped_count,
                rescued_count,
            ] += 1
    assert to_multiset(ingest.load_configured_feeds(spark, data_dir)) == expected


def test_schemas_are_inferred_from_first_file_with_columns(spark, data_dir, files):
    configured_feeds = {
        (row["source_path"], row["file_format"])
        for row in read_input_rows(data_dir, "bronze_config")
    }
    expected = Counter(
        (path, file_format, position, name, "string")
        for path, file_format in configured_feeds
        if file_format in ("csv", "json")
        for position, name in enumerate(
            models.infer_initial_columns(files, path, file_format), 1
        )
    )
    assert to_multiset(ingest.pin_feed_schemas(spark, data_dir)) == expected


def test_header_drift(spark, data_dir, files):
    first_headers, expected = {}, Counter()
    for file in models.list_source_files(files, ""):
        path = file["file_path"]
        if path.endswith(".csv") and (
            header := models.parse_csv_header(file["file_content"])
        ):
            baseline = first_headers.setdefault(path.rpartition("/")[0], header)
            added = [name for name in header if name not in baseline]
            missing = [name for name in baseline if name not in header]
            is_reordered = [name for name in header if name in baseline] != [
                name for name in baseline if name in header
            ]
            expected[
                path,
                ",".join(added),
                ",".join(missing),
                is_reordered,
                len(models.parse_file(file, "csv")),
            ] += 1
    assert to_multiset(ingest.header_drift(spark, data_dir)) == expected


def test_builds_customer_dimension_from_files(spark, data_dir, files):
    assert to_multiset(runs.customer_dimension_from_files(spark, data_dir)) == Counter(
        expected_customer_dimension(files)
    )


def test_builds_receipts_mart_from_config_only(spark, data_dir, files):
    customers = expected_customer_dimension(files)
    names_by_id = {
        customer_id: None if None in (first, last) else f"{first} {last}"
        for customer_id, _, first, last, *_ in customers
    }
    parsers = {
        "customer_id": models.whole_number,
        "sale_date": models.day,
        "amount": models.amount,
    }
    parsed_records = [
        {**record, **{name: parse(record[name]) for name, parse in parsers.items()}}
        for record in models.bronze_records(
            files, "landing/store_receipts/", "csv", ["sale_id", *parsers]
        )
    ]
    expected = Counter(
        (
            sale["sale_id"],
            sale["sale_date"],
            names_by_id[sale["customer_id"]],
            sale["amount"],
        )
        for sale in models.latest(parsed_records, ["sale_id"], list(parsers))
        if sale["customer_id"] in names_by_id and (sale["amount"] or 0) > 0
    )
    assert expected and to_multiset(runs.onboard_receipts(spark, data_dir)) == expected


def expected_customer_dimension(files):
    erp_records = [
        {**record, "BDATE": models.day(record["BDATE"])}
        for record in models.feed_records(files, feeds.ERP_FEED)
    ]
    erp_by_key = {
        record["CID"]: record
        for record in models.latest(erp_records, ["CID"], ["GEN", "BDATE"])
    }
    customers = models.feed_records(files, feeds.CUSTOMER_FEED)
    for customer in customers:
        status = (customer["cst_marital_status"] or "").strip(" ").upper()
        customer["cst_marital_status"] = {"M": "Married", "S": "Single"}.get(
            status, "Other"
        )
        customer["cst_id"] = models.whole_number(customer["cst_id"])
        customer["cst_create_date"] = models.parse_us_date(customer["cst_create_date"])
        for column in ("cst_firstname", "cst_lastname"):
            customer[column] = customer[column] and customer[column].strip(" ")
    for customer in models.latest(
        customers, ["cst_id"], feeds.CUSTOMER_FEED.columns[1:]
    ):
        erp_record = erp_by_key.get(customer["cst_key"], {})
        gender = (
            (erp_record.get("GEN") or "n/a")
            if customer["cst_gndr"] in (None, "n/a")
            else customer["cst_gndr"]
        )
        base_values = (customer[column] for column in feeds.CUSTOMER_FEED.columns[:5])
        yield *base_values, gender, erp_record.get("BDATE"), customer["cst_create_date"]
