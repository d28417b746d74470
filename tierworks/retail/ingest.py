"""Jobs that ingest landing files into bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierworks.columns import FILE_TIME, RESCUED_DATA, SOURCE_METADATA
from tierworks.config.rows import load_rows
from tierworks.config.specs import BRONZE, BronzeSpec
from tierworks.config.store import read_configs
from tierworks.plans.warehouse import Warehouse
from tierworks.retail.feeds import (
    CUSTOMER_FEED,
    PRODUCT_FEED,
    SALES_FEED,
    WEB_ORDER_FEED,
)
from tierworks.retail.inputs import (
    BUSINESS_YEAR_STARTS,
    read_delivery_archive,
    drop_zone,
    build_period_filters,
)
from tierworks.runtime import (
    run_concurrently,
    create_local_df,
    new_work_folder,
    union_all,
)
from tierworks.sources.archive import explode_archive_lines, belongs_to_feeds
from tierworks.sources.formats import TEXT_FORMATS
from tierworks.sources.schemas import SchemaStore, detect_schema_drift
from tierworks.storage.catalog import Catalog
from tierworks.streaming.bronze import BronzeFlow

_FILE_PATH = f"{SOURCE_METADATA}.file_path"
_FILE_REPORT_SCHEMA = "target_table string, file_path string, kept_rows long, dropped_rows long, rescued_rows long"
_STORED_COLUMNS_SCHEMA = "source_path string, file_format string, position int, column_name string, data_type string"


def load_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM customer CSV files using each file's own header, dropping records without an ID."""
    return _load_feed(spark, data_dir, CUSTOMER_FEED).select(
        *CUSTOMER_FEED.columns, RESCUED_DATA, _FILE_PATH, FILE_TIME
    )


def load_web_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web order JSON Lines files, rescuing unexpected fields. Malformed lines do not affect other records."""
    return _load_feed(spark, data_dir, WEB_ORDER_FEED).select(
        *WEB_ORDER_FEED.columns, RESCUED_DATA, _FILE_PATH, FILE_TIME
    )


def load_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product files into a table partitioned by category, preserving the exact category values."""
    warehouse = Warehouse(
        Catalog.scratch(spark),
        drop_zone(spark, data_dir).restore(belongs_to_feeds(PRODUCT_FEED)),
    )
    warehouse.configs.register(
        BRONZE,
        dwh_file="dwh",
        table_name="crm_products",
        source_path=PRODUCT_FEED.source_path,
        stored_columns=",".join(PRODUCT_FEED.columns),
        partition_cols=" category ",
    )
    products = warehouse.update().require_success().catalog[PRODUCT_FEED.target]
    return products.read().select(*PRODUCT_FEED.columns, _FILE_PATH)


def load_sales_files_in_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files in one run per business year of arrival, tagging each record with its run number.

    Every run resumes the same stream, so each file is loaded exactly once, even if it arrives years late.
    """
    catalog = Catalog.scratch(spark)
    zone = drop_zone(spark, data_dir)
    run_dfs = []
    for run_number, arrival_filter in enumerate(
        build_period_filters(BUSINESS_YEAR_STARTS, "arrived_at"), 1
    ):
        zone.restore(arrival_filter & belongs_to_feeds(SALES_FEED))
        previous_version = catalog[SALES_FEED.target].latest().version
        table = BronzeFlow(catalog, zone, SALES_FEED).run()
        added_df = table.rows_added(previous_version, table.latest().version)
        run_dfs.append(
            added_df.select(
                *SALES_FEED.columns, _FILE_PATH, lit(run_number).alias("run_number")
            )
        )
    return union_all(run_dfs)


def load_configured_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every active feed in the bronze config and report kept, dropped and rescued row counts per file."""
    catalog = Catalog.scratch(spark)
    zone = drop_zone(spark, data_dir).restore()
    update = Warehouse(catalog, zone).update(read_configs(spark, data_dir, [BRONZE]))

    def build_file_report(feed: BronzeSpec) -> DataFrame:
        files_df = zone.archive.filter(belongs_to_feeds(feed)).select(
            lit(feed.target).alias("target_table"), "file_path"
        )
        return files_df.join(
            BronzeFlow(catalog, zone, feed).file_report(), "file_path", "left"
        ).fillna(0)

    report_dfs = [build_file_report(result.spec) for result in update.built()]
    return union_all([create_local_df(spark, [], _FILE_REPORT_SCHEMA), *report_dfs])


def pin_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pin the schema of each text-format source in the bronze config, active or not, and list its columns."""
    store = SchemaStore(drop_zone(spark, data_dir), new_work_folder(spark, "schemas"))
    config_rows = [
        row.fields for row in load_rows(read_configs(spark, data_dir, [BRONZE]))
    ]
    feeds = {
        BronzeSpec(
            f"{row['file_format']}:{row['source_path']}",
            row["source_path"],
            row["file_format"],
        )
        for row in config_rows
        if row["source_path"] is not None and row["file_format"] in TEXT_FORMATS
    }

    def pin_and_describe_schema(feed: BronzeSpec) -> list[tuple]:
        if schema := store.find(feed):
            store.pin(feed, schema)
        return [
            (
                feed.source_path,
                feed.file_format,
                position,
                field.name,
                field.dataType.simpleString(),
            )
            for position, field in enumerate(schema or (), 1)
        ]

    columns = [
        column
        for feed_columns in run_concurrently(spark, pin_and_describe_schema, feeds)
        for column in feed_columns
    ]
    return create_local_df(spark, columns, _STORED_COLUMNS_SCHEMA)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSV files with added, missing or reordered columns relative to the first file in their directory."""
    return detect_schema_drift(
        explode_archive_lines(
            read_delivery_archive(spark, data_dir).filter(
                col("file_path").endswith(".csv")
            )
        )
    )


def _load_feed(spark: SparkSession, data_dir: str, feed: BronzeSpec) -> DataFrame:
    zone = drop_zone(spark, data_dir).restore(belongs_to_feeds(feed))
    return BronzeFlow(Catalog.scratch(spark), zone, feed).run().read()
