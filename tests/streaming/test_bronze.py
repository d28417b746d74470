"""Test exactly-once raw ingestion from real landing directories, using synthetic valid and malformed records."""

import gzip
import io
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc, parquet

from tests.support.compare import assert_rows, collect_records
from tests.support.faults import run_with_crashes
from tierworks import BronzeSpec, Catalog, ConfigError, DropZone
from tierworks.runtime import plan_contains_operator
from tierworks.sources.formats import csv_headers
from tierworks.streaming.bronze import BronzeFlow

FEED_SPEC = BronzeSpec("bronze.items", "landing/items/", required=["id"])


@pytest.fixture
def flow(spark, catalog):
    """Return a factory that builds the flow with a fresh catalog to simulate a new process."""
    root = catalog.root
    return lambda **overrides: BronzeFlow(
        Catalog(spark, root), DropZone(spark, root), replace(FEED_SPEC, **overrides)
    )


def test_csv_files_map_to_initial_schema_by_header(flow, deliver):
    deliver("landing/items/z.csv", "id,name\n007, Pen \n", day=1)
    deliver("landing/items/empty.csv", "", day=0)
    flow().run()
    reordered_csv = (
        '\ufeff\r\ncolour,Name,id\r\nred,"Ink, ""fine""",8,more\r\n \r\nblue\r\n'
    )
    deliver("landing/items/sub/a b.csv", reordered_csv, day=0)
    table = flow().run()
    assert table.schema.names[:3] == ["id", "name", "_rescued_data"]
    assert_rows(
        table.read().select("id", "name", "_rescued_data"),
        ("007", " Pen ", None),
        ("8", None, '{"Name":"Ink, \\"fine\\"","_c3":"more","colour":"red"}'),
    )
    assert_rows(flow().file_report().drop("file_path"), (1, 0, 0), (1, 1, 1))


def test_rows_include_source_metadata_and_ingest_timestamp(flow, deliver):
    start_time = datetime.now(UTC)
    deliver("landing/items/a.csv", "id\n1\n", day=365)
    [row] = collect_records(flow().run().read())
    assert (
        row["source_metadata"]["file_name"],
        row["source_metadata"]["file_size"],
    ) == ("a.csv", 5)
    assert (
        row["_metadata_time"] == datetime(1971, 1, 1, tzinfo=UTC)
        and row["ingest_timestamp"] >= start_time
    )


def test_splits_large_files_across_tasks_and_decompresses_gzip(
    flow, deliver, configure, any_size
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    lines = [f"{i},item {i}" for i in range(500)]
    deliver(
        "landing/items/large.csv",
        "\n" * 1500 + "\n".join(["id,name", *lines, "id,name"]),
        day=1,
    )
    deliver("landing/items/packed.csv.gz", gzip.compress(b"name,id\nzip,z\n"))
    df = flow().run().read()
    assert_rows(
        df.select("id", "name"),
        *(tuple(line.split(",")) for line in lines),
        ("id", "name"),
        ("z", "zip"),
    )
    assert df.select("source_metadata.file_block_start").distinct().count() > 5


@pytest.mark.parametrize(
    ("file_format", "record"), [("csv", "id\n%d"), ("json", '{"id":%d}')]
)
def test_files_are_ingested_exactly_once_across_crashes(
    flow, deliver, file_format, record
):
    for i in range(3):
        deliver(f"landing/items/{i}", record % i, day=i * 5000)
    assert (
        run_with_crashes(
            lambda: flow(file_format=file_format, max_files_per_batch=2).run()
        )
        >= 8
    )
    assert_rows(flow().table.read().select("id"), ("0",), ("1",), ("2",))
    assert_rows(flow().file_report().drop("file_path"), *[(1, 0, 0)] * 3)


def test_json_preserves_raw_values_and_drops_only_malformed_lines(flow, deliver):
    deliver(
        "landing/items/a.json", '{"price":1.50,"id":""}\n{"id":"cut\n{"id":"2"}', day=1
    )
    deliver("landing/items/b.json", '{"id":3,"ID":"é","tags":[1, 2],"price":null}')
    table = flow(file_format="json").run()
    assert_rows(
        table.read().select("id", "price", "_rescued_data"),
        ("", "1.50", None),
        ("2", None, None),
        ("3", None, '{"ID":"é","tags":"[1, 2]"}'),
    )
    assert table.latest().rule_results[0].failed_rows == 1


@pytest.mark.parametrize("writer", [parquet, orc], ids=["parquet", "orc"])
def test_typed_formats_keep_initial_types_and_rescue_schema_mismatches(
    flow, deliver, writer
):
    batches = [
        {"id": [1], "size": [10]},
        {"size": ["11", "large"], "id": [2, 3]},
        {"id": pa.array([4, None], pa.int32()), "tags": [["a"], None]},
    ]
    for day, columns in enumerate(batches):
        buffer = io.BytesIO()
        writer.write_table(pa.table(columns), buffer)
        deliver(f"landing/items/part {day} [x]", buffer.getvalue(), day)
    assert_rows(
        flow(file_format=writer.__name__.split(".")[1])
        .run()
        .read()
        .select("id", "size", "_rescued_data"),
        (1, 10, None),
        (2, 11, None),
        (3, None, '{"size":"large"}'),
        (4, None, '{"tags":"[\\"a\\"]"}'),
    )


def test_column_names_may_match_reader_internals_or_contain_special_characters(
    flow, deliver
):
    names = [
        "id",
        "file",
        "line",
        "header",
        "fields",
        "slots",
        "metadata",
        "value",
        "unit price",
        "a.b",
        "x`y",
        "(%)",
    ]
    deliver("landing/items/a.csv", f"{','.join(names)}\n{','.join(names)}")
    [row] = collect_records(flow(partition_by=["a.b"]).run().read())
    assert [row[name] for name in names] == names


def test_rescues_columns_with_blank_or_duplicate_headers(flow, deliver):
    deliver("landing/items/a.csv", "id,ID,,name,name,ingest_timestamp\n1,2,3,4,5,6\n")
    df = flow().run().read().select("id", "name", "_rescued_data")
    assert_rows(df, ("1", "4", '{"":"3","ID":"2","ingest_timestamp":"6","name":"5"}'))


def test_schema_is_stored_at_configured_location(flow, deliver, catalog):
    deliver("landing/items/a.csv", "id\n1\n")
    flow(schema_location="agreed/items/").run()
    assert [
        path.name for path in Path(catalog.root, "agreed/items").glob("*.json")
    ] == ["bronze.items.json"]


def test_schema_inference_fails_when_no_file_defines_columns(flow, deliver):
    for _ in ("without a folder", "with a blank file"):
        with pytest.raises(ConfigError, match="names a column"):
            flow().run()
        deliver("landing/items/blank.csv", " \n")


def test_feed_with_explicit_columns_is_empty_until_source_folder_exists(flow, deliver):
    assert flow(columns=["id"]).run().read().isEmpty()
    deliver("landing/items/a.csv", "id\n1\n")
    assert_rows(flow().run().read().select("id"), ("1",))


def test_header_detection_avoids_sort(spark, catalog, deliver):
    deliver("landing/items/a.csv", "\nid,name\n1,Pen\n")
    headers_df = csv_headers(DropZone(spark, catalog.root).feed_lines("landing/items/"))
    assert not plan_contains_operator(
        headers_df, "Sort", "SortAggregate"
    ) and headers_df.first().header == ["id", "name"]
