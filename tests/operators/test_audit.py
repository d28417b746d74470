"""Test that audits detect issues injected into synthetic ingestion logs and history tables."""

from datetime import UTC, datetime, timedelta

import pytest

from tests.support.compare import assert_rows, collect_records
from tierworks.operators import audit

LOG = """source_metadata struct<file_path:string>, _metadata_time timestamp, ingest_timestamp timestamp,
    _rescued_data string"""


def make_log_row(path, modified_day, ingest_day, rescued_data=None):
    start = datetime(2020, 1, 1, tzinfo=UTC)
    return (
        {"file_path": path},
        start + timedelta(modified_day),
        start + timedelta(ingest_day),
        rescued_data,
    )


def test_file_is_late_only_if_newer_file_was_loaded_earlier(frame, any_size):
    files = [
        ("a", 5, 6),
        ("same load", 1, 6),
        ("same time", 5, 7),
        ("late", 4, 7),
        ("newer", 8, 9),
        (None, 99, 0),
    ]
    summary_df = audit.summarize_loaded_files(
        frame(LOG, *(make_log_row(*file) for file in files))
    )
    assert summary_df.count() == 5
    assert_rows(summary_df.filter("is_late").select("file_path"), ("late",))


def test_load_delays_are_bucketed_by_whole_days(frame):
    files = [
        ("early", 3, 1),
        ("a", 0, 0.99),
        ("b", 0, 1),
        ("b", 0, 1),
        ("c", 0, 6.99),
        ("d", 0, 400),
    ]
    delays_df = audit.summarize_load_delays(
        frame(LOG, *(make_log_row(*file) for file in files))
    )
    assert_rows(delays_df, (0, 2, 2, 0), (1, 2, 3, 6), (365, 1, 1, 400))


def test_rescued_fields_are_counted_once_per_row(frame):
    payloads = ['{"x":1,"x":2,"X":null}', '{"x":"a"}', "no json", None]
    fields_df = audit.summarize_rescued_fields(
        frame(LOG, *(make_log_row("a", 0, 0, payload) for payload in payloads))
    )
    assert_rows(
        fields_df.select("field_name", "row_count", "file_count"),
        ("x", 2, 1),
        ("X", 1, 1),
    )


def test_recovery_only_fills_nulls_from_rescued_strings(frame):
    df = frame(
        "price string, _rescued_data string",
        ("1", '{"PRICE":"2","shop":"a"}'),
        (None, '{"Price":"3","PRICE":"4","Shop":"b"}'),
        (None, '{"PRICE":5}'),
    )
    recovered_df = audit.recover_rescued_fields(df, "price", ["shop"]).drop(
        "_rescued_data"
    )
    assert_rows(recovered_df, ("1", False, "a"), ("4", True, None), (None, False, None))


@pytest.fixture
def staged(frame):
    return frame(
        "id int, _metadata_time int, name string, town string",
        *[
            (1, 1, None, "x"),
            (1, 2, None, "x"),
            (1, 3, None, "z"),
            (1, 3, "a", "x"),
            (1, 3, "a", "x"),
        ],
        *[(1, 4, None, "y"), (2, 1, None, None)],
    )


def test_version_churn(staged, any_size):
    assert_rows(
        audit.compute_version_churn(staged, ["id"], ["name", "town"]),
        (1, 6, 4, 1),
        (2, 1, 1, 0),
    )


def test_column_changes(staged, any_size):
    assert_rows(
        audit.count_column_changes(staged, ["id"], ["name", "town"]),
        ("name", 3, 2, 1),
        ("town", 3, 1, 0),
    )


@pytest.mark.parametrize(
    ("intervals", "fault"),
    [
        ([(1, 2), (2, None)], None),
        ([(1, 2), (3, None)], "gaps"),
        ([(1, 3), (2, None)], "overlapping_versions"),
        ([(1, None), (1, None)], "overlapping_versions"),
        ([(1, 1), (1, None)], "empty_versions"),
        ([(1, 2), (2, 3)], "closed_last_versions"),
    ],
)
def test_interval_violations_are_counted_by_type(frame, intervals, fault):
    history_df = frame(
        "id int, __START_AT int, __END_AT int",
        (0, 1, None),
        *((1, *interval) for interval in intervals),
    )
    [counts] = collect_records(audit.count_interval_violations(history_df, ["id"]))
    assert (counts.pop("key_count"), counts.pop("version_count")) == (2, 3)
    assert {name: count for name, count in counts.items() if count} == (
        {fault: 1} if fault else {}
    )
