"""Test change detection between two snapshots of a table."""

import pytest

from tests.support.compare import assert_rows
from tierworks.operators import changes

SCHEMA = "id int, day string, amount int"


@pytest.fixture
def before(frame):
    return frame(
        SCHEMA,
        (1, "mon", 5),
        (2, None, None),
        (3, "mon", None),
        (4, "tue", 7),
        (6, "tue", 1),
    )


@pytest.fixture
def after(frame):
    return frame(
        SCHEMA,
        (1, "tue", 5),
        (2, None, None),
        (3, "mon", 2),
        (5, None, None),
        (6, "tue", 1),
    )


def test_change_feed_reports_inserts_updates_and_deletes(before, after):
    assert_rows(
        changes.compute_change_feed(before, after, ["id"]),
        (1, "mon", 5, "update_preimage"),
        (1, "tue", 5, "update_postimage"),
        (3, "mon", None, "update_preimage"),
        (3, "mon", 2, "update_postimage"),
        (4, "tue", 7, "delete"),
        (5, None, None, "insert"),
    )


def test_grouping_key_change_subtracts_row_from_old_group(before, after):
    deltas = changes.compute_aggregate_deltas(
        before, after, {"day": "day"}, {"lines": "1", "total": "amount"}
    )
    assert_rows(deltas, ("mon", -1, -3), ("tue", 0, -2), (None, 1, 0))


def test_with_refresh_status(before, after):
    statuses = dict(
        changes.refresh_status(before, after, ["id"])
        .select("id", "refresh_status")
        .collect()
    )
    assert statuses == {
        1: "changed",
        2: "unchanged",
        3: "changed",
        5: "new",
        6: "unchanged",
    }
