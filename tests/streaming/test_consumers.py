"""Test that change feeds, running totals and streaming marts process source commits incrementally."""

from dataclasses import replace

import pytest

from tests.support.compare import assert_rows, to_multiset
from tests.support.faults import run_with_crashes
from tierworks import GoldSpec, Join
from tierworks.storage import dml
from tierworks.streaming.consumers import maintain_totals, publish_changes, read_changes
from tierworks.streaming.gold import GoldFlow

SCHEMA = "id int, day string, amount int, _rescued_data string"


@pytest.fixture
def sales(frame, catalog):
    table = catalog["sales"].create(SCHEMA)
    table.append(
        frame(SCHEMA, (1, "mon", 5, None), (2, "mon", None, None), (3, "tue", 7, None))
    )
    return table


def apply_edits(sales):
    yield dml.update_where(sales, "id = 3", {"day": "'wed'"})
    yield dml.update_where(sales, "id = 1", {"_rescued_data": "'sent again'"})
    yield dml.delete_where(sales, "id = 2")
    yield dml.compact(sales)


def test_change_feed_publishes_each_change_exactly_once(catalog, sales, any_size):
    feed = publish_changes(sales, ["id"], catalog["feed"])
    list(apply_edits(sales))
    run_with_crashes(lambda: publish_changes(sales, ["id"], feed))
    assert (
        read_changes(feed)
        .filter("_change_type = 'insert' AND _commit_version = 1")
        .count()
        == 3
    )
    assert_rows(
        read_changes(feed, starting_version=2),
        (3, "tue", 7, "update_preimage", 2),
        (3, "wed", 7, "update_postimage", 2),
        (2, "mon", None, "delete", 4),
    )


def test_incremental_totals_match_full_recompute_after_each_change(
    catalog, sales, any_size
):
    totals = catalog["totals"]
    for _ in apply_edits(sales):
        run_with_crashes(
            lambda: maintain_totals(
                sales, totals, {"day": "day"}, {"lines": "1", "total": "amount"}
            )
        )
        expected_df = catalog.sql(
            "SELECT day, count(*), nvl(sum(amount), 0) FROM sales GROUP BY day"
        )
        assert to_multiset(totals.read()) == to_multiset(expected_df)


def test_consumers_reset_when_source_is_recreated(frame, catalog, sales):
    def run_consumers():
        totals = maintain_totals(
            sales, catalog["totals"], {"day": "day"}, {"lines": "1"}
        )
        return totals.read(), read_changes(
            publish_changes(sales, ["id"], catalog["feed"])
        )

    run_consumers()
    sales.drop()
    sales.replace(frame(SCHEMA, (9, "sun", 1, None)))
    totals_df, changes_df = run_consumers()
    assert_rows(totals_df, ("sun", 1))
    assert_rows(changes_df, (9, "sun", 1, "insert", 3))


def test_streaming_mart_joins_new_rows_to_lookups_at_processing_time(
    frame, catalog, sales
):
    spec = GoldSpec(
        "mart",
        ["sales", "days"],
        [Join(using=["day"])],
        selections={"id": "id", "name": "name"},
    )

    def refresh(mart_spec, day_name):
        days_df = frame("day string, name string", ("mon", day_name))
        return (
            GoldFlow(catalog, mart_spec)
            .append(sales, [days_df])
            .read()
            .select("id", "name")
        )

    refresh(spec, "Monday")
    sales.append(frame(SCHEMA, (4, "mon", 1, None)))
    run_with_crashes(lambda: refresh(spec, "Montag"))
    assert_rows(refresh(spec, "Lundi"), (1, "Monday"), (2, "Monday"), (4, "Montag"))
    assert_rows(
        refresh(replace(spec, filters=["id > 1"]), "Lundi"), (2, "Lundi"), (4, "Lundi")
    )
