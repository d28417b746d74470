"""Test that incremental silver runs produce the same target as a single run over all changes."""

import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import models
from tests.support.compare import assert_rows, to_multiset
from tests.support.faults import run_with_crashes
from tierworks import Catalog, ConfigError, Rule, RuleViolation, SilverSpec
from tierworks.columns import END_AT
from tierworks.operators.audit import count_interval_violations
from tierworks.storage import dml
from tierworks.streaming.silver import SilverFlow

SCHEMA = "id int, state string, note string, _metadata_time timestamp"
SCD1_SPEC = SilverSpec("bronze", "silver", ["id"])
SCD2_SPEC = replace(SCD1_SPEC, scd_type=2)
SCD2_TRACKED_SPEC = replace(SCD2_SPEC, track_columns=["state"])


def day(number):
    return datetime(2025, 1, number, tzinfo=UTC)


@pytest.fixture
def load(frame, catalog):
    bronze = catalog["bronze"].create(SCHEMA)
    return lambda *changes: bronze.append(frame(SCHEMA, *changes))


@pytest.fixture
def run(spark, catalog):
    """Return a function that runs the flow with a fresh catalog to simulate a new process."""
    return lambda spec: SilverFlow(Catalog(spark, catalog.root), spec).run(
        catalog["bronze"]
    )


@pytest.mark.parametrize(
    "spec",
    [
        replace(SCD1_SPEC, partition_by=["state"]),
        replace(SCD2_SPEC, deduplicate_staging=True),
        SCD2_TRACKED_SPEC,
    ],
    ids=["latest-partitioned", "history-deduplicated", "tracked"],
)
def test_merges_late_and_duplicate_changes_across_runs(load, run, any_size, spec):
    rng = random.Random(4)
    value_pools = (
        [None, *[1] * 12, *range(2, 30)],
        [None, "", "a"],
        [None, "x", "y"],
        [*map(day, range(1, 9))],
    )
    changes = [tuple(map(rng.choice, value_pools)) for _ in range(90)]
    for batch in (changes[:70], changes[65:87], changes[87:]):
        load(*batch)
        target = run(spec)
    rows = [
        dict(zip(["id", "state", "note", "_metadata_time"], change))
        for change in changes
    ]
    versions = models.history(rows, ["id"], ["state", "note"], spec.track_columns)
    expected = [
        version for version in versions if spec.scd_type == 2 or version[END_AT] is None
    ]
    assert to_multiset(target.read()) == to_multiset(expected, *target.schema.names)


@pytest.mark.parametrize("deduplicated", [False, True])
def test_changes_are_applied_exactly_once_across_crashes(
    load, run, catalog, deduplicated
):
    spec = replace(SCD2_SPEC, deduplicate_staging=deduplicated)
    for change in ((1, "b", None, day(3)), (1, "a", None, day(1))):
        load(change, (None, "keyless", None, day(1)))
        assert run_with_crashes(lambda: run(spec)) >= 4
    assert_rows(
        catalog["silver"].read(),
        (1, "a", None, day(1), day(3)),
        (1, "b", None, day(3), None),
    )
    assert catalog[spec.staging].read().count() == 2
    assert_rows(
        catalog.rule_history().select("rule_name", "passed_rows", "failed_rows"),
        *[("valid_key", 1, 1)] * 2
    )


def test_late_change_restores_previously_collapsed_version(load, run, any_size):
    load((1, "A", None, day(1)), (1, "A", None, day(3)))
    assert run(SCD2_TRACKED_SPEC).read().count() == 1
    load((1, "B", None, day(2)))
    assert_rows(
        run(SCD2_TRACKED_SPEC).read().select("state", END_AT),
        ("A", day(2)),
        ("B", day(3)),
        ("A", None),
    )


def test_late_change_that_wins_tiebreak_can_remove_version(load, run, any_size):
    load(
        (1, "A", None, day(1)),
        (1, "C", None, day(2)),
        (1, "B", None, day(3)),
        (1, "C", None, day(4)),
    )
    run(SCD2_TRACKED_SPEC)
    load((1, "C", None, day(3)))
    assert_rows(
        run(SCD2_TRACKED_SPEC).read().select("state", END_AT),
        ("A", day(2)),
        ("C", None),
    )


@pytest.mark.parametrize(
    "spec", [SCD2_SPEC, SCD2_TRACKED_SPEC], ids=["history", "tracked"]
)
def test_new_change_rewrites_only_small_part_of_long_history(
    load, run, as_if_large, spec
):
    changes = [(1, str(i), None, day(1) + timedelta(minutes=i)) for i in range(401)]
    for batch in (changes[:399], changes[399:400], changes[400:]):
        load(*batch)
        target = run(spec)
    version = target.current().version
    assert target.rows_removed(version - 1, version).count() <= 100
    assert_rows(count_interval_violations(target.read(), ["id"]), (1, 401, 0, 0, 0, 0))


@pytest.mark.parametrize(
    "spec", [SCD2_SPEC, SCD2_TRACKED_SPEC], ids=["history", "tracked"]
)
def test_scd2_merge_does_not_restore_deleted_rows(load, run, any_size, spec):
    load((1, "a", None, day(1)), (2, "a", None, day(1)), (2, "b", None, day(2)))
    dml.delete_where(run(spec), "id = 1 OR state = 'b'")
    load((3, "a", None, day(3)))
    assert_rows(run(spec).read().select("id", END_AT), (2, day(2)), (3, None))


@pytest.mark.parametrize(
    "spec",
    [SCD1_SPEC, SCD2_SPEC, SCD2_TRACKED_SPEC],
    ids=["latest", "history", "tracked"],
)
def test_only_newer_change_restores_deleted_key(load, run, any_size, spec):
    spec = replace(spec, delete_condition="note = 'gone'")
    load(
        (1, "a", "gone", day(3)),
        (2, "a", None, day(1)),
        (2, "a", "gone", day(2)),
        (3, "a", "gone", day(1)),
    )
    assert run(spec).read().count() == spec.scd_type - 1
    load((1, "a", None, day(2)), (2, "a", None, day(4)))
    versions = [
        (2, "a", None, day(4), None),
        (2, "a", None, day(1), day(2)),
        (1, "a", None, day(2), day(3)),
    ]
    assert_rows(
        run(spec).read(), *(versions if spec.scd_type == 2 else [(2, "a", None)])
    )


def test_upsert_populates_action_column(load, run, any_size):
    load(*((key, "a", None, day(2)) for key in (1, 2, 3, 4)))
    run(SCD1_SPEC)
    changes = [(1, "a", 3), (1, "a", 1), (2, "b", 1), (3, "a", 2), (5, "a", 1)]
    load(*((key, state, None, day(number)) for key, state, number in changes))
    actions = dict(
        run(replace(SCD1_SPEC, action_column="action"))
        .read()
        .select("id", "action")
        .collect()
    )
    assert actions == {1: "updated", 2: "ignored", 3: "ignored", 4: None, 5: "inserted"}


def test_scd2_merge_populates_action_column(load, run, any_size):
    load(*((1, "a", None, day(number)) for number in (1, 2, 5)))
    run(SCD2_SPEC)
    load(*((1, "b", None, day(number)) for number in (1, 2, 2, 3, 3, 8, 8)))
    versions_df = (
        run(replace(SCD2_SPEC, action_column="action"))
        .read()
        .selectExpr("day(__START_AT)", "state", "action")
    )
    existing_versions = (1, "b", None), (2, "b", "shortened"), (5, "a", "closed")
    assert_rows(
        versions_df, *existing_versions, (3, "b", "inserted"), (8, "b", "inserted")
    )


def test_incremental_load_does_not_rewrite_files_of_unaffected_keys(
    load, run, as_if_large
):
    for keys in (range(800), range(790, 810), range(805, 820)):
        load(*((key, "a", None, day(1 + keys.start % 20)) for key in keys))
        target = run(SCD1_SPEC)
    version = target.current().version
    assert (
        target.read().count() == 820
        and target.rows_removed(version - 1, version).count() < 200
    )


def test_run_without_new_rows_creates_no_commit(load, run):
    load((1, "a", None, day(1)))
    assert run(SCD1_SPEC).latest().version == run(SCD1_SPEC).latest().version


def test_changed_transformation_applies_to_new_rows_only(load, run):
    load((1, "a", None, day(1)))
    run(SCD1_SPEC)
    load((2, "b", None, day(1)))
    updated_spec = replace(
        SCD1_SPEC, transformations={"state": "upper(state)", "size": "length(state)"}
    )
    assert_rows(run(updated_spec).read(), (1, "a", None, None), (2, "B", None, 1))


def test_changed_scd_type_rebuilds_target_from_staging(load, run):
    load((1, "a", None, day(1)), (1, "b", None, day(2)))
    assert (run(SCD1_SPEC).read().count(), run(SCD2_SPEC).read().count()) == (1, 2)


def test_change_with_null_sequence_is_dropped_and_counted(load, run, catalog):
    load((1, "a", "first", day(2)), (1, "b", "second", day(1)), (1, "c", None, day(3)))
    assert_rows(
        run(replace(SCD2_SPEC, sequence="note")).read().select("state", END_AT),
        ("a", "second"),
        ("b", None),
    )
    assert_rows(
        catalog.rule_history().filter("failed_rows = 1").select("rule_name"),
        ("valid_sequence",),
    )


def test_fail_rule_violation_blocks_batch_until_config_is_fixed(load, run):
    load((1, "a", None, day(1)), (1, None, None, day(2)))
    with pytest.raises(RuleViolation, match="has_state"):
        run(replace(SCD1_SPEC, rules=[Rule("has_state", "state IS NOT NULL", "FAIL")]))
    assert_rows(
        run(replace(SCD1_SPEC, rules=[Rule("has_state", "state IS NOT NULL")])).read(),
        (1, "a", None),
    )


def test_target_includes_processing_time_only_with_custom_column_name(load, run):
    load((1, "a", None, day(1)))
    custom_target = run(
        replace(SCD1_SPEC, target="named", staging="", processed_column="seen_at")
    )
    assert run(SCD1_SPEC).schema.names == ["id", "state", "note"]
    assert custom_target.schema.names == ["id", "state", "note", "seen_at"]
    assert (
        custom_target.current().comment
        and custom_target.current().properties["quality"] == "silver"
    )


def test_staging_table_cannot_be_shared_between_targets(load, run):
    run(SCD1_SPEC)
    with pytest.raises(ConfigError, match="not the staging table of other"):
        run(replace(SCD1_SPEC, target="other"))
