"""Test that table writes are atomic and that changes rewrite only the affected files."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_rows, to_multiset, count_files_read
from tests.support.faults import SimulatedCrash, fail_first_attempt, stopping_at
from tierworks import (
    Catalog,
    ConcurrentWrite,
    ConfigError,
    MissingTable,
    Rule,
    RuleViolation,
)
from tierworks.storage import dml
from tierworks.storage import table as table_module
from tierworks.streaming.triggered import append_stream


@pytest.fixture
def numbers(spark, catalog):
    """Create a table with ids 0 to 79, ten rows per file."""
    table = catalog["numbers"].create("id long")
    table.append(spark.range(80, numPartitions=8))
    return table


def ids(df):
    return sorted(row.id for row in df.collect())


def reopen_table(table):
    return Catalog(table.spark, str(Path(table.folder).parents[1]))[table.name]


def test_reading_missing_table_raises(catalog):
    assert not catalog["absent"].exists()
    with pytest.raises(MissingTable):
        catalog["absent"].read()


def test_create_preserves_existing_table_unless_or_replace_is_set(numbers):
    assert numbers.create("other string").read().count() == 80
    assert_rows(numbers.create("other string", or_replace=True).read().select("other"))


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(numbers):
    snapshot_df = numbers.read()
    numbers.replace(snapshot_df.filter("id < 3"))
    assert (ids(snapshot_df), ids(reopen_table(numbers).read())) == (
        list(range(80)),
        [0, 1, 2],
    )
    assert ids(numbers.read(version=1)) == ids(snapshot_df)


def test_failed_write_leaves_no_partial_data(numbers):
    files_before = sorted(Path(numbers.folder).rglob("*.parquet"))
    with pytest.raises(PySparkException, match="halfway"):
        numbers.append(
            numbers.read()
            .coalesce(1)
            .selectExpr("if(id = 79, raise_error('halfway'), id) AS id")
        )
    assert reopen_table(numbers).read().count() == 80
    assert sorted(Path(numbers.folder).rglob("*.parquet")) == files_before


def test_readers_ignore_uncommitted_files(spark, catalog, numbers):
    spark.range(5).write.parquet(f"{numbers.folder}/.draft-0123/_change=append")
    sink = catalog["copy"].create("id long")
    append_stream(numbers.stream(sink), sink)
    assert ids(sink.read()) == ids(numbers.read()) == list(range(80))


def test_task_retries_do_not_duplicate_rows(spark, catalog):
    assert ids(
        catalog["retried"]
        .replace(fail_first_attempt(spark.range(9, numPartitions=2)))
        .read()
    ) == list(range(9))


def test_batch_replayed_after_crash_is_skipped(spark, numbers):
    with pytest.raises(SimulatedCrash), stopping_at(1):
        numbers.append(spark.range(80, 85), progress=0)
    reopen_table(numbers).append(spark.range(80, 85), progress=0)
    assert ids(numbers.read()) == list(range(85))


def test_fail_rule_violation_preserves_table_and_records_counts(spark, numbers):
    with pytest.raises(
        RuleViolation, match="numbers was not written: 2 rows break rule small"
    ):
        numbers.replace(spark.range(5), [Rule("small", "id < 3", "FAIL")])
    assert numbers.read().count() == 80
    assert reopen_table(numbers).latest().rule_results[0].failed_rows == 2


def test_concurrent_write_conflict_rejects_later_commit(spark, numbers):
    def delete_with_concurrent_append(df):
        reopen_table(numbers).append(spark.range(80, 81))
        return df.limit(0)

    with pytest.raises(ConcurrentWrite):
        numbers.rewrite("delete", None, delete_with_concurrent_append)
    assert ids(numbers.read()) == list(range(81))


def test_schema_evolution_adds_columns_but_rejects_type_changes(frame, numbers):
    numbers.append(frame("label string, ID long", ("new", 80)))
    assert_rows(numbers.read().filter("id >= 79"), (79, None), (80, "new"))
    with pytest.raises(ConfigError, match="stored as bigint, not string"):
        numbers.append(frame("id string", ("x",)))


def test_rejects_reserved_partition_column_name(frame, catalog):
    with pytest.raises(ConfigError, match="_change"):
        catalog["clash"].replace(frame("_change string", ("x",)))


def test_delete_rewrites_only_affected_files(numbers, as_if_large):
    dml.delete_where(numbers, "id IN (15, 41)")
    dml.delete_where(numbers, "id = 70")
    assert ids(numbers.rows_removed(1, 2)) == [*range(10, 20), *range(40, 50)]
    assert ids(numbers.rows_added(2, 3)) == list(range(71, 80))
    assert to_multiset(numbers.rows_removed(1, 3)) - to_multiset(
        numbers.rows_added(1, 3)
    ) == {(15,): 1, (41,): 1, (70,): 1}
    assert ids(reopen_table(numbers).read()) == sorted({*range(80)} - {15, 41, 70})
    assert count_files_read(numbers.rows_removed(2, 3)) == 1
    assert count_files_read(numbers.read()) == numbers.current().file_count


def test_rewrites_entire_folder_when_most_files_are_replaced(numbers, as_if_large):
    dml.delete_where(numbers, "id % 10 = 0 AND id < 50")
    assert list(numbers.current().folders) == ["_commit=2/_change=rewrite"]
    assert numbers.read().count() == 75


def test_rewrites_entire_table_when_replaced_files_exceed_limit(
    numbers, as_if_large, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_REPLACED_FILES", 2)
    dml.delete_where(numbers, "id IN (1, 11, 21)")
    assert (numbers.current().replaced_files, numbers.read().count()) == ([], 77)


def test_deleting_unused_paths_preserves_table_data(numbers, as_if_large):
    dml.delete_where(numbers, "id = 15")
    dml.delete_where(numbers, "id = 16")
    assert numbers.unused_paths(since_version=1) == []
    file, folder = map(Path, numbers.unused_paths(since_version=3))
    for path in (file, *folder.glob("*.parquet")):
        path.unlink()
    assert ids(numbers.read()) == sorted({*range(80)} - {15, 16})


def test_stream_reads_appends_exactly_once_despite_deletes_and_compaction(
    spark, catalog, numbers, any_size
):
    sink = catalog["copy"].create("id long")
    append_stream(numbers.stream(sink), sink)
    dml.delete_where(numbers, "id < 5")
    numbers.append(spark.range(80, 90))
    dml.compact(numbers)
    append_stream(numbers.stream(sink), sink)
    assert ids(sink.read()) == list(range(90))


@pytest.mark.parametrize("is_compacted", [False, True])
def test_new_stream_starts_from_current_snapshot(
    spark, catalog, numbers, any_size, is_compacted
):
    dml.delete_where(numbers, "id = 1")
    dml.update_where(numbers, "id = 12", {"id": "-12"})
    if is_compacted:
        dml.compact(numbers)
    for path in map(Path, numbers.unused_paths(numbers.current().version)):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    sink = catalog["copy"].create("id long")
    append_stream(numbers.stream(sink), sink)
    dml.delete_where(numbers, "id = 30")
    numbers.append(spark.range(80, 85))
    append_stream(reopen_table(numbers).stream(reopen_table(sink)), sink)
    assert ids(sink.read()) == sorted({*range(85), -12} - {1, 12})


def test_drop_deletes_only_data_written_by_current_run(spark, numbers):
    reopened = reopen_table(numbers)
    reopened.append(spark.range(1))
    reopened.drop()
    reopened.drop()
    assert not numbers.exists()
    assert {file.parts[-3] for file in Path(numbers.folder).rglob("*.parquet")} == {
        "_commit=1"
    }
    assert numbers.create("id long").read().isEmpty()


def test_partition_values_round_trip_and_support_pruning(frame, catalog, as_if_large):
    labels = [
        None,
        "",
        " ",
        "+",
        "007",
        "a/b",
        "100%",
        "a=b",
        "É",
        "é",
        "__HIVE_DEFAULT_PARTITION__",
        "${a}",
    ]
    labels += [
        character * count for character in "x*😀" for count in (11, 75, 227, 500)
    ]
    rows = list(enumerate(labels))
    table = catalog["labels"].replace(
        frame("id int, `the label` string", *rows), partition_by=["THE LABEL"]
    )
    assert_rows(table.read(), *rows)
    assert all(path.name.isascii() for path in Path(table.folder).rglob("*"))
    fallback_files = list(Path(table.folder).glob("*/*/*=__OTHER__/*.parquet"))
    assert count_files_read(table.read().filter("`the label` = 'a/b'")) == 1 + len(
        fallback_files
    )
    dml.delete_where(table, "`the label` IN ('100%', 'É', ' ')")
    assert_rows(
        table.read(), *(row for row in rows if row[1] not in ("100%", "É", " "))
    )
    assert [Path(path).is_file() for path in table.unused_paths(since_version=1)] == [
        True
    ] * 3


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, numbers, configure
):
    def get_codecs():
        return {file.split(".")[-2] for file in numbers.read().inputFiles()}

    assert get_codecs() == {"zstd"}
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    numbers.append(spark.range(80, 90))
    assert get_codecs() == {"zstd", "snappy"} and ids(numbers.read()) == list(range(90))
