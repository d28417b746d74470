from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.models import mix_targets, split_words
from tierworks.llm import mixing
from tierworks.llm.jobs import curriculum


@pytest.fixture
def two_sources(spark):
    return spark.range(4000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'a', 'b') AS source", "1 + id % 7 AS size"
    )


def test_excess_target_is_redistributed_until_no_source_exceeds_cap(frame):
    sizes = {
        "B": 10,
        "a": 9000,
        "b": 300,
        "c": 1400,
        "é": 0,
        "😀": 700,
        "￿": 50,
        None: 2000,
    }
    weighted_df = mixing.with_round_robin_weights(
        frame("source string, source_size long", *sizes.items()), (5, 2, 1)
    )
    targets = {
        row.source: row.target for row in mixing.with_targets(weighted_df).collect()
    }
    assert targets == pytest.approx(mix_targets(sizes)) and sum(
        targets.values()
    ) == pytest.approx(sum(sizes.values()))


def test_positions_follow_inverse_cdf_of_schedule(frame, two_sources):
    schedules = {"a": [0.0, 1.0], "b": [3.0, 1.0, 0.0, 0.0, 2.0]}
    sources = frame(
        "source string, target long, knots array<double>",
        *zip("ab", (20_000, 5000), schedules.values()),
    )
    rows = mixing.in_training_order(
        mixing.plan_curriculum(two_sources, sources, "knots", col("size"))
    ).collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    grid = np.linspace(0, 1, 2001)
    for source, knots in schedules.items():
        cum_weights = np.cumsum(np.interp(grid, np.linspace(0, 1, len(knots)), knots))
        source_rows = [row for row in rows if row.source == source]
        actual_cdf = (
            np.cumsum([row.size for row in source_rows]) / source_rows[0].target
        )
        expected_cdf = np.interp(
            [row.position for row in source_rows], grid, cum_weights / cum_weights[-1]
        )
        assert expected_cdf == pytest.approx(actual_cdf, abs=0.003)
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )


def test_plan_is_deterministic_across_runs_and_partitioning(
    two_sources, configure, request
):
    baseline = sorted(curriculum(two_sources, col("size")).collect())
    request.getfixturevalue("as_if_large")
    configure({"spark.sql.shuffle.partitions": 5})
    assert (
        sorted(curriculum(two_sources.repartition(3), col("size")).collect())
        == baseline
    )


def test_unlisted_source_is_not_sampled(frame, two_sources):
    sources = frame("source string, target long", ("a", 100))
    plan = mixing.plan_curriculum(
        two_sources, sources, mixing.CONSTANT_SCHEDULE, col("size")
    )
    assert dict(plan.groupBy("source").sum("taken").collect()) == {
        "a": pytest.approx(100, abs=3.5),
        "b": 0,
    }


def test_edge_case_rows(odd_documents):
    plan = curriculum(odd_documents)
    rows, sizes = plan.collect(), Counter()
    for row in odd_documents.collect():
        sizes[row.source] += len(split_words(row.text))
    assert Counter(row[:4] for row in rows) == Counter(
        row[:4] for row in odd_documents.collect()
    )
    assert {row.source: row.target for row in rows} == pytest.approx(mix_targets(sizes))
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * len(split_words(row.text))
        for row in rows
    )
    assert all(
        row.size and row.bucket == "bucket"
        for row in mixing.in_training_order(plan).collect()
    )


def test_empty_input(no_documents):
    assert mixing.in_training_order(curriculum(no_documents)).collect() == []
