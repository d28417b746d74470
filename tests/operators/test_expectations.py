"""Test the DROP, FAIL and LOG actions of data quality rules. A null result counts as a violation."""

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_rows
from tests.support.faults import fail_first_attempt
from tierworks import Rule
from tierworks.operators import expectations
from tierworks.operators.expectations import RuleResult, RuleMetrics
from tierworks.runtime import materialize

RULES = (
    Rule("paid", "amount > 0"),
    Rule("counted", "pieces > 0 -- no returns", "drop"),
    Rule("big", "amount > 5", "LOG"),
)
EXPECTED_METRICS = RuleMetrics(
    kept_rows=2,
    results=[
        RuleResult("paid", "DROP", 3, 2),
        RuleResult("counted", "DROP", 3, 2),
        RuleResult("big", "LOG", 1, 4),
    ],
)


@pytest.fixture
def lines(frame):
    return frame(
        "id int, amount int, pieces int",
        (1, 9, 1),
        (2, 1, 1),
        (3, None, 1),
        (4, 1, 0),
        (5, 0, None),
    )


def test_rows_are_kept_or_quarantined_with_all_failed_rules(lines):
    assert_rows(expectations.enforce_rules(lines, RULES).select("id"), (1,), (2,))
    quarantined_df = expectations.get_quarantined_rows(lines, RULES).select(
        "id", "failed_rules"
    )
    assert_rows(quarantined_df, (3, "paid"), (4, "counted"), (5, "paid,counted"))


def test_fail_rule_raises_on_count_even_for_dropped_rows(lines):
    validated_df = expectations.enforce_rules(
        lines, [*RULES, Rule("it's known", "amount IS NOT NULL", "FAIL")]
    )
    with pytest.raises(PySparkException, match="A row breaks rule it's known"):
        validated_df.count()


def test_every_rule_is_evaluated_on_every_row(lines):
    assert expectations.tally(lines, RULES) == EXPECTED_METRICS
    assert_rows(expectations.count_rule_outcomes(lines, RULES), (5, 3, 4, 2))


def test_write_metrics_are_not_double_counted_on_task_retry(lines):
    checked = expectations.CheckedRows(fail_first_attempt(lines), RULES)
    assert materialize(checked.kept).count() == 2
    assert checked.tally() == EXPECTED_METRICS


@pytest.mark.parametrize(
    ("limit", "condition", "failed"),
    [(0, "id > 0", 0), (5, "false", 5), (5, "NULL", 5)],
)
def test_metrics_are_available_when_plan_is_optimized_to_empty_relation(
    lines, limit, condition, failed
):
    checked = expectations.CheckedRows(lines.limit(limit), [Rule("never", condition)])
    assert materialize(checked.kept).isEmpty()
    assert checked.tally() == RuleMetrics(0, [RuleResult("never", "DROP", 0, failed)])
