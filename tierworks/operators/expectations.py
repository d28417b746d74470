"""Data quality rules that drop, fail or warn. Each rule is evaluated on every input row, so order does not matter."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, when

from tierworks.config.specs import DROP, FAIL, Rule
from tierworks.functions.parsing import literal


@dataclass(frozen=True)
class RuleResult:
    """Passed and failed row counts for one rule in a single write."""

    rule_name: str
    action: str
    passed_rows: int
    failed_rows: int

    @property
    def is_fatal(self) -> bool:
        """Whether a FAIL rule was violated, in which case the write must not be published."""
        return self.action == FAIL and self.failed_rows > 0


@dataclass(frozen=True)
class RuleMetrics:
    """The retained row count and per-rule results for a single write."""

    kept_rows: int
    results: Sequence[RuleResult]


def build_pass_condition(*rules: Rule) -> str:
    """Build a SQL predicate for rows that pass all the rules. It never evaluates to null."""
    # The newline terminates any trailing SQL comment in the rule's condition.
    return (
        " AND ".join(f"if({rule.condition}\n, true, false)" for rule in rules) or "true"
    )


def build_keep_condition(rules: Sequence[Rule]) -> str:
    """Build a SQL predicate for rows that pass all DROP rules."""
    return build_pass_condition(*(rule for rule in rules if rule.action == DROP))


def enforce_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply DROP rules without collecting metrics. Any action on the result raises on the first FAIL rule violation."""
    predicate = build_keep_condition(rules)
    for rule in rules:
        if rule.action == FAIL:
            error_message = literal(f"A row breaks rule {rule.name}")
            predicate = f"if({build_pass_condition(rule)}, {predicate}, raise_error({error_message}))"
    return rows.filter(predicate)


def get_quarantined_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that violate DROP rules, with the comma-separated names of those rules in ``failed_rules``."""
    violations = [
        when(~F.expr(build_pass_condition(rule)), rule.name)
        for rule in rules
        if rule.action == DROP
    ]
    return rows.filter(f"NOT ({build_keep_condition(rules)})").withColumn(
        "failed_rules", concat_ws(",", *violations)
    )


def count_rule_outcomes(
    rows: DataFrame, rules: Sequence[Rule], *group_columns: Column
) -> DataFrame:
    """Count input, dropped, warned and kept rows per group. A row can be both dropped and warned."""
    warning_rules = [rule for rule in rules if rule.action not in (DROP, FAIL)]
    return rows.groupBy(*group_columns).agg(
        F.expr("count(*) AS input_rows"),
        F.expr(f"count_if(NOT ({build_keep_condition(rules)})) AS dropped_rows"),
        F.expr(
            f"count_if(NOT ({build_pass_condition(*warning_rules)})) AS warned_rows"
        ),
        F.expr(f"count_if({build_keep_condition(rules)}) AS kept_rows"),
    )


def tally(rows: DataFrame, rules: Sequence[Rule]) -> RuleMetrics:
    """Compute rule metrics in a separate pass over the data."""
    return _parse_rule_metrics(
        rows.agg(*_build_metric_columns(rules)).first().asDict(), rules
    )


class CheckedRows:
    """Rows to be written, with rule metrics collected by an ``Observation`` during the write.

    The metrics are observed in the final stage of the write, where Spark counts each partition exactly once,
    regardless of task retries.
    """

    def __init__(self, rows: DataFrame, rules: Sequence[Rule]) -> None:
        self._rows = rows
        self._rules = rules
        self._observation = Observation()
        self.kept = rows.observe(
            self._observation, *_build_metric_columns(rules)
        ).filter(build_keep_condition(rules))

    def tally(self) -> RuleMetrics:
        """Return the rule metrics. Call this only after ``kept`` has been written."""
        try:
            return _parse_rule_metrics(self._observation.get, self._rules)
        except (Py4JJavaError, KeyError):
            # The optimizer prunes the observation along with the rest of the plan if the result is provably empty.
            return tally(self._rows, self._rules)


def _build_metric_columns(rules: Sequence[Rule]) -> list[Column]:
    pass_count_exprs = (
        f"count_if({build_pass_condition(rule)}) AS passed_{index}"
        for index, rule in enumerate(rules)
    )
    return [
        F.expr(expr)
        for expr in (
            "count(*) AS input",
            f"count_if({build_keep_condition(rules)}) AS kept",
            *pass_count_exprs,
        )
    ]


def _parse_rule_metrics(
    counts: Mapping[str, int], rules: Sequence[Rule]
) -> RuleMetrics:
    pass_counts = (counts[f"passed_{index}"] for index in range(len(rules)))
    results = [
        RuleResult(rule.name, rule.action, count, counts["input"] - count)
        for rule, count in zip(rules, pass_counts)
    ]
    return RuleMetrics(counts["kept"], results)
