"""Match, sort and redact text spans using only Spark built-in functions.

All operations are row-level, so no shuffle is needed. The cost is linear in the text length plus ``O(m log m)`` for
``m`` matches, even when the text consists entirely of matches. Offsets are zero-based and measured in code points, and
``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tierworks.columns import quoted, without
from tierworks.llm.frames import TEXT_SQL, let

CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class SpanMatcher:
    """Extracts the leftmost non-overlapping matches of a regex as spans of a single kind.

    Attributes:
        pattern: Java regex with no single quotes. Repeated groups must be possessive so that long matches cannot
            overflow the stack.
        keep: SQL predicate on the matched ``value``. Failing matches are dropped and their substrings are not retried.
        trigger: Cheap SQL pre-filter on ``text``. It must be true for any text that contains a match.
    """

    kind: str
    pattern: str
    keep: str = "true"
    trigger: str = "true"

    def sql(self) -> str:
        """Return SQL for the matches, with ``kind``, ``start``, ``end``, ``value`` and ``before``/``after`` context."""
        match_sql = f"""named_struct('kind', '{self.kind}', 'start', ends[i] - length(value), 'end', ends[i],
            'value', value, 'before', right(gaps[i], {CONTEXT_CHARACTERS}),
            'after', left(gaps[i + 1], {CONTEXT_CHARACTERS}))"""
        end_offsets_sql = prefix_scan(
            "transform(found, (value, i) -> length(gaps[i]) + length(value))", "{} + {}"
        )
        valid_matches_sql = f"filter(transform(found, (value, i) -> IF({self.keep}, {match_sql}, NULL)), one -> one IS NOT NULL)"
        spans_sql = let(
            "gaps",
            f"split(text, r'{self.pattern}')",
            let("ends", end_offsets_sql, valid_matches_sql),
        )
        raw_matches_sql = f"IF({self.trigger}, regexp_extract_all(text, r'{self.pattern}', 0), array())"
        return let(
            "found", raw_matches_sql, f"IF(size(found) > 0, {spans_sql}, array())"
        )


def find_matches(matchers: Sequence[SpanMatcher]) -> str:
    """Return SQL that concatenates the matches of all matchers. Spans from different matchers may overlap."""
    return f"concat({', '.join(matcher.sql() for matcher in matchers)})"


def prefix_scan(array_sql: str, combine_template: str) -> str:
    """Return SQL that computes an inclusive prefix scan of an array in ``O(log n)`` passes."""
    step_sql = f"IF(place >= shiftleft(1, pass), {combine_template.format('own', 'folded[place - shiftleft(1, pass)]')}, own)"
    passes_sql = "sequence(0, CAST(log2(size(elements) + 1) AS INT))"
    scan_sql = f"aggregate({passes_sql}, elements, (folded, pass) -> transform(folded, (own, place) -> {step_sql}))"
    return let("elements", array_sql, scan_sql)


def filter_by_score(candidates_sql: str, log_odds_sql: str, threshold_sql: str) -> str:
    """Return SQL that keeps the candidates whose probability (``score``) meets the threshold.

    Both ``log_odds_sql`` and ``threshold_sql`` can reference the current candidate as ``one``.
    """
    scored_span_sql = f"struct(one.kind AS kind, one.start AS start, one.end AS end, 1 / (1 + exp(-({log_odds_sql}))) AS score)"
    return f"filter(transform({candidates_sql}, one -> {scored_span_sql}), one -> one.score >= {threshold_sql})"


def prepare_matcher_input(documents: DataFrame, passthrough_sql: str) -> DataFrame:
    """Select ``passthrough_sql`` and the columns that matchers need: a non-null ``text`` and ``has_digit``."""
    return documents.selectExpr(passthrough_sql, f"{TEXT_SQL} AS text").selectExpr(
        "*", "text RLIKE '[0-9]' AS has_digit"
    )


def with_spans(
    documents: DataFrame,
    rule_spans_sql: str,
    model_spans_sql: str,
    kinds: Sequence[str],
) -> DataFrame:
    """Add a ``spans`` column (``kind``, ``start``, ``end``, ``by_rule``, ``score``), sorted by start and then by kind.

    Rule spans are always kept. Model spans must have a ``score`` and are dropped if contained in another span.
    """
    texts = prepare_matcher_input(documents, "struct(*) AS document")
    matches = texts.selectExpr(
        "document", f"{rule_spans_sql} AS certain", f"{model_spans_sql} AS proposed"
    )
    # Spark does not inline expressions across ``explode``, so matching runs once however often the result is referenced.
    spans = matches.selectExpr(
        "document",
        f"explode(array({_select_spans_sql('certain', 'proposed', kinds)})) AS spans",
    )
    return spans.select(
        *(f"document.{quoted(name)}" for name in without(documents.columns, ["spans"])),
        "spans",
    )


def redact_spans(spans_col: str = "spans") -> Column:
    """Return ``text`` with each span replaced by a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """
    prev_end_sql = "IF(i = 0, 0, reach[i - 1])"
    gap_sql = f"array_join(slice(characters, {prev_end_sql} + 1, span.start - {prev_end_sql}), '')"
    placeholder_sql = "'<' || upper(span.kind) || '>'"
    segments_sql = f"transform({spans_col}, (span, i) -> IF(span.start >= {prev_end_sql}, {gap_sql} || {placeholder_sql}, ''))"
    joined_sql = (
        f"array_join({segments_sql}, '') || substring(text, element_at(reach, -1) + 1)"
    )
    redacted_sql = let(
        "characters",
        f"split({TEXT_SQL}, '')",
        let("reach", prefix_scan(f"{spans_col}.end", "greatest({}, {})"), joined_sql),
    )
    return expr(f"IF(size({spans_col}) > 0, {redacted_sql}, text)")


def _select_spans_sql(
    rule_spans_sql: str, model_spans_sql: str, kinds: Sequence[str]
) -> str:
    kinds_sql = f"array({', '.join(map(repr, kinds))})"

    def build_sort_keys(spans_sql: str, by_model_sql: str, score_sql: str) -> str:
        return f"""transform({spans_sql}, span -> named_struct('start', span.start, 'before_end', -span.end,
            'by_model', {by_model_sql}, 'doubt', -{score_sql}, 'kind', array_position({kinds_sql}, span.kind)))"""

    sorted_keys_sql = f"sort_array(concat({build_sort_keys(rule_spans_sql, 'false', '1D')}, {build_sort_keys(model_spans_sql, 'true', 'span.score')}))"
    containment_filter_sql = "filter(spans, (span, i) -> NOT span.by_model OR i = 0 OR span.before_end < reach[i - 1])"
    selected_sql = let(
        "spans",
        sorted_keys_sql,
        let(
            "reach",
            prefix_scan("spans.before_end", "least({}, {})"),
            containment_filter_sql,
        ),
    )
    ordered_sql = f"sort_array(transform({selected_sql}, one -> named_struct('start', one.start, 'kind', one.kind, 'of', one)))"
    return f"""transform({ordered_sql}, span -> named_struct('kind', element_at({kinds_sql}, CAST(span.kind AS INT)),
        'start', span.start, 'end', -span.of.before_end, 'by_rule', NOT span.of.by_model, 'score', -span.of.doubt))"""
