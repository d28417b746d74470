"""Rule-based quality filtering using thresholds compiled into a single projection of built-in functions.

Each document is evaluated independently, so no shuffle is needed. The cost is ``O(n log n)`` for ``n`` words. The
default thresholds follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher".
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
)

from tierworks.llm.frames import TEXT_SQL, WORD_PATTERN

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are at from have not
    der die und den von zu das mit sich des für auf ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans au par sur pas avec
    el y los se del las por una no con su es para lo al
""".split()

# Per-document counts, computed from ``words``, ``lines`` (those containing a word) and ``windows`` (sorted trigrams).
_COUNT_EXPRESSIONS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_bullet_lines": r"size(filter(lines, line -> line RLIKE r'^\s*+[-*•‣◦]\s'))",
    "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
    # Duplicate trigrams are adjacent after sorting. Each duplicate pair contributes the positions of its six words.
    "n_repeat_words": """size(array_distinct(flatten(zip_with(
        windows, slice(windows, 2, size(windows)),
        (a, b) -> IF(a.first = b.first AND a.second = b.second AND a.third = b.third,
            array(a.place, a.place + 1, a.place + 2, b.place, b.place + 1, b.place + 2), array())))))""",
}
_TRIGRAMS_SQL = """sort_array(CAST(
    arrays_zip(words, slice(words, 2, size(words)), slice(words, 3, size(words)), sequence(0, size(words)))
    AS ARRAY<STRUCT<first: STRING, second: STRING, third: STRING, place: INT>>))"""

COUNT_COLUMNS = (*_COUNT_EXPRESSIONS, "n_stop_words")
# Maps each ratio to its (numerator, denominator) columns. A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive lower (``least``) and upper (``most``) bounds for a count or ratio metric."""

    measure: str
    least: float | None = None
    most: float | None = None

    def __post_init__(self) -> None:
        if self.measure not in (*COUNT_COLUMNS, *RATIOS):
            raise ValueError(
                f"no measure {self.measure} among {', '.join((*COUNT_COLUMNS, *RATIOS))}"
            )

    def is_broken(self) -> Column:
        """Return whether the metric is out of bounds. The result is null instead of false if either bound is unset."""
        return (col(self.measure) < lit(self.least)) | (
            col(self.measure) > lit(self.most)
        )


PROSE_THRESHOLDS = (
    Threshold("n_words", least=50),
    Threshold("mean_word_length", least=3, most=10),
    Threshold("symbol_ratio", most=0.1),
    Threshold("stop_word_ratio", least=0.02),
    Threshold("repeat_word_ratio", most=0.5),
    Threshold("dup_line_ratio", most=0.4),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)


def apply_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate each document and return ``doc_id``, all counts and ratios, ``failed_rules`` and ``kept``.

    ``failed_rules`` lists the metrics that are out of bounds, and bounds are inclusive. Every metric is 0 for null or
    blank text. IDs are passed through, so rows with null or duplicate IDs are evaluated normally. Text is never
    truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _judged(
        documents.selectExpr("doc_id", f"{TEXT_SQL} AS text"),
        "doc_id",
        thresholds,
        stop_words,
    )


def filter_by_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` keeps, preserving all columns."""
    texts = documents.selectExpr("struct(*) AS document", f"{TEXT_SQL} AS text")
    return (
        _judged(texts, "document", thresholds, stop_words)
        .filter("kept")
        .select("document.*")
    )


def _judged(
    texts: DataFrame,
    passthrough_col: str,
    thresholds: Sequence[Threshold],
    stop_words: Iterable[str],
) -> DataFrame:
    tokenized = texts.selectExpr(
        "*",
        f"regexp_extract_all(text, r'{WORD_PATTERN}', 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}') AS lines",
    ).selectExpr("*", f"{_TRIGRAMS_SQL} AS windows")
    stop_word_variants = sorted(
        {
            case_fn(word)
            for word in stop_words
            for case_fn in (str.lower, str.capitalize, str.upper)
        }
    )
    counts = {name: expr(sql) for name, sql in _COUNT_EXPRESSIONS.items()}
    counts["n_stop_words"] = size(
        F.filter("words", lambda word: word.isin(stop_word_variants))
    )
    # ``inline`` blocks predicate pushdown. Without it, filtering on ``kept`` would recompute the counts for each rule.
    count_cols = inline(
        array(
            struct(*(count.cast("long").alias(name) for name, count in counts.items()))
        )
    )
    metrics = tokenized.select(passthrough_col, count_cols).withColumns(
        {
            name: col(numerator) / greatest(denominator, lit(1))
            for name, (numerator, denominator) in RATIOS.items()
        }
    )
    failed_rules = array(
        *(when(rule.is_broken(), rule.measure) for rule in thresholds)
    ).cast("array<string>")
    return metrics.withColumn("failed_rules", array_compact(failed_rules)).withColumn(
        "kept", size("failed_rules") == 0
    )
