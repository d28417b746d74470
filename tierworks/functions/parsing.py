"""SQL expression builders for strictly parsing raw strings, usable in any table definition.

Spark's built-in casts are lenient: they accept ``2024`` as a date, ``1e3`` as a decimal and tabs as padding.
These expressions accept one exact format with optional surrounding spaces and return null for anything else,
regardless of the session's ANSI mode and time parser policy.
"""

from __future__ import annotations

from collections.abc import Mapping

_YEAR = "(?!0000)[0-9]{4}"


def literal(text: str) -> str:
    """Quote text as a SQL string literal, escaped to prevent Spark variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def _if_matches(text: str, pattern: str, value: str) -> str:
    anchored_pattern = literal(rf"^ *{pattern} *\z")
    return f"CASE WHEN {text} RLIKE {anchored_pattern} THEN {value} END"


def parse_iso_date(text: str) -> str:
    """Return SQL that parses a valid yyyy-MM-dd date."""
    return _if_matches(text, _YEAR + "-[0-9]{2}-[0-9]{2}", f"try_cast({text} AS DATE)")


def month_day_year(text: str) -> str:
    """Return SQL that parses a valid M/d/yyyy date with a one- or two-digit month and day."""
    month, day, year = (
        f"split_part(trim({text}), '/', {position})" for position in (1, 2, 3)
    )
    date_expr = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS DATE)"
    return _if_matches(text, "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR, date_expr)


def parse_decimal(text: str, precision: int = 10, scale: int = 2) -> str:
    """Return SQL that parses a decimal with optional sign and point, using HALF_UP rounding; null on overflow."""
    pattern = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)"
    return _if_matches(
        text, pattern, f"try_cast({text} AS DECIMAL({precision},{scale}))"
    )


def parse_integer(text: str, sql_type: str = "INT") -> str:
    """Return SQL that parses an optionally signed integer; null on overflow."""
    return _if_matches(text, "[+-]?[0-9]++", f"try_cast({text} AS {sql_type})")


def map_code_to_label(code: str, labels: Mapping[str, str], default: str) -> str:
    """Return SQL that maps a code to its label, ignoring case and surrounding spaces."""
    when_clauses = " ".join(
        f"WHEN {literal(key.lower())} THEN {literal(label)}"
        for key, label in labels.items()
    )
    return f"CASE lower(trim({code})) {when_clauses} ELSE {literal(default)} END"
