"""SQL expression builders for date arithmetic. Dates are in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date

# Age bands as (exclusive upper bound in years, label), followed by the label of the open-ended top band.
AGE_BANDS = ((25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"))
OLDEST_BAND = "55+"
DAYS_PER_YEAR = "365.25"


def date_literal(day: date) -> str:
    """Format a date as a SQL DATE literal."""
    return f"DATE '{day.isoformat()}'"


def utc_date(timestamp_expr: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_expr}) / 86400) AS INT))"


def utc_midnight(date_expr: str) -> str:
    """Return SQL for the timestamp at midnight UTC on a date."""
    return f"timestamp_seconds(unix_date({date_expr}) * 86400L)"


def age_band(birth_date: str, as_of_date: str = "current_date()") -> str:
    """Return SQL for the age band, based on the unrounded age in days. A null birth date yields null."""
    age_days = f"datediff({as_of_date}, {birth_date})"
    when_clauses = " ".join(
        f"WHEN {age_days} < {limit} * {DAYS_PER_YEAR} THEN '{label}'"
        for limit, label in AGE_BANDS
    )
    return f"CASE {when_clauses} WHEN {birth_date} IS NOT NULL THEN '{OLDEST_BAND}' END"
