"""Tests that date arithmetic is independent of the session time zone."""

from datetime import UTC, date, datetime

import pytest

from tests.support.compare import assert_rows
from tierworks.functions.calendar import age_band, date_literal, utc_date, utc_midnight


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_utc_date_and_midnight_ignore_session_time_zone(frame, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2025, 7, 1, tzinfo=UTC),
        None,
    ]
    assert_rows(
        frame("at timestamp", *zip(timestamps)).selectExpr(
            utc_date("at"), utc_midnight(utc_date("at"))
        ),
        (date(1969, 12, 31), datetime(1969, 12, 31, tzinfo=UTC)),
        (date(2025, 7, 1), datetime(2025, 7, 1, tzinfo=UTC)),
        (None, None),
    )


def test_age_band_uses_elapsed_days_without_rounding(frame):
    expected_bands = {
        date(2030, 1, 1): "<25",
        date(2001, 1, 1): "<25",
        date(2000, 12, 31): "25-34",
        date(1991, 1, 1): "35-44",
        date(1971, 1, 2): "45-54",
        date(1971, 1, 1): "55+",
        None: None,
    }
    df = frame("born date", *zip(expected_bands))
    assert_rows(
        df.selectExpr("born", age_band("born", date_literal(date(2026, 1, 1)))),
        *expected_bands.items(),
    )
