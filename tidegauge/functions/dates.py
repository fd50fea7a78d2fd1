"""Date utilities for fetch windows, lookbacks and the periods of each frequency."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.parsing import to_upper_code
from tidegauge.schemas import BACKFILL

BACKFILL_DAYS = 3650
INCREMENTAL_DAYS = 60

# Age in days beyond which a series is stale, keyed by the first letter of its frequency.
FRESHNESS_DAYS = {"D": 10, "W": 28, "M": 90, "Q": 200, "A": 550}
DEFAULT_FRESHNESS_DAYS = 180

REFERENCE_MONDAY = date(1970, 1, 5)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, independent of the session and system time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def years_before(day: date, years: int) -> Column:
    """Return the date `years` calendar years before `day`."""
    return F.add_months(F.lit(day), -12 * years)


def window_start(incremental_days: int = INCREMENTAL_DAYS) -> Column:
    """Return the start of a run's fetch window from its `mode` and `started_at`. A backfill goes back ten years."""
    return F.expr(
        f"date_sub(date(started_at), if(mode = '{BACKFILL}', {BACKFILL_DAYS}, {incremental_days:d}))"
    )


def frequency_code(frequency_col: str) -> Column:
    """Return the uppercase first letter of a free-text frequency such as ' monthly ' or 'Daily, Close'."""
    return F.expr(to_upper_code(f"left(trim({frequency_col}), 1)"))


def freshness_days(frequency_col: str) -> Column:
    """Return the maximum age in days of a series' latest observation before the series is stale."""
    code = frequency_code(frequency_col)
    thresholds = [
        F.when(code == letter, days) for letter, days in FRESHNESS_DAYS.items()
    ]
    return F.coalesce(*thresholds, F.lit(DEFAULT_FRESHNESS_DAYS))


def month_number(day: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def period_number(code: Column, day: Column) -> Column:
    """Return a sequential index that increases by one per period of the given frequency.

    Daily periods are Monday to Friday and weeks start on Monday. The result is null for a weekend
    in a daily series and for an unknown frequency.
    """
    week = F.floor(F.datediff(day, F.lit(REFERENCE_MONDAY)) / 7)
    weekday = F.weekday(day)
    return (
        F.when((code == "D") & (weekday < 5), week * 5 + weekday)
        .when(code == "W", week)
        .when(code == "M", month_number(day))
        .when(code == "Q", F.year(day) * 4 + F.quarter(day))
        .when(code == "A", F.year(day))
    )
