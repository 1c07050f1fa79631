"""Derive dates and local times from a flight's year, month, day and hhmm values.

Times are represented as *epoch minutes*: whole minutes since 1970-01-01 00:00 local time. This
keeps time arithmetic in integers and independent of the session time zone. Every function here
returns null for invalid input instead of failing, whether or not ANSI mode is on.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

# Durations and delays whose absolute value exceeds this are treated as data errors.
MAX_PLAUSIBLE_MINUTES = 10_000

# Kept as SQL strings because the staging view definition also uses them.
IS_VALID_DATE_SQL = """
    year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND dayofmonth >= 1
    AND dayofmonth <= CASE
        WHEN month IN (4, 6, 9, 11) THEN 30
        WHEN month <> 2 THEN 31
        WHEN year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0) THEN 29
        ELSE 28
    END
"""
FLIGHT_DATE_SQL = (
    f"if({IS_VALID_DATE_SQL}, make_date(int(year), int(month), int(dayofmonth)), NULL)"
)


def flight_date() -> Column:
    """Return the scheduled date; null if a date part is missing or the date is invalid."""
    return F.expr(FLIGHT_DATE_SQL)


def date_literal(date: datetime.date) -> Column:
    """Build a date literal. ``F.lit`` uses a Java class that rejects years before 1000."""
    return F.expr(f"DATE '{date.isoformat()}'")


def month_start(date: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def iso_weekday(date: Column | str = "date") -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date).cast("bigint") + 1


def is_valid_clock(column: str) -> Column:
    """Check whether a value is an integer hhmm time from 0 to 2400; null for null input."""
    hhmm = F.col(column)
    return hhmm.between(0, 2400) & (hhmm % 100 < 60) & (hhmm % 1 == 0)


def hhmm_to_minutes(column: str) -> Column:
    """Convert a valid hhmm value to minutes after midnight; 2400 becomes 1440."""
    hhmm = f"bigint({column})"
    return F.when(is_valid_clock(column), F.expr(f"{hhmm} div 100 * 60 + {hhmm} % 100"))


def is_plausible_minutes(column: str) -> Column:
    """Check that the integer part is within +/- ``MAX_PLAUSIBLE_MINUTES``; null for null input."""
    return F.abs(column) < MAX_PLAUSIBLE_MINUTES + 1


def truncate_minutes(column: str) -> Column:
    """Truncate minutes toward zero; null if outside the plausible range."""
    return F.when(is_plausible_minutes(column), F.col(column).cast("bigint"))


def scheduled_departure_time(date: Column | str = "date") -> Column:
    """Return the scheduled departure in epoch minutes, in the origin's local time."""
    return F.unix_date(date).cast("bigint") * MINUTES_PER_DAY + hhmm_to_minutes(
        "crsdeptime"
    )


def scheduled_arrival_time(departure: Column) -> Column:
    """Return the scheduled arrival in epoch minutes, in the destination's local time.

    The record has an hhmm arrival time but no arrival date or time zone. Time zones differ by
    less than 12 hours, so use the date that puts the arrival closest to the departure plus the
    scheduled duration. Ties resolve to the earlier date.
    """
    half_day = MINUTES_PER_DAY // 2
    lower_bound = departure + truncate_minutes("crselapsedtime") - half_day
    return lower_bound + F.pmod(
        hhmm_to_minutes("crsarrtime") - lower_bound, MINUTES_PER_DAY
    )


def as_timestamp(epoch_minutes: Column | str) -> Column:
    """Convert epoch minutes to ``TIMESTAMP_NTZ``."""
    return F.timestamp_add(
        "MINUTE", epoch_minutes, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
