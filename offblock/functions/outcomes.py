"""Predicates and aggregate expressions for flight outcomes."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A flight counts as delayed when it is at least this many minutes behind schedule.
DELAY_THRESHOLD_MINUTES = 15

# Tail number that carriers report when the aircraft is unknown.
PLACEHOLDER_TAILNUM = "UNKNOWN"


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def is_cancelled() -> Column:
    """Check whether the flight is flagged as cancelled."""
    return F.expr("cancelled = 1")


def is_operated() -> Column:
    """Check for ``cancelled = 0``. A null or invalid flag is neither cancelled nor operated."""
    return F.expr("cancelled = 0")


def has_departed() -> Column:
    """Check whether the flight operated and has a non-null departure delay."""
    return is_operated() & all_not_null("depdelay")


def is_completed() -> Column:
    """Check whether the cancelled and diverted flags are both 0."""
    return F.expr("cancelled = 0 AND diverted = 0")


def has_arrived() -> Column:
    """Check whether the flight completed and has a non-null arrival delay."""
    return is_completed() & all_not_null("arrdelay")


def is_late(delay_column: str) -> Column:
    """Check whether the delay is at least ``DELAY_THRESHOLD_MINUTES``; null for null input."""
    return F.col(delay_column) >= DELAY_THRESHOLD_MINUTES


def is_late_arrival() -> Column:
    """Check whether the flight completed and arrived late."""
    return is_completed() & is_late("arrdelay")


def has_known_aircraft() -> Column:
    """Check that the tail number is neither null nor the placeholder."""
    return F.col("tailnum") != PLACEHOLDER_TAILNUM


def rate_where(condition: Column, among: Column | None = None) -> Column:
    """Compute the ``condition`` rate over rows matching ``among`` (default: all); null if none."""
    if among is None:
        return F.try_divide(F.count_if(condition), F.count("*"))
    return F.try_divide(F.count_if(among & condition), F.count_if(among))


def mean(column: str, among: Column) -> Column:
    """Average a column over the rows matching ``among``."""
    return F.avg(F.when(among, F.col(column)))


def top_by(column: str, weight_column: str) -> Column:
    """Return the group's non-null value with the highest weight; ties go to the smallest value."""
    sort_key = F.struct(F.negative(weight_column).alias("rank"), column)
    return F.min(F.when(all_not_null(column), sort_key))[column]
