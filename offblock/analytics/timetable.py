"""Derive dates and scheduled and actual times from flight records.

Filters use the source columns. A filter on a derived column would be pushed below the
projection, evaluating the whole expression a second time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.dates import (
    IS_VALID_DATE_SQL,
    scheduled_arrival_time,
    as_timestamp,
    scheduled_departure_time,
    flight_date,
    is_plausible_minutes,
    is_valid_clock,
    truncate_minutes,
)
from offblock.functions.outcomes import is_completed, is_operated


def filter_valid_dates(flights: DataFrame) -> DataFrame:
    """Keep flights with a valid calendar date and add the ``date`` column."""
    return flights.filter(IS_VALID_DATE_SQL).withColumn("date", flight_date())


def with_schedule(flights: DataFrame) -> DataFrame:
    """Add ``date`` and scheduled ``departure`` and ``arrival`` (epoch minutes); null if unknown."""
    return (
        flights.withColumn("date", flight_date())
        .withColumn("departure", scheduled_departure_time())
        .withColumn("arrival", scheduled_arrival_time(F.col("departure")))
    )


def filter_known_departures(flights: DataFrame) -> DataFrame:
    """Keep flights with a valid scheduled departure and apply ``with_schedule``."""
    return with_schedule(
        flights.filter(F.expr(IS_VALID_DATE_SQL) & is_valid_clock("crsdeptime"))
    )


def filter_known_schedules(flights: DataFrame) -> DataFrame:
    """Keep flights with a valid scheduled departure and arrival and apply ``with_schedule``."""
    has_arrival = is_valid_clock("crsarrtime") & is_plausible_minutes("crselapsedtime")
    return filter_known_departures(flights.filter(has_arrival))


def compute_local_timestamps(flights: DataFrame) -> DataFrame:
    """Compute each flight's scheduled and actual local timestamps.

    Actual times are the scheduled time plus the delay, because reported hhmm values have no date.
    """
    actual_departure = F.when(
        is_operated(), F.col("departure") + truncate_minutes("depdelay")
    )
    actual_arrival = F.when(
        is_completed(), F.col("arrival") + truncate_minutes("arrdelay")
    )
    return with_schedule(flights).select(
        "date",
        "uniquecarrier",
        "flightnum",
        "origin",
        "dest",
        as_timestamp("departure").alias("sched_dep"),
        as_timestamp("arrival").alias("sched_arr"),
        as_timestamp(actual_departure).alias("actual_dep"),
        as_timestamp(actual_arrival).alias("actual_arr"),
    )
