"""Passenger connection analytics: missed connections, rebooking waits and hub reachability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.analytics.timetable import filter_known_departures, filter_known_schedules
from offblock.functions.dates import MINUTES_PER_DAY, as_timestamp
from offblock.functions.outcomes import is_cancelled, is_completed, all_not_null, top_by
from offblock.operators.graphs import earliest_arrivals
from offblock.operators.range_counts import count_range_matches
from offblock.operators.windows import with_sliding_aggregates
from offblock.sources.scratch import materialize

# Minimum time a passenger needs to change aircraft.
MIN_CONNECTION_MINUTES = 30


def missed_connections(
    flights: DataFrame, shortest: int = 45, longest: int = 180
) -> DataFrame:
    """Count scheduled and missed same-carrier connections per airport and year.

    A connection has a scheduled layover of ``shortest`` to ``longest`` minutes and does not return
    to the inbound origin. It succeeds if the outbound flight actually departs at or after the
    passenger's ready time. Cancelled outbound flights get a departure time of -inf, and cancelled
    or diverted inbound flights a ready time of +inf, so both always count as missed.
    """
    legs = materialize(
        filter_known_schedules(
            flights.filter(all_not_null("uniquecarrier", "origin", "dest"))
        )
        .selectExpr(
            "*",
            "if(cancelled = 1, double('-inf'), departure + zeroifnull(depdelay)) AS leaves",
            f"""if(cancelled = 1 OR diverted = 1, double('inf'),
                arrival + {MIN_CONNECTION_MINUTES} + zeroifnull(arrdelay)) AS ready""",
        )
        .groupBy(
            "uniquecarrier",
            "origin",
            "dest",
            "year",
            "departure",
            "arrival",
            "leaves",
            "ready",
        )
        .agg(F.count("*").alias("copies"))
    )
    inbound = legs.withColumnsRenamed(
        {"dest": "airport", "origin": "tag", "ready": "level"}
    )
    inbound = inbound.selectExpr(
        "*", f"arrival + {shortest} first", f"arrival + {longest} last"
    )
    outbound = legs.withColumnsRenamed(
        {"origin": "airport", "dest": "tag", "leaves": "level", "departure": "position"}
    )
    counts = count_range_matches(
        inbound, outbound, ["uniquecarrier", "airport"], by=["airport", "year"]
    )
    return counts.selectExpr(
        "airport",
        "year",
        "pairs AS connections",
        "pairs - reaching AS missed",
        "(pairs - reaching) / pairs AS missed_rate",
    )


def rebooking_waits(flights: DataFrame, longest: int = MINUTES_PER_DAY) -> DataFrame:
    """Compute the mean wait from a cancelled flight to the next on its route, per origin and year.

    Alternatives are completed flights on any carrier, scheduled at most ``longest`` minutes later.
    """
    route_cols = ["origin", "dest"]
    departure = F.col("departure")
    slots = (
        filter_known_departures(flights.filter(all_not_null(*route_cols)))
        .groupBy(*route_cols, "year", "departure")
        .agg(
            F.count_if(is_cancelled()).alias("lost"),
            F.bool_or(is_completed()).alias("flown"),
        )
    )
    window_aggs = {"next_departure": F.min(F.when(F.col("flown"), departure))}
    return (
        with_sliding_aggregates(
            slots,
            route_cols,
            departure,
            (1, longest),
            window_aggs,
            block_size=30 * longest,
        )
        .filter("lost > 0")
        .withColumn("wait", F.col("next_departure") - departure)
        .groupBy("origin", "year")
        .agg(
            F.sum("lost").alias("cancelled_flights"),
            F.expr("sum(if(wait IS NULL, 0, lost)) AS with_alternative"),
            F.expr("sum(wait * lost) AS minutes"),
        )
        .withColumn("avg_wait_minutes", F.try_divide("minutes", "with_alternative"))
        .drop("minutes")
    )


def reach_from_hub(flights: DataFrame, hub: str | None = None) -> DataFrame:
    """Compute the earliest scheduled arrival and minimum legs from a hub to each airport, per day.

    ``hub`` defaults to the busiest origin.
    """
    if hub is None:
        (hub,) = (
            flights.groupBy("origin").count().agg(top_by("origin", "count")).first()
        )
    completed_flights = filter_known_schedules(
        flights.filter(is_completed() & all_not_null("origin", "dest"))
    )
    legs = completed_flights.withColumnsRenamed({"origin": "source", "dest": "target"})
    return earliest_arrivals(legs, ["date"], hub, MIN_CONNECTION_MINUTES).select(
        "date",
        F.col("node").alias("airport"),
        F.lit(hub).cast("string").alias("hub"),
        as_timestamp("arrival").alias("earliest_arrival"),
        F.col("hops").alias("min_legs"),
    )
