"""Normalize airports to a common time zone, using offsets inferred from the schedule alone."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.analytics.timetable import filter_known_departures, filter_known_schedules
from offblock.functions.dates import (
    MAX_PLAUSIBLE_MINUTES,
    as_timestamp,
    is_plausible_minutes,
    truncate_minutes,
)
from offblock.functions.outcomes import is_completed, is_late, top_by
from offblock.operators.joins import join_lookup
from offblock.operators.windows import running_total
from offblock.sources.scratch import materialize


def clock_offsets(flights: DataFrame) -> DataFrame:
    """Infer each airport's time zone offset, in hours ahead of the hub (the busiest origin).

    A flight's local arrival time minus its local departure time and duration is the time zone
    difference. Offsets propagate from the hub by breadth-first search. Each airport derives its
    offset from its busiest edge to the previous level, using that edge's most frequent difference.
    """
    tz_shift = F.expr(
        "bigint(round((arrival - departure - crselapsedtime) / 60)) AS shift"
    )
    legs = filter_known_schedules(
        flights.filter("origin <> dest AND crselapsedtime > 0")
    )
    shift_counts = materialize(legs.groupBy("origin", "dest", tz_shift).count())
    edges = materialize(_build_offset_edges(shift_counts))
    origin_counts = shift_counts.groupBy("origin").agg(F.sum("count").alias("rows"))
    hub = origin_counts.agg(top_by("origin", "rows").alias("hub")).dropna()
    levels = [
        materialize(hub.selectExpr("hub airport", "hub", "0L hops", "0L offset_hours"))
    ]
    while not levels[-1].isEmpty():
        # A neighbour is at most one hop closer to the hub, so only check the last two levels.
        visited = reduce(DataFrame.union, levels[-2:]).selectExpr("airport AS next")
        candidates = (
            levels[-1].join(edges, "airport").join(visited, "next", "left_anti")
        )
        best_offset = F.expr(
            "min(struct(-rows, airport, offset_hours + shift AS ahead)).ahead"
        )
        next_level = candidates.groupBy("next", "hub", F.col("hops") + 1).agg(
            best_offset
        )
        levels.append(materialize(next_level.toDF(*levels[0].columns)))
    return reduce(DataFrame.union, levels)


def hourly_load(flights: DataFrame) -> DataFrame:
    """Compute active flights, flight minutes and peak concurrency per hour in the hub's time zone.

    Only completed flights count. Each emits a +1 and a -1 event for every hour it overlaps. Events
    are pre-aggregated per minute, so the running total covers at most 61 rows per hour.
    """
    has_valid_duration = F.col("actualelapsedtime").between(1, MAX_PLAUSIBLE_MINUTES)
    valid_flights = flights.filter(
        is_completed() & is_plausible_minutes("depdelay") & has_valid_duration
    )
    offsets = clock_offsets(flights).selectExpr("airport AS origin", "offset_hours")
    start = (
        F.col("departure") + truncate_minutes("depdelay") - 60 * F.col("offset_hours")
    )
    load_deltas = (
        join_lookup(
            filter_known_departures(valid_flights), offsets, ["origin"], "inner"
        )
        .withColumns({"start": start, "is_late": is_late("arrdelay")})
        .withColumn("stop", F.col("start") + F.floor("actualelapsedtime"))
        .withColumn(
            "hour", F.expr("explode(sequence(start - pmod(start, 60), stop - 1, 60))")
        )
        .selectExpr(
            "hour",
            "is_late",
            "stack(2, greatest(start - hour, 0), 1, least(stop - hour, 60), -1) AS (minute, step)",
        )
        .groupBy("hour", "minute")
        .agg(
            F.sum("step").alias("change"),
            F.expr("count_if(step = 1) AS entering"),
            F.expr("count_if(step = 1 AND is_late) AS entering_late"),
        )
    )
    return (
        load_deltas.withColumn("load", running_total("change", ["hour"], "minute"))
        .groupBy("hour")
        .agg(
            as_timestamp("hour").alias("hour_start"),
            F.sum("entering").alias("flights"),
            F.sum("entering_late").alias("delayed_flights"),
            F.expr("-sum(change * minute) AS flight_minutes"),
            F.max("load").alias("peak_flights"),
        )
        .drop("hour")
    )


def _build_offset_edges(shift_counts: DataFrame) -> DataFrame:
    """Build edges in both directions: ``airport``, ``next``, modal ``shift`` and total ``rows``."""
    bidirectional_expr = (
        "stack(2, one, other, usual, other, one, -usual) AS (airport, next, shift)"
    )
    return (
        shift_counts.groupBy(
            F.least("origin", "dest").alias("one"),
            F.greatest("origin", "dest").alias("other"),
            F.expr("if(origin < dest, shift, -shift) AS shift"),
        )
        .agg(F.sum("count").alias("rows"))
        .groupBy("one", "other")
        .agg(top_by("shift", "rows").alias("usual"), F.sum("rows").alias("rows"))
        .selectExpr(bidirectional_expr, "rows")
    )
