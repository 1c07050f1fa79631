"""Aircraft rotation analytics: turnaround times and delay propagation between legs."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offblock.analytics.timetable import filter_valid_dates
from offblock.functions.dates import MINUTES_PER_DAY, hhmm_to_minutes, is_valid_clock
from offblock.functions.outcomes import (
    is_completed,
    has_known_aircraft,
    is_late,
    all_not_null,
)
from offblock.schemas import DELAY_CAUSES

_LEG_COLUMNS = ("origin", "dest", "crsarrtime", "depdelay", "arrdelay")


def _aircraft_day_window() -> WindowSpec:
    return Window.partitionBy("tailnum", "date").orderBy("crsdeptime")


def build_rotations(flights: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each known aircraft's completed legs, with that day's previous leg as ``inbound``.

    Deduplicates by aircraft, date and departure time, keeping the minimum leg struct. Using an
    aggregation combines duplicates before the shuffle and caps each aircraft-day at 1,441 legs.
    ``extra_cols`` lists additional columns to keep, which also act as tie-breakers.
    """
    has_valid_times = is_valid_clock("crsdeptime") & is_valid_clock("crsarrtime")
    return (
        filter_valid_dates(
            flights.filter(
                is_completed()
                & has_known_aircraft()
                & has_valid_times
                & all_not_null(*_LEG_COLUMNS)
            )
        )
        .groupBy("tailnum", "date", "crsdeptime")
        .agg(F.min(F.struct(*_LEG_COLUMNS, *extra_cols)).alias("leg"))
        .withColumn("inbound", F.lag("leg").over(_aircraft_day_window()))
        .select("tailnum", "date", "crsdeptime", "leg.*", "inbound")
    )


def turnarounds(flights: DataFrame) -> DataFrame:
    """Compute planned and actual ground minutes between consecutive legs at the same airport."""
    planned_minutes = hhmm_to_minutes("crsdeptime") - hhmm_to_minutes(
        "inbound.crsarrtime"
    )
    return (
        build_rotations(flights)
        .filter("inbound.dest = origin")
        .withColumn("planned_ground", F.pmod(planned_minutes, MINUTES_PER_DAY))
        .selectExpr(
            "tailnum",
            "date",
            "crsdeptime",
            "origin",
            "depdelay",
            "inbound.origin AS inbound_origin",
            "inbound.arrdelay AS inbound_delay",
            "planned_ground",
            "planned_ground + depdelay - inbound.arrdelay AS actual_ground",
        )
    )


def propagation_chains(flights: DataFrame) -> DataFrame:
    """Find chains of legs where each late departure follows a late arrival at the same airport."""
    inherits_delay = (
        F.expr("inbound.dest = origin")
        & is_late("inbound.arrdelay")
        & is_late("depdelay")
    )
    chain_start = F.when(inherits_delay, None).otherwise(
        F.struct("crsdeptime", "origin", "arrdelay")
    )
    return (
        build_rotations(flights)
        .withColumn(
            "first", F.last(chain_start, ignorenulls=True).over(_aircraft_day_window())
        )
        .filter("crsdeptime > first.crsdeptime")
        .groupBy(
            "tailnum",
            "date",
            F.col("first.crsdeptime").alias("first_crsdeptime"),
            F.col("first.origin").alias("first_origin"),
            F.col("first.arrdelay").alias("first_delay"),
        )
        .agg(
            F.max_by("dest", "crsdeptime").alias("last_dest"),
            (F.count("*") + 1).alias("legs"),
            F.sum("arrdelay").alias("later_delay"),
        )
    )


def root_causes(flights: DataFrame) -> DataFrame:
    """Attribute delay minutes to their originating airport and root cause, per year.

    A leg's late-aircraft minutes are allocated proportionally across the root causes of the
    previous leg's delay. If the next leg inherits f minutes per minute of this leg's delay, each
    minute causes f * (1 + m) downstream minutes, where m is the same multiplier for the next leg.
    Late-aircraft minutes with no delayed inbound leg are reported as ``untraced``. Null and
    negative cause values are treated as 0.
    """
    cause_cols = list(DELAY_CAUSES.values())
    inbound_minutes = " + ".join(f"inbound.{name}" for name in cause_cols)
    propagation_rate = f"if(inbound.dest = origin, try_divide(lateaircraftdelay, {inbound_minutes}), NULL)"
    reverse_window = Window.partitionBy("tailnum", "date").orderBy(F.desc("crsdeptime"))
    later_legs_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    root_cause_exprs = {
        cause: name
        for cause, name in DELAY_CAUSES.items()
        if name != "lateaircraftdelay"
    }
    root_cause_exprs["untraced"] = "if(rate IS NULL, lateaircraftdelay, 0)"
    stack_args = ", ".join(
        f"'{cause}', {minutes}" for cause, minutes in root_cause_exprs.items()
    )
    cleaned_flights = flights.withColumns(
        {name: F.greatest(name, F.lit(0.0)) for name in cause_cols}
    )
    return (
        build_rotations(cleaned_flights, *cause_cols)
        .withColumn("rate", F.expr(propagation_rate))
        .withColumn(
            "later_rates", F.collect_list(F.zeroifnull("rate")).over(later_legs_window)
        )
        .selectExpr(
            "bigint(year(date)) AS year",
            "origin AS root_airport",
            f"stack({len(root_cause_exprs)}, {stack_args}) AS (root_cause, minutes)",
            "aggregate(later_rates, 0D, (further, f) -> f * (1 + further)) AS further",
        )
        .filter("minutes > 0")
        .groupBy("year", "root_airport", "root_cause")
        .agg(
            F.sum("minutes").alias("direct_minutes"),
            F.expr("sum(minutes * further) AS knock_on_minutes"),
        )
    )
