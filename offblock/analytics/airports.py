"""Airport delay analytics: trends, congestion and comparisons between airports."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.analytics.timetable import filter_valid_dates, filter_known_departures
from offblock.functions.dates import month_start
from offblock.functions.geo import great_circle_miles, grid_cell
from offblock.functions.outcomes import (
    has_arrived,
    is_late_arrival,
    is_cancelled,
    has_departed,
    is_late,
    is_operated,
    all_not_null,
    rate_where,
)
from offblock.operators.correlation import correlate
from offblock.operators.windows import with_sliding_aggregates
from offblock.sources.scratch import checkpoint


def _filter_valid_origin_and_date(flights: DataFrame) -> DataFrame:
    return filter_valid_dates(flights.filter(all_not_null("origin")))


def get_airport_positions(airports: DataFrame) -> DataFrame:
    """Return one ``position`` per ``iata`` code, taking the minimum valid (lat, long) pair."""
    return (
        airports.filter("iata IS NOT NULL AND abs(lat) <= 90 AND abs(long) <= 180")
        .groupBy("iata")
        .agg(F.min(F.struct("lat", "long")).alias("position"))
    )


def year_over_year(flights: DataFrame) -> DataFrame:
    """Compare each origin's monthly traffic and delay rate with the same month a year earlier."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("origin").orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        _filter_valid_origin_and_date(flights)
        .groupBy("origin", month_start().alias("month_start"))
        .agg(
            F.count("*").alias("flights"),
            rate_where(is_late("arrdelay"), among=has_arrived()).alias("delay_rate"),
        )
        .withColumn("prior_flights", F.max("flights").over(prior_year_window))
        .withColumn("prior_delay_rate", F.max("delay_rate").over(prior_year_window))
        .selectExpr(
            "*",
            "flights / prior_flights AS traffic_ratio",
            "delay_rate - prior_delay_rate AS delay_rate_change",
        )
    )


def seasonality(flights: DataFrame) -> DataFrame:
    """Compute each origin's rates by calendar month, also indexed against its overall rates."""
    origin_window = Window.partitionBy("origin")

    def seasonal_index(numerator: str, denominator: str) -> Column:
        baseline_rate = F.try_divide(
            F.sum(numerator).over(origin_window), F.sum(denominator).over(origin_window)
        )
        return F.try_divide(F.try_divide(numerator, denominator), baseline_rate)

    return (
        _filter_valid_origin_and_date(flights)
        .groupBy("origin", "month")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_cancelled()).alias("lost"),
            F.count_if(has_arrived()).alias("arrived"),
            F.count_if(is_late_arrival()).alias("delayed"),
        )
        .select(
            "origin",
            "month",
            "flights",
            F.try_divide("lost", "flights").alias("cancel_rate"),
            F.try_divide("delayed", "arrived").alias("delay_rate"),
            seasonal_index("lost", "flights").alias("cancel_index"),
            seasonal_index("delayed", "arrived").alias("delay_index"),
        )
    )


def bad_day_streaks(flights: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of days when at least 1/3 of an origin's departures were cancelled or late."""
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy("origin").orderBy("date")
    )
    return (
        _filter_valid_origin_and_date(flights)
        .groupBy("origin", "date")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_cancelled() | is_late("depdelay")).alias("troubled"),
        )
        .filter("3 * troubled >= flights")
        .withColumn("run", streak_id)
        .groupBy("origin", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("streak_days"),
            F.sum("flights").alias("flights"),
            F.sum("troubled").alias("troubled_flights"),
        )
        .filter(F.col("streak_days") >= min_days)
        .drop("run")
    )


def worst_origins(
    flights: DataFrame, how_many: int = 5, min_departures: int = 10
) -> DataFrame:
    """Return the origins with the highest late-departure rate in each month."""
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("late_rate"), F.desc("departures"), "origin"
    )
    return (
        _filter_valid_origin_and_date(flights.filter(has_departed()))
        .groupBy(month_start().alias("month_start"), "origin")
        .agg(
            F.count("*").alias("departures"),
            F.count_if(is_late("depdelay")).alias("late_departures"),
            rate_where(is_late("depdelay")).alias("late_rate"),
        )
        .filter(F.col("departures") >= min_departures)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= how_many)
        .selectExpr(
            "month_start",
            "bigint(place) AS origin_rank",
            "* EXCEPT (month_start, place)",
        )
    )


def congestion(flights: DataFrame, minutes: int = 30) -> DataFrame:
    """Average delay and taxi time by the count of other departures scheduled within +/-``minutes``.

    Flights are pre-aggregated per origin and minute, then counted with a sliding-window sum.
    """
    measures = {"avg_dep_delay": "depdelay", "avg_taxi_out": "taxiout"}
    partial_aggs = [
        agg_func(F.when(is_operated(), F.col(column))).alias(f"{column}_{suffix}")
        for column in measures.values()
        for suffix, agg_func in (("sum", F.sum), ("count", F.count))
    ]
    slots = (
        filter_known_departures(flights.filter(all_not_null("origin")))
        .groupBy("origin", "departure")
        .agg(F.count("*").alias("due"), *partial_aggs)
    )
    window_aggs = {"around": F.sum("due")}
    return (
        with_sliding_aggregates(
            slots, ["origin"], F.col("departure"), (-minutes, minutes), window_aggs
        )
        .withColumn("crowd", F.col("around") - 1)
        .withColumn(
            "crowd_band", F.expr("least(crowd, shiftleft(1L, length(bin(crowd)) - 1))")
        )
        .groupBy("origin", "crowd_band")
        .agg(
            F.sum("due").alias("flights"),
            F.expr("sum(double(crowd) * due) / sum(due) AS avg_crowd"),
            *(
                F.expr(f"try_divide(sum({column}_sum), sum({column}_count)) AS {name}")
                for name, column in measures.items()
            ),
        )
    )


def nearby_alternatives(
    flights: DataFrame, airports: DataFrame, miles: float = 100
) -> DataFrame:
    """Compare late-departure rates for pairs of active airports within ``miles`` of each other.

    A spatial grid limits join candidates to airports in the same or adjacent cells.
    """
    rates = (
        flights.filter(has_departed())
        .groupBy(F.col("origin").alias("iata"))
        .agg(rate_where(is_late("depdelay")).alias("late_rate"))
    )
    airport_cells = checkpoint(
        rates.join(get_airport_positions(airports), "iata")
        .select(
            F.struct("iata", "late_rate", "position"),
            *grid_cell(F.col("position"), miles),
        )
        .toDF("site", "x", "y", "z")
    )
    cell_offsets = ", ".join(
        f"struct{offset}" for offset in product((-1, 0, 1), repeat=3)
    )
    neighbour_cells = airport_cells.selectExpr(
        "*", f"inline(array({cell_offsets})) AS (dx, dy, dz)"
    ).selectExpr("site AS other", "x + dx AS x", "y + dy AS y", "z + dz AS z")
    return (
        airport_cells.join(neighbour_cells, ["x", "y", "z"])
        .withColumn(
            "miles", great_circle_miles(F.col("site.position"), F.col("other.position"))
        )
        .filter(F.expr("site.iata <> other.iata") & (F.col("miles") <= miles))
        .selectExpr(
            "site.iata AS origin",
            "other.iata AS alternative",
            "miles",
            "site.late_rate AS origin_late_rate",
            "other.late_rate AS alternative_late_rate",
            "other.late_rate < site.late_rate AS is_better",
        )
    )


def delay_correlation(flights: DataFrame, min_common_days: int = 10) -> DataFrame:
    """Compute the pairwise correlation of daily mean departure delays between origins."""
    daily_delays = (
        _filter_valid_origin_and_date(flights.filter(has_departed()))
        .groupBy(F.col("origin").alias("series"), F.unix_date("date").alias("position"))
        .agg(F.avg("depdelay").alias("value"))
    )
    return correlate(daily_delays, min_common_days).selectExpr(
        "a AS origin_a",
        "b AS origin_b",
        "overlap AS common_days",
        "if(abs(correlation) < 1e-9, 0D, correlation) AS correlation",
    )
