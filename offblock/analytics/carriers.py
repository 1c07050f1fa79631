"""Carrier analytics: on-time performance, chronically delayed services and schedule padding."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.analytics.timetable import filter_valid_dates
from offblock.functions.dates import month_start
from offblock.functions.outcomes import (
    has_arrived,
    is_cancelled,
    is_completed,
    is_late,
    all_not_null,
    rate_where,
)
from offblock.operators import quantiles
from offblock.operators.joins import join_lookup
from offblock.sources.scratch import materialize

SERVICE_KEY = ("uniquecarrier", "flightnum", "origin", "dest")


def yearly_ranking(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Rank the ``carriers`` by yearly on-time arrival rate. Cancellations count as not on time."""
    carrier_names = carriers.groupBy(F.col("code").alias("uniquecarrier")).agg(
        F.min("description").alias("carrier_name")
    )
    rank_window = Window.partitionBy("year").orderBy(F.desc("on_time_rate"))
    carrier_window = Window.partitionBy("uniquecarrier").orderBy("year")
    has_prior_year = F.lag("year").over(carrier_window) + 1 == F.col("year")
    return (
        flights.filter(all_not_null("year"))
        .groupBy("year", "uniquecarrier")
        .agg(
            F.count("*").alias("flights"),
            rate_where(is_completed() & ~is_late("arrdelay")).alias("on_time_rate"),
        )
        .join(carrier_names, "uniquecarrier")
        .select("year", "uniquecarrier", "carrier_name", "flights", "on_time_rate")
        .withColumn("on_time_rank", F.rank().over(rank_window).cast("bigint"))
        .withColumn(
            "prior_rank",
            F.when(has_prior_year, F.lag("on_time_rank").over(carrier_window)),
        )
    )


def delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute exact arrival delay percentiles and high-outlier counts per carrier and year."""
    group_cols = ["uniquecarrier", "year"]
    histogram = (
        flights.filter(has_arrived())
        .groupBy(*group_cols, F.col("arrdelay").alias("value"))
        .agg(F.count("*").alias("frequency"))
    )
    # A struct join key is null-safe, so groups with a null carrier or year still match.
    histogram = materialize(histogram).withColumn("group", F.struct(*group_cols))
    percentile_exprs = {
        f"p{percent}": quantiles.percentile(percent) for percent in (25, 50, 75, 95, 99)
    }
    group_percentiles = materialize(
        quantiles.with_cumulative_counts(histogram, group_cols)
        .groupBy("group", F.col("total").alias("flights"))
        .agg(*(expr.alias(name) for name, expr in percentile_exprs.items()))
    )
    return (
        join_lookup(histogram, group_percentiles, ["group"], "inner")
        .groupBy(*group_cols, "flights", *percentile_exprs)
        .agg(
            F.expr(
                "sum(if(value > p75 + 1.5D * (p75 - p25), frequency, 0)) AS high_outliers"
            )
        )
    )


def chronic_services(flights: DataFrame, min_flights: int = 10) -> DataFrame:
    """Find months in which more than half of a service's flights were cancelled or arrived late."""
    running_count = F.row_number().over(
        Window.partitionBy(*SERVICE_KEY).orderBy("month_start")
    )
    return (
        filter_valid_dates(flights.filter(all_not_null(*SERVICE_KEY)))
        .groupBy(*SERVICE_KEY, month_start().alias("month_start"))
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_cancelled() | is_late("arrdelay")).alias("bad_flights"),
            F.avg("arrdelay").alias("avg_arr_delay"),
        )
        .filter(f"flights >= {min_flights} AND 2 * bad_flights > flights")
        .withColumn("chronic_months", running_count.cast("bigint"))
    )


def route_adjusted_delay(flights: DataFrame) -> DataFrame:
    """Compute each carrier's ratio of actual to expected delays, using competitors' route rates.

    Competitor totals are the route-month totals minus the carrier's own, which avoids a self-join.
    """
    market_cols = ("origin", "dest", "year", "month")
    competitor_totals = {
        f"rival_{name}": F.sum(name).over(Window.partitionBy(*market_cols))
        - F.col(name)
        for name in ("flown", "delayed")
    }
    return (
        filter_valid_dates(
            flights.filter(
                has_arrived() & all_not_null("uniquecarrier", "origin", "dest")
            )
        )
        .groupBy(*market_cols, "uniquecarrier")
        .agg(
            F.count("*").alias("flown"),
            F.count_if(is_late("arrdelay")).alias("delayed"),
        )
        .withColumns(competitor_totals)
        .filter("rival_flown > 0")
        .groupBy("uniquecarrier", "year")
        .agg(
            F.sum("flown").alias("compared_flights"),
            F.sum("delayed").alias("delayed_flights"),
            F.expr("sum(flown * (rival_delayed / rival_flown)) AS expected_delayed"),
        )
        .withColumn("delay_ratio", F.try_divide("delayed_flights", "expected_delayed"))
    )


def schedule_padding(flights: DataFrame) -> DataFrame:
    """Compare each route's yearly scheduled duration with its actual and first-year durations."""
    route_window = Window.partitionBy("origin", "dest").orderBy("year")
    return (
        flights.filter(is_completed() & all_not_null("year", "origin", "dest"))
        .filter("crselapsedtime > 0 AND actualelapsedtime > 0")
        .groupBy("origin", "dest", "year")
        .agg(
            F.count("*").alias("flights"),
            F.avg("crselapsedtime").alias("avg_scheduled"),
            F.avg("actualelapsedtime").alias("avg_actual"),
            F.expr("avg(crselapsedtime - actualelapsedtime) AS avg_padding"),
        )
        .withColumns(
            {
                "first_year": F.first("year").over(route_window),
                "schedule_ratio": F.col("avg_scheduled")
                / F.first("avg_scheduled").over(route_window),
            }
        )
    )
