"""Delay trends by date, weekday and hour, and detection of cancellation spikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.analytics.timetable import filter_valid_dates, with_schedule
from offblock.functions.dates import as_timestamp, iso_weekday
from offblock.functions.labels import cancellation_reason
from offblock.functions.outcomes import (
    has_arrived,
    is_cancelled,
    is_late,
    mean,
    rate_where,
    top_by,
)
from offblock.operators import quantiles
from offblock.operators.windows import with_sliding_aggregates
from offblock.sources.scratch import checkpoint


def daily_calendar(flights: DataFrame, trend_days: int = 7) -> DataFrame:
    """Compute gap-filled daily traffic, cancellations and delays, with a rolling delay rate."""
    count_columns = (
        "flights",
        "cancelled_flights",
        "arrived_flights",
        "delayed_flights",
    )
    histogram = (
        filter_valid_dates(flights)
        .groupBy("date", F.when(has_arrived(), F.col("arrdelay")).alias("value"))
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_cancelled()).alias("cancelled_flights"),
            F.count_if(has_arrived()).alias("frequency"),
        )
    )
    daily_stats = checkpoint(
        quantiles.with_cumulative_counts(histogram, ["date"])
        .groupBy("date")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("cancelled_flights").alias("cancelled_flights"),
            F.sum("frequency").alias("arrived_flights"),
            F.sum(F.when(is_late("value"), F.col("frequency"))).alias(
                "delayed_flights"
            ),
            quantiles.median().alias("median_arr_delay"),
        )
    )
    epoch_day = F.unix_date("date")
    date_spine = daily_stats.select(
        F.explode(F.sequence(F.min(epoch_day), F.max(epoch_day))).alias("day")
    )
    gap_filled = (
        date_spine.select(F.date_from_unix_date("day").alias("date"))
        .join(daily_stats, "date", "left")
        .fillna(0, count_columns)
    )
    rolling_aggs = {
        "delayed": F.sum("delayed_flights"),
        "arrived": F.sum("arrived_flights"),
    }
    return with_sliding_aggregates(
        gap_filled, [], epoch_day, (1 - trend_days, 0), rolling_aggs
    ).select(
        *gap_filled.columns,
        F.try_divide("delayed", "arrived").alias(f"delay_rate_{trend_days}d"),
    )


def weekday_hour_delay(flights: DataFrame) -> DataFrame:
    """Aggregate outcomes by scheduled departure weekday and hour; both keys are null if unknown."""
    departure_ts = as_timestamp("departure")
    return (
        with_schedule(flights)
        .groupBy(
            iso_weekday(departure_ts).alias("dep_weekday"),
            F.hour(departure_ts).cast("long").alias("dep_hour"),
        )
        .agg(
            F.count("*").alias("flights"),
            rate_where(is_cancelled()).alias("cancel_rate"),
            rate_where(is_late("arrdelay"), among=has_arrived()).alias("delay_rate"),
            mean("arrdelay", among=has_arrived()).alias("avg_arr_delay"),
        )
    )


def disrupted_days(
    flights: DataFrame, base_days: int = 28, factor: int = 3, min_cancelled: int = 3
) -> DataFrame:
    """Find days whose cancellation rate is at least ``factor`` times the trailing baseline."""
    is_weather = cancellation_reason("cancellationcode") == "Weather"
    daily_stats = (
        filter_valid_dates(flights)
        .groupBy("date", F.when(is_cancelled(), F.col("origin")).alias("cancelled_at"))
        .agg(
            F.count("*").alias("all"),
            F.count_if(is_cancelled()).alias("lost"),
            F.count_if(is_cancelled() & is_weather).alias("lost_to_weather"),
        )
        .groupBy("date")
        .agg(
            F.sum("all").alias("flights"),
            F.sum("lost").alias("cancelled_flights"),
            F.sum("lost_to_weather").alias("weather_cancelled"),
            top_by("cancelled_at", "lost").alias("worst_origin"),
        )
    )
    baseline_aggs = {
        "base_flights": F.sum("flights"),
        "base_cancelled": F.sum("cancelled_flights"),
    }
    # Compare the rates by cross-multiplying as decimals to avoid precision loss and overflow.
    is_spike_sql = f"""
        CAST(cancelled_flights AS DECIMAL(18)) * base_flights
        >= CAST({factor} * base_cancelled AS DECIMAL(18)) * flights
    """
    return (
        with_sliding_aggregates(
            daily_stats, [], F.unix_date("date"), (-base_days, -1), baseline_aggs
        )
        .filter(f"cancelled_flights >= {min_cancelled} AND {is_spike_sql}")
        .select(
            "date",
            "flights",
            "cancelled_flights",
            *baseline_aggs,
            "weather_cancelled",
            "worst_origin",
        )
    )
