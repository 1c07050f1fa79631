"""Forecast each airport's monthly arrival delay rate one year ahead."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.analytics.timetable import filter_valid_dates
from offblock.functions.outcomes import has_arrived, is_late, all_not_null
from offblock.models.evidence import effective_sample_weight
from offblock.sources.scratch import checkpoint

# Prior strengths: the sample size at which the data and the baseline get equal weight. Measured in
# flights for network seasonality, and in delays for an airport's level and local seasonality.
_SEASON_PRIOR = 200
_LEVEL_PRIOR = 12
_LOCAL_SEASON_PRIOR = 60

# Correlation between the outcomes of two flights from the same airport in the same month.
_MONTH_CORRELATION = 0.005


def monthly_delay_forecast(
    flights: DataFrame, year: int, min_history: int = 100, half_life_years: float = 4
) -> DataFrame:
    """Return forecast and actual rates per origin for each month of ``year``, fit on earlier years.

    A forecast is the network-wide rate for that calendar month, times the airport's level relative
    to the network, times its local seasonal factor. Older flights are down-weighted, and each
    component is shrunk toward its baseline, so small airports fall back on network seasonality.
    """
    monthly_totals = checkpoint(
        _aggregate_origin_months(flights, year, half_life_years)
    )
    origin_month_grid = (
        monthly_totals.groupBy("origin")
        .agg(F.sum("history").alias("history"))
        .filter(F.col("history") >= min_history)
        .selectExpr("origin", "explode(sequence(1L, 12L)) AS month")
    )
    origin_window = Window.partitionBy("origin")
    observed = F.col("past_delayed")
    expected = F.col("past_flights") * F.col("season")
    level = (F.sum(observed).over(origin_window) + _LEVEL_PRIOR) / (
        F.sum(expected).over(origin_window) + _LEVEL_PRIOR
    )
    local_seasonality = (observed + _LOCAL_SEASON_PRIOR) / (
        expected * level + _LOCAL_SEASON_PRIOR
    )
    return (
        origin_month_grid.join(monthly_totals, ["origin", "month"], "left")
        .fillna(0)
        .withColumn(
            "season",
            F.lit(_compute_network_seasonality(monthly_totals))[
                F.expr("int(month - 1)")
            ],
        )
        .select(
            "origin",
            F.expr(f"make_date({year}, int(month), 1) AS month_start"),
            "flights",
            F.try_divide("delayed", "flights").alias("actual_rate"),
            F.least(F.col("season") * level * local_seasonality, F.lit(1.0)).alias(
                "forecast_rate"
            ),
        )
    )


def _aggregate_origin_months(
    flights: DataFrame, year: int, half_life_years: float
) -> DataFrame:
    """Aggregate counts for ``year`` and weighted historical counts by origin and calendar month."""
    recency = F.expr(
        f"if(year < {year}, pow(0.5, ({year} - 1 - year) / {half_life_years}), 0)"
    )
    weight = recency * effective_sample_weight(F.col("flown"), _MONTH_CORRELATION)
    return (
        filter_valid_dates(
            flights.filter(
                has_arrived() & all_not_null("origin") & (F.col("year") <= year)
            )
        )
        .groupBy("origin", "year", "month")
        .agg(
            F.count("*").alias("flown"),
            F.count_if(is_late("arrdelay")).alias("delayed"),
        )
        .groupBy("origin", "month")
        .agg(
            F.expr(f"sum(if(year < {year}, flown, 0)) AS history"),
            F.expr(f"sum(if(year = {year}, flown, 0)) AS flights"),
            F.expr(f"sum(if(year = {year}, delayed, 0)) AS delayed"),
            F.sum(weight * F.col("flown")).alias("past_flights"),
            F.sum(weight * F.col("delayed")).alias("past_delayed"),
        )
    )


def _compute_network_seasonality(monthly_totals: DataFrame) -> list[float]:
    """Return the smoothed historical delay rates across all airports, January to December."""
    totals = (
        monthly_totals.groupBy("month").sum("past_delayed", "past_flights").collect()
    )
    overall_rate = sum(row[1] for row in totals) / (sum(row[2] for row in totals) or 1)
    monthly_rates = [overall_rate] * 12
    for month, num_delayed, num_flights in totals:
        monthly_rates[month - 1] = (num_delayed + _SEASON_PRIOR * overall_rate) / (
            num_flights + _SEASON_PRIOR
        )
    return monthly_rates
