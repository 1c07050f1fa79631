"""Approximate metrics from bounded-size sketches, for when exact results would cost much more."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.analytics.timetable import filter_valid_dates
from offblock.functions.dates import month_start
from offblock.functions.outcomes import (
    is_late_arrival,
    has_departed,
    has_known_aircraft,
    all_not_null,
)
from offblock.schemas import BIGINT, BINARY, DATE, STRING, struct
from offblock.sources.scratch import checkpoint
from offblock.sources.tables import Table

AIRCRAFT_SKETCHES = Table(
    "aircraft_sketches",
    struct(origin=STRING, month_start=DATE, flights=BIGINT, sketch=BINARY),
)

# 2^14 registers give a standard error of 0.8% and use at most 16 KiB.
_HLL_LG_CONFIG_K = 14

# Gives a rank error of 0.14% at 99% confidence and uses about 48 KiB.
_QUANTILE_SKETCH_SIZE = 2048


def departure_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 departure delay per origin and year, per origin, and overall.

    Each flight is added to only one KLL sketch. The rollup merges the aggregated sketches, so no
    task receives a partial sketch from every input split.
    """
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    return (
        flights.filter(has_departed() & all_not_null("origin", "year"))
        .groupBy("origin", "year")
        .agg(
            F.count("*").alias("departures"),
            F.kll_sketch_agg_double("depdelay", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .rollup("origin", "year")
        .agg(
            F.sum("departures").alias("departures"),
            F.kll_sketch_get_quantile_double(
                merged_sketch, F.lit([0.5, 0.9, 0.99])
            ).alias("q"),
        )
        .selectExpr(
            "origin", "year", "departures", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def build_monthly_aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of tail numbers per origin and month."""
    has_valid_tailnum = has_known_aircraft() & (F.col("tailnum") != "")
    return (
        filter_valid_dates(flights.filter(has_valid_tailnum & all_not_null("origin")))
        .groupBy("origin", month_start().alias("month_start"))
        .agg(
            F.count("*").alias("flights"),
            F.hll_sketch_agg("tailnum", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft rolled up by origin and year. Filter the sketches for a period."""
    return (
        sketches.withColumn("year", F.year("month_start").cast("bigint"))
        .rollup("origin", "year")
        .agg(
            F.sum("flights").alias("flights"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft"),
        )
    )


def heavy_delay_routes(flights: DataFrame, min_share: float = 0.0004) -> DataFrame:
    """Find carrier routes that account for at least ``min_share`` of all delayed arrivals.

    Counts are exact. Map-side partial aggregation already bounds each task's shuffle output by
    the number of routes, so a frequent-items sketch would only add error.
    """
    route_cols = ("uniquecarrier", "origin", "dest")
    counts = checkpoint(
        flights.filter(is_late_arrival() & all_not_null(*route_cols))
        .groupBy(*route_cols)
        .agg(F.count("*").alias("delayed_flights"))
    )
    (total,) = counts.agg(F.zeroifnull(F.sum("delayed_flights"))).first()
    heavy_hitters = counts.filter(F.col("delayed_flights") >= min_share * total)
    return heavy_hitters.withColumn("total_delayed", F.lit(total).cast("bigint"))
