"""Dashboard metrics by time and location, computed from the fact table.

The fact table fills null delays with 0, which makes cancelled flights appear on time. Delay
metrics therefore include only operated or completed flights.

The aircraft dimension grows with traffic, and joining it may shuffle every flight row. To avoid
this, functions also accept fact rows without that join, with the dimension passed as ``planes``.
"""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.outcomes import (
    is_cancelled,
    is_completed,
    is_late,
    is_operated,
    all_not_null,
    top_by,
)
from offblock.operators.joins import fits_broadcast
from offblock.plans.fact import FACT, PLANE, in_period
from offblock.schemas import BIGINT, DELAY_CAUSES, DOUBLE, STRING, struct
from offblock.session import run_concurrently
from offblock.sources.tables import Table
from offblock.sources.warehouse import Warehouse

SUMMARY = Table(
    "dashboard_summary",
    struct(
        total_level=BIGINT,
        flight_year=BIGINT,
        uniquecarrier=STRING,
        origin_airport_city=STRING,
        flights=BIGINT,
        cancelled_flights=BIGINT,
        completed_flights=BIGINT,
        delayed_flights=BIGINT,
        avg_arr_delay=DOUBLE,
        destinations=BIGINT,
    ),
)


def _flight_year() -> Column:
    return F.year("month_start").cast("bigint").alias("flight_year")


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _aggregate_totals(
    fact: DataFrame,
    planes: DataFrame | None,
    keys: Sequence[Column | str],
    **metrics: Column,
) -> DataFrame:
    """Group by ``keys``, counting fact rows as ``flights`` and summing each of the ``metrics``.

    If ``planes`` is given, rows are weighted by their number of matches to reproduce the aircraft
    join's fan-out. Only duplicate keys are joined. If those are too large to broadcast, rows are
    pre-aggregated per aircraft, so individual flight rows are never shuffled.
    """
    metrics = {"flights": F.lit(1)} | metrics
    df = fact.select(
        *keys, "tailnum", *(expr.alias(name) for name, expr in metrics.items())
    )
    group_cols, weight = df.columns[: len(keys)], "1"
    if planes is not None:
        duplicate_keys, weight = PLANE.repeated_keys(planes), "nvl(matches, 1)"
        if not fits_broadcast(duplicate_keys):
            df = df.groupBy(*group_cols, "tailnum").agg(
                *(F.sum(name).alias(name) for name in metrics)
            )
        df = df.join(duplicate_keys, "tailnum", "left")
    return df.groupBy(*group_cols).agg(
        *(F.expr(f"sum({name} * {weight}) AS {name}") for name in metrics)
    )


def _aggregate_departures(
    fact: DataFrame, planes: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    totals = _aggregate_totals(
        fact,
        planes,
        keys,
        cancelled_flights=_indicator(is_cancelled()),
        flown=_indicator(is_operated()),
        minutes=F.when(is_operated(), F.col("depdelay_filled")),
    )
    avg_delay_expr = "try_divide(minutes, flown) AS avg_dep_delay"
    return totals.selectExpr("* EXCEPT (flown, minutes)", avg_delay_expr)


def _arrival_metrics() -> dict[str, Column]:
    return {
        "cancelled_flights": _indicator(is_cancelled()),
        "completed_flights": _indicator(is_completed()),
        "delayed_flights": _indicator(is_completed() & is_late("arrdelay_filled")),
        "minutes": F.when(is_completed(), F.col("arrdelay_filled")),
    }


def monthly_delay(fact: DataFrame, planes: DataFrame | None = None) -> DataFrame:
    """Compute monthly flight count, late arrivals and mean arrival delay for completed flights."""
    totals = _aggregate_totals(
        fact.filter(is_completed()),
        planes,
        ["month_start"],
        delayed_flights=_indicator(is_late("arrdelay_filled")),
        minutes=F.col("arrdelay_filled"),
    )
    return totals.selectExpr("* EXCEPT (minutes)", "minutes / flights AS avg_arr_delay")


def yearly_delay_rates(fact: DataFrame, planes: DataFrame | None = None) -> DataFrame:
    """Compute yearly shares of completed flights that arrived late, departed late, or either."""
    arrived_late = is_late("arrdelay_filled")
    departed_late = is_late("depdelay_filled")
    rates = {
        "arr_delay_rate": _indicator(arrived_late),
        "dep_delay_rate": _indicator(departed_late),
        "any_delay_rate": _indicator(arrived_late | departed_late),
    }
    totals = _aggregate_totals(
        fact.filter(is_completed()), planes, [_flight_year()], **rates
    )
    return totals.withColumns({name: F.col(name) / F.col("flights") for name in rates})


def origin_delay(fact: DataFrame, planes: DataFrame | None = None) -> DataFrame:
    """Compute departures, cancellations and mean delay per origin, with coordinates for the map."""
    location_cols = (
        "origin_airport_city",
        "origin",
        "origin_airport_latitude",
        "origin_airport_longitude",
    )
    return _aggregate_departures(fact, planes, location_cols)


def cancellation_reasons(fact: DataFrame, planes: DataFrame | None = None) -> DataFrame:
    """Count cancelled flights per reason, ignoring reasons on flights that were not cancelled."""
    totals = _aggregate_totals(
        fact.filter(is_cancelled()), planes, ["cancellation_code_description"]
    )
    reasons = totals.withColumnRenamed("flights", "cancelled_flights")
    # There are at most five reasons, so it is safe to collect them into one row with the total.
    return (
        reasons.agg(
            F.collect_list(F.struct("*")).alias("all"), F.sum("cancelled_flights")
        )
        .toDF("reasons", "total")
        .select(F.inline("reasons"), "total")
        .select(
            *reasons.columns, F.try_divide("cancelled_flights", "total").alias("share")
        )
    )


def monthly_cancellations(
    fact: DataFrame, planes: DataFrame | None = None
) -> DataFrame:
    """Compute monthly cancellation and diversion rates. Totals include rows with invalid flags."""
    has_valid_flags = F.col("cancelled").isin(0, 1) & F.col("diverted").isin(0, 1)
    totals = _aggregate_totals(
        fact,
        planes,
        ["month_start"],
        cancelled_flights=_indicator(is_cancelled()),
        diverted_flights=_indicator(F.col("diverted") == 1),
        unknown_flights=1 - _indicator(has_valid_flags),
    )
    return totals.selectExpr(
        "*",
        "cancelled_flights / flights AS cancel_rate",
        "diverted_flights / flights divert_rate",
    )


def carrier_monthly_delay(
    fact: DataFrame, planes: DataFrame | None = None
) -> DataFrame:
    """Compute mean arrival delay per carrier and month."""
    keys = ("uniquecarrier", "carrier_description", "month_start")
    totals = _aggregate_totals(
        fact.filter(is_completed()), planes, keys, minutes=F.col("arrdelay_filled")
    )
    return totals.selectExpr("* EXCEPT (minutes)", "minutes / flights AS avg_arr_delay")


def monthly_delay_causes(fact: DataFrame, planes: DataFrame | None = None) -> DataFrame:
    """Aggregate the delay cause columns by month, then unpivot them into five rows per month."""
    cause_cols = DELAY_CAUSES.values()
    metrics = {name: F.col(name) for name in cause_cols}
    metrics |= {f"{name}_flights": _indicator(F.col(name) > 0) for name in cause_cols}
    stack_args = ", ".join(
        f"'{cause}', {name}, {name}_flights" for cause, name in DELAY_CAUSES.items()
    )
    return (
        _aggregate_totals(fact, planes, ["month_start"], **metrics)
        .selectExpr(
            "month_start",
            f"stack({len(cause_cols)}, {stack_args}) AS (cause, delay_minutes, affected_flights)",
            f"{' + '.join(f'zeroifnull({name})' for name in cause_cols)} AS total",
        )
        .selectExpr("* EXCEPT (total)", "try_divide(delay_minutes, total) AS share")
    )


def busiest_routes(
    fact: DataFrame, planes: DataFrame | None = None, how_many: int = 20
) -> DataFrame:
    """Rank the top routes by flight count from 1, breaking ties by origin, then destination."""
    top_routes = (
        _aggregate_totals(
            fact.filter(all_not_null("origin", "dest")), planes, ["origin", "dest"]
        )
        .select(
            F.struct(F.negative("flights"), "origin", "dest", "flights").alias("route")
        )
        .orderBy("route")
        .limit(how_many)
    )
    return top_routes.select(
        F.posexplode(F.sort_array(F.collect_list("route")))
    ).selectExpr(
        "bigint(pos + 1) AS route_rank", "col.origin", "col.dest", "col.flights"
    )


def filter_cube(fact: DataFrame, planes: DataFrame | None = None) -> DataFrame:
    """Compute metrics for every combination of the year, carrier and origin city filters.

    The cube expands its input eightfold, so flights are pre-aggregated per destination first.
    """
    dimensions = ("flight_year", "uniquecarrier", "origin_airport_city")
    metrics = _arrival_metrics()
    return (
        _aggregate_totals(
            fact, planes, [_flight_year(), *dimensions[1:], "dest"], **metrics
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("bigint").alias("total_level"),
            *(F.sum(name).alias(name) for name in ("flights", *metrics)),
            F.count_distinct("dest").alias("destinations"),
        )
        .withColumn("avg_arr_delay", F.try_divide("minutes", "completed_flights"))
        .select(*SUMMARY.schema.names)
    )


def aircraft_type_delay(fact: DataFrame, planes: DataFrame | None = None) -> DataFrame:
    """Roll up per-aircraft totals to fleet size and outcomes by manufacturer, type and engine."""
    type_cols = ("plane_manufacturer", "plane_aircraft_type", "plane_engine_type")
    keys = [
        F.col("tailnum").alias("registration"),
        *(type_cols if planes is None else ()),
    ]
    totals = _aggregate_totals(fact, None, keys, **_arrival_metrics())
    if planes is not None:
        totals = totals.join(
            PLANE.lookup(planes), F.expr("registration = tailnum"), "left"
        )
    return totals.groupBy(*type_cols).agg(
        F.sum("flights").alias("flights"),
        F.count_distinct("registration").alias("aircraft"),
        F.expr("sum(cancelled_flights) / sum(flights) AS cancel_rate"),
        F.expr(
            "try_divide(sum(delayed_flights), sum(completed_flights)) AS delay_rate"
        ),
        F.expr("try_divide(sum(minutes), sum(completed_flights)) AS avg_arr_delay"),
    )


def city_flows(fact: DataFrame, planes: DataFrame | None = None) -> DataFrame:
    """Return one row per city pair, with flight count and mean delay columns for each direction."""
    origin_city = F.col("origin_airport_city")
    dest_city = F.col("dest_airport_city")
    city_pair = [
        F.least(origin_city, dest_city).alias("city_a"),
        F.greatest(origin_city, dest_city).alias("city_b"),
    ]
    directions = {"ab": origin_city < dest_city, "ba": origin_city > dest_city}
    metrics = {}
    for direction, condition in directions.items():
        metrics[f"flights_{direction}"] = _indicator(condition)
        metrics[f"completed_{direction}"] = _indicator(condition & is_completed())
        metrics[f"minutes_{direction}"] = F.when(
            condition & is_completed(), F.col("arrdelay_filled")
        )
    return _aggregate_totals(
        fact.filter(origin_city != dest_city), planes, city_pair, **metrics
    ).selectExpr(
        "city_a",
        "city_b",
        *(f"flights_{direction}" for direction in directions),
        *(
            f"try_divide(minutes_{direction}, completed_{direction}) AS avg_arr_delay_{direction}"
            for direction in directions
        ),
    )


def get_daily_city_departures(
    fact: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    city: str | None = None,
) -> DataFrame:
    """Return daily departures per airport in ``city``, defaulting to the period's busiest city."""
    period_flights = fact.filter(in_period(start_date, end_date))
    if city is None:
        city_counts = period_flights.groupBy("origin_airport_city").count()
        (city,) = city_counts.agg(top_by("origin_airport_city", "count")).first()
    city_flights = period_flights.filter(F.col("origin_airport_city") == F.lit(city))
    return _aggregate_departures(
        city_flights, None, ["date", "origin", "origin_airport_city"]
    )


# Maps each dashboard table name to the function that builds it.
PAGES = {
    SUMMARY.name: filter_cube,
    "dashboard_monthly_delay": monthly_delay,
    "dashboard_yearly_delay_rates": yearly_delay_rates,
    "dashboard_origin_delay": origin_delay,
    "dashboard_cancellation_reasons": cancellation_reasons,
    "dashboard_monthly_cancellations": monthly_cancellations,
    "dashboard_carrier_monthly_delay": carrier_monthly_delay,
    "dashboard_monthly_delay_causes": monthly_delay_causes,
    "dashboard_busiest_routes": busiest_routes,
    "dashboard_aircraft_type_delay": aircraft_type_delay,
    "dashboard_city_flows": city_flows,
}


def publish(warehouse: Warehouse) -> None:
    """Overwrite all ``PAGES`` from the stored fact table. Each scans only the columns it needs."""
    fact = warehouse.read(warehouse.require(FACT.name, only_reading=True))

    def write_table(name: str) -> None:
        df = PAGES[name](fact)
        warehouse.replace(Table(name, df.schema.toNullable()), df)

    run_concurrently(warehouse.spark, [partial(write_table, name) for name in PAGES])
