"""Registry of named queries (run on a folder of input tables) and analyses (run on a warehouse)."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offblock.analytics import (
    aircraft,
    airports,
    carriers,
    clocks,
    connections,
    estimates,
    network,
    trends,
)
from offblock.analytics import queries as analytics
from offblock.models import effects, profiles, regression
from offblock.models import queries as models
from offblock.plans import queries as plans
from offblock.quality import completeness, flights
from offblock.quality import queries as quality
from offblock.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, quality, analytics, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Each analysis names its DataFrame parameters after the warehouse tables it reads.
ANALYSES: dict[str, Callable[..., DataFrame]] = {
    analysis.__name__: analysis
    for analysis in (
        flights.column_profile,
        flights.repeated_keys,
        flights.distance_check,
        completeness.reporting_gaps,
        trends.daily_calendar,
        trends.weekday_hour_delay,
        trends.disrupted_days,
        airports.year_over_year,
        airports.seasonality,
        airports.bad_day_streaks,
        airports.worst_origins,
        airports.congestion,
        airports.nearby_alternatives,
        airports.delay_correlation,
        carriers.yearly_ranking,
        carriers.delay_percentiles,
        carriers.chronic_services,
        carriers.route_adjusted_delay,
        carriers.schedule_padding,
        aircraft.turnarounds,
        aircraft.propagation_chains,
        aircraft.root_causes,
        clocks.clock_offsets,
        clocks.hourly_load,
        connections.missed_connections,
        connections.rebooking_waits,
        connections.reach_from_hub,
        network.airport_centrality,
        network.fewest_legs,
        network.carrier_components,
        estimates.departure_delay_quantiles,
        estimates.heavy_delay_routes,
        effects.delay_effects,
        regression.arrival_delay_fit,
        profiles.cluster_airports,
    )
}
