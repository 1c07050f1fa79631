"""Entry points that run each analysis on a directory of input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from offblock.analytics import (
    aircraft,
    airports,
    carriers,
    clocks,
    connections,
    dashboard,
    estimates,
    network,
    timetable,
    trends,
)
from offblock.operators.sampling import stratified_sample
from offblock.plans.fact import (
    CARRIER,
    DEST,
    FACT,
    ORIGIN,
    PLANE,
    build_fact_from_inputs,
)
from offblock.plans.sandbox import fact_warehouse
from offblock.sources.dataset import Dataset, read_flights
from offblock.sources.warehouse import Warehouse


def _load_fact_and_planes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the fact rows without the aircraft join, and the aircraft dimension table."""
    dataset = Dataset(spark, data_dir)
    return build_fact_from_inputs(dataset, (CARRIER, ORIGIN, DEST)), dataset.table(
        PLANE.table
    )


def delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly arrival delay trend."""
    return dashboard.monthly_delay(*_load_fact_and_planes(spark, data_dir))


def delay_rate_15(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly rates of departures and arrivals delayed by 15 minutes or more."""
    return dashboard.yearly_delay_rates(*_load_fact_and_planes(spark, data_dir))


def delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays and cancellations by origin, with city and map coordinates."""
    return dashboard.origin_delay(*_load_fact_and_planes(spark, data_dir))


def cancel_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled flights by reported reason."""
    return dashboard.cancellation_reasons(*_load_fact_and_planes(spark, data_dir))


def cancel_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cancellation and diversion rates."""
    return dashboard.monthly_cancellations(*_load_fact_and_planes(spark, data_dir))


def delay_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay per carrier and month."""
    return dashboard.carrier_monthly_delay(*_load_fact_and_planes(spark, data_dir))


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay minutes by month and reported cause."""
    return dashboard.monthly_delay_causes(*_load_fact_and_planes(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 routes by flight count."""
    return dashboard.busiest_routes(*_load_fact_and_planes(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the summary table for the dashboard's year, carrier and city filters."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        dashboard.SUMMARY,
        dashboard.filter_cube(*_load_fact_and_planes(spark, data_dir)),
    )
    return warehouse.read(dashboard.SUMMARY)


def delay_by_aircraft_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays and cancellations by manufacturer, airframe and engine."""
    return dashboard.aircraft_type_delay(*_load_fact_and_planes(spark, data_dir))


def city_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and delays in both directions for each city pair."""
    return dashboard.city_flows(*_load_fact_and_planes(spark, data_dir))


def fact_period_city_slice(
    spark: SparkSession,
    data_dir: str,
    first: datetime.date = datetime.date(2007, 6, 15),
    last: datetime.date = datetime.date(2008, 1, 20),
) -> DataFrame:
    """Return daily departures for the busiest city in a date range, using partition pruning."""
    return dashboard.get_daily_city_departures(
        fact_warehouse(spark, data_dir).read(FACT), first, last
    )


def flight_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled and actual departure and arrival as local timestamps."""
    return timetable.compute_local_timestamps(read_flights(spark, data_dir))


def airport_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the schedule to infer each airport's time zone offset in hours from the busiest hub."""
    return clocks.clock_offsets(read_flights(spark, data_dir))


def network_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active flights, total and delayed, per hour in a common time zone."""
    return clocks.hourly_load(read_flights(spark, data_dir))


def daily_delay_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic, cancellations, median delay and a rolling seven-day delay rate."""
    return trends.daily_calendar(read_flights(spark, data_dir))


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations and delays by scheduled departure weekday and hour."""
    return trends.weekday_hour_delay(read_flights(spark, data_dir))


def disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with at least three times the cancellation rate of the preceding four weeks."""
    return trends.disrupted_days(read_flights(spark, data_dir))


def origin_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each origin's monthly traffic and delay rate year over year."""
    return airports.year_over_year(read_flights(spark, data_dir))


def origin_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each origin's rates per calendar month with its baseline rates."""
    return airports.seasonality(read_flights(spark, data_dir))


def airport_delay_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more days with poor on-time performance at each origin."""
    return airports.bad_day_streaks(read_flights(spark, data_dir))


def worst_origins_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five origins with the highest departure delay rate in each month."""
    return airports.worst_origins(read_flights(spark, data_dir))


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delay and taxi time by schedule congestion at the origin."""
    return airports.congestion(read_flights(spark, data_dir))


def nearby_airport_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airports within 100 miles of each origin and compare their on-time performance."""
    dataset = Dataset(spark, data_dir)
    return airports.nearby_alternatives(
        dataset.table("flights"), dataset.table("airports")
    )


def airport_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily departure delay between origins."""
    return airports.delay_correlation(read_flights(spark, data_dir))


def carrier_yearly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by yearly on-time rate, including their previous year's rank."""
    dataset = Dataset(spark, data_dir)
    return carriers.yearly_ranking(dataset.table("flights"), dataset.table("carriers"))


def carrier_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact arrival delay percentiles and high outliers per carrier and year."""
    return carriers.delay_percentiles(read_flights(spark, data_dir))


def chronically_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that were delayed or cancelled on most days of a month."""
    return carriers.chronic_services(read_flights(spark, data_dir))


def carrier_route_adjusted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's delays with those of other carriers on the same routes and months."""
    return carriers.route_adjusted_delay(read_flights(spark, data_dir))


def route_schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute schedule padding per route and year."""
    return carriers.schedule_padding(read_flights(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled and actual turnaround times between an aircraft's consecutive legs."""
    return aircraft.turnarounds(read_flights(spark, data_dir))


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how an arrival delay propagates through an aircraft's later legs on the same day."""
    return aircraft.propagation_chains(read_flights(spark, data_dir))


def delay_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute primary and propagated delay minutes to their originating airport and cause."""
    return aircraft.root_causes(read_flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed connections per airport and year."""
    return connections.missed_connections(read_flights(spark, data_dir))


def cancellation_rebooking_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise waits from a cancelled flight to the next on its route, by origin and year."""
    return connections.rebooking_waits(read_flights(spark, data_dir))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's earliest scheduled arrivals at airports reachable from the busiest hub."""
    return connections.reach_from_hub(read_flights(spark, data_dir))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the network of completed flights."""
    return network.airport_centrality(read_flights(spark, data_dir))


def route_min_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs on a single carrier for each airport pair."""
    return network.fewest_legs(read_flights(spark, data_dir))


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the route graph for each carrier and year."""
    return network.carrier_components(read_flights(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of departure delay per origin and year, with totals."""
    return estimates.departure_delay_quantiles(read_flights(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft counts using only stored monthly sketches."""
    warehouse = Warehouse.scratch(spark)
    table = estimates.AIRCRAFT_SKETCHES
    warehouse.replace(
        table, estimates.build_monthly_aircraft_sketches(read_flights(spark, data_dir))
    )
    return estimates.estimate_distinct_aircraft(warehouse.read(table))


def approx_heavy_delay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the carrier routes that are heavy hitters among delayed arrivals."""
    return estimates.heavy_delay_routes(read_flights(spark, data_dir))


def stratified_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample stratified to cover every year and carrier."""
    return stratified_sample(
        read_flights(spark, data_dir), ["year", "uniquecarrier"], one_in=100
    )
