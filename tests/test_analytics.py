"""Test analytics and data quality edge cases on inputs small enough to verify by hand."""

import datetime

from offblock.analytics import aircraft, airports, carriers, clocks, connections, trends
from offblock.quality import completeness
from offblock.quality.flights import with_broken_rules
from tests.builders import make_flight, records_to_df
from tests.comparison import assert_same_rows


def july_date(day: int) -> datetime.date:
    return datetime.date(2007, 7, day)


def test_daily_calendar_fills_missing_days_and_interpolates_median(spark):
    flights = [
        make_flight(dayofmonth=1, arrdelay=delay) for delay in (0, 10, 15, 100, None)
    ]
    flights.append(make_flight(dayofmonth=8, cancelled=1))
    expected = [
        (july_date(1), 5, 0, 4, 2, 12.5, 0.5),
        *((july_date(day), 0, 0, 0, 0, None, 0.5) for day in range(2, 8)),
        (july_date(8), 1, 1, 0, 0, None, None),
    ]
    assert_same_rows(trends.daily_calendar(records_to_df(spark, flights)), expected)


def test_streak_spans_month_boundary_but_ends_on_day_without_flights(spark):
    days = [(6, 30), (7, 1), (7, 3)]
    flights = [
        make_flight(month=m, dayofmonth=d, depdelay=delay)
        for m, d in days
        for delay in (0, 0, 15)
    ]
    expected = [("AAA", datetime.date(2007, 6, 30), july_date(1), 2, 6, 2)]
    assert_same_rows(airports.bad_day_streaks(records_to_df(spark, flights)), expected)


def test_congestion_window_spans_midnight_and_counts_duplicates(spark):
    flights = [make_flight(crsdeptime=2345)] * 2
    flights += [
        make_flight(dayofmonth=3, crsdeptime=dep_time) for dep_time in (15, 16, 900)
    ]
    bands = airports.congestion(records_to_df(spark, flights))
    expected = [(0, 1, 0.0), (1, 1, 1.0), (2, 3, 7 / 3)]
    assert_same_rows(bands.select("crowd_band", "flights", "avg_crowd"), expected)


def test_percentiles_are_never_interpolated(spark):
    flights = [make_flight(arrdelay=delay) for delay in (1, 2, 3, 4, 5, 6, 12, 13)]
    expected = [("XA", 2007, 8, 2.0, 4.0, 6.0, 13.0, 13.0, 1)]
    assert_same_rows(
        carriers.delay_percentiles(records_to_df(spark, flights)), expected
    )


def test_propagation_chain_ends_at_on_time_departure(spark):
    legs = [
        ("A", "B", 0, 40),
        ("B", "C", 30, 20),
        ("C", "D", 15, 16),
        ("D", "E", 14, 50),
    ]
    flights = [
        make_flight(
            crsdeptime=600 + 300 * n,
            origin=origin,
            dest=dest,
            depdelay=depdelay,
            arrdelay=arrdelay,
        )
        for n, (origin, dest, depdelay, arrdelay) in enumerate(legs)
    ]
    chains = aircraft.propagation_chains(records_to_df(spark, flights * 2))
    assert_same_rows(chains, [("N1", july_date(2), 600, "A", 40.0, "D", 3, 36.0)])


def test_missed_connections_at_window_boundaries(spark):
    def make_outbound(dep_time: int, **overrides) -> dict:
        return (
            make_flight(origin="BBB", dest="CCC", crsdeptime=dep_time, depdelay=None)
            | overrides
        )

    inbound = make_flight(crsarrtime=1000, arrdelay=20)
    connected = [
        make_outbound(1050),
        make_outbound(1045, depdelay=5),
        make_outbound(1300),
    ]
    missed = [make_outbound(1045), make_outbound(1200, cancelled=1)]
    ineligible = [
        make_outbound(1044),
        make_outbound(1301),
        make_outbound(1200, dest="AAA"),
        make_outbound(1200, uniquecarrier="XB"),
    ]
    result = connections.missed_connections(
        records_to_df(spark, [inbound, *connected, *missed, *ineligible])
    )
    assert_same_rows(result, [("BBB", 2007, 5, 2, 0.4)])


def test_rebooking_wait_uses_next_completed_flight(spark):
    flights = [
        make_flight(crsdeptime=800, cancelled=1),
        make_flight(crsdeptime=900, diverted=1),
        make_flight(crsdeptime=1000, dest="CCC"),
        make_flight(dayofmonth=3, crsdeptime=800, uniquecarrier="XB"),
        make_flight(dayofmonth=3, crsdeptime=800, cancelled=1),
    ]
    waits = connections.rebooking_waits(records_to_df(spark, flights))
    assert_same_rows(waits, [("AAA", 2007, 2, 1, 1440.0)])


def test_missing_and_low_volume_months_are_reporting_gaps(spark):
    monthly_counts = {1: 40, 3: 40, 4: 19, 5: 40}
    flights = [
        make_flight(month=month)
        for month, count in monthly_counts.items()
        for _ in range(count)
    ]
    gaps = completeness.reporting_gaps(records_to_df(spark, flights), reach=1)
    result = gaps.selectExpr("month(month_start)", "flights", "usual_flights")
    assert_same_rows(result, [(2, 0, 40.0), (4, 19, 40.0)])


def test_each_quality_rule_flags_its_violations(spark):
    causes = {
        "weatherdelay": 0,
        "nasdelay": 0,
        "securitydelay": 0,
        "lateaircraftdelay": 0,
    }
    cases = [
        ("", {}),
        ("", {"deptime": None, "taxiin": None, "dayofweek": None, "arrdelay": 20}),
        ("date", {"dayofmonth": 32, "dayofweek": 9}),
        ("weekday", {"dayofweek": 7}),
        ("clock", {"deptime": None, "arrtime": 1275}),
        ("flag", {"diverted": None}),
        ("code", {"cancellationcode": "A"}),
        ("code", {"cancellationcode": "a", "cancelled": 1}),
        ("duration,elapsed", {"airtime": 0}),
        ("causes", {"arrdelay": 20, "carrierdelay": 19, **causes}),
    ]
    flights = [
        make_flight(flightnum=number, **case[1]) for number, case in enumerate(cases)
    ]
    result = with_broken_rules(records_to_df(spark, flights)).select(
        "flightnum", "broken_rules"
    )
    assert_same_rows(result, enumerate(rules for rules, _ in cases))


def test_detects_reporting_gap_for_small_carrier(spark):
    gaps = completeness.reporting_gaps(
        records_to_df(spark, [make_flight(month=6), make_flight(month=8)])
    )
    assert_same_rows(gaps, [("XA", july_date(1), 0, 1.0)])


def test_propagated_delay_is_attributed_proportionally_to_root_causes(spark):
    legs = [
        make_flight(crsdeptime=600, weatherdelay=30, lateaircraftdelay=10, nasdelay=-5),
        make_flight(
            crsdeptime=900,
            origin="BBB",
            dest="CCC",
            carrierdelay=20,
            lateaircraftdelay=20,
        ),
        make_flight(crsdeptime=1200, origin="CCC", dest="AAA", lateaircraftdelay=80),
        make_flight(crsdeptime=1500, origin="ZZZ", lateaircraftdelay=7),
    ]
    expected = [
        (2007, "AAA", "weather", 30.0, 15.0 + 30.0),
        (2007, "AAA", "untraced", 10.0, 5.0 + 10.0),
        (2007, "BBB", "carrier", 20.0, 40.0),
        (2007, "ZZZ", "untraced", 7.0, 0.0),
    ]
    assert_same_rows(aircraft.root_causes(records_to_df(spark, legs)), expected)


def test_clock_offsets_and_hourly_load_use_hub_time_zone(spark):
    inbound = make_flight(
        origin="CCC", crsdeptime=1200, crsarrtime=1200, depdelay=30, arrdelay=15
    )
    flights = [make_flight(crsarrtime=1100, depdelay=0, actualelapsedtime=90.9)] * 2
    flights += [
        make_flight(cancelled=1),
        make_flight(origin="IS1", dest="IS2"),
        inbound,
    ]
    flights_df = records_to_df(spark, flights)
    offsets = [("AAA", "AAA", 0, 0), ("BBB", "AAA", 1, 1), ("CCC", "AAA", 2, 3)]
    assert_same_rows(clocks.clock_offsets(flights_df), offsets)
    load_by_hour = {
        8: (2, 0, 120, 2),
        9: (3, 1, 90, 2),
        10: (1, 1, 60, 1),
        11: (1, 1, 30, 1),
    }
    expected = [
        (datetime.datetime(2007, 7, 2, hour), *row)
        for hour, row in load_by_hour.items()
    ]
    assert_same_rows(clocks.hourly_load(flights_df), expected)
