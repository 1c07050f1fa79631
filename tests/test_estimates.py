"""Test that approximate aggregates and samples stay within their stated error bounds."""

import math

import pytest

from offblock.analytics import estimates, queries
from tests.builders import make_flight, records_to_df
from tests.comparison import fetch_duckdb_rows, collect_rows


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = fetch_duckdb_rows(
        folder,
        """SELECT origin, year, list(depdelay ORDER BY depdelay) FROM flights
        WHERE cancelled = 0 AND origin IS NOT NULL AND year IS NOT NULL AND depdelay IS NOT NULL
        GROUP BY ROLLUP (origin, year)""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_delay_percentiles(spark, folder))
    }
    assert len(actual) == len(exact)
    for origin, year, delays in exact:
        departures, *quantiles = actual[origin, year]
        assert departures == len(delays)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((q - 0.005) * departures)
            max_rank = math.ceil((q + 0.005) * departures)
            assert delays[max(min_rank, 1) - 1] <= estimate <= delays[max_rank - 1]


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_distinct_aircraft_counts_are_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = fetch_duckdb_rows(
        folder,
        """SELECT origin, year, count(*), count(DISTINCT tailnum) FROM (${dated_flights})
        WHERE origin IS NOT NULL AND tailnum NOT IN ('', 'UNKNOWN')
        GROUP BY ROLLUP (origin, year)""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_distinct_aircraft(spark, folder))
    }
    assert actual == {
        (origin, year): (flight_count, pytest.approx(aircraft_count, rel=0.05, abs=1))
        for origin, year, flight_count, aircraft_count in exact
    }


def test_sketches_stay_small_and_deduplicate_aircraft_across_months(spark):
    base_flight = records_to_df(spark, [make_flight()]).drop("month", "tailnum")
    flights = base_flight.selectExpr(
        "*", "explode(sequence(0, 199999)) AS n"
    ).selectExpr("*", "bigint(n % 2 + 1) AS month", "concat('N', n div 2) AS tailnum")
    sketches = estimates.build_monthly_aircraft_sketches(flights)
    assert all(
        len(sketch) < 17_000 for (sketch,) in collect_rows(sketches.select("sketch"))
    )
    for *_, aircraft_count in collect_rows(
        estimates.estimate_distinct_aircraft(sketches)
    ):
        assert aircraft_count == pytest.approx(100_000, rel=0.03)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_sample_covers_every_stratum_without_bias(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sample = queries.stratified_flight_sample(spark, folder).toArrow().to_pylist()
    strata = fetch_duckdb_rows(
        folder, "SELECT year, uniquecarrier, count(*) FROM flights GROUP BY ALL"
    )
    for *stratum, size in strata:
        stratum_sample = [
            row for row in sample if [row["year"], row["uniquecarrier"]] == stratum
        ]
        assert len(stratum_sample) == math.ceil(size / 100)
        assert sum(row["sample_weight"] for row in stratum_sample) == pytest.approx(
            size
        )

    for column, threshold in (("arrdelay", 15), ("month", 7), ("crsdeptime", 1200)):
        ((exact_fraction,),) = fetch_duckdb_rows(
            folder, f"SELECT count_if({column} < {threshold}) / count(*) FROM flights"
        )
        matching_rows = [
            row for row in sample if row[column] is not None and row[column] < threshold
        ]
        estimate = sum(row["sample_weight"] for row in matching_rows) / sum(
            size for *_, size in strata
        )
        assert abs(estimate - exact_fraction) <= 3 / math.sqrt(len(sample))
