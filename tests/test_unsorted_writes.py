"""Test that jobs that only redistribute rows avoid sorting a whole input split in one task."""

import pytest

from offblock.registry import QUERIES
from tests.builders import make_flight, write_tables
from tests.writes import partitioned_writes

FLIGHT_REPARTITIONING_JOBS = [
    "flight_rule_violations",
    "stream_aircraft_state",
    "stream_origin_daily_delays",
]


@pytest.mark.parametrize("name", FLIGHT_REPARTITIONING_JOBS)
def test_flights_are_repartitioned_without_sorting(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, {"flights": [make_flight(), make_flight(airtime=0.0)]}
    )
    with partitioned_writes() as written_dfs:
        assert QUERIES[name](spark, data_dir).count() == 1
    assert not written_dfs
