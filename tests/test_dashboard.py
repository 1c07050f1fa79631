"""Test dashboard metrics against hand-computed values, with duplicate keys in all four joins."""

import datetime
import re

import pytest

from offblock.analytics import dashboard, queries
from offblock.plans.fact import CARRIER, DEST, ORIGIN, build_fact_from_inputs
from offblock.sources.dataset import Dataset
from tests.builders import make_flight, write_tables
from tests.comparison import assert_same_rows, get_physical_plan

JULY = datetime.date(2007, 7, 1)

TABLES = {
    "airports": [{"iata": "A", "city": "Ash"}] * 2
    + [{"iata": "B", "city": "Bay", "lat": 1.0}],
    "carriers": [{"code": "X", "description": "Ex"}] * 5,
    "plane_data": [{"tailnum": "N1", "manufacturer": "Acme"}] * 3,
    # The joins fan these flights out to 30 (2 * 5 * 3), 2, 3 and 1 fact rows respectively.
    "flights": [
        make_flight(
            origin="A",
            dest="B",
            uniquecarrier="X",
            arrdelay=20,
            carrierdelay=15,
            nasdelay=5,
        ),
        make_flight(
            origin="B", dest="A", tailnum="N2", arrdelay=4, depdelay=15, nasdelay=0
        ),
        make_flight(
            origin="B", dest="B", cancelled=1, cancellationcode="B", arrdelay=None
        ),
        make_flight(origin="B", dest=None, tailnum=None, cancelled=1, diverted=None),
    ],
}

EXPECTED = {
    queries.delay_by_month: [(JULY, 32, 30, 19.0)],
    queries.delay_rate_15: [(2007, 32, 30 / 32, 2 / 32, 1.0)],
    queries.delay_by_origin: [
        ("Ash", "A", None, None, 30, 0, 5.0),
        ("Bay", "B", 1.0, None, 6, 4, 15.0),
    ],
    queries.cancel_by_reason: [("Weather", 3, 0.75), ("Unknown", 1, 0.25)],
    queries.cancel_rate_by_month: [(JULY, 36, 4, 0, 1, 4 / 36, 0.0)],
    queries.delay_by_carrier_month: [
        ("X", "Ex", JULY, 30, 20.0),
        ("XA", None, JULY, 2, 4.0),
    ],
    queries.delay_causes: [
        (JULY, "carrier", 450.0, 30, 0.75),
        (JULY, "nas", 150.0, 30, 0.25),
        *(
            (JULY, cause, None, 0, None)
            for cause in ("weather", "security", "late_aircraft")
        ),
    ],
    queries.top_routes: [(1, "A", "B", 30), (2, "B", "B", 3), (3, "B", "A", 2)],
    queries.delay_by_aircraft_type: [
        ("Acme", None, None, 33, 1, 3 / 33, 1.0, 20.0),
        (None, None, None, 3, 1, 1 / 3, 0.0, 4.0),
    ],
    queries.city_pair_flows: [("Ash", "Bay", 30, 2, 20.0, 4.0)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("dashboard"), TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_metrics_account_for_join_fanout(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])


def test_cube_includes_all_grouping_levels(spark, folder):
    cube = queries.dashboard_cube(spark, folder)
    assert cube.count() == 14
    assert_same_rows(
        cube.filter("total_level IN (0, 7)"),
        [
            (0, 2007, "X", "Ash", 30, 0, 30, 30, 20.0, 1),
            (0, 2007, "XA", "Bay", 6, 4, 2, 0, 4.0, 2),
            (7, None, None, None, 36, 4, 32, 30, 19.0, 2),
        ],
    )


def test_query_prunes_columns_and_uses_broadcast_joins(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_physical_plan(queries.delay_by_month(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 4
    assert "EqualTo(cancelled,0)" in plan
    assert "taxiin" not in plan and "manufacturer" not in plan


def test_flights_are_not_shuffled_when_aircraft_exceed_broadcast_threshold(
    spark, tmp_path, configure
):
    fleet = [{"tailnum": f"M{i * 7919}"} for i in range(5000)] * 2
    tables = TABLES | {"plane_data": TABLES["plane_data"] + fleet}
    dataset = Dataset(spark, write_tables(tmp_path, tables))
    configure("spark.sql.autoBroadcastJoinThreshold", 10_000)
    fact = build_fact_from_inputs(dataset, (CARRIER, ORIGIN, DEST))
    for page in dashboard.PAGES.values():
        plan = get_physical_plan(page(fact, dataset.table("plane_data")))
        shuffle_inputs = re.findall(r"Exchange \w+partitioning.*\n(.*)", plan)
        assert "SortMergeJoin" in plan
        aircraft_pattern = r"plane_manufacturer|Filter isnotnull\(tailnum#\d+\)$"
        assert all(
            "Aggregate" in node or re.search(aircraft_pattern, node)
            for node in shuffle_inputs
        )
    assert_same_rows(
        queries.delay_by_month(spark, dataset.folder), EXPECTED[queries.delay_by_month]
    )
