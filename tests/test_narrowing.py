"""Test that flights are packed into narrow rows for shuffles and restored losslessly."""

import dataclasses
import math
from functools import partial
from itertools import zip_longest

import pytest

from offblock.operators.narrowing import with_packed_numerics
from offblock.plans.fact import FACT, ROLES, fact_rows, estimate_fact_counts
from offblock.plans.staging import stage_flights
from offblock.registry import QUERIES
from offblock.schemas import BIGINT, DOUBLE, struct
from offblock.session import create_small_df
from offblock.sources.dataset import Dataset
from tests.builders import DIMENSIONS, make_correction, make_flight, write_tables
from tests.comparison import assert_same_rows, collect_rows
from tests.writes import partitioned_writes, get_shuffled_columns

FACT_WRITERS = [
    "build_fact",
    "refresh_fact_airports",
    "stream_fact_append",
    "maintain_live_warehouse",
    "fact_period_city_slice",
    "fact_reconciliation",
    "refresh_fact_months",
    "reopen_warehouse",
]


def test_numeric_packing_is_lossless(spark):
    integers = [
        None,
        0,
        1,
        -1,
        32767,
        32768,
        -32767,
        -32768,
        70_000,
        2**63 - 1,
        -(2**63),
    ]
    doubles = [
        0.0,
        -0.0,
        None,
        -0.1,
        2359.7,
        -5.0,
        32767.5,
        -32768.0,
        5e-324,
        2.0**53 + 2,
        1e308,
    ]
    doubles += [math.nan, math.inf, -math.inf]
    rows = [(a, b, a, b, a, b) for a, b in zip_longest(integers, doubles)]
    schema = struct(
        key=BIGINT, b=DOUBLE, c=BIGINT, d=DOUBLE, e=BIGINT, **{"f. g": DOUBLE}
    )
    df = create_small_df(spark, rows, schema)
    shuffled_df = with_packed_numerics(
        df, lambda packed_df: packed_df.repartition("key"), ["key"]
    )
    assert shuffled_df.dtypes == df.dtypes
    assert sorted(map(repr, collect_rows(shuffled_df))) == sorted(map(repr, rows))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deferred_dimension_joins_preserve_fan_out(
    spark, tmp_path, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    duplicates = [
        {"iata": "AAA", "city": city} for city in ("Zeno", "Zeno", "Abel", None, None)
    ]
    airports = [
        *DIMENSIONS["airports"],
        *duplicates,
        {"iata": None, "airport": "Nameless"},
    ]
    flights = [
        make_flight(origin=origin) for origin in ("AAA", "AAA", "BBB", "ZZZ", None)
    ]
    tables = DIMENSIONS | {
        "airports": airports,
        "flights": [*flights, make_flight(month=None)],
    }
    read_table = Dataset(spark, write_tables(tmp_path, tables)).table
    staged_df = stage_flights(read_table("flights"))
    small_file_spec = dataclasses.replace(FACT, rows_per_file=6)
    distribute = partial(
        small_file_spec.distribute, sizes=estimate_fact_counts(staged_df, read_table)
    )
    expected = collect_rows(fact_rows(staged_df, read_table))
    assert_same_rows(fact_rows(staged_df, read_table, distribute=distribute), expected)


@pytest.mark.parametrize("name", FACT_WRITERS)
def test_origin_city_is_only_shuffled_dimension_column(spark, tmp_path, name):
    tables = DIMENSIONS | {
        "flights": [make_flight()],
        "flight_corrections": [make_correction(1, 1)],
    }
    with partitioned_writes() as written_dfs:
        QUERIES[name](spark, write_tables(tmp_path, tables))
    shuffled_columns = {
        column for df in written_dfs for column in get_shuffled_columns(df)
    }
    dimension_columns = {column for role in ROLES for column in role.details.values()}
    assert shuffled_columns & dimension_columns == {"origin_airport_city"}
